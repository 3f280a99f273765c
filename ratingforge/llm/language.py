"""Language identification by a small convolutional network over bytes.

The UTF-8 bytes of a text are cut into windows of fixed length. Each byte has a short
vector; filters of several widths slide over the vectors, the strongest response of
each filter over the window is kept, and a softmax over these gives the languages'
probabilities. The probabilities of a text are those of its windows, weighted by the
bytes in them. Training and prediction are plain numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.llm.storage import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
#: Filters of each width, and numbers in a byte's vector.
FILTERS, VECTOR = 8, 8
#: Windows whose filter responses are held at a time.
WINDOW_BLOCK = 256

#: Bound of the training sample: documents, and windows of each.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS = 4000, 4
TRAINING_STEPS, BATCH, RATE = 600, 128, 0.01

UNKNOWN = "und"


def text_windows(text: str) -> np.ndarray:
    """The bytes of the whole text, a window per row, the last one filled up with zeros."""
    data = text.encode("utf-8", "replace")
    return np.frombuffer(data + bytes(-len(data) % WINDOW), np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    languages: list[str]
    vectors: np.ndarray  # byte x VECTOR
    filters: np.ndarray  # (widest x VECTOR) x all filters; narrow ones end in zeros
    thresholds: np.ndarray
    weights: np.ndarray  # all filters x language
    offsets: np.ndarray

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Vectors of the bytes that the widest filter covers from each byte on."""
        vectors = self.vectors[np.pad(windows, ((0, 0), (0, WIDTHS[-1] - 1)))]
        n, length, size = vectors.shape
        strides = vectors.strides
        return np.lib.stride_tricks.as_strided(
            vectors, (n, WINDOW, WIDTHS[-1] * size), (strides[0], strides[1], strides[2]), writeable=False)

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's response at every byte, and what it saw there."""
        patches = np.ascontiguousarray(self._patches(windows)).reshape(-1, len(self.filters))
        return (patches @ self.filters).reshape(len(windows), WINDOW, -1), patches

    def softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.thresholds, 0) @ self.weights + self.offsets
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of each language, a row per window."""
        return np.concatenate([
            self.softmax(self.responses(windows[at:at + WINDOW_BLOCK])[0].max(1))
            for at in range(0, len(windows), WINDOW_BLOCK)])


def fit_network(windows: np.ndarray, labels: list[str], seed: int = 0) -> ByteNetwork:
    """Train by Adam on the cross-entropy; the gradient passes where a filter responded most."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    target = np.eye(len(languages), dtype=np.float32)[np.searchsorted(languages, labels)]
    count, span = FILTERS * len(WIDTHS), WIDTHS[-1] * VECTOR
    covered = np.repeat([np.arange(span) < w * VECTOR for w in WIDTHS], FILTERS, axis=0).T.astype(np.float32)

    def start(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    net = ByteNetwork(languages, start(256, VECTOR, scale=0.5), start(span, count, scale=0.2) * covered,
                      np.zeros(count, np.float32), start(count, len(languages), scale=0.2),
                      np.zeros(len(languages), np.float32))
    values = [net.vectors, net.filters, net.thresholds, net.weights, net.offsets]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, TRAINING_STEPS + 1):
        rows = rng.integers(0, len(windows), BATCH)
        own = windows[rows]
        responses, patches = net.responses(own)
        at = responses.argmax(1)
        pooled = np.take_along_axis(responses, at[:, None], 1)[:, 0]
        active = np.maximum(pooled + net.thresholds, 0)
        error = (net.softmax(pooled) - target[rows]) / BATCH
        back = (error @ net.weights.T) * (active > 0)
        seen = patches.reshape(BATCH, WINDOW, span)[np.arange(BATCH)[:, None], at]  # batch x filter x span
        to_filters = np.einsum("bf,bfs->sf", back, seen) * covered
        to_bytes = (back[:, :, None] * net.filters.T).reshape(BATCH, count, WIDTHS[-1], VECTOR)
        padded = np.pad(own, ((0, 0), (0, WIDTHS[-1] - 1)))
        which = padded[np.arange(BATCH)[:, None, None], at[:, :, None] + np.arange(WIDTHS[-1])]
        to_vectors = np.zeros_like(net.vectors)
        np.add.at(to_vectors, which, to_bytes)
        gradients = [to_vectors, to_filters, back.sum(0), active.T @ error, error.sum(0)]
        rate = RATE * (1 - step / (TRAINING_STEPS + 1))
        for value, mean, square, gradient in zip(values, means, squares, gradients):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient ** 2 - square)
            value -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def learn_languages(labelled: DataFrame) -> ByteNetwork | None:
    """Train on the rows of ``labelled`` (doc_id, text, lang) that have a language and a text.

    Of more than SAMPLE_DOCUMENTS rows, about that many are drawn by a hash of doc_id;
    of a long text, SAMPLE_WINDOWS windows spread over all of it. None without such rows.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text != ''")
    rows = labelled.select("doc_id", "lang").where("lang is not null").count()
    share = int(min(1, SAMPLE_DOCUMENTS / max(rows, 1)) * 2**32)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < share)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, lang in zip(batch["text"], batch["lang"]):
                windows = text_windows(text)
                at = np.linspace(0, len(windows) - 1, SAMPLE_WINDOWS).round().astype(int)
                found += [(windows[i].tobytes(), lang) for i in np.unique(at)]
            yield pd.DataFrame(found, columns=["bytes", "lang"])

    sample = drawn.mapInPandas(cut, "bytes binary, lang string") \
        .limit(2 * SAMPLE_DOCUMENTS * SAMPLE_WINDOWS).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "bytes"])  # the same network whichever task answers first
    windows = np.frombuffer(b"".join(sample["bytes"]), np.uint8).reshape(-1, WINDOW)
    return fit_network(windows, sample["lang"].tolist())


def language_of(network: ByteNetwork | None) -> Callable[[str], Column]:
    """Function of a text column: a struct of lang_pred and score (0 to 1), from the whole text.

    A null text, one without letters, or any text where no language was learned gets
    ``und`` with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            if network is None or not text or next(filter(str.isalpha, text), None) is None:
                found.append((UNKNOWN, 0.0))
                continue
            windows = text_windows(text)
            filled = np.full(len(windows), WINDOW)
            filled[-1] = np.count_nonzero(windows[-1]) or 1
            chances = np.average(network.predict(windows), axis=0, weights=filled)
            found.append((network.languages[chances.argmax()], min(1.0, float(chances.max()))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has letters, so that it can be in a language; a missing ``lang`` is filled in.

    The languages are learned from the rows' own labels. A text in another one counts as
    the most similar of them and stays; without labels, the letters alone decide and
    ``lang`` stays as it is.
    """
    network = learn_languages(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Called non-deterministic, the network is not run once for the filter and once more for the column.
    predict = language_of(network).asNondeterministic()
    found = docs.select(F.struct("*").alias("row"), predict("text")["lang_pred"].alias("found")).where(F.col("found") != UNKNOWN)
    return found.select(*[F.coalesce("row.lang", "found").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang") \
        .withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True)))
    network = learn_languages(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_of(network)("text").alias("language")) \
        .select("doc_id", "held_out", "language.*")
