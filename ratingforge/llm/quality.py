"""Document quality from a conditional random field over the lines of a text.

Each line is good or bad. What speaks for either are properties of the line and of
the lines before and after it; two more weights say how readily a good or a bad run
goes on. A forward and a backward pass give each line's probability of being good, and
a document's quality is their mean, weighted by the lengths of the lines.

Only documents are labelled, so in training all lines of a document carry its label.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.llm.storage import read_table

#: Bound of the training sample: documents, and lines of each. Longer ones give so many runs of neighbouring lines.
SAMPLE_DOCUMENTS, SAMPLE_LINES, SAMPLE_RUNS = 4000, 64, 4
#: Shares of the sampled lines below which the ranges of a property end; each range has a
#: weight of its own. Bad lines are found at the far ends.
RANGE_ENDS = (0.01, 0.03, 0.06, 0.12, 0.3, 0.5, 0.7, 0.88, 0.94, 0.97, 0.99)
RANGES = len(RANGE_ENDS) + 1
TRAINING_STEPS, RATE, PENALTY = 150, 0.1, 1e-3
#: Documents at or above this score count as good.
GOOD = 0.3

SYMBOL, CAPITAL, DIGIT = re.compile(r"[^\w\s]"), re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"\d")
PROPERTIES = 8


def line_properties(text: str | None) -> np.ndarray:
    """A row for each line of the text: length, shares of symbols, capitals and digits,
    shares of distinct words and of words said twice in a row, mean word length, and
    whether the line came before."""
    seen: set[str] = set()
    rows = []
    for line in (text or "").split("\n"):
        n, words = len(line) or 1, line.split()
        rows.append((len(line), len(SYMBOL.findall(line)) / n, len(CAPITAL.findall(line)) / n,
                     len(DIGIT.findall(line)) / n, len(set(words)) / (len(words) or 1),
                     sum(map(eq, words, words[1:])) / (len(words) or 1), n / (len(words) or 1), line in seen))
        seen.add(line)
    return np.array(rows, np.float64)


def line_steps(lengths: np.ndarray) -> list[np.ndarray]:
    """For each line number the places of those lines, longest texts first."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    return [starts[:np.searchsorted(-lengths, -t)] + t for t in range(lengths[0])]


def marginals(evidence: np.ndarray, lengths: np.ndarray, steps: list[np.ndarray],
              stay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each line, and that it and the next line are both (bad, good).

    ``evidence`` holds the log odds of good of the lines of all texts, ``lengths`` the
    number of lines of each, ``steps`` their order, ``stay`` the weights of two bad and of two good lines in a row.
    """
    odds = np.exp(np.clip(evidence, -30, 30))
    bad_bad, good_good = np.exp(stay)
    forward, backward = np.empty_like(odds), np.full_like(odds, 0.5)
    for t, now in enumerate(steps):
        if t:
            before = forward[steps[t - 1][:len(now)]]
            good = (before * good_good + 1 - before) * odds[now]
            bad = before + (1 - before) * bad_bad
        else:
            good, bad = odds[now], 1
        forward[now] = good / (good + bad)
    for t in range(len(steps) - 1, 0, -1):
        good = backward[steps[t]] * odds[steps[t]]
        bad = 1 - backward[steps[t]]
        from_good, from_bad = good * good_good + bad, good + bad * bad_bad
        backward[steps[t - 1][:len(steps[t])]] = from_good / (from_good + from_bad)
    good = forward * backward
    both = np.zeros((len(odds), 2))
    inner = np.ones(len(odds), bool)
    inner[np.cumsum(lengths) - 1] = False
    a, b, w = forward[inner], backward[1:][inner[:-1]], odds[1:][inner[:-1]]
    pairs = np.stack([(1 - a) * bad_bad * (1 - b), a * good_good * w * b])
    both[inner] = (pairs / (pairs.sum(0) + (1 - a) * w * b + a * (1 - b))).T
    return good / (good + (1 - forward) * (1 - backward)), both


@dataclass
class LineField:
    cuts: np.ndarray  # property x (RANGES - 1)
    weights: np.ndarray  # line before, line itself, line after; then property; then range
    offset: float
    stay: np.ndarray

    def ranges(self, properties: np.ndarray) -> np.ndarray:
        """Number of the range of each property, counted on over all properties."""
        found = [np.searchsorted(c, p, "right") for c, p in zip(self.cuts, properties.T)]
        return np.stack(found, 1) + np.arange(len(found)) * RANGES

    @staticmethod
    def neighbours(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the lines that have a line before them, and of those that have one after."""
        last = np.cumsum(lengths) - 1
        inner = np.setdiff1d(np.arange(lengths.sum()), last)
        return inner + 1, inner

    def evidence(self, ranges: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        before, own, after = (w.ravel()[ranges].sum(1) for w in self.weights)
        has_before, has_after = self.neighbours(lengths)
        own += self.offset
        own[has_before] += before[has_before - 1]
        own[has_after] += after[has_after + 1]
        return own

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Quality of each whole text; one without characters is judged as a single empty line."""
        if not texts:
            return np.empty(0)
        lines = [line_properties(t) for t in texts]
        lengths = np.array([len(x) for x in lines])
        properties = np.concatenate(lines)
        good, _ = marginals(self.evidence(self.ranges(properties), lengths), lengths, line_steps(lengths), self.stay)
        weights, starts = properties[:, 0] + 1e-6, np.cumsum(lengths) - lengths
        return np.clip(np.add.reduceat(good * weights, starts) / np.add.reduceat(weights, starts), 0, 1)


def line_runs(lines: np.ndarray) -> list[np.ndarray]:
    """All lines of a text, or of a long one SAMPLE_RUNS runs of lines spread over all of it."""
    if len(lines) <= SAMPLE_LINES:
        return [lines]
    run = SAMPLE_LINES // SAMPLE_RUNS
    return [lines[at:at + run] for at in np.linspace(0, len(lines) - run, SAMPLE_RUNS).round().astype(int)]


def fit_field(texts: list[np.ndarray], labels: np.ndarray, shares: np.ndarray) -> LineField:
    """Maximise the likelihood of the labels by Adam; both labels weigh the same in total.

    ``shares`` says which part of its document each text is, so that all documents weigh the same.
    """
    lengths = np.array([len(x) for x in texts])
    properties = np.concatenate(texts)
    cuts = np.quantile(properties, RANGE_ENDS, axis=0).T
    field = LineField(cuts, np.zeros((3, PROPERTIES, RANGES)), 0.0, np.zeros(2))
    ranges, truth = field.ranges(properties), np.repeat(labels, lengths).astype(float)
    steps, (has_before, has_after) = line_steps(lengths), field.neighbours(lengths)
    share = np.average(labels, weights=shares)
    each = np.where(labels == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) * shares / lengths
    weight = np.repeat(each, lengths) / shares.sum()
    values = np.zeros(3 * PROPERTIES * RANGES + 3)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    size = PROPERTIES * RANGES
    for step in range(1, TRAINING_STEPS + 1):
        field.weights, field.offset, field.stay = values[:-3].reshape(3, PROPERTIES, RANGES), values[-3], values[-2:]
        good, both = marginals(field.evidence(ranges, lengths), lengths, steps, field.stay)
        error = (truth - good) * weight
        parts = [(ranges[has_before - 1], error[has_before]), (ranges, error), (ranges[has_after + 1], error[has_after])]
        gradient = np.concatenate(
            [np.bincount(r.ravel(), np.repeat(e, PROPERTIES), size) for r, e in parts] + [[error.sum()]]
            + [[((truth[has_after] == y) - both[has_after, y]) @ weight[has_after]] for y in (0, 1)])
        gradient -= PENALTY * values
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient ** 2 - square)
        values = values + RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return field


def learn_quality(docs: DataFrame, labels: DataFrame) -> LineField | None:
    """Train on documents with a label: ``labels`` holds doc_id and quality (0 or 1).

    Of more than SAMPLE_DOCUMENTS labels, about that many are drawn by a hash of doc_id.
    None without labelled documents of both kinds.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = int(min(1, SAMPLE_DOCUMENTS / max(labels.count(), 1)) * 2**32)
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < share) \
        .dropDuplicates(["doc_id"]).limit(2 * SAMPLE_DOCUMENTS)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = [line_runs(line_properties(t)) for t in batch["text"]]
            yield pd.DataFrame([(doc_id, quality, 1 / len(own), run.ravel()) for doc_id, quality, own
                                in zip(batch["doc_id"], batch["quality"], runs) for run in own],
                               columns=["doc_id", "quality", "share", "lines"])

    # The sample is bounded, so its ids and labels can go to every task.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id") \
        .mapInPandas(describe, "doc_id long, quality int, share double, lines array<double>").toPandas()
    if sample["quality"].nunique() < 2:
        return None
    sample = sample.sort_values("doc_id", kind="stable")
    return fit_field([np.asarray(x).reshape(-1, PROPERTIES) for x in sample["lines"]], sample["quality"].to_numpy(),
                     sample["share"].to_numpy())


def quality_of(field: LineField | None) -> Callable[[str], Column]:
    """Function of a text column: quality (0 to 1) of the whole text; 0.5 if nothing was learned."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(field.score(list(texts)) if field else np.full(len(texts), 0.5))

    return score


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores as good, learned from ``labels``."""
    return docs.where(quality_of(learn_quality(docs, labels))("text") >= GOOD)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""

    def held_out() -> Column:
        return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    field = learn_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality_of(field)("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
