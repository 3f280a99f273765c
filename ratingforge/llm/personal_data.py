"""Personal data in texts: what patterns find, and what a skip-chain random field adds.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their full
form. A conditional random field then labels the words that hold a digit or an @ sign, the
only ones that can belong to such data. Neighbouring words share potentials, and so do distant
words that repeat each other, so that a number keeps its label where it stands without its
prefix. What the patterns found is given to the field as known; loopy message passing carries
it through the document. The field learns from the patterns' own finds, but sees only the
shapes of words, so it also knows data whose form is incomplete.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ratingforge.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = 1 + len(KINDS)  # 0: no personal data

FOUND = StructType([StructField(f"n_{kind}", LongType()) for kind in KINDS]
                   + [StructField(name, StringType()) for name in ("pattern_spans", "spans")])

#: Bound of the documents that the field learns from, and of the words taken from one of them.
SAMPLE_DOCS, SAMPLE_WORDS = 5000, 1000
#: Steps of learning, their size, the pull of the weights towards their start, and the start for words that agree.
STEPS, STEP, DECAY, AGREEMENT = 150, 0.1, 1e-3, 2.0
#: Rounds of message passing, and the share of a message that stays from the round before.
ROUNDS, STAYS = 12, 0.3
#: Probability from which a word that no pattern found counts as personal data.
SURE = 0.8

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = {
    # A match can only start where a run of digits does; saying so keeps long runs cheap.
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: A word with a digit or an @ sign, and its outer characters that don't belong to the data.
WORD, EDGE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*"), re.compile(r"^[^0-9A-Za-z+(@]+|[^0-9A-Za-z)]+$")


def passes(kind: str, found: str) -> bool:
    """Whether a match of a number pattern is one: its parts, its length and its check digit."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, label, end) of everything that the patterns find, in this order."""
    spans, free = [], 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > free and LOCAL.match(text, start - 1):
            start -= 1
        if start < domain.start():
            spans.append((start, 1, domain.end()))
            free = domain.end()
    for label, kind in enumerate(KINDS[1:], 2):
        spans += [(m.start(), label, m.end()) for m in NUMBERS[kind].finditer(text) if passes(kind, m.group())]
    return sorted(spans)


def shape(word: str) -> int:
    """0 to 9, by the signs that set the kinds of data apart."""
    if "@" in word:
        return 1 if DOMAIN.search(word) else 2
    if re.search("[A-Za-z]", word):
        return 3
    if word[0] in "+(":
        return 4 if word[0] == "+" else 5
    return 6 if word.count(".") == 3 else 7 if "." in word else 8 if "-" in word else 9


#: Where the weights for the number of digits (20: or more) and for the shape start, and how many there are.
PLACES, WEIGHTS = np.array([0, 21]), 31


class Words(NamedTuple):
    """The words of some documents that can be personal data, and what links them."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    seen: np.ndarray     # weights that apply to each word
    label: np.ndarray    # by the patterns
    links: np.ndarray    # pairs of words
    distant: np.ndarray  # for each pair, 0 for neighbours and 1 for words that repeat each other


def words_of(texts: list[str], spans: list[list[tuple]]) -> Words:
    """Chains of neighbouring words, and links from each word to the first and the last that it repeats."""
    rows, links = [], []
    for doc, (text, found) in enumerate(zip(texts, spans)):
        known, before, at = {}, None, 0
        for match in WORD.finditer(text):
            word, this = EDGE.sub("", match.group()), len(rows)
            start = match.start() + match.group().find(word)
            end = start + len(word)
            while at < len(found) and found[at][2] <= start:
                at += 1
            label = next((s[1] for s in found[at:at + LABELS] if s[0] < end and start < s[2]), 0)
            digits = re.sub("[^0-9]", "", word)
            rows.append([doc, start, end, label, min(len(digits), 20), shape(word) if word else 0])
            if before is not None and match.start() - before <= 1:
                links.append((this - 1, this, 0))
            before = match.end()
            same = digits if len(digits) > 2 else word.lower()
            if len(same) > 2:
                first, last = known.get(same, (this, this))
                links += [(other, this, 1) for other in {first, last} - {this}]
                known[same] = first, this
    rows = np.array(rows, np.int64).reshape(-1, 6)
    links = np.array(links, np.int64).reshape(-1, 3)
    return Words(*rows[:, :3].T, rows[:, 4:] + PLACES, rows[:, 3], links[:, :2], links[:, 2])


def log_sum(values: np.ndarray, axis) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))


def marginals(evidence: np.ndarray, links: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's labels and of each link's pairs of labels, by loopy message passing.

    ``shared`` holds the potentials of every link. Exact where the links form no loops and no
    way through them is longer than ROUNDS.
    """
    count = len(links)
    sender, receiver = np.concatenate([links, links[:, ::-1]]).T
    shared = np.concatenate([shared, shared.transpose(0, 2, 1)])
    messages, back = np.zeros((2 * count, evidence.shape[1])), (np.arange(2 * count) + count) % max(2 * count, 1)
    for last in [False] * ROUNDS + [True]:
        belief = evidence.copy()
        np.add.at(belief, receiver, messages)
        without = belief[sender] - messages[back]
        if not last:
            sent = log_sum(without[:, :, None] + shared, 1)[:, 0]
            messages = STAYS * messages + (1 - STAYS) * (sent - log_sum(sent, 1))
    both = without[:count, :, None] + without[count:, None, :] + shared[:count]
    return np.exp(belief - log_sum(belief, 1)), np.exp(both - log_sum(both, (1, 2)))


class SkipChain(NamedTuple):
    shapes: np.ndarray  # WEIGHTS x LABELS
    shared: np.ndarray  # potentials between neighbours and between words that repeat each other

    @staticmethod
    def learn(words: Words) -> SkipChain:
        """Raise the probability of the patterns' labels step by step.

        A word that repeats one of a found span has its label, also where the patterns missed it.
        The weights start at, and are pulled towards, zero, but for repeated words that agree.
        """
        label, (one, other) = words.label.copy(), words.links[words.distant == 1].T
        np.maximum.at(label, one, words.label[other] * (words.label[one] == 0))
        np.maximum.at(label, other, words.label[one] * (words.label[other] == 0))
        start = [np.zeros((WEIGHTS, LABELS)), np.stack([np.zeros((LABELS, LABELS)), AGREEMENT * np.eye(LABELS)])]
        weights = [w.copy() for w in start]
        given = np.eye(LABELS)[label]
        pairs = given[words.links[:, 0], :, None] * given[words.links[:, 1], None, :]
        speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, STEPS + 1 if len(given) else 1):
            single, both = marginals(weights[0][words.seen].sum(1), words.links, weights[1][words.distant])
            slopes = [np.zeros_like(w) for w in weights]
            for place in words.seen.T:
                np.add.at(slopes[0], place, given - single)
            np.add.at(slopes[1], words.distant, pairs - both)
            for i, slope in enumerate(slopes):
                slope = slope / len(given) - DECAY * (weights[i] - start[i])
                speed[i], size[i] = 0.9 * speed[i] + 0.1 * slope, 0.99 * size[i] + 0.01 * slope ** 2
                weights[i] += STEP * (speed[i] / (1 - 0.9 ** step)) / (np.sqrt(size[i] / (1 - 0.99 ** step)) + 1e-8)
        return SkipChain(*weights)

    def added_spans(self, words: Words) -> list[tuple[int, tuple[int, int, int]]]:
        """(document, span) for words outside the patterns' finds; neighbours of one kind make one span."""
        evidence, known = self.shapes[words.seen].sum(1), words.label > 0
        evidence[known] = np.where(np.eye(LABELS, dtype=bool)[words.label[known]], 0.0, -1e3)
        found = marginals(evidence, words.links, self.shared[words.distant])[0]
        label = np.where((found.max(1) >= SURE) & ~known, found.argmax(1), 0)
        follows = np.zeros(len(label) + 1, bool)
        follows[words.links[words.distant == 0, 1]] = True
        spans = []
        for at in np.flatnonzero(label):
            if follows[at] and label[at - 1] == label[at]:
                doc, (start, kind, _) = spans.pop()
                spans.append((doc, (start, kind, int(words.end[at]))))
            else:
                spans.append((int(words.doc[at]), (int(words.start[at]), int(label[at]), int(words.end[at]))))
        return spans


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[label - 1]}:{start}:{end}" for start, label, end in sorted(spans))


def sampled_words(docs: DataFrame) -> Words:
    """Words of about SAMPLE_DOCS documents; of a longer one, SAMPLE_WORDS neighbouring words from anywhere in it."""
    share = int(min(1, SAMPLE_DOCS / max(docs.count(), 1)) * 2**32)

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                words = words_of([text], [pattern_spans(text)])
                start = zlib.crc32(text.encode("utf-8", "replace")) % max(1, len(words.doc) - SAMPLE_WORDS + 1)
                inside = ((words.links >= start) & (words.links < start + SAMPLE_WORDS)).all(1)
                part = slice(start, start + SAMPLE_WORDS)
                yield pd.DataFrame({"seen": [words.seen[part].ravel()], "label": [words.label[part]],
                                    "links": [(words.links[inside] - start).ravel()], "distant": [words.distant[inside]]})

    found = docs.where((F.pmod(F.xxhash64("doc_id"), F.lit(2**32)) < share) & F.col("text").rlike("[0-9@]")) \
        .limit(2 * SAMPLE_DOCS).select("text") \
        .mapInPandas(take, "seen array<int>, label array<int>, links array<int>, distant array<int>").toPandas()
    counts = found["label"].map(len).to_numpy(np.int64)
    joined = {c: np.concatenate([*found[c], []]).astype(np.int64) for c in found}
    before = np.repeat(np.cumsum(counts) - counts, found["distant"].map(len).to_numpy(np.int64))
    none = np.zeros(len(joined["label"]), np.int64)
    return Words(none, none, none, joined["seen"].reshape(-1, len(PLACES)), joined["label"],
                 joined["links"].reshape(-1, 2) + before[:, None], joined["distant"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row its doc_id, the number of finds of each pattern (n_email, n_ip, n_card, n_phone),
    ``pattern_spans`` and ``spans``, which also has what the random field adds.

    Spans are written kind:start:end, in code points, and joined by commas. ``docs`` holds doc_id
    and text; a null text has no finds, and every row counts, whatever its doc_id.
    """
    field = SkipChain.learn(sampled_words(docs))

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        patterns = [pattern_spans(text) for text in texts]
        spans = [list(found) for found in patterns]
        for doc, span in field.added_spans(words_of(texts, patterns)):
            spans[doc].append(span)
        counts = {f"n_{kind}": [sum(s[1] == label for s in found) for found in patterns]
                  for label, kind in enumerate(KINDS, 1)}
        return pd.DataFrame(counts | {"pattern_spans": map(written, patterns), "spans": map(written, spans)})

    return docs.select("doc_id", find("text").alias("found")).select("doc_id", "found.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents, with a digest of what the patterns alone find."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")
