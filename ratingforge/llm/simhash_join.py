"""Near-duplicate documents by SimHash and a binary trie self-join.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its word
shingles. Fingerprints at most ``max_bits`` apart are linked, and documents linked
through any chain form one group.

The self-join walks a binary trie of the fingerprints from pairs of nodes to pairs
of their children, adds up the differing bits on the way, and drops a pair as soon
as its sum exceeds ``max_bits``. To spread one trie over many tasks, the 64 bits are
cut into ``max_bits + 1`` blocks: two linked fingerprints agree on one block at
least. There is one trie per block, with the bits turned so that the block comes
first; its subtrees below the block are independent of each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.llm.components import connected_components
from ratingforge.llm.storage import read_table, stored

BITS = 64
HASH_SEED = 42
#: Bytes of text that are split into words at a time.
TEXT_BLOCK = 4 << 20
#: Fingerprints that one walk of a trie holds; a fuller subtree is dealt out in parts.
SUBTREE_ROWS = 1 << 18
#: Node pairs that a walk expands at a time; the others wait.
PAIR_BLOCK = 1 << 20

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_blocks(text: str, overlap: int) -> Iterator[list[bytes]]:
    """Lower-cased words of the text in blocks, each led by the last words of the one before."""
    data = text.encode("utf-8", "replace").lower()  # bytes.lower() changes A-Z only
    words: list[bytes] = []
    at = 0
    while at < len(data):
        space = SPACE.search(data, at + TEXT_BLOCK)
        end = space.start() if space else len(data)
        words = (words[-overlap:] if overlap else []) + data[at:end].split()
        at = end
        yield words


def simhash(text: str | None, shingle: int = 3) -> int:
    """Unsigned 64-bit fingerprint; 0 for a text without words.

    A text with fewer words than a shingle counts as one shingle.
    """
    votes, total, words = np.zeros(BITS, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for words in _word_blocks(text or "", shingle - 1):
        if len(words) < shingle:
            continue
        joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter((digest(s, HASH_SEED) for s in joined), ">u8", len(words) - shingle + 1)
        for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
            votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return digest(b" ".join(words), HASH_SEED) if words else 0
    return int.from_bytes(np.packbits(votes * 2 > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row; a null text has no words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", of(F.col("text")).alias("fingerprint"))


def trie_links(codes: np.ndarray, first_bit: int, max_bits: int) -> Iterator[tuple]:
    """Pairs (i, j) of sorted, distinct codes at most ``max_bits`` apart, in arrays.

    Only codes that agree on the bits before ``first_bit`` are compared. A trie node
    is a range of the sorted codes, so that the walk needs no tree in memory.
    """
    if len(codes) < 2:
        return
    ones: dict[int, np.ndarray] = {}

    def middle(depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        if depth not in ones:
            bit = (codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit)]).astype(np.int32)
        return high - (ones[depth][high] - ones[depth][low])

    top = codes >> np.uint64(BITS - first_bit) if first_bit else np.zeros(len(codes), np.uint64)
    low = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]])).astype(np.int32)
    high = np.append(low[1:], len(codes)).astype(np.int32)
    waiting = [(first_bit, np.stack([low, high, low, high, np.zeros_like(low)]))]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > PAIR_BLOCK:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a, a_end, b, b_end, bits = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        i, j = a[leaves], b[leaves]
        near = (i != j) & (np.bitwise_count(codes[i] ^ codes[j]) <= max_bits)
        if near.any():
            yield i[near], j[near]
        a, a_end, b, b_end, bits = pairs = pairs[:, ~leaves]
        if not pairs.shape[1]:
            continue
        a_mid, b_mid, twin = middle(depth, a, a_end), middle(depth, b, b_end), a == b
        below = np.concatenate([
            np.stack([a, a_mid, b, b_mid, bits]),
            np.stack([a_mid, a_end, b_mid, b_end, bits]),
            np.stack([a, a_mid, b_mid, b_end, bits + 1]),
            np.stack([a_mid, a_end, b, b_mid, bits + 1])[:, ~twin],
        ], axis=1)
        keep = (below[1] > below[0]) & (below[3] > below[2]) & (below[4] <= max_bits)
        waiting.append((depth + 1, below[:, keep]))


def _forest(codes: np.ndarray, first_bit: int, max_bits: int) -> np.ndarray:
    """For each code the index of a code of its group: as many links as hold each group together."""
    root = np.arange(len(codes))
    for i, j in trie_links(codes, first_bit, max_bits):
        while len(i):
            i, j = root[i], root[j]
            np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
            while (root[root] != root).any():
                root = root[root]
            apart = root[i] != root[j]
            i, j = i[apart], j[apart]
    return root


def near_links(codes: DataFrame, max_bits: int = 3, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links (a, b) that join all codes at most ``max_bits`` apart into their groups.

    ``codes`` holds (code, node), distinct in both. Of a group's many links, each task
    returns only enough to hold it together. A subtree with over ``subtree_rows`` codes
    is dealt out in parts, and each two parts meet in a task of their own.
    """
    block = BITS // (max_bits + 1)
    turned = codes.select("node", F.posexplode(F.array(*[
        F.col("code") if not i else
        F.shiftleft("code", i * block).bitwiseOR(F.shiftrightunsigned("code", BITS - i * block))
        for i in range(max_bits + 1)])).alias("tree", "code")) \
        .withColumn("subtree", F.shiftrightunsigned("code", BITS - block))
    full = turned.groupBy("tree", "subtree").count().where(F.col("count") > subtree_rows) \
        .select("tree", "subtree", F.ceil(F.col("count") / subtree_rows).alias("parts"))
    part, parts = F.pmod(F.xxhash64("code"), "parts"), F.coalesce("parts", F.lit(1))
    dealt = turned.join(full, ["tree", "subtree"], "left").withColumn("parts", parts) \
        .withColumn("part", part) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))) \
        .select("tree", "subtree", F.least("part", "other").alias("one"),
                F.greatest("part", "other").alias("two"), "code", "node")
    unit = ["tree", "subtree", "one", "two"]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def walk(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
            # Subtrees of one trie stay apart in the walk; parts of one subtree must not meet.
            for _, group in rows.groupby(["tree", "one", "two"], sort=False):
                code = group["code"].to_numpy().view(np.uint64)
                order = np.argsort(code)
                code, node = code[order], group["node"].to_numpy()[order]
                root = _forest(code, block, max_bits)
                tied = root != np.arange(len(root))
                yield pd.DataFrame({"a": node[tied], "b": node[root[tied]]})

        held: list[pd.DataFrame] = []
        for rows in batches:
            held.append(rows)
            if sum(map(len, held)) >= subtree_rows:
                rows = pd.concat(held)
                last = (rows[unit] == rows[unit].iloc[-1]).all(axis=1)  # may go on in the next batch
                yield from walk(rows[~last])
                held = [rows[last]]
        if held:
            yield from walk(pd.concat(held))

    return dealt.repartition(*unit).sortWithinPartitions(*unit).mapInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or by a chain.

    Takes doc_id and text of ``docs``, whatever else it holds, and returns one row per
    row: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id of
    the group. A document without near copies is its own group. Texts without words
    all have fingerprint zero and are linked like any other. A row without doc_id
    links nothing and gets a null component_id.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    first = marked.where("doc_id is not null").groupBy("fingerprint") \
        .agg(F.min("doc_id").alias("node"))
    first = stored(first, "distinct-fingerprints")
    links = near_links(first.select(F.col("fingerprint").alias("code"), "node"), max_bits)
    groups = first.join(connected_components(links), "node", "left") \
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the smallest doc_id stays.

    Of rows that repeat a doc_id, one stays. Rows without doc_id all stay.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    stay = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)
