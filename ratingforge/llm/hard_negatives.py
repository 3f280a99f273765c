"""Hard negatives: rows of another label that are almost as near to an anchor as its positives.

An anchor's positives are the highest-scoring other rows of its own label. Each positive has a
window of scores somewhat below its own, and the best rows of other labels inside it are its
hard negatives. Scores are worked out block by block, anchors against all rows, and of a block
only what can still be in the result goes into the shuffle. That sorts the pairs of each anchor
by falling score, so that one pass over them opens a window at every positive and fills it with
the negatives that follow, however many pairs an anchor has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingforge.llm.storage import stored

#: Rows and anchors that are compared in one task, and scores that it holds at once.
BLOCK_ROWS, BLOCK_ANCHORS, CELLS = 100_000, 20_000, 2_000_000
#: Scores of an anchor that are looked at closely to find out which others can matter.
PROBED = 1024

PAIRS = "anchor_id long, vec_id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def scaled(vectors: pd.Series, scale: int) -> np.ndarray:
    return np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale)


def exact_type(some: np.ndarray, others: np.ndarray) -> type:
    """Single precision if it holds every inner product of whole vectors and all sums on the way to it."""
    longest = [np.sqrt((vectors * vectors).sum(1).max()) for vectors in (some, others)]
    return np.float32 if longest[0] * longest[1] < 2 ** 24 else np.float64


def best_inside(scores: np.ndarray, counts, least: np.ndarray, most: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k highest scores in each window of each row, of equal ones the first.

    ``least`` and ``most`` hold the bounds of 100 times the score, a column for each window; NaN
    is no window. ``counts`` tells which of the given rows and columns take part. The first columns
    alone give a bound that the k best must reach, so most scores are only compared with that.
    """
    some = np.arange(min(PROBED, scores.shape[1]))
    probed = np.where(counts(np.arange(len(scores))[:, None], some), scores[:, some].astype(np.float64), np.nan)
    bounds = np.where(least <= most, least / 100, np.nan)
    if len(some) >= k:
        for window in range(least.shape[1]):
            inside = (100 * probed >= least[:, window, None]) & (100 * probed <= most[:, window, None])
            kth = np.partition(np.where(inside, probed, -np.inf), -k, axis=1)[:, -k]
            bounds[:, window] = np.maximum(bounds[:, window], kth)
    lowest = np.where(np.isnan(bounds), np.inf, bounds).min(axis=1).astype(scores.dtype)
    row, column = np.nonzero(scores >= np.nextafter(lowest, scores.dtype.type(-np.inf))[:, None])
    score, chosen = scores[row, column].astype(np.float64), np.zeros(len(row), bool)
    taking_part = counts(row, column)
    for window in range(least.shape[1]):
        inside = np.flatnonzero(taking_part & (100 * score >= least[row, window]) & (100 * score <= most[row, window]))
        inside = inside[np.lexsort((-score[inside], row[inside]))]
        nth = np.arange(len(inside)) - np.searchsorted(row[inside], row[inside])
        chosen[inside[nth < k]] = True
    return row[chosen], column[chosen]


def windows(low: int, high: int, most: int):
    """Reads the pairs of a partition, by anchor and falling score, and yields the negatives of every positive."""

    def mine(pairs: Iterator[tuple]) -> Iterator[tuple]:
        anchor, opened = None, []
        for (of, falling, is_negative, vec_id), _ in pairs:
            if of != anchor:
                anchor, opened = of, []
            if not is_negative:
                opened.append([vec_id, -falling, 0])
                continue
            for window in opened:
                positive, score, found = window
                if found < most and low * score <= -100 * falling <= high * score:
                    window[2] += 1
                    yield anchor, positive, found + 1, vec_id, score, -falling

    return mine


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and positive the first ``negatives`` rows of other labels whose score is
    ``low`` to ``high`` percent of the positive's.

    ``vectors`` holds vec_id, embedding and label; ``anchors`` marks the rows to mine for. A score
    is the inner product of two vectors whose components were multiplied by ``scale`` and rounded
    down; equal scores rank by vec_id. It is exact up to 2**53.

    Rows without vec_id, label or vector, with a null or non-finite component, or of another
    length than most, take no part. Of rows with the same vec_id the greatest counts. Without
    anchors, or for those without positives, there are no rows.
    """
    whole = F.coalesce(F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < float("inf")), F.lit(False))
    # A comparison calls NaN greater than infinity and a null unknown, so neither passes.
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(anchors, F.lit(False)).alias("asks")) \
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    spark = vectors.sparkSession
    if not lengths:
        return spark.createDataFrame([], MINED)
    rows = stored(rows.where(F.size("embedding") == lengths[0]["n"]).groupBy("vec_id")
                  .agg(F.max(F.struct("label", "embedding", "asks")).alias("row")).select("vec_id", "row.*"), "vectors")
    tasks = spark.sparkContext.defaultParallelism
    blocks = max(tasks, -(-lengths[0]["count"] // BLOCK_ROWS))
    asking = rows.where("asks").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"),
                                       F.col("embedding").alias("vector"))
    groups = max(1, -(-asking.count() // BLOCK_ANCHORS))

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Every row once for each block of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64(df.columns[0]), F.lit(count)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("block", "group")

    def compare(asked: DataFrame, own: bool, k: int) -> DataFrame:
        """Of each block the pairs that can matter: the ``k`` best of the anchor's own label, or of
        the other labels in each of its windows."""

        def pairs(some: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
            found = [pd.DataFrame({"anchor_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
            if len(some) and len(listed):
                listed = listed.sort_values("vec_id")
                asking, against = scaled(some["vector"], scale), scaled(listed["embedding"], scale)
                kind = exact_type(asking, against)
                asking, against = asking.astype(kind), against.astype(kind)
                all_labels, all_own = listed["label"].to_numpy(), some["own_label"].to_numpy()
                for label in np.unique(all_own) if own else [None]:
                    theirs = np.flatnonzero(all_labels == label) if own else np.arange(len(listed))
                    mine = np.flatnonzero(all_own == label) if own else np.arange(len(some))
                    if len(theirs):
                        found += block_pairs(some.iloc[mine], asking[mine], listed.iloc[theirs], against[theirs])
            return pd.concat(found)

        def block_pairs(some: pd.DataFrame, asking: np.ndarray, listed: pd.DataFrame, against: np.ndarray) -> Iterator[pd.DataFrame]:
            ids, labels = listed["vec_id"].to_numpy(), listed["label"].to_numpy()
            step = max(1, CELLS // len(ids))
            for at in range(0, len(some), step):
                part, scores = some.iloc[at:at + step], asking[at:at + step] @ against.T
                anchor_ids, own_labels = part["anchor_id"].to_numpy(), part["own_label"].to_numpy()
                if own:
                    tops = np.full((len(part), 1), np.inf)
                    row, column = best_inside(scores, lambda r, c: ids[c] != anchor_ids[r], -tops, tops, k)
                else:
                    tops = np.full((len(part), positives), np.nan)
                    for nth, given in enumerate(part["tops"]):
                        tops[nth, :len(given)] = given
                    row, column = best_inside(scores, lambda r, c: labels[c] != own_labels[r], low * tops, high * tops, k)
                yield pd.DataFrame({"anchor_id": anchor_ids[row], "vec_id": ids[column],
                                    "score": scores[row, column].astype(np.int64)})

        return dealt(asked, "group", groups, "block", blocks) \
            .cogroup(dealt(rows.drop("asks"), "block", blocks, "group", groups)).applyInPandas(pairs, PAIRS)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    nearest = stored(compare(asking, True, positives).withColumn("nth", F.row_number().over(order))
                     .where(F.col("nth") <= positives).drop("nth"), "positives")
    with_tops = asking.join(nearest.groupBy("anchor_id").agg(F.collect_list("score").alias("tops")), "anchor_id")
    pairs = nearest.withColumn("is_negative", F.lit(False)) \
        .unionByName(compare(with_tops, False, negatives).withColumn("is_negative", F.lit(True)))
    keyed = pairs.rdd.map(lambda r: ((r.anchor_id, -r.score, r.is_negative, r.vec_id), None))
    mined = keyed.repartitionAndSortWithinPartitions(blocks, lambda key: zlib.crc32(b"%d" % key[0])) \
        .mapPartitions(windows(low, high, negatives))
    return stored(spark.createDataFrame(mined, MINED), "hard_negatives")
