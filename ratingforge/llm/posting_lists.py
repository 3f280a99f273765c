"""Approximate nearest neighbours by balanced posting lists.

The vectors are dealt out to lists around centroids. The centroids come from halving a
sample again and again at the median, so that the lists are about equally full, and then
move to the middle of what is nearest to them. A vector near a border goes to several lists.

A search walks a graph of neighbouring centroids, from a few starts towards the query, and
looks into all lists whose centroid is at most some ratio farther than the nearest few. So a query
in the middle of a cluster searches few lists, and one between clusters many. The ratio is
measured in each run: some of the queries are first compared with every vector, and the ratio
is large enough for those to find their neighbours.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingforge.llm.storage import read_table, stored

#: The centroids are learned from so many vectors at least, or from so many for each list.
SAMPLE_VECTORS = 20_000
#: Lists for each square root of the number of vectors, and sampled vectors that a centroid is learned from.
LISTS_PER_ROOT, SAMPLED_PER_LIST = 1.0, 20
#: Rows of a list, and queries that search it, that are compared in one task; more of either go to several tasks.
PART_ROWS, PART_QUERIES = 10_000, 5_000
#: A vector is in all lists, up to COPIES, whose centroid is at most this times as far as the nearest.
BORDER, COPIES = 1.15, 4
#: Share of the true neighbours that the searched lists must hold, measured on so many of the queries.
RECALL, TRIALS = 0.99, 400
#: Times that the centroids move.
ROUNDS = 8
#: Near neighbours of a centroid in the graph, links to any others, and centroids that a walk starts from.
DEGREE, LONG_LINKS, STARTS = 16, 4, 8
#: Nearest centroids whose mean distance the others are compared with; the nearest alone varies too much.
NEAREST = 8
#: Distances worked out at once.
CELLS = 4_000_000
#: Rounding error below which two scores are worked out again before they are ranked.
CLOSE = 1e-9


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no nulls, only finite numbers, not all zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    found /= np.abs(found).max(1, keepdims=True)  # squares of very small or large numbers stay finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


@dataclass
class CentroidGraph:
    centroids: np.ndarray
    neighbours: np.ndarray

    @staticmethod
    def learn(sample: np.ndarray, lists: int) -> CentroidGraph:
        """Halve the sample, each time along the line between two far points, into ``lists`` parts."""
        number = itertools.count()  # tells parts of equal size apart
        parts = [(-len(sample), next(number), sample)]
        while len(parts) < lists and len(parts[0][2]) > 1:
            part = heapq.heappop(parts)[2]
            a = part[(part @ part[0]).argmin()]
            along = part @ (part[(part @ a).argmin()] - a)
            order = np.argsort(along, kind="stable")
            for half in (order[:len(part) // 2], order[len(part) // 2:]):
                heapq.heappush(parts, (-len(half), next(number), part[half]))
        centroids = np.unique(np.stack([part.mean(0) for _, _, part in parts]), axis=0)
        for _ in range(ROUNDS):
            graph, sums, counts = CentroidGraph(centroids, centroids), np.zeros_like(centroids), np.zeros(len(centroids))
            for part in graph.batches(sample):
                nearest = graph.distances(part).argmin(1)
                np.add.at(sums, nearest, part)
                counts += np.bincount(nearest, minlength=len(centroids))
            centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
        near = [np.argsort((centroids ** 2).sum(1) - 2 * part @ centroids.T, axis=1, kind="stable")[:, :DEGREE + 1]
                for part in graph.batches(centroids)]
        links = np.random.default_rng(0).integers(len(centroids), size=(len(centroids), LONG_LINKS))
        links[:, 0] = (np.arange(len(centroids)) + 1) % len(centroids)  # a ring, so that every centroid can be reached
        return CentroidGraph(centroids, np.concatenate([np.concatenate(near), links], axis=1))

    def batches(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Parts so small that their distances to all centroids can be held."""
        size = max(1, CELLS // len(self.centroids))
        return (vectors[at:at + size] for at in range(0, len(vectors), size))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """From each vector, of length 1, to every centroid."""
        return np.sqrt(np.maximum(1 + (self.centroids ** 2).sum(1) - 2 * vectors @ self.centroids.T, 0))

    def walk(self, vectors: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids that a walk from each vector comes by; infinite for all others.

        A walk goes from the nearest centroid found so far to its neighbours until none is nearer,
        then from every centroid that is ``chosen`` to its neighbours until there are no more.
        """
        far = np.full((len(vectors), len(self.centroids)), np.inf)
        starts = np.unique(np.linspace(0, len(self.centroids) - 1, STARTS).round().astype(int))
        squares, left, found = (self.centroids ** 2).sum(1), np.zeros(far.shape, bool), np.zeros(far.shape, bool)
        found[:, starts] = True
        while found.any():
            row, at = np.nonzero(found)
            for part in range(0, len(row), CELLS // 20):
                r, c = row[part:part + CELLS // 20], at[part:part + CELLS // 20]
                near = 1 + squares[c] - 2 * np.einsum("ij,ij->i", vectors[r], self.centroids[c])
                far[r, c] = np.sqrt(np.maximum(near, 0))
            nearest = far == far.min(axis=1, keepdims=True)
            arrived = (left | ~nearest).all(axis=1, keepdims=True)
            row, at = np.nonzero(np.where(arrived, chosen(far, ratio), nearest) & ~left)
            left[row, at] = True
            found = np.zeros(far.shape, bool)
            found[np.repeat(row, self.neighbours.shape[1]), self.neighbours[at].ravel()] = True
            found &= np.isinf(far)
        return far


def near_distance(far: np.ndarray) -> np.ndarray:
    """The mean distance of the NEAREST nearest centroids."""
    count = min(NEAREST, far.shape[1])
    return np.maximum(np.partition(far, count - 1, axis=1)[:, :count].mean(axis=1, keepdims=True), CLOSE)


def chosen(far: np.ndarray, ratio: float) -> np.ndarray:
    """Marks the lists to search: those at most ``ratio`` times as far as the nearest few are."""
    return far <= ratio * near_distance(far)


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 k: int) -> Iterator[tuple]:
    """(query id, row id, cosine) of the k best rows for each query, its own row left out."""
    for at in range(0, len(queries), 256):
        scores = queries[at:at + 256] @ rows.T
        scores[query_ids[at:at + 256, None] == ids] = -np.inf
        kth = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -2.0)
        for query, query_id, own, least in zip(queries[at:at + 256], query_ids[at:at + 256], scores, kth):
            near = np.flatnonzero(own >= max(least, -2.0) - CLOSE)
            exact = np.minimum((rows[near] * query).sum(1), 1.0)  # equal vectors get equal scores
            for i in np.lexsort((ids[near], -exact))[:k]:
                yield query_id, ids[near[i]], exact[i]


def ratio_to_search(graph: CentroidGraph, trials: np.ndarray, homes: list[tuple[int, list[int]]]) -> float:
    """The distance ratio with which searches find the RECALL share of neighbours.

    ``homes`` has, for each true neighbour of a trial, the trial's row and the lists that hold the neighbour.
    """
    far = np.concatenate([graph.distances(part) for part in graph.batches(trials)])
    nearest = near_distance(far)[:, 0]
    needed = sorted(far[row, lists].min() / nearest[row] for row, lists in homes)
    ratio = max(1.0, needed[math.ceil(RECALL * len(needed)) - 1]) if needed else 1.0
    while True:
        # A walk may miss lists that are near enough, so what counts is what walks find.
        searched = np.concatenate([chosen(graph.walk(part, ratio), ratio) for part in graph.batches(trials)])
        if searched.all() or sum(searched[row, lists].any() for row, lists in homes) >= RECALL * len(homes):
            return ratio
        ratio *= 1.05 if ratio < 4 else 2


def true_neighbours(rows: DataFrame, trials: np.ndarray, trial_ids: np.ndarray, k: int) -> DataFrame:
    """query_id and vec_id of the k nearest of all ``rows`` to each trial."""

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame(columns=["query_id", "vec_id", "score"])
        for batch in batches:
            batch = batch.drop_duplicates("vec_id")
            found = nearest_rows(trials, trial_ids, directions(batch["embedding"]), batch["vec_id"].to_numpy(), k)
            found = pd.DataFrame([*best.itertuples(index=False, name=None), *found], columns=best.columns)
            best = found.sort_values(["score", "vec_id"], ascending=[False, True]) \
                .drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
        yield best

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.select("vec_id", "embedding").mapInPandas(closest, "query_id long, vec_id long, score double") \
        .where("score >= -1.5").groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "vec_id")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The k nearest found of each query: query_id, rank (from 1), vec_id and the cosine as score.

    ``vectors`` holds vec_id and embedding; ``queries`` marks the rows to search for
    among all others. Equal scores rank by vec_id. Rows without vec_id, and vectors
    that are null, zero, of another length than most, or hold a null or non-finite
    component, take no part. A repeated vec_id counts once, with any of its rows.
    """
    rows = vectors.select("vec_id", "embedding", F.coalesce(queries, F.lit(False)).alias("asks")) \
        .where(F.col("vec_id").isNotNull() & usable("embedding"))
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == lengths[0]["n"])
    total = lengths[0]["count"]
    lists = math.ceil(LISTS_PER_ROOT * math.sqrt(total))
    sampled = max(SAMPLE_VECTORS, SAMPLED_PER_LIST * lists)
    share = int(min(1, sampled / total) * 2**32)
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(2**32)) < share) \
        .select("vec_id", "embedding").limit(2 * sampled).toPandas()
    sample = (sample if len(sample) else rows.limit(1).toPandas()).sort_values("vec_id", kind="stable")
    graph = CentroidGraph.learn(directions(sample["embedding"]), lists)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = max(1, CELLS // len(graph.centroids))
            for at in range(0, len(batch), size):
                part = batch.iloc[at:at + size]
                far = graph.distances(directions(part["embedding"]))
                kept = np.sort(far, axis=1)[:, :COPIES]
                row, home = np.nonzero((far <= BORDER * kept[:, :1] + CLOSE) & (far <= kept[:, -1:]))
                yield part.iloc[row].assign(list=home)

    kind = dict(rows.dtypes)["embedding"]
    posted = stored(rows.select("vec_id", "embedding")
                    .mapInPandas(deal, f"vec_id long, embedding {kind}, list int"), "postings")
    # There are about as many lists as the square root of the number of vectors.
    sizes = np.zeros(len(graph.centroids), np.int64)
    for row in posted.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    trials = rows.where("asks").select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS) \
        .toPandas().drop_duplicates("vec_id")
    if trials.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tried, row_of = directions(trials["embedding"]), {int(i): row for row, i in enumerate(trials["vec_id"])}
    near = true_neighbours(rows, tried, trials["vec_id"].to_numpy(), k)
    homes = posted.select("vec_id", "list").join(F.broadcast(near), "vec_id") \
        .groupBy("query_id", "vec_id").agg(F.collect_set("list").alias("lists")).collect()
    ratio = ratio_to_search(graph, tried, [(row_of[r["query_id"]], r["lists"]) for r in homes])
    enough = (k + 1) * COPIES  # vectors in the searched lists, so that k others must be among them

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = max(1, CELLS // len(graph.centroids))
            for at in range(0, len(batch), size):
                part = batch.iloc[at:at + size]
                asked = directions(part["embedding"])
                searched = chosen(graph.walk(asked, ratio), ratio)
                for row in np.flatnonzero(searched @ sizes < enough):
                    order = graph.distances(asked[row:row + 1])[0].argsort(kind="stable")
                    searched[row, order[np.cumsum(sizes[order]) - sizes[order] < enough]] = True
                row, home = np.nonzero(searched & (sizes > 0))
                yield part.iloc[row].assign(list=home)

    asking = stored(rows.where("asks").select("vec_id", "embedding").dropDuplicates(["vec_id"])
                    .mapInPandas(probe, f"vec_id long, embedding {kind}, list int"), "searches")

    # A list that many vectors or many queries share is compared in parts, each part of one with each of the other.
    parts = posted.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias("row_parts")) \
        .join(asking.groupBy("list").agg(F.ceil(F.count("*") / PART_QUERIES).alias("query_parts")), "list")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(parts, "list").select(
            "vec_id", "embedding", "list", F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)).groupBy("list", "row_parts", "query_parts")

    def compare(asked: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "vec_id", "score"]
        if asked.empty or listed.empty:
            return pd.DataFrame(columns=names)
        listed = listed.drop_duplicates("vec_id")
        return pd.DataFrame(nearest_rows(directions(asked["embedding"]), asked["vec_id"].to_numpy(),
                                         directions(listed["embedding"]), listed["vec_id"].to_numpy(), k), columns=names)

    found = dealt(asking, "query_parts", "row_parts").cogroup(dealt(posted, "row_parts", "query_parts")) \
        .applyInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors of every fiftieth embedding, among all others."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
