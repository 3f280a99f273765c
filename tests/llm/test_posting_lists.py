"""Neighbours found through posting lists against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingforge.llm import posting_lists
from ratingforge.llm.posting_lists import CentroidGraph, embedding_neighbours, nearest_neighbours
from ratingforge.llm.storage import read_table


def brute_force(vectors: dict, queries: list, k: int) -> dict:
    ids = np.array(sorted(vectors))
    rows = np.array([vectors[i] for i in ids], np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    found = {}
    for q in queries:
        scores = (rows * rows[np.searchsorted(ids, q)]).sum(1)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), scores[i]) for i in order]
    return found


def lists(rows) -> dict:
    found: dict = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_over_a_whole_table(spark, sf01):
    vectors = {r.vec_id: r.embedding for r in read_table(spark, sf01, "embeddings").collect()}
    found = lists(embedding_neighbours(spark, sf01).collect())
    want = brute_force(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert found.keys() == want.keys() and all(len(x) == 5 for x in found.values())
    hits = [len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 5 for q in want]
    assert np.mean(hits) >= 0.9
    for q, near in found.items():
        exact = dict(brute_force(vectors, [q], len(vectors))[q])
        assert all(abs(exact[i] - s) < 1e-12 for i, s in near)


def test_recall_with_many_lists_and_no_clusters(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "LISTS_PER_ROOT", 12.0)
    seen, measure = [], posting_lists.ratio_to_search
    monkeypatch.setattr(posting_lists, "ratio_to_search", lambda *a: seen.append((a, measure(*a))) or seen[0][1])
    vectors = dict(enumerate(np.random.default_rng(5).normal(size=(10000, 24)).tolist()))
    found = lists(nearest_neighbours(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"),
                                     F.col("vec_id") % 50 == 0).collect())
    want = brute_force(vectors, [i for i in vectors if i % 50 == 0], 5)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 5 for q in want]
    assert np.mean(hits) >= 0.98
    (graph, trials, _), ratio = seen[0]
    counts = posting_lists.chosen(graph.walk(trials, ratio), ratio).sum(1)
    assert len(graph.centroids) > 1000 and counts.mean() < 0.2 * len(graph.centroids)  # far from all lists
    assert counts.min() < 0.5 * counts.max()  # each query has its own number of lists


def test_a_walk_among_clusters_comes_by_few_centroids():
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(400, 32))
    points = np.repeat(middles, 30, axis=0) + 0.2 * rng.normal(size=(12000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = CentroidGraph.learn(points, 800)
    far, exact = graph.walk(points[::40], 1.1), graph.distances(points[::40])
    assert np.isfinite(far).mean() < 0.25
    assert (np.abs(far.min(1) - exact.min(1)) < 1e-9).mean() > 0.8
    assert np.allclose(far[np.isfinite(far)], exact[np.isfinite(far)], atol=1e-7)


@pytest.mark.parametrize("part_rows,part_queries", [(10000, 5000), (60, 3)])
def test_many_copies_rank_by_id(spark, monkeypatch, part_rows, part_queries):
    monkeypatch.setattr(posting_lists, "PART_ROWS", part_rows)
    monkeypatch.setattr(posting_lists, "PART_QUERIES", part_queries)
    rng = np.random.default_rng(2)
    copy = rng.normal(size=8).tolist()
    vectors = {i: copy if i % 3 == 0 else rng.normal(size=8).tolist() for i in range(1200)}
    found = nearest_neighbours(spark.createDataFrame([(i, v, "x") for i, v in vectors.items()],
                                                     "vec_id long, embedding array<double>, list string"),
                               F.col("vec_id") % 60 == 0)
    want = brute_force(vectors, [i for i in vectors if i % 60 == 0], 5)
    assert {q: [i for i, _ in x] for q, x in lists(found.collect()).items()} == \
        {q: [i for i, _ in x] for q, x in want.items()}


def test_vectors_without_direction_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [nan, 1.0]),
            (6, [inf, 1.0]), (7, [1e-30, 0.0]), (None, [1.0, 0.0]), (8, []), (9, [1.0]), (1, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = lists(nearest_neighbours(table, F.col("vec_id").isin(0, 2, 3)).collect())
    assert [i for i, _ in found[0]] == [7, 1] and set(found) == {0}
    assert abs(found[0][0][1] - 1) < 1e-12
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.where("vec_id = 0"), F.lit(True)).count() == 0
