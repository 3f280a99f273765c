"""The pruned search for each user's best movies against scoring all of them."""

from __future__ import annotations

import numpy as np
import pytest

from ratingforge.operators import recommend as rec
from ratingforge.operators.model import FactorModel


@pytest.mark.parametrize("spread,shift,cells", [(0.3, 0.0, 3000), (1.0, 1.5, 3000), (0.3, 1.2, 700), (0.3, -4.0, 3000), (0.01, 0.0, 10 ** 7)])
def test_finds_what_scoring_everything_finds(monkeypatch, spread, shift, cells):
    monkeypatch.setattr(rec, "CELLS_PER_CHUNK", cells)
    rng = np.random.default_rng(8)
    users, movies, n = 60, 3000, 10
    base, bias = 3.5 + shift + rng.normal(0, 0.5, users), rng.normal(0, spread, movies).round(2)
    p, q = rng.normal(0, 0.1, (users, 4)), rng.normal(0, 0.1, (movies, 4))
    own_row, own_column = np.repeat(np.arange(users), 20), np.tile(np.argsort(-bias)[:20], users)
    rows, columns = rec._reachable(base, p, bias, q, n, own_row, own_column)
    scores = np.clip(base[:, None] + bias + p @ q.T, 0.5, 5.0)
    found = rec._first_after_rounding(rows, columns, scores[rows, columns], n)
    rounded = np.floor(scores * 100 + 0.5)
    rounded[own_row, own_column] = -1
    for user in range(users):
        mine = columns[found & (rows == user)]
        assert sorted(mine, key=lambda c: (-rounded[user, c], c))[:n] == np.lexsort((np.arange(movies), -rounded[user]))[:n].tolist()
        assert n <= len(mine) < n + 3


def test_movies_out_of_reach_are_not_scored(monkeypatch):
    scored = []
    clip = np.clip

    def counted(values, *bounds):
        scored.append(np.size(values))
        return clip(values, *bounds)

    monkeypatch.setattr(rec, "CELLS_PER_CHUNK", 20_000)
    monkeypatch.setattr(np, "clip", counted)
    rng = np.random.default_rng(8)
    none = np.empty(0, np.int64)
    rec._reachable(np.full(50, 3.0), rng.normal(0, 0.05, (50, 4)), rng.normal(0, 0.5, 100_000), rng.normal(0, 0.05, (100_000, 4)), 10, none, none)
    assert sum(scored) < 50 * 100_000 / 20


def test_scoring_is_spread_over_all_cores(spark):
    users = spark.range(60).selectExpr("id AS user_id", "0.1D AS bias", "array(0.1D, 0.2D) AS factors")
    items = spark.range(30).selectExpr("id AS movie_id", "id / 100D AS bias", "array(0.2D, 0.1D) AS factors")
    # As large tables are joined: not by sending one of them to every executor.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = rec._shortlist(FactorModel(3.5, users, items, 2), users.select("user_id"), items.select("movie_id"), 5, None, None)
        assert scored.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_movies_are_sorted_once_for_many_blocks_of_users():
    rng = np.random.default_rng(8)
    bias, q, none = rng.normal(0, 0.5, 2000), rng.normal(0, 0.1, (2000, 4)), np.empty(0, np.int64)
    kept = rec._ByReach(bias, q)
    for _ in range(20):
        p = rng.normal(0, 0.1, (50, 4))
        args = np.full(50, 3.0), p, bias, q, 10, none, none
        assert set(zip(*rec._reachable(*args, kept))) == set(zip(*rec._reachable(*args)))
    assert len(kept.orders) <= 4
