"""Randomized small tables against plain-Python versions of the same rules."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratingforge.operators import prepare as prep
from ratingforge.operators import warehouse as wh

RAW = "user_id bigint, movie_id bigint, rating double, ts bigint"

ratings = st.one_of(st.none(), st.just(float("nan")),
                    st.sampled_from([0.0, 0.5, 1.0, 2.5, 3.7, 4.0, 4.75, 5.0, 5.5, 10.0]))
rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.integers(1, 4), ratings,
                          st.integers(-2, 3)), min_size=0, max_size=40)


def _valid(r):
    return r is not None and not math.isnan(r) and 0.5 <= r <= 5.0


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_clean_ratings_matches_brute_force(spark, data):
    expected = {}
    for u, m, r, ts in data:
        if u is None or not _valid(r):
            continue
        best = expected.get((u, m))
        if best is None or (ts, r) > best:
            expected[(u, m)] = (ts, r)
    got = {(row["user_id"], row["movie_id"]): (row["ts"], row["rating"])
           for row in wh.clean_ratings(spark.createDataFrame(data, RAW)).collect()}
    assert got == expected


pairs = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 6)), min_size=0, max_size=30,
                 unique=True)


def _k_core(pairs_, min_user, min_item, max_iter):
    current, passes = set(pairs_), 0
    while passes < max_iter:
        passes += 1
        kept = {(u, m) for u, m in current if sum(1 for x, _ in current if x == u) >= min_user}
        kept = {(u, m) for u, m in kept if sum(1 for _, y in kept if y == m) >= min_item}
        changed = kept != current
        current = kept
        if not changed:
            return current, passes, True
    return current, passes, False


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(pairs, st.integers(1, 3), st.integers(1, 3))
def test_k_core_matches_brute_force(spark, data, min_user, min_item):
    df = spark.createDataFrame([(u, m, 4.0) for u, m in data],
                               "user_id bigint, movie_id bigint, rating double")
    res = prep.k_core(df, min_user, min_item, 4)
    expected, passes, converged = _k_core(data, min_user, min_item, 4)
    assert {(r["user_id"], r["movie_id"]) for r in res.ratings.collect()} == expected
    assert (res.passes, res.converged) == (passes, converged)
