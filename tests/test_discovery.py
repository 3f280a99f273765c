"""Similar movies, newcomers and list quality against plain loops over made-up ratings."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingforge.operators import model as mdl
from ratingforge.operators import newcomers, profiling, ranking

TRIPLES = "user_id long, movie_id long, rating double"


@pytest.fixture(scope="module")
def rated():
    """40 users and 14 movies; user 400 rated everything, movie 13 has one rating, user 7 gives every movie the same."""
    rng = np.random.default_rng(11)
    rows = {(u * 10, m - 3): float(rng.integers(1, 11)) / 2 for u in range(40) for m in range(13) if rng.random() < 0.5}
    rows |= {(400, m - 3): float(1 + m % 5) for m in range(14)} | {(70, m - 3): 3.0 for m in range(13)}
    return rows


def test_newcomers_are_fitted_by_least_squares(spark, rated):
    model = mdl.stand_in_model(spark.createDataFrame([(*k, r) for k, r in rated.items()], TRIPLES))
    forms = [
        (1, [(0, 1.0), (2, 4.5), (0, 5.0), (0, None), (99, 4.0), (5, 9.0)], "any"),  # the last usable 5.0 counts
        (2, [(m - 3, 0.5 + m % 9 / 2) for m in range(13)], "recent"),
        (3, [(99, 4.0), (0, float("nan"))], "any"), (4, [], None),
        (5, [(1, 5.0), (None, 2.0)], "classic"), (6, [(1, 5.0)], "unheard of")]
    profiles = spark.createDataFrame(forms, "profile_id long, rated array<struct<movie_id: long, rating: double>>, era string")
    years = {m - 3: (1950 + m * 5, None)[m == 4] for m in range(14)}
    cat = spark.createDataFrame([(m, f"Film ({y})" if y else "Film 1999") for m, y in years.items()], "movie_id long, title string")
    found = {}
    for r in newcomers.recommend_for_newcomers(model, profiles, cat, n=5).orderBy("profile_id", "pos").collect():
        found.setdefault(r.profile_id, []).append((r.movie_id, r.predicted_rating))
    items = {r.movie_id: (r.bias, np.array(r.factors)) for r in model.items.collect()}
    expected = {}
    for profile_id, given, era in forms:
        usable = {m: r for m, r in given if m in items and r is not None and 0.5 <= r <= 5}
        if not usable:
            continue
        left = np.array([r - model.mu - items[m][0] for m, r in usable.items()])
        q = np.array([items[m][1] for m in usable])
        bias = left.sum() / (len(left) + 15)
        p = np.linalg.solve(q.T @ q + 0.2 * len(left) * np.eye(8), q.T @ (left - bias))
        span = {"classic": (1900, 1989), "recent": (2010, 2029)}.get(era)
        open_to = [m for m in items if m not in dict(given) and (not span or years[m] and span[0] <= years[m] <= span[1])]
        scores = {m: round(float(np.clip(model.mu + bias + items[m][0] + p @ items[m][1], 0.5, 5)), 2) for m in open_to}
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:5]
        if best:
            expected[profile_id] = best
    assert {k: [m for m, _ in v] for k, v in found.items()} == {k: [m for m, _ in v] for k, v in expected.items()}
    assert all(s == pytest.approx([x for _, x in expected[k]]) for k, v in found.items() for s in [[x for _, x in v]])
    assert set(expected) == {1, 5, 6} or set(expected) == {1, 2, 5, 6}


def test_list_quality_equals_a_plain_loop(spark, rated):
    train = {k: r for i, (k, r) in enumerate(rated.items()) if i % 4 or k[0] == 400}
    # User 400 has seen everything; user 1234 is new and does not count.
    test = {k: r for k, r in rated.items() if k not in train} | {(400, 77): 4.0, (1234, 0): 5.0}
    frame = lambda rows: spark.createDataFrame([(*k, r) for k, r in rows.items()], TRIPLES)
    model = mdl.stand_in_model(frame(train))
    movies, people = sorted({m for _, m in train}), sorted({u for u, _ in train} & {u for u, _ in test})
    pairs = spark.createDataFrame(list(itertools.product(people, movies)), "user_id long, movie_id long")
    score = {(r.user_id, r.movie_id): r.s for r in mdl.score_pairs(model, pairs).withColumn("s", F.round("score", 2)).collect()}
    count = {m: sum(n == m for _, n in train) for m in movies}
    expected = {}
    for ranker in ("model", "popular"):
        rows = []
        for u in people:
            unseen = [m for m in movies if (u, m) not in train]
            order = sorted(unseen, key=lambda m: (-(score[u, m] if ranker == "model" else count[m]), m))[:3]
            mine = sorted((r for (v, _), r in test.items() if v == u), reverse=True)
            gains = [test.get((u, m), 0) for m in order]
            hits, dcg = sum(g > 0 for g in gains), lambda g: sum(x / math.log2(k + 2) for k, x in enumerate(g[:3]))
            rows.append((hits > 0, hits / 3, hits / len(mine), dcg(gains) / dcg(mine)))
        expected[ranker] = (len(people), *np.mean(rows, axis=0))
    found = {r[0]: tuple(r)[1:] for r in ranking.evaluate_top_n(model, frame(train), frame(test), n=3).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found) and 400 in people
    nobody = ranking.evaluate_top_n(model, frame(train), frame({(1234, 0): 5.0})).collect()
    assert sorted(map(tuple, nobody)) == [("model", 0, None, None, None, None), ("popular", 0, None, None, None, None)]


def test_genre_profile_with_odd_times(spark):
    valid = spark.createDataFrame([(1, 1, 4.0, -1), (1, 2, 2.5, 5), (2, 1, 3.0, 253402300800), (3, 2, 3.0, 253402300799),
                                   (4, 2, 3.0, -62135596801)], "user_id long, movie_id long, rating double, ts long")
    cat = spark.createDataFrame([(1, "Drama|drama|Drama|"), (2, "Drama")], "movie_id long, genres string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = {(r.user_id, r.genre): (r.n_ratings, r.pct_ratings, r.avg_rating, r.last and str(r.last)) for r in
                 profiling.user_genre_profile(valid, cat).withColumn("last", F.col("last_rated_at").cast("string")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {(1, "Drama"): (2, 100.0, 3.25, "1970-01-01 00:00:05"), (1, "drama"): (1, 50.0, 4.0, "1969-12-31 23:59:59"),
                     (2, "Drama"): (1, 100.0, 3.0, None), (2, "drama"): (1, 100.0, 3.0, None),
                     (3, "Drama"): (1, 100.0, 3.0, "9999-12-31 23:59:59"), (4, "Drama"): (1, 100.0, 3.0, None)}
