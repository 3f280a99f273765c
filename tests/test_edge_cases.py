"""Small hand-built tables for each tie, boundary and null rule."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ratingforge.functions.columns import clean_title, event_time, rating_date, release_year, year_month
from ratingforge.operators import model as mdl
from ratingforge.operators import prepare as prep
from ratingforge.operators import profiling as prof
from ratingforge.operators import recommend as rec
from ratingforge.operators import warehouse as wh
from ratingforge.operators.common import exact_mean_2dp

RAW = "user_id bigint, movie_id bigint, rating double, ts bigint"
MOVIES = "movie_id bigint, title string, genres string, line_no bigint"


def test_first_movie_line_wins_and_genres_filled(spark):
    movies = spark.createDataFrame([(1, "B (1999)", "Drama", 3), (1, "A (1995)", "Comedy", 2),
                                    (2, "C", None, 4)], MOVIES)
    dim = {r["movie_id"]: r for r in wh.build_dim_movies(movies).collect()}
    assert dim[1]["title"] == "A (1995)" and dim[1]["movie_key"] == 1
    assert dim[2]["genres"] == "(no genres listed)" and dim[2]["movie_key"] == 2


def test_rating_date_truncates_toward_zero(spark):
    df = spark.createDataFrame([(86399,), (86400,), (-1,), (-86401,)], "ts bigint")
    got = [r[0] for r in df.select(rating_date("ts")).collect()]
    assert got == [dt.date(1970, 1, 1), dt.date(1970, 1, 2), dt.date(1970, 1, 1),
                   dt.date(1969, 12, 31)]
    assert [r[0] for r in df.select(year_month("ts")).collect()] == \
        ["1970-01", "1970-01", "1969-12", "1969-12"]


def test_invalid_late_rating_never_displaces_valid_one(spark):
    raw = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 9.0, 30),
                                 (1, 2, float("nan"), 40), (1, 2, 2.0, 5), (None, 3, 4.0, 1),
                                 (1, 3, 3.0, 7), (1, 3, 3.5, 7)], RAW)
    got = {(r["movie_id"]): r["rating"] for r in wh.clean_ratings(raw).collect()}
    assert got == {1: 4.0, 2: 2.0, 3: 3.5}


def test_histogram_closes_last_bin_and_keeps_empty_ones(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "v double")
    assert [r["n"] for r in prof.histogram(df, "v", 3).orderBy("bin").collect()] == [1, 1, 2]
    wide = prof.histogram(spark.createDataFrame([(0.0,), (10.0,)], "v double"), "v", 5)
    assert [r["n"] for r in wide.orderBy("bin").collect()] == [1, 0, 0, 0, 1]
    const = prof.histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v", 5).collect()
    assert [(r["bin"], r["n"]) for r in const] == [(1, 2)]


def test_describe_uses_interpolated_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "v double")
    row = prof.describe(df, ["v"]).first()
    assert (row["n"], row["q1"], row["median"], row["q3"]) == (4, 1.75, 2.5, 3.25)


def test_describe_ranks_frequent_values_and_columns_apart(spark):
    df = spark.createDataFrame([(5.0, i) for i in range(7)] + [(1.0, None), (9.0, 7)], "v double, w int")
    rows = {r["column_name"]: (r["n"], r["q1"], r["median"], r["q3"]) for r in prof.describe(df).collect()}
    assert rows == {"v": (9, 5.0, 5.0, 5.0), "w": (8, 1.75, 3.5, 5.25)}


def test_k_core_passes_until_nothing_drops(spark):
    # Users a, b, c as 1, 2, 3; pairs a1 a2 b1 b2 c2 c3.
    df = spark.createDataFrame([(1, 1, 4.0), (1, 2, 4.0), (2, 1, 4.0), (2, 2, 4.0), (3, 2, 4.0),
                                (3, 3, 4.0)], "user_id bigint, movie_id bigint, rating double")
    res = prep.k_core(df, 2, 2, 10)
    kept = sorted((r["user_id"], r["movie_id"]) for r in res.ratings.collect())
    assert kept == [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert res.rows_after_pass == [6, 5, 4, 4] and res.passes == 3 and res.converged
    capped = prep.k_core(df, 2, 2, 1)
    assert capped.passes == 1 and not capped.converged


def test_encode_ids_ascending_and_bijective(spark):
    df = spark.createDataFrame([(30, 5), (10, 5), (30, 7), (20, 6)], "user_id bigint, movie_id bigint")
    users, items = prep.encode_ids(df)
    assert sorted(tuple(r) for r in users.collect()) == [(10, 0), (20, 1), (30, 2)]
    assert sorted(tuple(r) for r in items.collect()) == [(5, 0), (6, 1), (7, 2)]


def _model(spark, users, items, mu=3.0, rank=1):
    u = spark.createDataFrame(users, "user_id bigint, bias double, factors array<double>")
    i = spark.createDataFrame(items, "movie_id bigint, bias double, factors array<double>")
    return mdl.FactorModel(mu, u, i, rank)


def test_unknown_sides_contribute_nothing_and_serve_three(spark):
    model = _model(spark, [(1, 0.5, [1.0])], [(10, 0.25, [1.0])])
    pairs = spark.createDataFrame([(1, 10), (2, 10), (1, 11), (2, 11)], "user_id bigint, movie_id bigint")
    got = {(r["user_id"], r["movie_id"]): (r["score"], r["predicted_rating"])
           for r in mdl.predict_ratings(model, pairs).collect()}
    assert got[(1, 10)] == (4.75, 4.75)
    assert got[(2, 10)] == (3.25, 3.0)
    assert got[(1, 11)] == (3.5, 3.0)
    assert got[(2, 11)] == (3.0, 3.0)


def test_clipping_keeps_scores_on_the_scale(spark):
    model = _model(spark, [(1, 3.0, [1.0]), (2, -4.0, [0.0])], [(10, 1.0, [1.0])])
    pairs = spark.createDataFrame([(1, 10), (2, 10)], "user_id bigint, movie_id bigint")
    got = {r["user_id"]: r["score"] for r in mdl.score_pairs(model, pairs).collect()}
    assert got == {1: 5.0, 2: 0.5}


def test_top_n_ranks_rounded_scores_with_id_ties(spark):
    # Movie 2 scores 4.004 and movie 1 scores 4.001: both round to 4.0, so movie 1 is first.
    model = _model(spark, [(7, 0.0, [0.0])], [(1, 1.001, [0.0]), (2, 1.004, [0.0]), (3, 0.5, [0.0])])
    users = spark.createDataFrame([(7,), (8,)], "user_id bigint")
    cands = spark.createDataFrame([(1,), (2,), (3,)], "movie_id bigint")
    recs = rec.top_n(model, rec.known_users(model, users), cands, 2).orderBy("pos").collect()
    assert [(r["movie_id"], r["predicted_rating"]) for r in recs] == [(1, 4.0), (2, 4.0)]


def test_grades_and_gate_at_the_limits(spark):
    m = spark.createDataFrame([(1.0, 0.8), (0.849, 0.5), (float("nan"), 0.1), (None, None),
                               (1.0000001, 0.5)], "rmse double, mae double")
    grades = [r["grade"] for r in mdl.grade_model(m).collect()]
    passed = [r["passed"] for r in mdl.validate_model(m).collect()]
    assert grades == ["needs work", "excellent", "needs work", "needs work", "needs work"]
    assert passed == [True, True, False, False, False]


def test_retrain_due_counts_from_seven_days_back(spark):
    as_of = dt.date(2026, 10, 4)
    edge = (dt.datetime(2026, 9, 27) - dt.datetime(1970, 1, 1)).days * 86400
    rows = [(i, 1, 4.0, edge) for i in range(99)]
    fact = spark.createDataFrame(rows, RAW).withColumn("rating_date", rating_date("ts"))
    assert mdl.retrain_due(fact, as_of).first()["due"] is False
    more = fact.unionByName(spark.createDataFrame([(500, 1, 4.0, edge + 86400 * 30)], RAW)
                            .withColumn("rating_date", rating_date("ts")))
    assert mdl.retrain_due(more, as_of).first()["due"] is True


def test_era_flags_are_plain_substring_tests(spark):
    cat = spark.createDataFrame([(1, "Orbit 2012 (1975)"), (2, "Plain (2005)"), (3, "Y (2000)")],
                                "movie_id bigint, title string")
    got = {r["movie_id"]: (r["classic"], r["nineties"], r["recent"])
           for r in rec.era_flags(cat).collect()}
    assert got == {1: (True, False, True), 2: (False, False, False), 3: (False, True, False)}


def test_mood_boost_reorders_without_changing_the_rating(spark):
    cands = spark.createDataFrame([(1, 1, 10, "Drama", 4.2), (1, 2, 11, "Comedy", 4.0)],
                                  "profile_id bigint, seq int, movie_id bigint, genres string, "
                                  "predicted_rating double")
    profiles = spark.createDataFrame([(1, "fun")], "profile_id bigint, mood string")
    out = rec.mood_rerank(cands, profiles).orderBy("pos").collect()
    assert [(r["movie_id"], r["predicted_rating"]) for r in out] == [(11, 4.0), (10, 4.2)]
    assert math.isclose(out[0]["sort_key"], 4.3)


def test_titles_year_and_clean_title(spark):
    df = spark.createDataFrame([("Red (a.k.a. Blue) (1995)",), ("Untitled",), ("  Two (1990) (2001) ",)],
                               "title string")
    got = [tuple(r) for r in df.select(release_year("title"), clean_title("title")).collect()]
    assert got == [(1995, "Red (a.k.a. Blue)"), (None, "Untitled"), (1990, "Two (1990)")]


def test_enrich_falls_back_to_imdb_poster_and_matches_year(spark):
    # Catalogue, links and metadata rows made up for the test.
    cat = spark.createDataFrame([(1, "Harbor, The (1995)", "Drama"), (2, "Quiet (2001)", "Drama"),
                                 (3, "Nowhere", "Drama")], "movie_id bigint, title string, genres string")
    links = spark.createDataFrame([(1, "0000001", 10), (2, "0000002", 20), (3, None, None)],
                                  "movie_id bigint, imdb_id string, tmdb_id bigint")
    meta = spark.createDataFrame([
        (10, "tt9999999", "Harbor, The", "1995-03-01", "o1", 7.0, None),
        (11, "tt0000001", "Harbor, The", "1996-01-01", "o2", 6.0, "/b.jpg"),
        (12, "tt0000001", "Other", "1995-01-01", "o3", 5.0, "/c.jpg"),
        (20, "tt0000002", "Quiet", "2002-05-05", "o4", 8.0, "/d.jpg")],
        "tmdb_id bigint, imdb_id string, title string, release_date string, overview string, "
        "vote_average double, poster_path string")
    got = {r["movie_id"]: r for r in rec.enrich_movies(cat, links, meta, "P").collect()}
    assert got[1]["tmdb_id"] == 10 and got[1]["overview"] == "o1"
    assert got[1]["poster_url"] == "P/b.jpg"
    assert got[2]["tmdb_id"] is None and got[2]["poster_url"] == "P/d.jpg"
    assert got[3]["tmdb_id"] is None and got[3]["poster_url"] is None


def test_every_warehouse_rule_is_counted(spark):
    raw = spark.createDataFrame([(1, 1, 4.0, 1), (1, 1, 4.0, 1), (1, 99, 3.0, 2), (2, 1, 5.5, 3),
                                 (None, 1, 3.0, 4), (3, 2, float("nan"), 5), (4, 2, None, 6)], RAW)
    movies = spark.createDataFrame([(1, "A (1995)", "Drama", 2), (1, "A again", "Drama", 3),
                                    (2, "x" * 256, None, 4)], MOVIES)
    got = {r["rule"]: (r["violations"], r["load_ok"]) for r in
           wh.constraint_violations(wh.tagged_ratings(raw, movies), movies).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        "rating_not_null": 1, "rating_range": 2, "user_not_null": 1, "movie_not_null": 0,
        "movie_fk": 1, "rating_unique": 1, "movie_unique": 1, "title_not_null": 0,
        "title_length": 1}
    assert not any(v[1] for v in got.values())


def test_close_ratings_of_the_same_time_are_told_apart(spark):
    rows = [(1, 1, 3.7, 9), (1, 1, 3.7 + 2 ** -50, 9), (1, 1, 5.0, 8), (2, 1, 4.0, 2 ** 61), (2, 1, 0.5, 2 ** 61 + 1)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    assert {r.user_id: r.rating for r in wh.keep_last_rating(df).collect()} == {1: 3.7 + 2 ** -50, 2: 0.5}


def test_mean_of_ratings_with_two_decimals_is_exact(spark):
    df = spark.createDataFrame([(4.75,), (4.75,), (4.76,), (4.76,)], "rating double")
    assert df.agg(exact_mean_2dp()).first()[0] == 4.76  # 4.755, rounded half up


def test_eras_by_release_year(spark):
    cat = spark.createDataFrame([(1, "1984 Again (2012)"), (2, "Class of 1999"), (3, None)],
                                "movie_id long, title string")
    flags = {r.movie_id: (r.classic, r.nineties, r.recent) for r in rec.era_flags(cat, by_release_year=True).collect()}
    assert flags == {1: (False, False, True), 2: (False, False, False), 3: (False, False, False)}


def test_titles_lose_any_white_space_and_epochs_become_times(spark):
    row = spark.createDataFrame([("\u00a0\u3000Rain\u2003(1999)", 86399)], "title string, ts long") \
        .select(clean_title("title").alias("title"), event_time("ts").cast("long").alias("ts")).first()
    assert tuple(row) == ("Rain", 86399)


def test_many_best_scores_leave_a_short_list(spark):
    users, items = [(u, 9.0, [0.0]) for u in range(3)], [(m, 0.0, [0.0]) for m in range(200)]
    model = _model(spark, users, items)
    found = rec.top_n(model, spark.range(3).toDF("user_id"), spark.range(200).toDF("movie_id"), 4).collect()
    assert sorted((r.user_id, r.pos, r.movie_id) for r in found) == [(u, p + 1, p) for u in range(3) for p in range(4)]


def test_als_blocks_stay_few_for_their_ratings(spark):
    cores = spark.sparkContext.defaultParallelism
    counts = {n: mdl.als_blocks(spark.range(n)) for n in (0, 1, 399, 1_600, 10_000_000)}
    assert counts == {0: 1, 1: 1, 399: 1, 1_600: min(cores, 2), 10_000_000: max(32, min(cores, 158))}


def test_als_with_ids_beyond_32_bits(spark):
    """Made-up ratings; the same fit must come out whatever the ids are."""
    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(12) for m in range(8)]
    far = 2 ** 40
    small, large = (spark.createDataFrame([(u + shift, m - shift, r) for u, m, r in rows], "user_id long, movie_id long, rating double")
                    for shift in (0, far))
    found = [mdl.evaluate(mdl.train_model(df, rank=4, max_iter=5), df).first() for df in (small, large)]
    assert abs(found[0]["rmse"] - found[1]["rmse"]) < 0.05
    users = mdl.train_model(large, rank=4, max_iter=2).users
    assert {r.user_id for r in users.collect()} == {u + far for u in range(12)}


def test_top_n_of_a_model_without_factors(spark):
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(4) for m in range(5)]
    biases = mdl.bias_only(mdl.stand_in_model(spark.createDataFrame(rows, "user_id long, movie_id long, rating double")))
    found = rec.top_n(biases, biases.users.select("user_id"), biases.items.select("movie_id"), 2)
    scored = {(r.user_id, r.movie_id): round(r.score, 2) for r in
              mdl.score_pairs(biases, spark.createDataFrame([r[:2] for r in rows], "user_id long, movie_id long")).collect()}
    assert found.count() == 8 and all(abs(scored[r.user_id, r.movie_id] - r.predicted_rating) < 1e-9 for r in found.collect())
