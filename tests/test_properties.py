"""Laws of the jobs without a reference SQL: exact sizes, round trips, replays, brute force."""

from __future__ import annotations

import gzip
import math
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F
from ratingforge.operators import model as mdl
from ratingforge.operators import prepare as prep
from ratingforge.operators import recommend as rec
from ratingforge.operators import warehouse as wh
from ratingforge.operators.keys import with_dense_index
from ratingforge.plans import warehouse as wjobs
from ratingforge.sources import exports
from ratingforge.sources.tables import RawTables


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="rf-test-")


def _valid(spark, folder):
    t = RawTables(spark, folder)
    return wh.valid_ratings(t.ratings_raw, t.movies_raw).select("user_id", "movie_id", "rating")


def test_dense_index_is_gapless_and_ordered(spark, sf01):
    df = RawTables(spark, sf01).ratings_raw.select("ts").distinct()
    out = with_dense_index(df, ["ts"], "k", start=1, num_partitions=7).toPandas()
    out = out.sort_values("ts")
    assert list(out["k"]) == list(range(1, len(out) + 1))


def test_sample_split_and_folds_have_exact_sizes(spark, sf001):
    valid = _valid(spark, sf001)
    n = valid.count()
    sample = prep.sample_ratings(valid, 1000, seed=3)
    assert sample.count() == 1000
    assert sample.select("user_id", "movie_id").distinct().count() == 1000
    assert prep.sample_ratings(valid, 10 ** 9).count() == n
    again = prep.sample_ratings(valid.repartition(5), 1000, seed=3)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    split = prep.train_test_split(valid, 0.2, 42)
    assert split.count() == n
    assert split.where(F.col("split") == "test").count() == math.ceil(0.2 * n)
    folds = prep.k_fold(valid, 3, 42).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in folds)
    assert sum(sizes) == n and sizes[-1] - sizes[0] <= 1 and len(sizes) == 3


def test_top_n_matches_brute_force(spark, sf001):
    valid = _valid(spark, sf001)
    model = mdl.stand_in_model(valid)
    cands = valid.select("movie_id").distinct()
    got = rec.top_n(model, model.users.select("user_id"), cands, 5).toPandas()
    pairs = model.users.select("user_id").crossJoin(cands)
    brute = mdl.score_pairs(model, pairs).withColumn("r", F.round("score", 2)).toPandas()
    brute = brute.sort_values(["user_id", "r", "movie_id"], ascending=[True, False, True])
    expect = brute.groupby("user_id").head(5)
    got = got.sort_values(["user_id", "pos"])
    assert list(zip(got.user_id, got.movie_id)) == list(zip(expect.user_id, expect.movie_id))
    assert np.allclose(got.predicted_rating.to_numpy(), expect.r.to_numpy())


def test_recommend_unseen_never_returns_rated_movies(spark, sf001):
    valid = _valid(spark, sf001)
    model = mdl.stand_in_model(valid)
    rated = valid.groupBy("user_id").agg(F.collect_list("movie_id").alias("rated"))
    recs = rec.top_n(model, rated, valid.select("movie_id").distinct(), 10, exclude_col="rated")
    assert recs.join(valid, ["user_id", "movie_id"]).count() == 0
    assert recs.groupBy("user_id").count().where(F.col("count") > 10).count() == 0


def test_csv_chunks_convert_and_resume(spark, sf001):
    t = RawTables(spark, sf001)
    load = wjobs.load_star_schema(t.ratings_raw, t.movies_raw, os.path.join(_scratch(), "wh"))
    src, dst = os.path.join(_scratch(), "src"), os.path.join(_scratch(), "dst")
    chunks = exports.export_csv_chunks(load.fact_ratings, src, rows_per_chunk=1000).orderBy("chunk")
    rows = chunks.collect()
    n = load.fact_ratings.count()
    assert sum(r["n_rows"] for r in rows) == n and len(rows) == math.ceil(n / 1000)
    names = sorted(n for n in os.listdir(src) if n.startswith(exports.CHUNK_PREFIX))
    with gzip.open(os.path.join(src, names[0]), "rt") as f:
        assert f.readline().strip() == "rating_id,user_key,movie_key,rating"
    # An empty chunk and a chunk of random bytes, made up for the test.
    open(os.path.join(src, "ratings_chunk_999998.csv.gz"), "wb").close()
    with open(os.path.join(src, "ratings_chunk_999999.csv.gz"), "wb") as f:
        f.write(os.urandom(2048))
    first = exports.convert_csv_chunks(spark, src, dst)
    status = {r["stem"]: (r["status"], r["n_rows"]) for r in first.collect()}
    assert status["ratings_chunk_999998"][0] == "failed"
    assert status["ratings_chunk_999999"][0] == "failed"
    assert sum(v[1] for v in status.values() if v[0] == "converted") == n
    back = spark.read.parquet(dst)
    assert back.count() == n
    assert back.select("rating_id").distinct().count() == n
    second = exports.convert_csv_chunks(spark, src, dst).collect()
    assert {r["status"] for r in second} <= {"done", "failed"}
    st = exports.conversion_status(spark, src, dst).first()
    assert st["n_source"] == len(rows) + 2 and st["n_converted"] == len(rows)


def test_factors_beat_biases_on_held_out_rows(spark, sf01):
    train, test = mdl.holdout_split(_valid(spark, sf01))
    model = mdl.train_model(train, rank=20, max_iter=10, reg=0.02)
    full = mdl.evaluate(model, test).first()["rmse"]
    biases = mdl.evaluate(mdl.bias_only(model), test).first()["rmse"]
    assert full < biases


def test_incremental_load_rerun_is_a_no_op(spark, sf001):
    t = RawTables(spark, sf001)
    base = os.path.join(_scratch(), "wh")
    wjobs.load_star_schema(t.ratings_raw.where(F.col("user_id") % 2 == 1),
                           t.movies_raw.where(F.col("movie_id") < 30), base)
    once = sorted(map(tuple, wjobs.incremental_load(base, t.ratings_raw, t.movies_raw).collect()))
    twice = sorted(map(tuple, wjobs.incremental_load(base, t.ratings_raw, t.movies_raw).collect()))
    assert once == twice
    rating_ids = [r[0] for r in once]
    pairs = [(r[1], r[2]) for r in once]
    assert len(rating_ids) == len(set(rating_ids)) and len(pairs) == len(set(pairs))


def test_blocked_candidates_give_the_same_top_n(spark, sf001, monkeypatch):
    valid = _valid(spark, sf001)
    model = mdl.stand_in_model(valid)
    cands = valid.select("movie_id").distinct()
    rated = valid.groupBy("user_id").agg(F.collect_list("movie_id").alias("rated"))
    whole = sorted(map(tuple, rec.top_n(model, rated, cands, 10, "rated").collect()))
    monkeypatch.setattr(rec, "MAX_BROADCAST_CELLS", 500)
    blocked = sorted(map(tuple, rec.top_n(model, rated, cands, 10, "rated").collect()))
    assert blocked == whole


def test_damaged_chunk_fails_without_output(spark, tmp_path):
    src, dst = tmp_path / "chunks", tmp_path / "converted"
    src.mkdir()
    lines = "rating_id,user_key,movie_key,rating\n" + "".join(f"{i},{i % 97},{i % 89},3.5\n" for i in range(20000))
    whole = gzip.compress(lines.encode())
    (src / "ratings_chunk_0000000.csv.gz").write_bytes(whole)
    (src / "ratings_chunk_0000001.csv.gz").write_bytes(whole[:len(whole) // 2])  # cut off for the test
    for expected in ("converted", "done"):
        found = {r.stem: (r.status, r.n_rows) for r in exports.convert_csv_chunks(spark, str(src), str(dst)).collect()}
        assert found["ratings_chunk_0000000"][0] == expected
        assert found["ratings_chunk_0000001"] == ("failed", 0)
    assert spark.read.parquet(str(dst / "stem=*")).count() == 20000
