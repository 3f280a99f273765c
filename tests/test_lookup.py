"""One movie with a large share of all ratings must not gather them in one task."""

from __future__ import annotations

import pytest

from ratingforge.operators import common, model, warehouse


@pytest.fixture
def large_tables(spark):
    """Every table counts as too large to be broadcast unasked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ratings_are_not_sorted_by_movie(large_tables, monkeypatch):
    raw = large_tables.createDataFrame([(1, 2, 4.0, 5), (3, 2, 4.5, 6)], "user_id long, movie_id long, rating double, ts long")
    movies = large_tables.createDataFrame([(2, "A", None, 1)], "movie_id long, title string, genres string, line_no long")
    valid = warehouse.valid_ratings(raw, movies)
    assert "SortMergeJoin" not in plan(valid) and valid.count() == 2
    monkeypatch.setattr(common, "LOOKUP_ROWS", 0)
    valid = warehouse.valid_ratings(raw, movies)
    assert "ShuffledHashJoin" in plan(valid) and "SortMergeJoin" not in plan(valid) and valid.count() == 2
    fitted = model.stand_in_model(valid)
    scored = model.score_pairs(fitted, valid)
    assert plan(scored).count("SortMergeJoin") == 1  # by user
    assert scored.count() == 2
