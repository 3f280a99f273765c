"""Shapes of the physical plans that the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

from ratingforge.operators import warehouse as wh
from ratingforge.plans import profiling
from ratingforge.sources.tables import RawTables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_valid_ratings_push_filters_and_hash_aggregate(spark, sf001):
    t = RawTables(spark, sf001)
    text = plan(wh.valid_ratings(t.ratings_raw, t.movies_raw))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating)" in text
    assert "HashAggregate" in text and "SortAggregate" not in text.split("BroadcastExchange")[0]
    assert "CartesianProduct" not in text


def test_only_needed_columns_are_read(spark, sf001):
    text = plan(profiling.monthly_volume(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double,ts:bigint>" in text
    movies_scan = [line for line in text.splitlines() if "movies_raw" in line or "ReadSchema" in line]
    assert any("ReadSchema: struct<movie_id:bigint>" in line for line in movies_scan)


def test_top_n_scores_in_batches_without_pair_tables(spark, sf001):
    from ratingforge.plans import recommend
    text = plan(recommend.recommend_unseen(spark, sf001))
    assert "MapInPandas" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "WindowGroupLimit" in text
