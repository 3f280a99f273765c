"""Tasks hold a bounded part of the ratings in memory, however many rows a file holds."""

from __future__ import annotations

from ratingforge.operators import model
from ratingforge.operators.warehouse import keep_last_rating
from ratingforge.session import PART_BYTES, cut_lineage, setting


def test_rows_are_dealt_into_parts_before_they_are_combined(spark, tmp_path):
    rows = [(1, 5, 3.0, 10), (1, 5, 4.0, 20), (1, 5, 4.5, 20), (2, 5, 1.0, 7), (1, 5, 4.5, 20)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long").write.parquet(str(tmp_path / "ratings"))
    last = keep_last_rating(spark.read.parquet(str(tmp_path / "ratings")))
    plan = last._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("REBALANCE_PARTITIONS_BY_COL") > plan.rindex("HashAggregate")
    assert sorted(map(tuple, last.collect())) == [(1, 5, 4.5, 20), (2, 5, 1.0, 7)]


def test_user_biases_are_looked_up_without_sorting_the_ratings(spark, monkeypatch):
    plans = []

    def watched(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(model, "cut_lineage", watched)
    model.fit_biases(spark.createDataFrame([(1, 5, 3.0), (1, 6, 4.0), (2, 5, 1.0)], "user_id long, movie_id long, rating double"), passes=2)
    assert any("ShuffledHashJoin" in plan for plan in plans)
    assert not any("SortMergeJoin" in plan for plan in plans)


def test_materialised_tables_have_small_parts(spark, monkeypatch):
    name, sizes = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    checkpoint = type(spark.range(1)).checkpoint

    def watched(df, *args, **kwargs):
        sizes.append(spark.conf.get(name))
        return checkpoint(df, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", watched)
    usual = spark.conf.get(name)
    assert cut_lineage(spark.range(3)).count() == 3 and spark.conf.get(name) == usual
    with setting(spark, name, "1m"):
        cut_lineage(spark.range(3))
    assert sizes == [str(PART_BYTES), str(1 << 20)]
