"""Dense, ordered keys without a single-task window.

A ``row_number()`` over a window without ``partitionBy`` runs in one task. Here the
rows are range-partitioned on the order columns, numbered inside each partition
(``monotonically_increasing_id`` counts rows of a partition in order), written
once to the checkpoint folder, and each partition adds the number of rows of the
partitions before it. The offset table has one row per partition, so
broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingforge.session import cut_lineage

_LOCAL_BITS = 33


def with_dense_index(df: DataFrame, order: list[str | Column], name: str, start: int = 1,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the order of ``order``.

    ``order`` must identify rows uniquely (ties would be numbered arbitrarily).
    Existing keys are never consulted; see ``append_keys`` for keeping old ones.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ranged
              .withColumn("_rf_mid", F.monotonically_increasing_id())
              .withColumn("_rf_part", F.shiftright("_rf_mid", _LOCAL_BITS))
              .withColumn("_rf_local", F.col("_rf_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    # Range bounds are sampled anew whenever the exchange runs, so the numbered rows
    # are materialised once and both the counts and the numbering read that copy.
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_rf_part").agg(F.count(F.lit(1)).alias("_rf_n"))
    before = Window.orderBy("_rf_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rf_part", F.coalesce(F.sum("_rf_n").over(before), F.lit(0)).alias("_rf_offset"))
    return (tagged.join(F.broadcast(offsets), "_rf_part")
            .withColumn(name, F.col("_rf_offset") + F.col("_rf_local") + F.lit(start))
            .drop("_rf_mid", "_rf_part", "_rf_local", "_rf_offset"))


def append_keys(existing: DataFrame, new: DataFrame, id_col: str, key_col: str,
                order: list[str | Column]) -> DataFrame:
    """Insert-if-absent for a dimension: old rows keep their keys; rows whose ``id_col``
    is new get keys after the current maximum, in ``order``.

    Returns only the appended rows (with keys).
    """
    absent = new.join(existing.select(id_col), id_col, "left_anti")
    max_key = existing.agg(F.max(key_col)).first()[0] or 0
    return with_dense_index(absent, order, key_col, start=int(max_key) + 1)
