"""Relational database tables through JDBC: batched appends and parallel ranged scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 5000, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows per statement.

    ``num_partitions`` caps the number of concurrent connections.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    df.write.mode("append").option("batchsize", batch_size) \
        .jdbc(url, table, properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, num_partitions: int = 8,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Scan ``table`` in ``num_partitions`` parallel ranges of the numeric ``column``.

    The bounds are read from the table first, so the ranges cover every row.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                           properties=props)


def roundtrip(df: DataFrame, url: str, table: str, column: str,
              properties: dict[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Append to the database and read the table back in ranges of ``column``."""
    write_jdbc(df, url, table, properties)
    back = read_jdbc(df.sparkSession, url, table, column, num_partitions, properties)
    return back.select(*[F.col(c) for c in df.columns])
