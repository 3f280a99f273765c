"""Reading the text tables and storing intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingforge.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work area and read it back.

    Later steps start from the files, so a lost executor costs none of the work
    done before, and every later step sees the same rows.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
