"""Read the raw input tables of a folder, one Parquet file or directory per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratingforge.schemas import RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema when it has one."""
    reader = spark.read
    schema = RAW_TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class RawTables:
    """Lazy accessors for the raw inputs of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
