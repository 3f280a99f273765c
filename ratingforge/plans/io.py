"""Export and extract jobs: the fact table as ordered Parquet files, as gzip CSV chunks,
and the first files of an export read back as a training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingforge.plans.warehouse import BUILD_FACT_RATINGS_SQL, load_star_schema
from ratingforge.session import work_dir
from ratingforge.sources import exports
from ratingforge.sources.files import read_parquet_parts
from ratingforge.sources.tables import RawTables


def loaded_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Load the warehouse from the raw files of ``folder`` and return its written fact table."""
    t = RawTables(spark, folder)
    return load_star_schema(t.ratings_raw, t.movies_raw, work_dir(spark, "warehouse")).fact_ratings


def export_ratings_parquet(spark: SparkSession, folder: str, rows_per_file: int = 100_000) -> DataFrame:
    """Export the whole fact table to ordered snappy Parquet files of bounded size."""
    return exports.export_parquet(loaded_fact(spark, folder), work_dir(spark, "export-parquet"),
                                  rows_per_file)


def export_ratings_csv_chunks(spark: SparkSession, folder: str,
                              rows_per_chunk: int = 60_000) -> DataFrame:
    """Export the fact table as numbered gzip CSV chunks of narrow types."""
    return exports.export_csv_chunks(loaded_fact(spark, folder), work_dir(spark, "export-csv"),
                                     rows_per_chunk)


def read_training_extract(spark: SparkSession, folder: str, num_files: int | None = 20) -> DataFrame:
    """Export the fact table to Parquet, then read its first ``num_files`` files in name order."""
    out = work_dir(spark, "export-parquet")
    exports.export_parquet(loaded_fact(spark, folder), out)
    return read_parquet_parts(spark, out, num_files)



EXPORT_RATINGS_CSV_CHUNKS_SQL = f"""
SELECT CAST((pos - 1) // 60000 AS INTEGER) AS chunk, min(rating_id) AS first_rating_id,
       max(rating_id) AS last_rating_id, count(*) AS n_rows
FROM (SELECT rating_id, row_number() OVER (ORDER BY rating_id) AS pos
      FROM ({BUILD_FACT_RATINGS_SQL}))
GROUP BY chunk"""
