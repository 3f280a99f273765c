"""Exports of the fact table: ordered Parquet files and numbered gzip CSV chunks, and the
resumable conversion of such chunks back to Parquet."""

from __future__ import annotations

import gzip
import math
import os
import uuid
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingforge.operators.keys import with_dense_index
from ratingforge.sources.files import list_files


def export_parquet(fact: DataFrame, out_dir: str, rows_per_file: int = 100_000,
                   order: str = "rating_id") -> DataFrame:
    """Write every fact column to snappy Parquet files of at most ``rows_per_file`` rows,
    in ascending ``order`` across file names. Returns (n_rows, n_files).

    Range partitioning gives each task a contiguous key range; the file names
    carry the partition number, and a task that writes several files numbers
    them in order, so name order is key order.
    """
    spark = fact.sparkSession
    n_rows = fact.count()
    # Task numbers in file names have five digits; beyond that, each task writes more files.
    n_parts = min(99_999, max(1, math.ceil(n_rows / rows_per_file)))
    (fact.repartitionByRange(n_parts, order).sortWithinPartitions(order)
     .write.mode("errorifexists").option("compression", "snappy")
     .option("maxRecordsPerFile", rows_per_file).parquet(out_dir))
    written = spark.read.parquet(out_dir)
    stats = written.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_distinct(F.col("_metadata.file_path")).cast("int").alias("n_files"))
    return spark.createDataFrame([tuple(stats.first())], "n_rows bigint, n_files int")


# The narrow column types of a CSV chunk.
CHUNK_SCHEMA = T.StructType([
    T.StructField("rating_id", T.IntegerType()),
    T.StructField("user_key", T.IntegerType()),
    T.StructField("movie_key", T.IntegerType()),
    T.StructField("rating", T.FloatType()),
])
#: Digits of a chunk's number in its name, or more if the last number is longer.
CHUNK_DIGITS = 6


def export_csv_chunks(fact: DataFrame, out_dir: str, rows_per_chunk: int = 60_000) -> DataFrame:
    """Numbered gzip CSV chunks with a header: chunk k holds rows k*size .. k*size+size-1
    of rating_id order, ids as 32-bit integers and rating as a 32-bit float.

    Each chunk is one file in folder ``chunk=NNNNNN`` (zero-padded, so names sort in
    chunk order). A chunk is bounded by ``rows_per_chunk``, so one task writes it.
    Returns (chunk, first_rating_id, last_rating_id, n_rows) per chunk.
    """
    positioned = with_dense_index(fact.select("rating_id", "user_key", "movie_key", "rating"),
                                  ["rating_id"], "_pos", start=0)
    chunked = positioned.withColumn("chunk", F.floor(F.col("_pos") / rows_per_chunk).cast("int"))
    chunked = chunked.persist()
    digits = max(CHUNK_DIGITS, len(str(chunked.agg(F.max("chunk")).first()[0] or 0)))
    narrow = chunked.select(
        F.lpad(F.col("chunk").cast("string"), digits, "0").alias("chunk_name"),
        F.col("rating_id").cast("int").alias("rating_id"),
        F.col("user_key").cast("int").alias("user_key"),
        F.col("movie_key").cast("int").alias("movie_key"),
        F.col("rating").cast("float").alias("rating"))
    (narrow.repartition("chunk_name").sortWithinPartitions("chunk_name", "rating_id")
     .write.mode("errorifexists").partitionBy("chunk_name").option("header", True)
     .option("compression", "gzip").csv(out_dir))
    _flatten_chunks(fact.sparkSession, out_dir)
    summary = chunked.groupBy("chunk").agg(
        F.min("rating_id").alias("first_rating_id"), F.max("rating_id").alias("last_rating_id"),
        F.count(F.lit(1)).alias("n_rows"))
    out = summary.select("chunk", F.col("first_rating_id").cast("bigint"),
                         F.col("last_rating_id").cast("bigint"), "n_rows")
    result = materialise(out, os.path.join(out_dir, "_chunks"))
    chunked.unpersist()
    return result


CHUNK_PREFIX = "ratings_chunk_"


def _flatten_chunks(spark: SparkSession, out_dir: str) -> None:
    """Move each ``chunk_name=NNNNNN/part-*.csv.gz`` written by this export to
    ``ratings_chunk_NNNNNN.csv.gz`` directly under ``out_dir`` (a metadata operation
    on the storage, one per chunk) and drop the emptied folders."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = root.getFileSystem(conf)
    for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(out_dir + "/chunk_name=*/*.csv.gz")):
        src = status.getPath()
        folder = src.getParent()
        number = folder.getName().split("=", 1)[1]
        if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(root, f"{CHUNK_PREFIX}{number}.csv.gz")):
            raise OSError(f"could not move {src} to {out_dir}")
        fs.delete(folder, True)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write a report (one row per chunk or file) to ``path`` and read it back, so it
    no longer depends on the files it describes and never passes through the driver."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def stem_of(path_col: str = "path"):
    """File name without folders and extensions."""
    name = F.element_at(F.split(F.col(path_col), "/"), -1)
    return F.regexp_replace(name, r"\..*$", "")


def converted_stems(spark: SparkSession, dst: str) -> DataFrame:
    """Stems that already have a Parquet output under ``dst`` (folders ``stem=...``)."""
    files = list_files(spark, dst, "*.parquet")
    return files.select(F.regexp_extract("path", r"/stem=([^/]+)/", 1).alias("stem")) \
        .where(F.col("stem") != "").distinct()


@F.pandas_udf(T.BooleanType())
def is_whole(path: pd.Series, content: pd.Series) -> pd.Series:
    """Whether a file can be read to its end; a gzip file that was cut off or damaged cannot."""

    def check(name: str, data: bytes) -> bool:
        try:
            return not name.endswith(".gz") or gzip.decompress(data) is not None
        except (EOFError, OSError, zlib.error):
            return False

    return pd.Series([check(*x) for x in zip(path, content)], dtype=bool)


def convert_csv_chunks(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Convert CSV chunks under ``src`` to Parquet under ``dst`` (``stem=<name>``), skipping
    chunks whose output exists. Returns (stem, status, n_rows) per source file with
    status 'done' (output existed), 'converted' or 'failed' (empty or unreadable).

    Pending chunks that can be read to their end are read in one job; one that cannot,
    yields no rows or has a malformed row fails and writes nothing. Converted stems are
    written with dynamic partition overwrite, so a rerun after a stop rewrites only
    its own chunks and never touches finished ones.
    """
    run_dir = os.path.join(dst, "_runs", uuid.uuid4().hex)
    sources = list_files(spark, src).select("path", "length", stem_of().alias("stem"))
    done = converted_stems(spark, dst).withColumn("_done", F.lit(True))
    status = materialise(sources.join(done, "stem", "left"), os.path.join(run_dir, "before"))
    pending = [r["path"] for r in status.where(F.col("_done").isNull() & (F.col("length") > 0))
               .select("path").collect()]
    if pending:
        files = spark.read.format("binaryFile").load(pending)
        pending = [r["path"] for r in files.where(is_whole("path", "content")).select("path").collect()]
    counts = spark.createDataFrame([], "stem string, n_ok bigint, n_bad bigint")
    if pending:
        schema = T.StructType(CHUNK_SCHEMA.fields + [T.StructField("_corrupt", T.StringType())])
        rows = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", "_corrupt")
                .csv(pending)
                .withColumn("stem", stem_of("_metadata.file_path")))
        rows = rows.persist()
        counts = materialise(
            rows.groupBy("stem").agg(F.count_if(F.col("_corrupt").isNull()).alias("n_ok"),
                                     F.count_if(F.col("_corrupt").isNotNull()).alias("n_bad")),
            os.path.join(run_dir, "counts"))
        good = counts.where((F.col("n_ok") > 0) & (F.col("n_bad") == 0)).select("stem")
        out = rows.join(good, "stem", "left_semi").select(*[f.name for f in CHUNK_SCHEMA], "stem")
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stem").parquet(dst))
        rows.unpersist()
    result = status.join(counts, "stem", "left").select(
        "stem",
        F.when(F.col("_done"), F.lit("done"))
        .when(F.col("n_ok").isNotNull() & (F.col("n_ok") > 0) & (F.col("n_bad") == 0),
              F.lit("converted"))
        .otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("_done").isNull() & (F.col("n_bad") == 0), F.col("n_ok"))
        .otherwise(F.lit(0)).cast("bigint").alias("n_rows"))
    return materialise(result, os.path.join(run_dir, "status"))


def conversion_status(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Source chunk files, how many have a Parquet output, and percent done (1 dp)."""
    sources = list_files(spark, src).select(stem_of().alias("stem"))
    done = converted_stems(spark, dst)
    n_source = sources.count()
    n_conv = sources.join(done, "stem", "left_semi").count()
    pct = round(100.0 * n_conv / n_source, 1) if n_source else None
    return spark.createDataFrame([(n_source, n_conv, pct)],
                                 "n_source bigint, n_converted bigint, percent_done double")


def reconcile(fact: DataFrame, copy: DataFrame) -> DataFrame:
    """The ratings in which an exported copy differs from the fact table, one row per (user_id, movie_id).

    ``problem`` is 'missing' (not in the copy), 'extra' (only there), 'repeated' (there more than once)
    or 'changed' (another rating or ts); the fact table holds every pair once. ``n_copies`` counts the pair's rows in the copy. Both tables go
    through one grouping, so neither is sorted or held in memory; an intact copy gives no rows.
    """
    both = fact.select("user_id", "movie_id", "rating", "ts", F.lit(True).alias("in_fact")) \
        .unionByName(copy.select("user_id", "movie_id", "rating", "ts", F.lit(False).alias("in_fact")))
    ours, theirs = F.col("in_fact"), ~F.col("in_fact")

    def row_of(side):
        return [F.max(F.when(side, F.col(c))) for c in ("rating", "ts")]

    # Single numbers and no structs, for which Spark would sort the rows.
    (fact_rating, fact_ts), (copy_rating, copy_ts) = row_of(ours), row_of(theirs)
    pairs = both.groupBy("user_id", "movie_id").agg(F.count_if(ours).alias("n_fact"), F.count_if(theirs).alias("n_copies"),
                                                    fact_rating.alias("fact_rating"), fact_ts.alias("fact_ts"),
                                                    copy_rating.alias("copy_rating"), copy_ts.alias("copy_ts"))
    same = F.col("fact_rating").eqNullSafe(F.col("copy_rating")) & F.col("fact_ts").eqNullSafe(F.col("copy_ts"))
    problem = F.when(F.col("n_copies") == 0, "missing").when(F.col("n_fact") == 0, "extra") \
        .when(F.col("n_copies") > F.col("n_fact"), "repeated").when(~same, "changed")
    return pairs.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "user_id", "movie_id", "problem", "n_copies", "fact_rating", "copy_rating")


def problem_counts(differences: DataFrame) -> DataFrame:
    """Number of rows per problem that ``reconcile`` found."""
    return differences.groupBy("problem").agg(F.count(F.lit(1)).alias("n_pairs"))
