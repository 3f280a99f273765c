"""Continuous ingestion of rating events into the warehouse.

Each micro-batch is validated, checked against the catalogue and written to
its own ``batch_id=N`` folder in overwrite mode, so a replayed batch replaces
its earlier attempt instead of adding to it. The current fact table is the
latest row per (user, movie) over the base ratings and all batches; ties go to
the event over the base, then the later received_at, then the larger offset.
The streaming query's checkpoint lets a restart resume where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingforge.operators.keys import with_dense_index
from ratingforge.sources.files import file_status
from ratingforge.streaming.events import decode_rating_events, validate_rating_events


def event_epoch_seconds(ts: str) -> F.Column:
    """Whole epoch seconds (floor) of a zone-less timestamp, independent of the session zone."""
    c = F.col(ts)
    return (F.unix_date(F.to_date(c)).cast("bigint") * 86400 + F.hour(c) * 3600
            + F.minute(c) * 60 + F.second(c))


def _batch_path(out_dir: str, table: str, batch_id: int) -> str:
    return os.path.join(out_dir, table, f"batch_id={batch_id}")


def _read_batches(spark, out_dir: str, table: str) -> DataFrame | None:
    """All ``batch_id=N`` folders of ``table`` written so far, or None before the first."""
    path = os.path.join(out_dir, table)
    return spark.read.parquet(path) if file_status(spark, path) else None


def process_batch(batch: DataFrame, batch_id: int, catalogue_ids: DataFrame,
                  dim_users: DataFrame, out_dir: str) -> None:
    """Validate one micro-batch and write its accepted events, rejects and new users."""
    spark = batch.sparkSession
    ids = catalogue_ids.select("movie_id").withColumn("_known", F.lit(True))
    checked = batch.join(ids, "movie_id", "left") \
        .withColumn("reason", F.coalesce(
            F.col("reason"), F.when(F.col("_known").isNull(), F.lit("unknown_movie")))) \
        .drop("_known").persist()
    accepted = checked.where(F.col("reason").isNull()).select(
        "kafka_partition", "kafka_offset", "received_at", "user_id", "movie_id", "rating",
        "event_time",
        F.coalesce(event_epoch_seconds("event_time"), event_epoch_seconds("received_at"))
        .alias("ts"),
        F.localtimestamp().alias("ingested_at"))
    accepted.write.mode("overwrite").parquet(_batch_path(out_dir, "events", batch_id))
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite") \
        .parquet(_batch_path(out_dir, "rejected", batch_id))
    # Users first seen in this batch get keys after every key handed out before it.
    earlier = _read_batches(spark, out_dir, "new_users")
    known = dim_users.select("user_id", "user_key")
    if earlier is not None:
        known = known.unionByName(earlier.where(F.col("batch_id") < batch_id)
                                  .select("user_id", "user_key"))
    seen = spark.read.parquet(_batch_path(out_dir, "events", batch_id)).select("user_id").distinct()
    fresh = seen.join(known.select("user_id"), "user_id", "left_anti")
    max_key = known.agg(F.max("user_key")).first()[0] or 0
    with_dense_index(fresh, ["user_id"], "user_key", start=int(max_key) + 1) \
        .write.mode("overwrite").parquet(_batch_path(out_dir, "new_users", batch_id))
    checked.unpersist()


def start_ingest(stream: DataFrame, catalogue_ids: DataFrame, dim_users: DataFrame,
                 out_dir: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingestion query over a stream of raw rating messages."""
    validated = validate_rating_events(decode_rating_events(stream))
    writer = (validated.writeStream
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
              .foreachBatch(lambda df, bid: process_batch(df, bid, catalogue_ids, dim_users, out_dir)))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_ratings(base: DataFrame, out_dir: str) -> DataFrame:
    """Latest rating per (user_id, movie_id) over base ratings and ingested events.

    ``base`` holds one row per pair. Only the events are reduced per pair (latest
    ts, then later received_at, then larger offset); the winners are merged into
    the base with a full outer join on the pair, where an event wins ties on ts.
    The base is never re-aggregated, and its partitioning by pair from its own
    reduction serves the join.

    Columns: user_id, movie_id, rating, ts, source ('base' or 'stream').
    """
    spark = base.sparkSession
    rows = base.select("user_id", "movie_id", "rating", "ts")
    events = _read_batches(spark, out_dir, "events")
    if events is None:
        return rows.withColumn("source", F.lit("base"))
    best = events.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "received_at", "kafka_offset", "rating")).alias("e"))
    merged = rows.join(best, ["user_id", "movie_id"], "full")
    take_event = F.col("e").isNotNull() & (F.col("ts").isNull() | (F.col("e.ts") >= F.col("ts")))
    return merged.select(
        "user_id", "movie_id",
        F.when(take_event, F.col("e.rating")).otherwise(F.col("rating")).alias("rating"),
        F.when(take_event, F.col("e.ts")).otherwise(F.col("ts")).alias("ts"),
        F.when(take_event, F.lit("stream")).otherwise(F.lit("base")).alias("source"))


def user_dimension(dim_users: DataFrame, out_dir: str) -> DataFrame:
    """The base user dimension plus users added by ingested batches."""
    added = _read_batches(dim_users.sparkSession, out_dir, "new_users")
    base = dim_users.select("user_id", "user_key")
    return base if added is None else base.unionByName(added.select("user_id", "user_key"))
