"""Weekly errors of the live model on the ratings that stream in.

Each micro-batch stores sums per week, its rejected messages and the places (partition and
offset) of its accepted ones in folders of its own. A batch that runs again replaces them, and
a message that an earlier batch had already is left out, so replays and copies count once
however late they come. The report adds up the sums of all batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingforge.operators.model import FactorModel, gate, predict_ratings
from ratingforge.sources.files import file_status
from ratingforge.streaming.events import decode_rating_events, split_valid, validate_rating_events

PLACE = ["kafka_partition", "kafka_offset"]
SUMS = "batch_id long, week date, n_events long, n_known long, squares double, sizes double"


def new_places(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """The rows of ``batch`` whose message no earlier batch had, each once."""
    spark, path = batch.sparkSession, os.path.join(out_dir, "places")
    batch = batch.dropDuplicates(PLACE)
    if not file_status(spark, path):
        return batch
    low, high = batch.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
    # Offsets come in order, so the files of most batches are skipped by their statistics.
    earlier = spark.read.schema("kafka_partition int, kafka_offset long, batch_id long").parquet(path) \
        .where((F.col("batch_id") < batch_id) & F.col("kafka_offset").between(low, high))
    return batch.join(earlier.select(*PLACE), PLACE, "left_anti")


def process_batch(batch: DataFrame, batch_id: int, model: FactorModel, out_dir: str) -> None:
    """Score one micro-batch and store its sums, its places and its rejected messages."""
    def store(df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out_dir, table, f"batch_id={batch_id}"))

    batch = batch.persist()
    accepted, rejected = split_valid(batch)
    fresh = new_places(accepted, batch_id, out_dir).persist()
    off = F.when(F.col("known"), F.col("predicted_rating") - F.col("rating"))
    week = F.trunc(F.coalesce("event_time", "received_at").cast("date"), "week")
    store(predict_ratings(model, fresh).groupBy(week.alias("week")).agg(
        F.count("*").alias("n_events"), F.count(off).alias("n_known"), F.sum(off * off).alias("squares"),
        F.sum(F.abs(off)).alias("sizes")), "sums")
    store(rejected, "rejected")
    store(fresh.select(*PLACE), "places")
    fresh.unpersist()
    batch.unpersist()


def start_monitor(stream: DataFrame, model: FactorModel, out_dir: str, processing_time: str | None = None) -> StreamingQuery:
    """Watch ``model`` on a stream of rating messages; a restart goes on where the last run stopped.

    Without ``processing_time`` the query takes what is there and ends.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (validate_rating_events(decode_rating_events(stream)).writeStream
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
            .foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, model, out_dir)).trigger(**trigger).start())


def weekly_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per week (its Monday): accepted events, those the model knows, its RMSE and MAE on them, and
    whether they pass the gate. Late events are in the week they happened in."""
    path = os.path.join(out_dir, "sums")
    sums = spark.read.schema(SUMS).parquet(path) if file_status(spark, path) else spark.createDataFrame([], SUMS)
    weeks = sums.groupBy("week").agg(*[F.sum(c).alias(c) for c in ("n_events", "n_known", "squares", "sizes")])
    known = F.col("n_known") > 0
    return weeks.select("week", "n_events", "n_known", F.when(known, F.sqrt(F.col("squares") / F.col("n_known"))).alias("rmse"),
                        F.when(known, F.col("sizes") / F.col("n_known")).alias("mae")) \
        .withColumn("passed", F.when(known, gate(F.col("rmse"), F.col("mae"))))
