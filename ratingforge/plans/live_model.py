"""Jobs around the model that serves predictions: watch it on new ratings, and choose the next one."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.operators import model as mdl
from ratingforge.operators import warehouse as wh
from ratingforge.operators.prepare import encode_ids
from ratingforge.plans.events import stream_source
from ratingforge.plans.modelsql import scored_pairs, stand_in_ctes
from ratingforge.plans.sql import VALID_CTE, VALIDATED_CTE, with_ctes
from ratingforge.plans.training import stand_in
from ratingforge.session import work_dir
from ratingforge.sources import model_store
from ratingforge.sources.tables import RawTables
from ratingforge.streaming import monitor

CUTOFFS = (dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.date(2026, 1, 1))


def monitor_live_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Weekly error of the live model on the rating topic, read as a stream.

    With the ``out_dir`` of an earlier run, only messages that came since are read.
    """
    out_dir = out_dir or work_dir(spark, "monitor")
    model, _ = stand_in(spark, folder)
    monitor.start_monitor(stream_source(spark, folder), model, out_dir).awaitTermination()
    return monitor.weekly_errors(spark, out_dir)


MONITOR_LIVE_MODEL_SQL = with_ctes(VALID_CTE, VALIDATED_CTE) + stand_in_ctes("valid") + f""",
scored AS (SELECT *, CASE WHEN user_known AND item_known THEN round(score, 2) - rating END AS err
           FROM ({scored_pairs('accepted')}))
SELECT CAST(date_trunc('week', coalesce(event_time, received_at)) AS DATE) AS week, count(*) AS n_events,
       count(err) AS n_known, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae,
       sqrt(avg(err * err)) <= 1.0 AND avg(abs(err)) <= 0.8 AS passed
FROM scored GROUP BY 1"""


def store_version(valid: DataFrame, cutoff: dt.date, root: str) -> str:
    """Fit a model on the ratings before ``cutoff`` (midnight UTC) and store it; returns its version."""
    train = mdl.cut_lineage(valid.where(F.col("ts") < epoch_seconds(cutoff)))
    model, mappings = mdl.stand_in_model(train), encode_ids(train)
    fitted = mdl.evaluate(model, train).first()
    counts = {"n_train": fitted["n_test"], "n_users": mappings[0].count(), "n_items": mappings[1].count()}
    model_store.save_model(model, root, cutoff.isoformat(), params={"cutoff": cutoff.isoformat(), "rank": model.rank},
                           metrics=counts | {"train_rmse": fitted["rmse"], "train_mae": fitted["mae"]}, mappings=mappings)
    return cutoff.isoformat()


def epoch_seconds(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 86400


def choose_live_model(spark: SparkSession, folder: str, cutoffs: tuple[dt.date, ...] = CUTOFFS,
                      model_root: str | None = None) -> DataFrame:
    """Store one model version per cutoff, score all on the ratings since the last cutoff, and make the
    best one live that passes the gate. If none does, the version that is live stays so."""
    t = RawTables(spark, folder)
    root = model_root or work_dir(spark, "versions")
    valid = mdl.cut_lineage(wh.valid_ratings(t.ratings_raw, t.movies_raw))
    versions = [store_version(valid, cutoff, root) for cutoff in cutoffs]
    compared = model_store.compare_versions(spark, root, versions, valid.where(F.col("ts") >= epoch_seconds(max(cutoffs))))
    best = model_store.publish_best(compared, root)
    return compared.select(F.col("version").cast("date").alias("cutoff"), "n_train", "n_users", "n_items", "rmse", "mae",
                           "passed", F.col("version").eqNullSafe(F.lit(best)).alias("live"))


def _version_sql(cutoff: dt.date) -> str:
    """One row for the version trained before ``cutoff``."""
    ctes = f"valid AS (SELECT * FROM all_valid WHERE ts < {epoch_seconds(cutoff)})" + stand_in_ctes("valid")
    return f"""(WITH {ctes},
errors AS (SELECT score - rating AS err FROM ({scored_pairs('test')}) WHERE (SELECT count(*) FROM valid) > 0)
SELECT DATE '{cutoff}' AS cutoff, (SELECT count(*) FROM valid) AS n_train, (SELECT count(*) FROM bu) AS n_users,
       (SELECT count(*) FROM bi) AS n_items, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae FROM errors)"""


CHOOSE_LIVE_MODEL_SQL = with_ctes(VALID_CTE) + f""",
all_valid AS (SELECT * FROM valid), test AS (SELECT * FROM valid WHERE ts >= {epoch_seconds(CUTOFFS[-1])}),
versions AS ({' UNION ALL '.join(map(_version_sql, CUTOFFS))}),
judged AS (SELECT *, coalesce(rmse <= 1.0 AND mae <= 0.8, false) AS passed FROM versions)
SELECT *, passed AND row_number() OVER (PARTITION BY passed ORDER BY rmse, cutoff DESC) = 1 AS live FROM judged"""
