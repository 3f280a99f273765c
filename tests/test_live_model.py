"""Monitoring a model on streamed ratings, choosing the next one, and reconciling an export. All rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from ratingforge.operators import model as mdl
from ratingforge.schemas import RATING_EVENTS
from ratingforge.sources import exports
from ratingforge.streaming import monitor

RATED = [(u, m, float(1 + (u * m) % 5)) for u in range(1, 9) for m in range(1, 7)]


@pytest.fixture(scope="module")
def model(spark):
    return mdl.stand_in_model(spark.createDataFrame(RATED, "user_id long, movie_id long, rating double"))


def message(offset, user, movie, rating, day, received="2026-09-01"):
    when = None if day is None else f"{day}T23:59:59"
    body = json.dumps({"user_id": user, "movie_id": movie, "rating": rating, "timestamp": when})
    return offset, 0, dt.datetime.fromisoformat(received), body


def test_weekly_errors_count_copies_once_and_late_events_in_their_week(spark, model, tmp_path):
    first = [message(1, 1, 2, 4.0, "2026-08-31"), message(2, 1, 2, 5.0, "2026-09-06"), message(3, 77, 2, 3.0, "2026-09-06"),
             message(4, 2, 3, 9.0, "2026-09-01"), (5, 0, dt.datetime(2026, 9, 1), "{bad")]
    second = [first[0], first[1], message(6, 2, 3, 3.5, "2026-08-30"), message(7, 88, 99, 3.5, None, "2026-09-07")]
    third = [first[2], message(0, 3, 3, 2.0, "2001-01-01"), message(6, 2, 3, 3.5, "2026-08-30")]

    def run(batches, name):
        source, out = tmp_path / f"{name}_topic", str(tmp_path / f"{name}_out")
        for number, batch in enumerate(batches):
            spark.createDataFrame(batch, RATING_EVENTS).coalesce(1).write.mode("append").parquet(str(source))
            if number + 1 in (len(batches), 1):
                stream = spark.readStream.schema(RATING_EVENTS).option("maxFilesPerTrigger", 1).parquet(str(source))
                monitor.start_monitor(stream, model, out).awaitTermination()
        return {str(r.week): tuple(round(x, 9) if isinstance(x, float) else x for x in r[1:])
                for r in monitor.weekly_errors(spark, out).collect()}

    found = run([first, second, third], "parts")
    assert found == run([first + second + third], "whole")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 3)], "user_id long, movie_id long")
    served = {(r.user_id, r.movie_id): r.predicted_rating for r in mdl.predict_ratings(model, pairs).collect()}
    off = [served[1, 2] - 4.0, served[1, 2] - 5.0]
    assert found["2026-08-31"][:2] == (3, 2) and found["2026-09-07"] == (1, 0, None, None, None)
    assert found["2026-08-31"][2:4] == pytest.approx(((sum(x * x for x in off) / 2) ** 0.5, sum(map(abs, off)) / 2))
    assert found["2026-08-24"][2] == pytest.approx(abs(served[2, 3] - 3.5)) and found["2001-01-01"][:2] == (1, 1)
    assert monitor.weekly_errors(spark, str(tmp_path / "nothing_yet")).count() == 0


def test_every_kind_of_damage_is_found(spark):
    rows = "user_id long, movie_id long, rating decimal(2,1), ts long"
    fact = [(1, m, D("4.0"), 10 * m) for m in range(1, 8)]
    copy = fact[:2] + [(1, 3, D("4.5"), 30), (1, 4, D("4.0"), 41), fact[4], fact[4], (1, 99, D("1.0"), 5), fact[6]]
    found = exports.reconcile(spark.createDataFrame(fact, rows), spark.createDataFrame(copy[::-1], rows))
    assert sorted((r.movie_id, r.problem, r.n_copies, r.fact_rating, r.copy_rating) for r in found.collect()) == [
        (3, "changed", 1, D("4.0"), D("4.5")), (4, "changed", 1, D("4.0"), D("4.0")), (5, "repeated", 2, D("4.0"), D("4.0")),
        (6, "missing", 0, D("4.0"), None), (99, "extra", 1, None, D("1.0"))]
    assert {tuple(r) for r in exports.problem_counts(found).collect()} == {("changed", 2), ("repeated", 1), ("missing", 1), ("extra", 1)}
    assert exports.reconcile(spark.createDataFrame(fact, rows), spark.createDataFrame(fact, rows)).count() == 0
