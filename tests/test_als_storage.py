"""Factor exchanges of past iterations must not stay on disk."""

from __future__ import annotations

from pyspark.ml import recommendation

from ratingforge.operators import model


def test_every_iteration_frees_the_exchanges_before(spark, monkeypatch):
    asked = []

    fit = recommendation.ALS.fit

    def watched(als, *args):
        asked.append(als.getCheckpointInterval())
        return fit(als, *args)

    monkeypatch.setattr(recommendation.ALS, "fit", watched)
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(6) for m in range(5)]
    fitted = model.train_model(spark.createDataFrame(rows, "user_id long, movie_id long, rating double"), rank=2, max_iter=3)
    assert asked == [1] and fitted.users.count() == 6
