"""Descent fits against a plain loop, the grid search, and its leaderboard on made-up fold results."""

from __future__ import annotations

import glob
import itertools
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratingforge.operators import model
from ratingforge.session import cut_lineage

RATED = "user_id long, movie_id long, rating double, fold int"


@pytest.fixture(scope="module")
def rated():
    """Made-up ratings of 30 users and 12 movies with one hidden taste, in two folds. Everybody rated movie 0."""
    rng = np.random.default_rng(3)
    taste, kind = rng.normal(size=30), rng.normal(size=12)
    return [(u * 7, m - 5, float(np.clip(3 + taste[u] * kind[m], 0.5, 5)), int(rng.integers(2)))
            for u in range(30) for m in range(12) if m == 5 or rng.random() < 0.7] + [(999, 50, 4.0, 0)]


def test_a_materialised_table_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffled()
    kept = cut_lineage(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before and kept.count() == 7
