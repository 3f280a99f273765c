"""Hard negatives against a plain search through all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingforge.llm import hard_negatives
from ratingforge.llm.hard_negatives import mine_hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, every):
    kept = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and len(vector) == 4 and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = max(kept.get(vec_id, (-1, [])), (label, [float(np.float32(x)) for x in vector]))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in kept.items()}
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, theirs) for i, (theirs, other) in whole.items() if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            for rank, (n, negative, _) in enumerate(inside, 1):
                yield anchor, positive, rank, negative, -p, -n


@pytest.mark.parametrize("block_rows,block_anchors", [(100_000, 20_000), (40, 7)])
def test_equals_a_plain_search(spark, monkeypatch, block_rows, block_anchors):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block_anchors)
    monkeypatch.setattr(hard_negatives, "CELLS", 500)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(-3, 4, 4) / 4).tolist(), int(rng.integers(3)), "x") for i in range(-60, 300)]
    rows += [(i, [0.5, 0.5, 0.25, 0.0], i % 2, None) for i in range(300, 400)]  # many equal rows
    rows += [(400, None, 1, None), (401, [0.1, None, 0.1, 0.1], 1, None), (402, [math.nan, 0.0, 0.0, 0.0], 1, None),
             (403, [math.inf, 0.0, 0.0, 0.0], 1, None), (404, [1.0], 1, None), (405, [], 1, None), (410, [0.0] * 4, 1, None),
             (None, [0.5] * 4, 1, None), (420, [0.5] * 4, None, None), (0, [0.75, 0.5, 0.25, 0.25], 2, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 10 == 0)
    want = sorted(plain(rows, 10))
    assert sorted(map(tuple, found.collect())) == want and len(want) > 300


def test_without_usable_rows_or_anchors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    some = spark.createDataFrame([(1, [0.5], 1, None), (2, [0.5], 2, None)], VECTORS)
    assert mine_hard_negatives(some, F.lit(None).cast("boolean")).count() == 0
    assert mine_hard_negatives(some, F.lit(True)).count() == 0


def test_only_scores_that_can_matter_are_looked_at_closely():
    rng = np.random.default_rng(3)
    scores = rng.integers(-40, 1000, (20, 30_000)).astype(np.float32)
    looked_at = []

    def counts(row, column):
        looked_at.append(np.broadcast(row, column).size)
        return column % 3 > 0

    tops = np.array([[990.0, 500.0, np.nan]] * 20)
    row, column = hard_negatives.best_inside(scores, counts, 50 * tops, 95 * tops, 3)
    want = set()
    for r in range(20):
        for top in (990, 500):
            inside = [c for c in range(30_000) if c % 3 and 50 * top <= 100 * scores[r, c] <= 95 * top]
            want |= {(r, c) for c in sorted(inside, key=lambda c: (-scores[r, c], c))[:3]}
    assert set(zip(row.tolist(), column.tolist())) == want
    high = rng.integers(0, 10 ** 6, (20, 30_000)).astype(np.float32)
    looked_at.clear()
    hard_negatives.best_inside(high, counts, np.full((20, 1), -np.inf), np.full((20, 1), np.inf), 3)
    assert sum(looked_at) < high.size / 10


def test_long_vectors_are_multiplied_in_double_precision():
    ones = np.full((1, 4), 2.0 ** 11)
    assert hard_negatives.exact_type(ones, ones) is np.float64 and hard_negatives.exact_type(ones, ones / 2) is np.float32
