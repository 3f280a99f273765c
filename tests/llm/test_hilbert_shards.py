"""Curve, shard sizes and pruning of the Hilbert-ordered shards."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingforge.llm.hilbert_shards import hilbert_index, shard_documents, sharded_documents, write_shards
from ratingforge.llm.storage import read_table
from ratingforge.session import work_dir


@pytest.mark.parametrize("dimensions,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_single_steps(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions)).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(1 << bits * dimensions))
    steps = np.abs(np.diff(cells[:, np.argsort(index)], axis=1)).sum(0)
    assert (steps == 1).all()


def test_shards_are_equal_gapless_and_prune(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    rows = sharded_documents(spark, sf01).toPandas().merge(docs.toPandas(), on="doc_id")
    counts = rows.groupby("shard").size()
    assert len(rows) == docs.count() and len(counts) == 16 and counts.max() - counts.min() <= 1
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
        assert own.sort_values("slot").curve.is_monotonic_increasing
    texts = rows.text.fillna("").map(str.encode)
    assert (rows["size"] == texts.map(len) + 1).all() and (rows.text_crc32 == texts.map(zlib.crc32)).all()
    for column in ("lang", "size"):  # a filter on one value must leave most shards unread
        spans = rows.groupby("shard")[column].agg(["min", "max"])
        hit = [((spans["min"] <= v) & (spans["max"] >= v)).mean() for v in rows[column].dropna()]
        assert np.mean(hit) < 0.7


def test_strings_with_a_common_start_prune(spark, make_docs):
    docs = make_docs({i: f"text {i}" for i in range(640)}) \
        .withColumn("source", F.concat(F.lit("https://site"), (F.col("doc_id") % 32).cast("string")))
    placed = shard_documents(docs, ["source"], shards=16).join(docs.select("doc_id", "source"), "doc_id")
    assert placed.groupBy("shard").agg(F.countDistinct("source").alias("n")).agg(F.max("n")).first()[0] <= 3


def test_odd_tables_and_files(spark, make_docs, odd_texts):
    docs = make_docs([*enumerate(odd_texts), (None, "a"), (1, ""), (1, "")])
    rows = shard_documents(docs, ["lang", "length"], shards=7).toPandas()
    counts = rows.groupby("shard").size()
    assert len(rows) == docs.count() and len(counts) == 7 and counts.max() - counts.min() <= 1
    assert shard_documents(docs.limit(0), ["size"]).count() == 0
    out = work_dir(spark, "shards")
    unique = make_docs(dict(enumerate(odd_texts)))
    write_shards(unique, shard_documents(unique, ["length"], shards=3), out)
    assert spark.read.parquet(out).count() == len(odd_texts)
