"""From raw documents to packed training sequences.

Each stage gets what the one before it kept: documents with letters, then those
of good quality, then one of each group of near copies; the last stage packs their
tokens into sequences. Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ratingforge.llm.language import keep_known_languages
from ratingforge.llm.packing import pack_documents
from ratingforge.llm.quality import keep_good_documents
from ratingforge.llm.simhash_join import drop_near_duplicates
from ratingforge.llm.storage import read_table, stored


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, which are in no language."""
    return keep_known_languages(docs)


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look like those labelled bad."""
    return keep_good_documents(docs, read_table(spark, sf_dir, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece of a document and its place in a sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("language_id", language_stage),
    ("quality_classifier", quality_stage),
    ("near_duplicates", near_duplicate_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
