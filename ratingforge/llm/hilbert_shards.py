"""Sharding along a Hilbert curve through the documents' metadata.

Each metadata column is cut into ranges of about equal row counts, so that a document
falls into a cell of a grid with one dimension per column. A Hilbert curve visits all
cells and moves to a neighbouring one with every step. Cutting the documents, in the
order of the curve, into runs of equal length therefore gives shards that are narrow in
all dimensions at once: a reader that filters on any of the columns can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.llm.storage import read_table, stored
from ratingforge.operators.keys import with_dense_index

#: Bits of a cell's number in each dimension.
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the curve of each column of ``cells`` (dimension x point), by bit transposition."""
    x = cells.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            # A set bit mirrors the first axis below it; a clear one swaps it with this axis.
            change = np.where(x[i] >> bit & 1, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] >> bit & 1, low, change)
            x[i] ^= change
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> bit & 1
    return index


def in_order(df: DataFrame, column: str) -> Column:
    """A number, or for a string column a string, in the order of the column; null comes first."""
    if dict(df.dtypes)[column] == "string":
        return F.coalesce(F.concat(F.lit("="), column), F.lit(""))
    return F.coalesce(F.col(column).cast("double"), F.lit(-1.0))


def string_cuts(rows: DataFrame, column: str, total: int, marks: list[float]) -> list[str]:
    """The strings at the ``marks`` (shares of all rows) in the order of ``column``."""
    # Ordering by more than the column spreads a frequent string over several tasks.
    at = with_dense_index(rows.select(column, "text_crc32", "doc_id"), [column, "text_crc32", "doc_id"], "position", start=0)
    return sorted(r[0] for r in at.where(F.col("position").isin([int(m * total) for m in marks])).select(column).collect())


def shard_documents(docs: DataFrame, metadata: list[str], shards: int = 16) -> DataFrame:
    """Deal the rows of ``docs`` out to ``shards`` shards whose row counts differ by one at most.

    ``metadata`` names string or numeric columns; ``size`` may be among them. Takes
    doc_id and text besides. Equal texts with equal metadata stay side by side. Nulls
    count as the lowest value. Returns per row: doc_id, size (UTF-8 bytes plus one),
    text_crc32, shard, slot (from 0 without gaps) and curve, the place on the curve.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = [c for c in metadata if c != "size"]
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"),
                        *(in_order(docs, c).alias(f"dimension_{c}") for c in own))
    sized = stored(sized.withColumn("dimension_size", F.col("size").cast("double"))
                   if "size" in metadata else sized, "document-sizes")
    names = [f"dimension_{c}" for c in metadata]
    marks = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    strings = [c for c, kind in sized.select(*names).dtypes if kind == "string"]
    total, *cuts = sized.agg(F.count("*"), *(F.lit(None) if c in strings else F.percentile_approx(c, marks, 10000)
                                             for c in names)).first()
    cuts = [string_cuts(sized, name, total, marks) if name in strings else cut or [0.0] for name, cut in zip(names, cuts)]

    @F.pandas_udf("long")
    def place(*values: pd.Series) -> pd.Series:
        cells = [np.searchsorted(np.asarray(c, object if name in strings else float), v.to_numpy(), "right")
                 for name, c, v in zip(names, cuts, values)]
        return pd.Series(hilbert_index(np.stack(cells)))

    placed = sized.select("doc_id", "size", "text_crc32", place(*names).alias("curve"))
    at = with_dense_index(placed, ["curve", "text_crc32", "doc_id"], "position", start=0)
    return at.withColumn("shard", F.expr(f"int(position * {shards} div {max(total, 1)})")) \
        .withColumn("slot", F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}")) \
        .select("doc_id", "size", "text_crc32", "shard", "slot", "curve")


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the rows of ``docs``, whose doc_ids are unique, to a folder per shard in slot order."""
    docs.join(placed.select("doc_id", "shard", "slot"), "doc_id") \
        .repartition("shard").sortWithinPartitions("shard", "slot").drop("slot") \
        .write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, 16 shards of equal row counts by language, source and size."""
    placed = shard_documents(read_table(spark, folder, "documents"), ["lang", "source", "size"], shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
