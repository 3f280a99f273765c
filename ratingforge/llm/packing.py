"""Best-fit packing of documents into training sequences, planned on length counts.

Best fit puts each piece, longest first, where the least room stays free. Pieces of
one length are interchangeable, so the plan needs only how many there are of each
length: at most one count per possible length, however many documents there are. The
plan names runs of slots for each length, and the n-th piece of a length takes the
n-th slot.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingforge.llm.storage import read_table, stored
from ratingforge.llm.word_tokens import word_ids

CAPACITY = 2048
#: Text characters encoded before their rows go back to Spark.
OUTPUT_CHARS = 8 << 20


def plan_slots(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit-decreasing slots for ``counts`` pieces of each length.

    Returns one row per run of slots: length, rank of its first piece among those of
    that length, pieces per sequence, first sequence, offset in the sequence. The
    ranks of a length are covered without a gap.
    """
    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free room: (first sequence, how many)
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for room in sorted(r for r in open_ if r >= length and open_[r]):
            fit = room // length
            while left and open_[room]:
                first, many = open_[room].pop()
                used = min(many, left // fit)
                if used:
                    runs.append((length, rank, fit, first, capacity - room))
                    open_[room - fit * length].append((first, used))
                elif left:
                    used, fit_last = 1, left
                    runs.append((length, rank, fit_last, first, capacity - room))
                    open_[room - fit_last * length].append((first, 1))
                    rank, left = rank + fit_last, 0
                if many > used:
                    open_[room].append((first + used, many - used))
                if left:
                    rank, left = rank + used * fit, left - used * fit
            if not left:
                break
        fit = capacity // length
        for many, each in ((left // fit, fit), (1, left % fit)):
            if many and each:
                runs.append((length, rank, each, sequences, 0))
                open_[capacity - each * length].append((sequences, many))
                rank, sequences = rank + many * each, sequences + many
    return np.array(runs, np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                  keep_ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` ids, each with its place among its task's pieces of that length."""
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, place long" \
        + ", ids array<int>" * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        part, places = TaskContext.get().partitionId(), defaultdict(int)
        rows: list[tuple] = []
        chars = 0

        def made() -> pa.RecordBatch:
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "place"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            table = dict(zip(names, (pa.array(c, t) for c, t in zip(zip(*(r[:6] for r in rows)), kinds))))
            table["part"] = pa.array(np.full(len(rows), part, np.int32))
            if keep_ids:
                ends = np.cumsum([0] + [r[3] for r in rows], dtype=np.int32)
                ids = np.frombuffer(b"".join(r[6] for r in rows), "<i4")
                table["ids"] = pa.ListArray.from_arrays(ends, ids)
            order = [f.split()[0] for f in schema.split(", ")]
            return pa.RecordBatch.from_arrays([table[c] for c in order], names=order)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                ids = words.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), places[length],
                                 own if keep_ids else None))
                    places[length] += 1
                chars += len(text or "")
                if chars > OUTPUT_CHARS:
                    yield made()
                    rows, chars = [], 0
        if rows:
            yield made()

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Pack the token ids of ``docs`` into as few sequences of ``capacity`` ids as best fit can.

    Takes doc_id and text, whatever else the table holds; ``tokenizer`` is a word-level
    BPE file that every executor can read. Each document ends with ``end_id``, so a
    null or empty text is a piece of one id. Only documents longer than a sequence are
    cut. Repeated rows are packed as often as they occur, and a null doc_id stays null.

    Returns per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers),
    sequence_id, offset in the sequence, and with ``keep_ids`` the ids themselves.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id, keep_ids), "pieces")
    by_part = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = plan_slots(counts, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    keys = (runs[:, 0] << 44) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset int")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        _, first, each, sequence, offset = runs[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
        nth = rank - first
        return pd.DataFrame({"sequence_id": sequence + nth // each,
                             "offset": (offset + nth % each * length).astype(np.int32)})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    return pieces.join(earlier, ["length", "part"]) \
        .withColumn("slot", slot("length", F.col("place") + F.col("earlier"))) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "slot.sequence_id", "slot.offset",
                *["ids"] * keep_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids, doc_ids) from pieces packed with their ids; a sequence is bounded by the capacity."""
    return packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids", "doc_id"))).alias("pieces")) \
        .select("sequence_id", F.flatten("pieces.ids").alias("ids"), F.col("pieces.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2048 tokens, packed best-fit."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
