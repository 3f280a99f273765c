"""Token ids stored as directly addressable codes.

An id is cut into chunks of eight bits, lowest first. Level 0 holds the first chunk of
every id; a level's bitmap says which ids go on, and the next level holds only the
chunks of those. The number of set bits before a place is the place on the next level,
and a directory of such counts makes it a matter of a few bytes. So any id can be read
from its position alone, without decoding what lies before it, and small ids take less
room.

A table of codes has one row per segment: a run of whole documents in ascending doc_id
order, with their positions.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingforge.llm.storage import read_table
from ratingforge.llm.word_tokens import word_ids
from ratingforge.session import work_dir

#: Bits between two entries of a rank directory.
RANK_STEP = 512
#: Ids after which a segment ends, at the end of a document.
SEGMENT_IDS = 1 << 20

SEGMENTS = "part int, first_id long, n_ids long, doc_ids array<long>, ends array<long>, " \
    "chunks array<binary>, bitmaps array<binary>, ranks array<binary>"


class DirectCodes:
    """A sequence of unsigned integers, readable at any position."""

    def __init__(self, chunks: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.chunks = [np.frombuffer(c, np.uint8) for c in chunks]
        self.bitmaps = [np.frombuffer(b, np.uint8) for b in bitmaps]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @staticmethod
    def encode(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        """Chunks, continuation bitmaps and rank directories of each level."""
        chunks, bitmaps, ranks = [], [], []
        while len(ids) or not chunks:
            chunks.append((ids & 255).astype(np.uint8).tobytes())
            ids = ids >> 8
            more = ids > 0
            bitmaps.append(np.packbits(more, bitorder="little").tobytes())
            steps = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.int64) if len(more) else []
            ranks.append(np.concatenate([[0], np.cumsum(steps)]).astype("<u4").tobytes())
            ids = ids[more]
        return chunks, bitmaps, ranks

    def _rank(self, level: int, at: int) -> int:
        """Set bits before position ``at`` of a level's bitmap."""
        step = at // RANK_STEP
        part = self.bitmaps[level][step * RANK_STEP // 8:(at + 7) // 8]
        ones = int(self.ranks[level][step]) + int(np.bitwise_count(part).sum())
        return ones - (int(part[-1]) >> at % 8).bit_count() if at % 8 else ones

    def __len__(self) -> int:
        return len(self.chunks[0])

    def __getitem__(self, at: int) -> int:
        value = 0
        for level, chunks in enumerate(self.chunks):
            value |= int(chunks[at]) << 8 * level
            if not self.bitmaps[level][at // 8] >> at % 8 & 1:
                break
            at = self._rank(level, at)
        return value

    def read(self, start: int, end: int) -> np.ndarray:
        """The integers at positions ``start`` to ``end``, without those before or after."""
        out = np.zeros(end - start, "<u4")
        which = slice(None)
        for level, chunks in enumerate(self.chunks):
            if start == end:
                break
            out[which] |= chunks[start:end].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(self.bitmaps[level][start // 8:(end + 7) // 8], bitorder="little")
            more = np.flatnonzero(bits[start % 8:start % 8 + end - start])
            which = more if level == 0 else which[more]
            start = self._rank(level, start)
            end = start + len(more)
        return out


def write_codes(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every document and store its ids at ``path``, in ascending doc_id order.

    Takes doc_id and text. Each document ends with ``end_id``, the only id of a null or
    empty text. Rows without doc_id come first; repeated rows are stored as often as
    they occur.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        part, first = TaskContext.get().partitionId(), 0
        schema = pa.schema([
            ("part", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
            *((c, pa.list_(pa.binary())) for c in ("chunks", "bitmaps", "ranks"))])
        doc_ids, texts, n = [], [], 0

        def segment() -> pa.RecordBatch:
            ends = np.cumsum([len(t) // 4 for t in texts])
            levels = DirectCodes.encode(np.frombuffer(b"".join(texts), "<u4"))
            row = [part, first, n, doc_ids, ends, *levels]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                texts.append(ids)
                n += len(ids) // 4
                if n >= SEGMENT_IDS:
                    yield segment()
                    first += n
                    doc_ids, texts, n = [], [], 0
        if texts:
            yield segment()

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(encode, SEGMENTS) \
        .write.option("parquet.enable.dictionary", "false").parquet(path)


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and its ids_crc32."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at, doc_ids, ends, *levels = (batch.column(c)[row].as_py() for c in range(6))
                codes = DirectCodes(*levels)
                starts = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc_ids, pa.int64()), pa.array(at + np.array(starts, np.int64)),
                    pa.array(np.subtract(ends, starts)),
                    pa.array([zlib.crc32(codes.read(a, b)) for a, b in zip(starts, ends)], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    segments = spark.read.schema(SEGMENTS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the writing job, so the window and the join stay small.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return segments.join(F.broadcast(parts), "part") \
        .select((F.col("earlier") + F.col("first_id")).alias("first_id"), "doc_ids", "ends",
                "chunks", "bitmaps", "ranks") \
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as directly addressable codes and read each document back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "token-ids")
    write_codes(read_table(spark, folder, "documents"), path, tokenizer)
    return read_codes(spark, path)
