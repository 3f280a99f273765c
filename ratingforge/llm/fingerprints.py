"""Document fingerprints by SimHash, in column expressions only.

The terms of a text are its pairs of neighbouring words. Every occurrence of a term
votes, with each bit of the term's hash, for or against that bit of the fingerprint, so
a term weighs as much as it is frequent. Similar texts share most votes and get
fingerprints that differ in few bits.

To find fingerprints within a few bits of each other without comparing all, the 64 bits
are cut into blocks. With ``radius`` differing bits at most, all but ``radius`` blocks are
equal. There is one table for every choice of the equal blocks, and in one of them at
least the two fingerprints have the same key.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingforge.llm.storage import stored

BITS = 64
#: Each long counts the votes for two bits, one in each half.
HALF = BITS // 2
PAIR = 1 << HALF | 1


def simhash(text: str) -> Column:
    """Fingerprint of a text column as a long; 0 for a null text or one without words."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    hashes = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))),
                        lambda a, b: F.xxhash64(a, b))
    start = F.struct(F.lit(0).cast("long").alias("n"), *(F.lit(0).cast("long").alias(f"v{i}") for i in range(HALF)))

    def count(votes: Column, term: Column) -> Column:
        return F.struct((votes["n"] + 1).alias("n"), *(
            (votes[f"v{i}"] + F.shiftrightunsigned(term, i).bitwiseAND(F.lit(PAIR))).alias(f"v{i}")
            for i in range(HALF)))

    def majority(votes: Column) -> Column:
        low = F.lit((1 << HALF) - 1)
        bits = [F.when(counted * 2 > votes["n"], F.lit(1 << at if at < 63 else -1 << 63)).otherwise(F.lit(0).cast("long"))
                for i in range(HALF)
                for at, counted in ((i, votes[f"v{i}"].bitwiseAND(low)),
                                    (i + HALF, F.shiftrightunsigned(votes[f"v{i}"], HALF)))]
        return reduce(Column.bitwiseOR, bits)

    return F.aggregate(hashes, start, count, majority)


def likeness(a: str, b: str) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / BITS


def as_hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def block_keys(fingerprint: str, radius: int) -> Column:
    """One struct per table: its number and the fingerprint's bits in the blocks of that table."""
    count = 2 * radius or 1
    edges = [i * BITS // count for i in range(count + 1)]
    masks = [sum((1 << b) - (1 << a) for a, b in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), count - radius)]
    return F.array(*(F.struct(F.lit(i).alias("table"), F.col(fingerprint).bitwiseAND(
        F.lit(mask - (1 << BITS) if mask >> 63 else mask)).alias("key")) for i, mask in enumerate(masks)))


def within_radius(wanted: DataFrame, fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (wanted, found) of two tables' distinct fingerprints at most ``radius`` bits apart.

    Both tables hold a column ``fingerprint`` of longs; nulls match nothing.
    """

    def tables(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("fingerprint").alias(name)).where(f"{name} is not null").distinct() \
            .withColumn("at", F.explode(block_keys(name, radius)))

    return tables(wanted, "wanted").join(tables(fingerprints, "found"), "at") \
        .where(F.bit_count(F.col("wanted").bitwiseXOR(F.col("found"))) <= radius) \
        .select("wanted", "found").distinct()


def compare_edits(edited: DataFrame, every: int = 20, radius: int = 3) -> DataFrame:
    """Fingerprints of texts and of edited versions of them, and how alike they are.

    ``edited`` holds doc_id, text, edited_text and next_id, the document to compare with
    besides. Returns per row: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (0 to 1, null without such a document),
    and for every ``every``-th doc_id near_texts, the number of different fingerprints among
    all documents at most ``radius`` bits from its own. Null texts count as empty.
    """
    edited_text = F.coalesce("edited_text", F.lit(""))
    marked = stored(edited.select(
        "doc_id", "next_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(edited_text, 256).alias("edited_sha256"), simhash(F.col("text")).alias("fingerprint"),
        simhash(edited_text).alias("edited_fingerprint")), "edited-fingerprints")
    after = marked.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint")) \
        .dropDuplicates(["next_id"])
    asking = marked.where(F.col("doc_id") % every == 0)
    near = within_radius(asking, marked, radius).groupBy("wanted").agg(F.count("*").alias("near_texts")) \
        .withColumnRenamed("wanted", "fingerprint")
    return marked.join(after, "next_id", "left").join(near, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_hex("fingerprint").alias("fingerprint"),
        as_hex("edited_fingerprint").alias("edited_fingerprint"),
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
        F.when(F.col("doc_id") % every == 0, F.col("near_texts")).alias("near_texts"))
