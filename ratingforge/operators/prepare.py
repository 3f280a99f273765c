"""Training-set preparation: triples, cleaning, k-core pruning, dense ids, samples and splits.

Steps run in a fixed order (missing, scale, last rating, pruning, ids) because an
invalid late rating must not displace a valid earlier one. Random choices use a
seeded hash of (user_id, movie_id), so they do not depend on partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingforge.functions.columns import SCALE_MAX, SCALE_MIN, seeded_hash
from ratingforge.operators.common import lookup
from ratingforge.operators.keys import with_dense_index
from ratingforge.operators.warehouse import keep_last_rating
from ratingforge.session import cut_lineage

TRIPLE = ("user_id", "movie_id", "rating")


def select_triples(df: DataFrame, user: str = "user_id", item: str = "movie_id",
                   rating: str = "rating", extra: tuple[str, ...] = ("ts",)) -> DataFrame:
    """Pick the user, item and rating columns (and ``extra`` when present) under standard names.

    Raises if a required column is missing.
    """
    missing = [c for c in (user, item, rating) if c not in df.columns]
    if missing:
        raise ValueError(f"required rating columns missing: {missing}")
    cols = [F.col(user).alias("user_id"), F.col(item).alias("movie_id"),
            F.col(rating).cast("double").alias("rating")]
    cols += [F.col(c) for c in extra if c in df.columns]
    return df.select(*cols)


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows missing a user, item or rating (NaN counts as missing)."""
    return df.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                    & F.col("rating").isNotNull() & ~F.isnan("rating"))


def filter_scale(df: DataFrame, low: float = SCALE_MIN, high: float = SCALE_MAX) -> DataFrame:
    """Keep ratings within [low, high]; filters, never clamps."""
    return df.where(F.col("rating").between(low, high))


@dataclass
class KCoreResult:
    ratings: DataFrame
    passes: int
    converged: bool
    rows_after_pass: list[int] = field(default_factory=list)


def k_core(df: DataFrame, min_user: int = 5, min_item: int = 5, max_iter: int = 10) -> KCoreResult:
    """Repeatedly drop users with fewer than ``min_user`` rows, then (recounted) movies
    with fewer than ``min_item`` rows, until a pass drops nothing or ``max_iter`` passes ran.

    Counting is a grouped aggregate with map-side combining, and removal a
    semi-join, so a very active user or popular movie never lands in one task.
    Each pass is checkpointed, so its lineage stays one pass long.
    """
    current = cut_lineage(df)
    n_before = current.count()
    passes, converged, history = 0, False, [n_before]
    while passes < max_iter:
        passes += 1
        users_ok = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")) \
            .where(F.col("n") >= min_user).select("user_id")
        kept = current.join(users_ok, "user_id", "left_semi")
        items_ok = kept.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")) \
            .where(F.col("n") >= min_item).select("movie_id")
        kept = kept.join(lookup(cut_lineage(items_ok)), "movie_id", "left_semi").select(*current.columns)
        kept = cut_lineage(kept)
        n_after = kept.count()
        history.append(n_after)
        current = kept
        if n_after == n_before:
            converged = True
            break
        n_before = n_after
    return KCoreResult(current, passes, converged, history)


def encode_ids(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zero-based dense indices of user_id and movie_id, ascending by id.

    Returns (users: user_id, user_idx), (items: movie_id, item_idx); each is a
    bijection, read in either direction.
    """
    users = with_dense_index(df.select("user_id").distinct(), ["user_id"], "user_idx", start=0) \
        .select("user_id", F.col("user_idx").cast("int").alias("user_idx"))
    items = with_dense_index(df.select("movie_id").distinct(), ["movie_id"], "item_idx", start=0) \
        .select("movie_id", F.col("item_idx").cast("int").alias("item_idx"))
    return users, items


def id_mappings(users: DataFrame, items: DataFrame) -> DataFrame:
    """Both mappings as one table (side, id, idx)."""
    return users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                        F.col("user_idx").alias("idx")).unionByName(
        items.select(F.lit("item").alias("side"), F.col("movie_id").alias("id"),
                     F.col("item_idx").alias("idx")))


@dataclass
class PreparedRatings:
    """Training triples with dense indices, the id mappings and the cleaning funnel."""

    ratings: DataFrame
    users: DataFrame
    items: DataFrame
    report: dict

    def funnel(self) -> DataFrame:
        """The cleaning funnel as one row."""
        r = self.report
        spark = self.ratings.sparkSession
        return spark.createDataFrame(
            [(r["initial_rows"], r["null_values"], r["invalid_ratings"], r["duplicates"],
              r["cold_start"], r["final_rows"], r["retention_pct"], r["users"], r["items"],
              r["sparsity"], r["passes"], r["converged"])],
            "initial_rows bigint, null_values bigint, invalid_ratings bigint, duplicates bigint, "
            "cold_start bigint, final_rows bigint, retention_pct double, users bigint, "
            "items bigint, sparsity double, passes int, converged boolean")


def prepare_ratings(raw: DataFrame, min_user: int = 5, min_item: int = 5, max_iter: int = 10,
                    user: str = "user_id", item: str = "movie_id",
                    rating: str = "rating") -> PreparedRatings:
    """Clean raw ratings into training triples and report each step's removals.

    Steps: triples, drop missing, drop off-scale, keep each pair's last rating
    (largest ts, ties to the larger rating), k-core pruning, dense ids.
    """
    triples = select_triples(raw, user, item, rating)
    present = drop_missing(triples)
    scaled = filter_scale(present)
    deduped = keep_last_rating(scaled) if "ts" in scaled.columns else \
        scaled.groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))
    counts = triples.agg(
        F.count(F.lit(1)).alias("initial"),
        F.count_if(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                   & F.col("rating").isNotNull() & ~F.isnan("rating")).alias("present"),
        F.count_if(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                   & F.col("rating").isNotNull() & ~F.isnan("rating")
                   & F.col("rating").between(SCALE_MIN, SCALE_MAX)).alias("scaled")).first()
    core = k_core(deduped.select(*TRIPLE), min_user, min_item, max_iter)
    n_deduped = core.rows_after_pass[0]
    users, items = encode_ids(core.ratings)
    result = (core.ratings.join(users, "user_id").join(lookup(items), "movie_id")
              .select("user_id", "movie_id", "rating", "user_idx", "item_idx"))
    final = core.rows_after_pass[-1]
    n_users = users.count()
    n_items = items.count()
    cells = n_users * n_items
    report = {
        "initial_rows": counts["initial"],
        "null_values": counts["initial"] - counts["present"],
        "invalid_ratings": counts["present"] - counts["scaled"],
        "duplicates": counts["scaled"] - n_deduped,
        "cold_start": n_deduped - final,
        "final_rows": final,
        "retention_pct": (100.0 * final / counts["initial"]) if counts["initial"] else None,
        "users": n_users,
        "items": n_items,
        "sparsity": (1.0 - final / cells) if cells else None,
        "passes": core.passes,
        "converged": core.converged,
        "rows_after_pass": core.rows_after_pass,
    }
    return PreparedRatings(result, users, items, report)


def _unit_hash(seed: int, *cols: str):
    """Seeded hash of the key mapped to [0, 1)."""
    h = seeded_hash(*cols, seed=seed)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def _ranked_by_hash(df: DataFrame, seed: int, keys: tuple[str, ...]) -> DataFrame:
    return df.withColumn("_u", _unit_hash(seed, *keys))


def _first_by_hash(df: DataFrame, n: int, total: int, seed: int,
                   keys: tuple[str, ...]) -> DataFrame:
    """The ``n`` rows with the smallest seeded hash (ties by key), exactly.

    Rows are first pre-filtered by a hash threshold a little above n/N, so only
    about n rows take part in the exact ranking; if the cut-off was too tight
    the whole input is ranked instead.
    """
    hashed = _ranked_by_hash(df, seed, keys)
    order = ["_u", *keys]
    if n <= 0:
        return hashed.limit(0)
    frac = n / total
    bound = min(1.0, frac + 6.0 * math.sqrt(frac * (1 - frac) / total) + 1e-6) if total else 1.0
    pool = hashed.where(F.col("_u") < F.lit(bound)) if bound < 1.0 else hashed
    pool = cut_lineage(pool)
    if bound < 1.0 and pool.count() < n:
        pool = hashed
    ranked = with_dense_index(pool, order, "_rank", start=1)
    return ranked.where(F.col("_rank") <= n).drop("_rank")


def sample_ratings(df: DataFrame, n: int = 1_000_000, seed: int = 7,
                   keys: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Exactly min(n, N) distinct rows, uniform without replacement, repeatable for a seed."""
    total = df.count()
    if n >= total:
        return df
    return _first_by_hash(df, n, total, seed, keys).drop("_u")


def train_test_split(df: DataFrame, test: float = 0.2, seed: int = 42,
                     keys: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Every row once with ``split`` 'train' or 'test'; exactly ceil(test * N) test rows."""
    total = df.count()
    n_test = math.ceil(test * total)
    if n_test == 0:
        return df.withColumn("split", F.lit("train"))
    chosen = _first_by_hash(df, n_test, total, seed, keys).select(*keys) \
        .withColumn("_test", F.lit(True))
    return (df.join(chosen, list(keys), "left")
            .withColumn("split", F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_test"))


def k_fold(df: DataFrame, k: int = 3, seed: int = 42,
           keys: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Every row once with ``fold`` in 0..k-1; fold sizes differ by at most one.

    Rows are ranked by a seeded hash and dealt round-robin.
    """
    hashed = _ranked_by_hash(df, seed, keys)
    ranked = with_dense_index(hashed, ["_u", *keys], "_rank", start=0)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")) \
        .drop("_rank", "_u")
