"""Biased matrix-factorisation model: est = mu + b_u + b_i + p_u . q_i, clipped to the scale.

A model is a global mean and two factor tables keyed by natural id:
users (user_id, bias, factors array<double>) and items (movie_id, bias, factors).
Scoring joins those tables to the pairs and evaluates the dot product as an
unrolled sum of products, which stays inside generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.functions.columns import SCALE_MAX, SCALE_MIN, pair_bucket
from ratingforge.operators.common import lookup
from ratingforge.operators.keys import with_dense_index
from ratingforge.operators.profiling import histogram
from ratingforge.session import cut_lineage

# Damping added to the rating count in the item and user bias denominators.
ITEM_DAMPING = 10
USER_DAMPING = 15


@dataclass
class FactorModel:
    mu: float
    users: DataFrame   # user_id, bias, factors
    items: DataFrame   # movie_id, bias, factors
    rank: int


def global_mean(train: DataFrame) -> float:
    return train.agg(F.avg("rating")).first()[0]


def fit_biases(train: DataFrame, passes: int = 3, item_damping: int = ITEM_DAMPING,
               user_damping: int = USER_DAMPING, mu: float | None = None,
               start_from_items: bool = False) -> tuple[float, DataFrame, DataFrame]:
    """Global mean and damped biases by alternating passes.

    Each pass sets b_i = sum(r - mu - b_u) / (n_i + item_damping) for every movie,
    then b_u = sum(r - mu - b_i) / (n_u + user_damping) with the new b_i. User
    biases start at 0. Bias tables are checkpointed each pass, so the plan stays
    one pass long. Returns (mu, users(user_id, bias), items(movie_id, bias)).
    """
    r = cut_lineage(train.select("user_id", "movie_id", "rating"))
    mu = global_mean(r) if mu is None else mu
    users = None
    items = None
    for _ in range(passes):
        with_bu = r if users is None else r.join(users.hint("shuffle_hash"), "user_id", "left")
        bu = F.lit(0.0) if users is None else F.coalesce(F.col("bias"), F.lit(0.0))
        items = with_bu.groupBy("movie_id").agg(
            (F.sum(F.col("rating") - F.lit(mu) - bu) / (F.count(F.lit(1)) + item_damping))
            .alias("bias"))
        items = cut_lineage(items)
        with_bi = r.join(lookup(items), "movie_id", "left")
        users = with_bi.groupBy("user_id").agg(
            (F.sum(F.col("rating") - F.lit(mu) - F.coalesce(F.col("bias"), F.lit(0.0)))
             / (F.count(F.lit(1)) + user_damping)).alias("bias"))
        users = cut_lineage(users)
    return mu, users, items


def stand_in_factors(ids: DataFrame, id_col: str, multiplier: int, rank: int = 8) -> DataFrame:
    """Deterministic factors ((id * multiplier + k) mod 5 - 2) / 10 for k < rank.

    Used as a known model for checking scoring and ranking end to end.
    """
    vec = F.array(*[((F.col(id_col) * multiplier + k) % 5 - 2) / F.lit(10.0)
                    for k in range(rank)])
    return ids.withColumn("factors", vec)


def stand_in_model(train: DataFrame, rank: int = 8) -> FactorModel:
    """mu, one bias pass (items from r - mu, then users), and formula factors.

    The training triples are materialised once, since the mean and both bias
    passes read them.
    """
    train = cut_lineage(train.select("user_id", "movie_id", "rating"))
    mu = global_mean(train)
    items = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - F.lit(mu)) / (F.count(F.lit(1)) + ITEM_DAMPING)).alias("bias"))
    items = cut_lineage(items)
    users = train.join(lookup(items.withColumnRenamed("bias", "bi")), "movie_id").groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.lit(mu) - F.col("bi")) / (F.count(F.lit(1)) + USER_DAMPING))
        .alias("bias"))
    users = cut_lineage(users)
    return FactorModel(mu, stand_in_factors(users, "user_id", 1, rank),
                       stand_in_factors(items, "movie_id", 3, rank), rank)


def dot(p: Column, q: Column, rank: int) -> Column:
    """p . q as ((p0*q0 + p1*q1) + ...), unrolled so it compiles to plain arithmetic."""
    if rank == 0:
        return F.when(p.isNotNull() & q.isNotNull(), F.lit(0.0))
    return reduce(lambda acc, k: acc + p[k] * q[k], range(1, rank), p[0] * q[0])


def clip(score: Column, low: float = SCALE_MIN, high: float = SCALE_MAX) -> Column:
    return F.least(F.greatest(score, F.lit(low)), F.lit(high))


def score_pairs(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Raw clipped estimate for each (user_id, movie_id); an unknown side contributes 0.

    Adds columns user_known, item_known and score.
    """
    u = model.users.select("user_id", F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    i = model.items.select("movie_id", F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    # The pairs of a movie may be very many: they are read past its factors, not sorted.
    j = pairs.join(u, "user_id", "left").join(i.hint("shuffle_hash"), "movie_id", "left")
    raw = ((F.lit(model.mu) + F.coalesce("_bu", F.lit(0.0))) + F.coalesce("_bi", F.lit(0.0))) \
        + F.coalesce(dot(F.col("_pu"), F.col("_qi"), model.rank), F.lit(0.0))
    return (j.withColumn("user_known", F.col("_bu").isNotNull())
            .withColumn("item_known", F.col("_bi").isNotNull())
            .withColumn("score", clip(raw))
            .drop("_bu", "_pu", "_bi", "_qi"))


# Served estimate for a pair the model does not know on both sides.
UNKNOWN_PREDICTION = 3.0


def predict_ratings(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """Served estimate: score to 2 dp (half-up), exactly 3.0 unless both sides are known."""
    scored = score_pairs(model, pairs)
    known = F.col("user_known") & F.col("item_known")
    return scored.withColumn("known", known).withColumn(
        "predicted_rating",
        F.when(known, F.round("score", 2)).otherwise(F.lit(UNKNOWN_PREDICTION)))


def evaluate(model: FactorModel, test: DataFrame) -> DataFrame:
    """RMSE and MAE of the raw estimate over all test rows (unknown sides included)."""
    err = score_pairs(model, test.select("user_id", "movie_id", "rating")) \
        .withColumn("err", F.col("score") - F.col("rating"))
    return err.agg(F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
                   F.avg(F.abs("err")).alias("mae"), F.count(F.lit(1)).alias("n_test"))


def evaluate_known(model: FactorModel, test: DataFrame) -> DataFrame:
    """RMSE and MAE (4 dp) of the rounded served estimate over pairs known on both sides."""
    pred = predict_ratings(model, test.select("user_id", "movie_id", "rating")) \
        .where(F.col("known")).withColumn("err", F.col("predicted_rating") - F.col("rating"))
    return pred.agg(F.round(F.sqrt(F.avg(F.col("err") * F.col("err"))), 4).alias("rmse"),
                    F.round(F.avg(F.abs("err")), 4).alias("mae"),
                    F.count(F.lit(1)).alias("n_predictions"))


def residuals(model: FactorModel, test: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, score, err = score - rating) per test row."""
    return score_pairs(model, test.select("user_id", "movie_id", "rating")) \
        .withColumn("err", F.col("score") - F.col("rating")) \
        .select("user_id", "movie_id", "rating", "score", "err")


def residuals_histogram(model: FactorModel, test: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(residuals(model, test), "err", bins)


# RMSE grade boundaries, strict upper bounds in ascending order.
GRADES = ((0.85, "excellent"), (0.9, "very good"), (1.0, "good"))
FALLBACK_GRADE = "needs work"


def grade(rmse: Column) -> Column:
    expr = F.lit(FALLBACK_GRADE)
    for bound, label in reversed(GRADES):
        expr = F.when(rmse.isNotNull() & ~F.isnan(rmse) & (rmse < bound), F.lit(label)) \
            .otherwise(expr)
    return expr


def grade_model(metrics: DataFrame) -> DataFrame:
    return metrics.select("rmse", grade(F.col("rmse")).alias("grade"))


# Publishing gate: both metrics at most these limits.
MAX_RMSE = 1.0
MAX_MAE = 0.8


def gate(rmse: Column, mae: Column, max_rmse: float = MAX_RMSE, max_mae: float = MAX_MAE) -> Column:
    """True when both are present, not NaN and not above their limits."""
    ok = (rmse.isNotNull() & ~F.isnan(rmse) & (rmse <= max_rmse)
          & mae.isNotNull() & ~F.isnan(mae) & (mae <= max_mae))
    return F.coalesce(ok, F.lit(False))


def validate_model(metrics: DataFrame, max_rmse: float = MAX_RMSE,
                   max_mae: float = MAX_MAE) -> DataFrame:
    return metrics.select("rmse", "mae",
                          gate(F.col("rmse"), F.col("mae"), max_rmse, max_mae).alias("passed"))


def holdout_split(valid: DataFrame, seed: int = 42, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, test) by pair bucket: test rows have bucket mod ``modulus`` = 0."""
    b = pair_bucket("user_id", "movie_id", seed) % modulus
    return valid.where(b != 0), valid.where(b == 0)


def retrain_due(fact: DataFrame, as_of, days: int = 7, min_new: int = 100) -> DataFrame:
    """Ratings dated on or after as_of - days (no upper bound); due at ``min_new`` or more."""
    spark: SparkSession = fact.sparkSession
    n = fact.where(F.col("rating_date") >= F.date_sub(F.lit(as_of), days)).count()
    return spark.createDataFrame([(as_of, n, n >= min_new)],
                                 "as_of date, new_ratings bigint, due boolean")


def model_table(model: FactorModel) -> DataFrame:
    """The model as rows (side, id, bias) with the global mean as side 'global'."""
    spark = model.users.sparkSession
    g = spark.createDataFrame([("global", None, float(model.mu))], "side string, id bigint, bias double")
    return g.unionByName(model.users.select(F.lit("user").alias("side"),
                                            F.col("user_id").alias("id"), "bias")) \
        .unionByName(model.items.select(F.lit("item").alias("side"),
                                        F.col("movie_id").alias("id"), "bias"))


def residual_ratings(train: DataFrame, mu: float, users: DataFrame, items: DataFrame) -> DataFrame:
    """Training rows with ``resid`` = rating - mu - b_u - b_i (missing biases are 0)."""
    return (train.select("user_id", "movie_id", "rating")
            .join(users.select("user_id", F.col("bias").alias("_bu")), "user_id", "left")
            .join(lookup(items.select("movie_id", F.col("bias").alias("_bi"))), "movie_id", "left")
            .withColumn("resid", F.col("rating") - F.lit(mu) - F.coalesce("_bu", F.lit(0.0))
                        - F.coalesce("_bi", F.lit(0.0)))
            .drop("_bu", "_bi"))


# MLlib's ALS solves each half-step exactly, so it needs a stronger explicit penalty
# than a per-rating SGD penalty of the same name, whose few small steps from a small
# start regularise implicitly. regParam = REG_SCALE * reg_all.
REG_SCALE = 10.0


@dataclass
class AlsInput:
    """Residual ratings on dense integer indices, ready for ALS, with the index maps."""

    mu: float
    users: DataFrame       # user_id, bias
    items: DataFrame       # movie_id, bias
    data: DataFrame        # _u, _i, resid
    user_index: DataFrame  # user_id, _u
    item_index: DataFrame  # movie_id, _i


INT32_MAX = 2 ** 31 - 1


def als_input(train: DataFrame, mu: float, users: DataFrame, items: DataFrame) -> AlsInput:
    """Residuals of the bias model keyed by 32-bit ids for ALS.

    ALS needs integer ids. When the natural ids already fit in 32 bits (checked
    with one aggregate) they are used as they are; otherwise they are re-keyed
    densely (ordered by id) and mapped back after fitting. The residuals are
    checkpointed so several fits reuse them.
    """

    resid = residual_ratings(train, mu, users, items)
    lo_u, hi_u, lo_i, hi_i = resid.agg(F.min("user_id"), F.max("user_id"),
                                       F.min("movie_id"), F.max("movie_id")).first()
    fits = all(v is not None and 0 <= v <= INT32_MAX for v in (lo_u, hi_u, lo_i, hi_i))
    if fits:
        uidx = users.select("user_id", F.col("user_id").cast("int").alias("_u"))
        iidx = items.select("movie_id", F.col("movie_id").cast("int").alias("_i"))
        data = resid.select(F.col("user_id").cast("int").alias("_u"),
                            F.col("movie_id").cast("int").alias("_i"), "resid")
    else:
        uidx = cut_lineage(with_dense_index(resid.select("user_id").distinct(), ["user_id"],
                                            "_u", start=0)
                           .select("user_id", F.col("_u").cast("int").alias("_u")))
        iidx = cut_lineage(with_dense_index(resid.select("movie_id").distinct(), ["movie_id"],
                                            "_i", start=0)
                           .select("movie_id", F.col("_i").cast("int").alias("_i")))
        data = resid.join(uidx, "user_id").join(lookup(iidx), "movie_id").select("_u", "_i", "resid")
    return AlsInput(mu, users, items, cut_lineage(data), uidx, iidx)


def als_blocks(df: DataFrame) -> int:
    """User and item block count: one per core, within bounds that grow with the square root of the ratings.

    Every pair of blocks exchanges factors in each iteration, so the square of the count stays
    400 times below the number of ratings; and with few cores blocks must not become too large.
    """
    root = math.sqrt(df.count())
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(root / 100), min(cores, int(root / 20)))


def fit_als(prepared: AlsInput, rank: int = 100, max_iter: int = 20, reg: float = 0.02,
            seed: int = 42, blocks: int | None = None, materialise: bool = True) -> FactorModel:
    """ALS factors on prepared residuals; returns the full model (biases and factors).

    ALS partitions users and items into blocks and exchanges factor blocks each
    iteration. It checkpoints its state into the session's checkpoint folder after every
    one, because only then it removes the files of the exchanges before.
    ``materialise`` checkpoints the model tables; a model that is scored once and
    dropped (a grid point) skips it.
    """
    from pyspark.ml.recommendation import ALS

    n_blocks = blocks or als_blocks(prepared.data)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg * REG_SCALE, userCol="_u", itemCol="_i",
              ratingCol="resid", seed=seed, nonnegative=False, implicitPrefs=False,
              coldStartStrategy="nan", checkpointInterval=1,
              numUserBlocks=n_blocks, numItemBlocks=n_blocks)
    fitted = als.fit(prepared.data)
    uf = fitted.userFactors.select(F.col("id").alias("_u"),
                                   F.col("features").cast("array<double>").alias("factors"))
    itf = fitted.itemFactors.select(F.col("id").alias("_i"),
                                    F.col("features").cast("array<double>").alias("factors"))
    model_users = (prepared.users.select("user_id", "bias")
                   .join(prepared.user_index, "user_id").join(uf, "_u").drop("_u"))
    model_items = (prepared.items.select("movie_id", "bias")
                   .join(prepared.item_index, "movie_id").join(itf, "_i").drop("_i"))
    if materialise:
        model_users, model_items = cut_lineage(model_users), cut_lineage(model_items)
    return FactorModel(prepared.mu, model_users, model_items, rank)


def fit_factors(train: DataFrame, mu: float, users: DataFrame, items: DataFrame,
                rank: int = 100, max_iter: int = 20, reg: float = 0.02, seed: int = 42) -> FactorModel:
    """Latent factors by alternating least squares on the residuals of a bias model."""
    return fit_als(als_input(train, mu, users, items), rank, max_iter, reg, seed)


def train_model(train: DataFrame, rank: int = 100, max_iter: int = 20, reg: float = 0.02,
                seed: int = 42, bias_passes: int = 1, damping_scale: float = 1.0) -> FactorModel:
    """Biases (``bias_passes`` alternating passes) and then ALS factors on their residuals.

    ``damping_scale`` multiplies both bias dampings; a smaller value lets the
    biases follow the data more closely.
    """
    train = train.select("user_id", "movie_id", "rating")
    mu, users, items = fit_biases(train, bias_passes, ITEM_DAMPING * damping_scale,
                                  USER_DAMPING * damping_scale)
    return fit_factors(train, mu, users, items, rank, max_iter, reg, seed)


def bias_only(model: FactorModel) -> FactorModel:
    """The same model without its factors."""
    empty = F.array().cast("array<double>").alias("factors")
    return FactorModel(model.mu, model.users.select("user_id", "bias", empty),
                       model.items.select("movie_id", "bias", empty), 0)
