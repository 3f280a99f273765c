"""Training-data preparation and model jobs over a folder of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.operators import model as mdl
from ratingforge.operators import prepare as prep
from ratingforge.operators import warehouse as wh
from ratingforge.plans.modelsql import BUCKET_SQL, clean_then, k_core_sql, scored_pairs, stand_in_ctes
from ratingforge.plans.sql import CLEAN_CTE, VALID_CTE, with_ctes
from ratingforge.session import work_dir
from ratingforge.sources.tables import RawTables


def _valid(t: RawTables) -> DataFrame:
    return wh.valid_ratings(t.ratings_raw, t.movies_raw)


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Drop missing and off-scale raw ratings, keep each pair's last rating."""
    return wh.clean_ratings(RawTables(spark, folder).ratings_raw)


CLEAN_RATINGS_SQL = with_ctes(CLEAN_CTE) + "\nSELECT user_id, movie_id, rating, ts FROM clean"


def k_core_filter(spark: SparkSession, folder: str, min_user: int = 20, min_item: int = 20,
                  max_iter: int = 10) -> DataFrame:
    """Prune users and movies with too few ratings, pass by pass."""
    t = RawTables(spark, folder)
    res = prep.k_core(wh.clean_ratings(t.ratings_raw).select(*prep.TRIPLE), min_user, min_item,
                      max_iter)
    return res.ratings.select("user_id", "movie_id", "rating",
                              F.lit(res.passes).cast("int").alias("passes"),
                              F.lit(res.converged).alias("converged"))


K_CORE_FILTER_SQL = clean_then(k_core_sql("clean", 20, 20, 10)) + """
SELECT user_id, movie_id, rating, CAST(passes AS INTEGER) AS passes, converged
FROM c10, kc_meta"""


def prepare(spark: SparkSession, folder: str) -> prep.PreparedRatings:
    t = RawTables(spark, folder)
    return prep.prepare_ratings(t.ratings_raw)


def write_mappings(prepared: prep.PreparedRatings, out_dir: str) -> None:
    """Write the id-to-index and index-to-id mappings of both sides and the cleaning funnel."""
    prepared.users.write.mode("errorifexists").parquet(os.path.join(out_dir, "user_index"))
    prepared.items.write.mode("errorifexists").parquet(os.path.join(out_dir, "item_index"))
    prepared.funnel().write.mode("errorifexists").parquet(os.path.join(out_dir, "funnel"))


def cleaning_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed by each preparation step, rows kept, users, items, sparsity and
    whether pruning converged, as one row."""
    return prepare(spark, folder).funnel()


CLEANING_FUNNEL_SQL = clean_then(k_core_sql("clean", 5, 5, 10)) + """,
raw AS (SELECT count(*) AS initial_rows,
               count(*) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
                                AND rating IS NOT NULL AND NOT isnan(rating)) AS present,
               count(*) FILTER (WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
                                AND rating IS NOT NULL AND NOT isnan(rating)
                                AND rating BETWEEN 0.5 AND 5.0) AS scaled
        FROM ratings_raw),
fin AS (SELECT count(*) AS final_rows, count(DISTINCT user_id) AS users,
               count(DISTINCT movie_id) AS items FROM c10)
SELECT initial_rows, initial_rows - present AS null_values, present - scaled AS invalid_ratings,
       scaled - (SELECT count(*) FROM c0) AS duplicates,
       (SELECT count(*) FROM c0) - final_rows AS cold_start, final_rows,
       100.0 * final_rows / initial_rows AS retention_pct, users, items,
       1.0 - final_rows / (users * items) AS sparsity, CAST(passes AS INTEGER) AS passes, converged
FROM raw, fin, kc_meta"""


def prepare_training_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, pruned and indexed training triples; the mappings are written alongside."""
    prepared = prepare(spark, folder)
    write_mappings(prepared, work_dir(spark, "mappings"))
    return prepared.ratings


_PREPARED_CTES = clean_then(k_core_sql("clean", 5, 5, 10))

PREPARE_TRAINING_RATINGS_SQL = _PREPARED_CTES + """
SELECT user_id, movie_id, rating,
       CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_idx,
       CAST(dense_rank() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS item_idx
FROM c10"""


def encode_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense zero-based indices of the training users and movies, written both ways."""
    prepared = prepare(spark, folder)
    write_mappings(prepared, work_dir(spark, "mappings"))
    return prep.id_mappings(prepared.users, prepared.items)


ENCODE_IDS_SQL = _PREPARED_CTES + """
SELECT 'user' AS side, user_id AS id,
       CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT user_id FROM c10)
UNION ALL
SELECT 'item', movie_id, CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER)
FROM (SELECT DISTINCT movie_id FROM c10)"""


def known_ids(spark: SparkSession, folder: str, users: int = 10, items: int = 20) -> DataFrame:
    """First user and movie ids of the training mappings, in index order."""
    prepared = prepare(spark, folder)
    u = prepared.users.orderBy("user_idx").limit(users).select(
        F.lit("user").alias("side"), F.col("user_idx").alias("idx"), F.col("user_id").alias("id"))
    i = prepared.items.orderBy("item_idx").limit(items).select(
        F.lit("item").alias("side"), F.col("item_idx").alias("idx"), F.col("movie_id").alias("id"))
    return u.unionByName(i)


KNOWN_IDS_SQL = _PREPARED_CTES + """
SELECT * FROM (SELECT 'user' AS side, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx,
                      user_id AS id FROM (SELECT DISTINCT user_id FROM c10)) WHERE idx < 10
UNION ALL
SELECT * FROM (SELECT 'item' AS side,
                      CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS idx,
                      movie_id AS id FROM (SELECT DISTINCT movie_id FROM c10)) WHERE idx < 20"""


def _fact_triples(t: RawTables) -> DataFrame:
    return _valid(t).select("user_id", "movie_id", "rating")


def sample_ratings(spark: SparkSession, folder: str, n: int = 1_000_000) -> DataFrame:
    """Uniform sample of exactly min(n, N) training triples."""
    return prep.sample_ratings(_fact_triples(RawTables(spark, folder)), n)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train/test split with exactly ceil(0.2 N) test rows."""
    return prep.train_test_split(_fact_triples(RawTables(spark, folder)), 0.2, 42)


def k_fold_assign(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Three shuffled, disjoint folds of the prepared training triples."""
    return prep.k_fold(prepare(spark, folder).ratings.select("user_id", "movie_id", "rating"),
                       k, 42)


def fit_biases(spark: SparkSession, folder: str, passes: int = 3) -> DataFrame:
    """Global mean and damped user and movie biases by alternating passes."""
    mu, users, items = mdl.fit_biases(_valid(RawTables(spark, folder)), passes)
    return mdl.model_table(mdl.FactorModel(mu, users, items, 0))


def _bias_passes_sql(passes: int) -> str:
    parts = [",\nmu AS (SELECT avg(rating) AS mu FROM valid)",
             ",\nbu0 AS (SELECT DISTINCT user_id, 0.0 AS b FROM valid)"]
    for k in range(1, passes + 1):
        parts.append(f""",
bi{k} AS (SELECT v.movie_id, sum(v.rating - mu - bu{k-1}.b) / (count(*) + 10) AS b
         FROM valid v JOIN bu{k-1} USING (user_id), mu GROUP BY v.movie_id, mu),
bu{k} AS (SELECT v.user_id, sum(v.rating - mu - bi{k}.b) / (count(*) + 15) AS b
         FROM valid v JOIN bi{k} USING (movie_id), mu GROUP BY v.user_id, mu)""")
    return "".join(parts)


FIT_BIASES_SQL = with_ctes(VALID_CTE) + _bias_passes_sql(3) + """
SELECT 'global' AS side, CAST(NULL AS BIGINT) AS id, mu AS bias FROM mu
UNION ALL SELECT 'user', user_id, b FROM bu3
UNION ALL SELECT 'item', movie_id, b FROM bi3"""


def stand_in(spark: SparkSession, folder: str, holdout: bool = False):
    """The stand-in model on valid ratings (training part only with ``holdout``)."""
    valid = _valid(RawTables(spark, folder))
    if holdout:
        train, test = mdl.holdout_split(valid)
        return mdl.stand_in_model(train), test
    return mdl.stand_in_model(valid), None


def _tag_pairs(t: RawTables) -> DataFrame:
    return t.tags_raw.select("user_id", "movie_id").distinct()


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Raw clipped model estimate for the distinct (user, movie) pairs of the tags file."""
    model, _ = stand_in(spark, folder)
    return mdl.score_pairs(model, _tag_pairs(RawTables(spark, folder))) \
        .select("user_id", "movie_id", "score")


_MODEL_ON_VALID = with_ctes(VALID_CTE) + stand_in_ctes("valid") + """,
pairs AS (SELECT DISTINCT user_id, movie_id FROM tags_raw)"""

SCORE_PAIRS_SQL = _MODEL_ON_VALID + f"""
SELECT user_id, movie_id, score FROM ({scored_pairs('pairs')})"""


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Served predictions (2 dp, 3.0 when unknown) for the pairs of the tags file."""
    model, _ = stand_in(spark, folder)
    return mdl.predict_ratings(model, _tag_pairs(RawTables(spark, folder))) \
        .select("user_id", "movie_id", "known", "predicted_rating")


PREDICT_RATINGS_SQL = _MODEL_ON_VALID + f"""
SELECT user_id, movie_id, user_known AND item_known AS known,
       CASE WHEN user_known AND item_known THEN round(score, 2) ELSE 3.0 END AS predicted_rating
FROM ({scored_pairs('pairs')})"""

_HOLDOUT = with_ctes(VALID_CTE) + f""",
split AS (SELECT *, {BUCKET_SQL} % 5 = 0 AS is_test FROM valid),
train AS (SELECT user_id, movie_id, rating FROM split WHERE NOT is_test),
test AS (SELECT user_id, movie_id, rating FROM split WHERE is_test)""" + stand_in_ctes("train")


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out RMSE and MAE of the raw estimate over all test rows."""
    model, test = stand_in(spark, folder, holdout=True)
    return mdl.evaluate(model, test)


EVALUATE_MODEL_SQL = _HOLDOUT + f"""
SELECT sqrt(avg((score - rating) * (score - rating))) AS rmse, avg(abs(score - rating)) AS mae,
       count(*) AS n_test
FROM ({scored_pairs('test')})"""


def evaluate_known_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out RMSE and MAE (4 dp) of the rounded served prediction over known pairs."""
    model, test = stand_in(spark, folder, holdout=True)
    return mdl.evaluate_known(model, test)


EVALUATE_KNOWN_PAIRS_SQL = _HOLDOUT + f"""
SELECT round(sqrt(avg((round(score, 2) - rating) * (round(score, 2) - rating))), 4) AS rmse,
       round(avg(abs(round(score, 2) - rating)), 4) AS mae, count(*) AS n_predictions
FROM ({scored_pairs('test')}) WHERE user_known AND item_known"""


def residuals_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins of hold-out errors."""
    model, test = stand_in(spark, folder, holdout=True)
    return mdl.residuals_histogram(model, test, bins)


RESIDUALS_HISTOGRAM_SQL = _HOLDOUT + f""",
vals AS (SELECT score - rating AS v FROM ({scored_pairs('test')})),
st AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n FROM vals),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT bin, lower, upper, n FROM (
  SELECT b.bin, st.lo + (b.bin - 1) * (st.hi - st.lo) / 50 AS lower,
         CASE WHEN b.bin = 50 THEN st.hi ELSE st.lo + b.bin * (st.hi - st.lo) / 50 END AS upper,
         (SELECT count(*) FROM vals
          WHERE least(floor((v - st.lo) / ((st.hi - st.lo) / 50)) + 1, 50) = b.bin) AS n
  FROM b, st WHERE st.hi > st.lo
  UNION ALL SELECT 1, st.lo, st.hi, st.n FROM st WHERE st.hi = st.lo)"""


def grade_model(spark: SparkSession, folder: str) -> DataFrame:
    """Quality grade of the hold-out RMSE."""
    return mdl.grade_model(evaluate_model(spark, folder))


GRADE_MODEL_SQL = f"""SELECT rmse, CASE WHEN rmse < 0.85 THEN 'excellent' WHEN rmse < 0.9 THEN 'very good'
       WHEN rmse < 1.0 THEN 'good' ELSE 'needs work' END AS grade
FROM ({EVALUATE_MODEL_SQL})"""


def validate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Publishing gate on the hold-out RMSE and MAE."""
    return mdl.validate_model(evaluate_model(spark, folder))


VALIDATE_MODEL_SQL = f"""SELECT rmse, mae, coalesce(rmse <= 1.0 AND mae <= 0.8 AND NOT isnan(rmse)
       AND NOT isnan(mae), false) AS passed
FROM ({EVALUATE_MODEL_SQL})"""



def fit_factors(spark: SparkSession, folder: str, rank: int = 100, max_iter: int = 20,
                reg: float = 0.02, seed: int = 42) -> DataFrame:
    """Latent factors of users and movies on the residuals of a one-pass bias model,
    fitted on the training part of the hold-out split."""
    train, _ = mdl.holdout_split(_valid(RawTables(spark, folder)))
    train = mdl.cut_lineage(train.select("user_id", "movie_id", "rating"))
    mu, users, items = mdl.fit_biases(train, passes=1)
    model = mdl.fit_factors(train, mu, users, items, rank, max_iter, reg, seed)
    return model.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"),
                              F.col("factors").cast("array<float>").alias("factors")) \
        .unionByName(model.items.select(F.lit("item").alias("side"), F.col("movie_id").alias("id"),
                                        F.col("factors").cast("array<float>").alias("factors")))


def prediction_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Per hold-out row: actual rating, the model's raw estimate and the error
    (estimate - actual), the pairs behind an actual-versus-predicted plot."""
    model, test = stand_in(spark, folder, holdout=True)
    return mdl.residuals(model, test)


PREDICTION_RESIDUALS_SQL = _HOLDOUT + f"""
SELECT user_id, movie_id, rating, score, score - rating AS err FROM ({scored_pairs('test')})"""
