"""Warehouse jobs: build the star schema from the raw files, check it, summarise it."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.functions.columns import rating_date
from ratingforge.operators import profiling as prof
from ratingforge.operators import warehouse as wh
from ratingforge.operators.keys import with_dense_index
from ratingforge.plans.sql import CATALOGUE_CTE, RATING_DATE_SQL, VALID_CTE, with_ctes
from ratingforge.session import work_dir
from ratingforge.sources.tables import RawTables


def build_dim_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movie dimension: first line per movie id, filled genres, keys in file order."""
    return wh.build_dim_movies(RawTables(spark, folder).movies_raw)


# created_at is the load time, so it is left out of the comparison.
BUILD_DIM_MOVIES_SQL = with_ctes(CATALOGUE_CTE) + """
SELECT row_number() OVER (ORDER BY line_no) AS movie_key, movie_id, title, genres,
       CAST(NULL AS BIGINT) AS tmdb_id, CAST(NULL AS VARCHAR) AS imdb_id
FROM cat"""


def build_dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """User dimension: distinct raters keyed 1..U by ascending user id."""
    return wh.build_dim_users(RawTables(spark, folder).ratings_raw)


BUILD_DIM_USERS_SQL = """
SELECT row_number() OVER (ORDER BY user_id) AS user_key, user_id
FROM (SELECT DISTINCT user_id FROM ratings_raw WHERE user_id IS NOT NULL)"""


def build_fact_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table with surrogate keys; ratings of unknown users or movies vanish."""
    t = RawTables(spark, folder)
    staged = wh.valid_ratings(t.ratings_raw, t.movies_raw)
    return wh.build_fact_ratings(staged, wh.build_dim_users(t.ratings_raw),
                                 wh.build_dim_movies(t.movies_raw))


_KEYS_CTES = with_ctes(CATALOGUE_CTE, VALID_CTE) + """,
dm AS (SELECT row_number() OVER (ORDER BY line_no) AS movie_key, movie_id FROM cat),
du AS (SELECT row_number() OVER (ORDER BY user_id) AS user_key, user_id
       FROM (SELECT DISTINCT user_id FROM ratings_raw WHERE user_id IS NOT NULL))"""

BUILD_FACT_RATINGS_SQL = _KEYS_CTES + f"""
SELECT row_number() OVER (ORDER BY du.user_key, dm.movie_key) AS rating_id,
       du.user_key, dm.movie_key, CAST(v.rating AS DECIMAL(2,1)) AS rating, v.ts,
       {RATING_DATE_SQL.replace('ts', 'v.ts')} AS rating_date
FROM valid v JOIN du USING (user_id) JOIN dm USING (movie_id)"""


@dataclass
class WarehouseLoad:
    """What a load wrote and reported."""

    out_dir: str
    dim_movies: DataFrame
    dim_users: DataFrame
    fact_ratings: DataFrame
    rejected: DataFrame
    violations: DataFrame
    totals: DataFrame


def load_star_schema(ratings_raw: DataFrame, movies_raw: DataFrame, out_dir: str,
                     loaded_at: dt.datetime | None = None) -> WarehouseLoad:
    """Load the raw ratings and movies into ``dim_movies``, ``dim_users`` and
    ``fact_ratings`` Parquet tables under ``out_dir``.

    The raw ratings are read once and stored as ``tagged_ratings``, each row with the reason
    to reject it, if any; all other tables come from there. Rule violations are counted and
    reported; rejected rows go to ``rejected_ratings``. The job stops before writing anything
    when the movie dimension cannot be built (a first line without a title).
    Each table is written once and read back, so later steps do not recompute it.
    """
    spark = ratings_raw.sparkSession
    loaded_at = loaded_at or dt.datetime.now()
    cat = wh.catalogue(movies_raw)
    if cat.where(F.col("title").isNull()).limit(1).count():
        raise ValueError("movie dimension cannot be built: a movie's first line has no title")
    paths = {name: os.path.join(out_dir, name) for name in
             ("dim_movies", "dim_users", "fact_ratings", "rejected_ratings", "tagged_ratings")}
    wh.tagged_ratings(ratings_raw, movies_raw).write.mode("errorifexists").parquet(paths["tagged_ratings"])
    tagged = spark.read.parquet(paths["tagged_ratings"])
    violations = wh.constraint_violations(tagged, movies_raw)
    wh.build_dim_movies(movies_raw, loaded_at).write.mode("errorifexists").parquet(paths["dim_movies"])
    wh.build_dim_users(tagged, loaded_at).write.mode("errorifexists").parquet(paths["dim_users"])
    dim_movies = spark.read.parquet(paths["dim_movies"])
    dim_users = spark.read.parquet(paths["dim_users"])
    wh.rejected_ratings(tagged).write.mode("errorifexists").parquet(paths["rejected_ratings"])
    staged = wh.keep_last_rating(tagged.where(F.col("reason").isNull()))
    wh.build_fact_ratings(staged, dim_users, dim_movies).write.mode("errorifexists") \
        .parquet(paths["fact_ratings"])
    fact = spark.read.parquet(paths["fact_ratings"])
    n_movies = dim_movies.count()
    n_users = dim_users.count()
    totals = prof.warehouse_summary(spark, n_movies, n_users,
                                    fact.select(F.col("rating").cast("double").alias("rating")))
    # The load report: rule violations found in the inputs and the totals loaded.
    violations.write.mode("errorifexists").parquet(os.path.join(out_dir, "report_violations"))
    totals.write.mode("errorifexists").parquet(os.path.join(out_dir, "report_totals"))
    return WarehouseLoad(out_dir, dim_movies, dim_users, fact,
                         spark.read.parquet(paths["rejected_ratings"]), violations, totals)


def open_warehouse(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dim_movies, dim_users, fact_ratings) of a loaded warehouse folder."""
    return tuple(spark.read.parquet(os.path.join(out_dir, n))
                 for n in ("dim_movies", "dim_users", "fact_ratings"))


def fact_with_ids(fact: DataFrame, dim_users: DataFrame, dim_movies: DataFrame) -> DataFrame:
    """Fact rows with their natural ids next to the keys."""
    return (fact.join(dim_users.select("user_key", "user_id"), "user_key")
            .join(dim_movies.select("movie_key", "movie_id"), "movie_key")
            .select("rating_id", "user_id", "movie_id", "user_key", "movie_key", "rating", "ts",
                    "rating_date"))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw files into a star schema and return the written fact table."""
    t = RawTables(spark, folder)
    load = load_star_schema(t.ratings_raw, t.movies_raw, work_dir(spark, "warehouse"))
    return fact_with_ids(load.fact_ratings, load.dim_users, load.dim_movies)


LOAD_WAREHOUSE_SQL = _KEYS_CTES + f"""
SELECT row_number() OVER (ORDER BY du.user_key, dm.movie_key) AS rating_id,
       v.user_id, v.movie_id, du.user_key, dm.movie_key,
       CAST(v.rating AS DECIMAL(2,1)) AS rating, v.ts,
       {RATING_DATE_SQL.replace('ts', 'v.ts')} AS rating_date
FROM valid v JOIN du USING (user_id) JOIN dm USING (movie_id)"""


def incremental_load(existing_dir: str, ratings_batch: DataFrame, movies_batch: DataFrame,
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load a further batch into the warehouse at ``existing_dir``, insert-if-absent.

    Existing dimension rows and fact pairs keep their rows and keys; new movies
    get keys after the current maximum in line order, new users in ascending
    user_id, new fact rows rating ids after the current maximum. Only absent
    rows are appended, so loading the same batch again changes nothing.
    Returns the whole fact table with natural ids.
    """
    spark = ratings_batch.sparkSession
    loaded_at = loaded_at or dt.datetime.now()
    dim_movies, dim_users, fact = open_warehouse(spark, existing_dir)
    new_movies = wh.append_dim_movies(dim_movies, movies_batch, loaded_at)
    new_users = wh.append_dim_users(dim_users, ratings_batch, loaded_at)
    new_movies.write.mode("append").parquet(os.path.join(existing_dir, "dim_movies"))
    new_users.write.mode("append").parquet(os.path.join(existing_dir, "dim_users"))
    dim_movies, dim_users, fact = open_warehouse(spark, existing_dir)
    staged = wh.drop_invalid(ratings_batch).join(dim_movies.select("movie_id"), "movie_id",
                                                 "left_semi")
    staged = wh.keep_last_rating(staged)
    keyed = (staged.join(dim_users.select("user_id", "user_key"), "user_id")
             .join(dim_movies.select("movie_id", "movie_key"), "movie_id"))
    absent = keyed.join(fact.select("user_key", "movie_key"), ["user_key", "movie_key"],
                        "left_anti")
    max_id = fact.agg(F.max("rating_id")).first()[0] or 0
    added = with_dense_index(absent, ["user_key", "movie_key"], "rating_id", start=int(max_id) + 1)
    added.select("rating_id", "user_key", "movie_key", wh.as_fact_rating("rating").alias("rating"),
                 "ts", rating_date("ts").alias("rating_date")) \
        .write.mode("append").parquet(os.path.join(existing_dir, "fact_ratings"))
    dim_movies, dim_users, fact = open_warehouse(spark, existing_dir)
    return fact_with_ids(fact, dim_users, dim_movies)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each warehouse rule in the raw inputs before loading."""
    t = RawTables(spark, folder)
    return wh.constraint_violations(wh.tagged_ratings(t.ratings_raw, t.movies_raw), t.movies_raw)


CONSTRAINT_VIOLATIONS_SQL = """
WITH c AS (
  SELECT 'rating_not_null' AS rule, (SELECT count(*) FROM ratings_raw WHERE rating IS NULL) AS v
  UNION ALL SELECT 'rating_range', (SELECT count(*) FROM ratings_raw WHERE rating IS NOT NULL
                                    AND (isnan(rating) OR rating < 0.5 OR rating > 5.0))
  UNION ALL SELECT 'user_not_null', (SELECT count(*) FROM ratings_raw WHERE user_id IS NULL)
  UNION ALL SELECT 'movie_not_null', (SELECT count(*) FROM ratings_raw WHERE movie_id IS NULL)
  UNION ALL SELECT 'movie_fk', (SELECT count(*) FROM ratings_raw WHERE movie_id IS NOT NULL
                                AND movie_id NOT IN (SELECT movie_id FROM movies_raw))
  UNION ALL SELECT 'rating_unique', (SELECT coalesce(sum(n - 1), 0) FROM (
      SELECT count(*) AS n FROM ratings_raw WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
      GROUP BY user_id, movie_id))
  UNION ALL SELECT 'movie_unique', (SELECT coalesce(sum(n - 1), 0) FROM (
      SELECT count(*) AS n FROM movies_raw GROUP BY movie_id))
  UNION ALL SELECT 'title_not_null', (SELECT count(*) FROM movies_raw WHERE title IS NULL)
  UNION ALL SELECT 'title_length', (SELECT count(*) FROM movies_raw WHERE length(title) > 255))
SELECT rule, CAST(v AS BIGINT) AS violations, (SELECT max(v) FROM c) = 0 AS load_ok FROM c"""


def warehouse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals after a load: table counts and mean, minimum and maximum rating."""
    t = RawTables(spark, folder)
    n_movies = wh.catalogue_ids(t.movies_raw).count()
    n_users = t.ratings_raw.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    return prof.warehouse_summary(spark, n_movies, n_users,
                                  wh.valid_ratings(t.ratings_raw, t.movies_raw))


WAREHOUSE_SUMMARY_SQL = with_ctes(VALID_CTE) + """
SELECT (SELECT count(DISTINCT movie_id) FROM movies_raw) AS n_movies,
       (SELECT count(DISTINCT user_id) FROM ratings_raw) AS n_users,
       count(*) AS n_ratings, round(avg(CAST(rating AS DECIMAL(2,1))), 2) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid"""


def ratings_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table read back as natural-id triples for training."""
    t = RawTables(spark, folder)
    dim_movies = wh.build_dim_movies(t.movies_raw)
    dim_users = wh.build_dim_users(t.ratings_raw)
    fact = wh.build_fact_ratings(wh.valid_ratings(t.ratings_raw, t.movies_raw), dim_users,
                                 dim_movies)
    return wh.ratings_with_ids(fact, dim_users, dim_movies)


RATINGS_WITH_IDS_SQL = with_ctes(VALID_CTE) + """
SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating FROM valid"""
