"""Statistics and data-quality jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.operators import profiling as prof
from ratingforge.operators import warehouse as wh
from ratingforge.plans.sql import CATALOGUE_CTE, RATING_DATE_SQL, VALID_CTE, with_ctes
from ratingforge.schemas import RAW_TABLES
from ratingforge.sources.tables import RawTables, read_table


def _valid(t: RawTables) -> DataFrame:
    return wh.valid_ratings(t.ratings_raw, t.movies_raw)


def user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: number of ratings, average rating, first and last rating dates."""
    t = RawTables(spark, folder)
    users = t.ratings_raw.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return prof.user_stats(_valid(t), users)


USER_STATS_SQL = with_ctes(VALID_CTE) + f"""
SELECT u.user_id, coalesce(s.total_ratings, 0) AS total_ratings, s.avg_rating,
       s.first_rating, s.last_rating
FROM (SELECT DISTINCT user_id FROM ratings_raw WHERE user_id IS NOT NULL) u
LEFT JOIN (SELECT user_id, count(*) AS total_ratings,
                  round(avg(CAST(rating AS DECIMAL(2,1))), 2) AS avg_rating,
                  min({RATING_DATE_SQL}) AS first_rating, max({RATING_DATE_SQL}) AS last_rating
           FROM valid GROUP BY user_id) s USING (user_id)"""


def movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue movie: title, genres, count, average and first/last rating dates."""
    t = RawTables(spark, folder)
    return prof.movie_stats(_valid(t), wh.catalogue(t.movies_raw))


MOVIE_STATS_SQL = with_ctes(CATALOGUE_CTE, VALID_CTE) + f"""
SELECT c.movie_id, c.title, c.genres, coalesce(s.total_ratings, 0) AS total_ratings,
       s.avg_rating, s.first_rating, s.last_rating
FROM cat c
LEFT JOIN (SELECT movie_id, count(*) AS total_ratings,
                  round(avg(CAST(rating AS DECIMAL(2,1))), 2) AS avg_rating,
                  min({RATING_DATE_SQL}) AS first_rating, max({RATING_DATE_SQL}) AS last_rating
           FROM valid GROUP BY movie_id) s USING (movie_id)"""


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, average, minimum and maximum rating of each rated movie."""
    return prof.movie_rating_summary(_valid(RawTables(spark, folder)))


MOVIE_RATING_SUMMARY_SQL = with_ctes(VALID_CTE) + """
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM valid GROUP BY movie_id"""


def matrix_density(spark: SparkSession, folder: str) -> DataFrame:
    """Size and sparsity of the user-by-movie rating matrix."""
    return prof.matrix_density(_valid(RawTables(spark, folder)))


MATRIX_DENSITY_SQL = with_ctes(VALID_CTE) + """
SELECT n_users, n_items, n_ratings, n_users * n_items AS cells,
       100.0 * n_ratings / nullif(n_users * n_items, 0) AS density_pct,
       1.0 - n_ratings / nullif(n_users * n_items, 0) AS sparsity,
       n_ratings / nullif(n_users, 0) AS ratings_per_user,
       n_ratings / nullif(n_items, 0) AS ratings_per_item
FROM (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_items,
             count(*) AS n_ratings FROM valid)"""


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value count and percent per column of the raw ratings."""
    return prof.null_profile(RawTables(spark, folder).ratings_raw)


NULL_PROFILE_SQL = """
WITH n AS (SELECT count(*) AS n FROM ratings_raw),
m AS (
  SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS n_missing
  FROM ratings_raw
  UNION ALL SELECT 'movie_id', count(*) FILTER (WHERE movie_id IS NULL) FROM ratings_raw
  UNION ALL SELECT 'rating', count(*) FILTER (WHERE rating IS NULL OR isnan(rating))
  FROM ratings_raw
  UNION ALL SELECT 'ts', count(*) FILTER (WHERE ts IS NULL) FROM ratings_raw)
SELECT column_name, n_missing,
       CASE WHEN n > 0 THEN round(100.0 * n_missing / n, 2) END AS pct_missing
FROM m, n"""


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-row repeats in the raw ratings beyond each first occurrence."""
    return prof.duplicate_count(RawTables(spark, folder).ratings_raw)


DUPLICATE_COUNT_SQL = """
SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates
FROM (SELECT count(*) AS n FROM ratings_raw GROUP BY user_id, movie_id, rating, ts)"""


def out_of_range_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ratings outside the half-star scale bounds."""
    return prof.out_of_range_count(RawTables(spark, folder).ratings_raw)


OUT_OF_RANGE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)
                        AND (rating < 0.5 OR rating > 5.0)) AS out_of_range
FROM ratings_raw"""


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies that no valid rating refers to."""
    t = RawTables(spark, folder)
    rated = wh.drop_invalid(t.ratings_raw).select("movie_id")
    return prof.unrated_movies(wh.catalogue(t.movies_raw), rated)


UNRATED_MOVIES_SQL = with_ctes(CATALOGUE_CTE) + """,
un AS (SELECT movie_id, title FROM cat WHERE movie_id NOT IN (
         SELECT movie_id FROM ratings_raw
         WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
           AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0))
SELECT movie_id, title, (SELECT count(*) FROM un) AS n_unrated FROM un"""


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each distinct valid rating value, ascending."""
    return prof.rating_distribution(_valid(RawTables(spark, folder)))


RATING_DISTRIBUTION_SQL = with_ctes(VALID_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY rating) AS INTEGER) AS pos, rating, n,
       round(100.0 * n / (SELECT count(*) FROM valid), 2) AS pct
FROM (SELECT rating, count(*) AS n FROM valid GROUP BY rating)"""


def _histogram_sql(values_cte: str, bins: int) -> str:
    return values_cte + f""",
st AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n FROM vals),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {bins} + 1))
SELECT bin, lower, upper, n FROM (
  SELECT b.bin, st.lo + (b.bin - 1) * (st.hi - st.lo) / {bins} AS lower,
         CASE WHEN b.bin = {bins} THEN st.hi ELSE st.lo + b.bin * (st.hi - st.lo) / {bins} END AS upper,
         (SELECT count(*) FROM vals
          WHERE least(floor((v - st.lo) / ((st.hi - st.lo) / {bins})) + 1, {bins}) = b.bin) AS n
  FROM b, st WHERE st.hi > st.lo
  UNION ALL
  SELECT 1, st.lo, st.hi, st.n FROM st WHERE st.hi = st.lo)"""


def rating_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of valid rating values, empty bins kept."""
    return prof.histogram(_valid(RawTables(spark, folder)), "rating", bins)


RATING_HISTOGRAM_SQL = _histogram_sql(
    with_ctes(VALID_CTE) + ", vals AS (SELECT CAST(rating AS DOUBLE) AS v FROM valid)", 10)


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per user and per movie: entities and the min, mean and max count."""
    return prof.activity_summary(_valid(RawTables(spark, folder)))


ACTIVITY_SUMMARY_SQL = with_ctes(VALID_CTE) + """
SELECT 'user' AS side, count(*) AS n_entities, min(n) AS min_count, avg(n) AS mean_count,
       max(n) AS max_count FROM (SELECT user_id, count(*) AS n FROM valid GROUP BY user_id)
UNION ALL
SELECT 'movie', count(*), min(n), avg(n), max(n)
FROM (SELECT movie_id, count(*) AS n FROM valid GROUP BY movie_id)"""


def activity_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the number of valid ratings per user, empty bins kept."""
    counts = prof.entity_counts(_valid(RawTables(spark, folder)), "user_id")
    return prof.histogram(counts, "n", bins)


ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    with_ctes(VALID_CTE) + ", vals AS (SELECT CAST(count(*) AS DOUBLE) AS v FROM valid "
    "GROUP BY user_id)", 50)


def genre_frequency(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Most frequent genre tokens with their share of catalogue movies."""
    return prof.genre_frequency(wh.catalogue(RawTables(spark, folder).movies_raw), k)


GENRE_FREQUENCY_SQL = with_ctes(CATALOGUE_CTE) + """,
tok AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM cat),
per AS (SELECT genre, count(*) AS n_movies FROM tok WHERE genre <> '' GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY n_movies DESC, genre) AS INTEGER) AS pos, genre,
       n_movies, round(100.0 * n_movies / (SELECT count(*) FROM cat), 2) AS pct_movies,
       (SELECT count(*) FROM per) AS n_distinct
FROM per ORDER BY n_movies DESC, genre LIMIT 10"""


def genre_combinations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Most common whole genre strings in the catalogue."""
    return prof.genre_combinations(wh.catalogue(RawTables(spark, folder).movies_raw), k)


GENRE_COMBINATIONS_SQL = with_ctes(CATALOGUE_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY n_movies DESC, genres) AS INTEGER) AS pos, genres,
       n_movies
FROM (SELECT genres, count(*) AS n_movies FROM cat GROUP BY genres)
ORDER BY n_movies DESC, genres LIMIT 5"""


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Number of valid ratings per calendar month."""
    return prof.monthly_volume(_valid(RawTables(spark, folder)))


MONTHLY_VOLUME_SQL = with_ctes(VALID_CTE) + """
SELECT strftime(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER), '%Y-%m') AS month,
       count(*) AS n_ratings
FROM valid GROUP BY month"""


def rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per cell of the first 50 users by the first 50 movies."""
    return prof.rating_matrix(RawTables(spark, folder).ratings_raw)


RATING_MATRIX_SQL = """
WITH r AS (SELECT * FROM ratings_raw WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
           AND rating IS NOT NULL AND NOT isnan(rating)),
u AS (SELECT DISTINCT user_id FROM r ORDER BY user_id LIMIT 50),
m AS (SELECT DISTINCT movie_id FROM r ORDER BY movie_id LIMIT 50)
SELECT user_id, movie_id, avg(rating) AS mean_rating FROM r
WHERE user_id IN (SELECT user_id FROM u) AND movie_id IN (SELECT movie_id FROM m)
GROUP BY user_id, movie_id"""


def describe_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptive statistics of every numeric column of the raw ratings."""
    return prof.describe(RawTables(spark, folder).ratings_raw, ["user_id", "movie_id", "rating", "ts"])


def _describe_sql(col: str, expr: str) -> str:
    return f"""SELECT '{col}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM ratings_raw)"""


DESCRIBE_RATINGS_SQL = "\nUNION ALL\n".join([
    _describe_sql("user_id", "user_id"), _describe_sql("movie_id", "movie_id"),
    _describe_sql("rating", "CASE WHEN NOT isnan(rating) THEN rating END"),
    _describe_sql("ts", "ts")])


def rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline numbers of the valid ratings."""
    return prof.rating_summary(_valid(RawTables(spark, folder)))


RATING_SUMMARY_SQL = with_ctes(VALID_CTE) + """
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean,
       quantile_cont(rating, 0.5) AS median, stddev_samp(rating) AS std
FROM valid"""


def user_box_stats(spark: SparkSession, folder: str, users: int = 100) -> DataFrame:
    """Box-plot numbers of the ratings of the first 100 users."""
    return prof.user_box_stats(_valid(RawTables(spark, folder)), users)


USER_BOX_STATS_SQL = with_ctes(VALID_CTE) + """,
u AS (SELECT DISTINCT user_id FROM valid ORDER BY user_id LIMIT 100),
r AS (SELECT user_id, rating FROM valid WHERE user_id IN (SELECT user_id FROM u)),
q AS (SELECT user_id, count(*) AS n, quantile_cont(rating, 0.25) AS q1,
             quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3
      FROM r GROUP BY user_id)
SELECT q.user_id, q.n, q.q1, q.median, q.q3,
       min(r.rating) FILTER (WHERE r.rating >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(r.rating) FILTER (WHERE r.rating <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE r.rating < q.q1 - 1.5 * (q.q3 - q.q1)
                        OR r.rating > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN r USING (user_id) GROUP BY q.user_id, q.n, q.q1, q.median, q.q3"""


def movie_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Display fields per catalogue movie."""
    t = RawTables(spark, folder)
    return prof.movie_cards(wh.catalogue(t.movies_raw), wh.clean_ratings(t.ratings_raw),
                            t.links_raw, t.movie_metadata)


MOVIE_CARDS_SQL = with_ctes(CATALOGUE_CTE, VALID_CTE) + """
SELECT c.movie_id,
       CAST(nullif(regexp_extract(c.title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS release_year,
       CASE WHEN contains(c.title, '(')
            THEN regexp_replace(regexp_extract(c.title, '(?s)^(.*)\\(', 1), '^\\s+|\\s+$', '', 'g')
            ELSE c.title END AS clean_title,
       list_filter(string_split(c.genres, '|')[1:3], lambda x: x <> '') AS genre_list,
       CAST(floor(s.mean) AS INTEGER) AS stars,
       CASE WHEN length(md.overview) > 100 THEN substr(md.overview, 1, 100) || '...'
            ELSE md.overview END AS short_overview
FROM cat c
LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM clean GROUP BY movie_id) s USING (movie_id)
LEFT JOIN links_raw l ON l.movie_id = c.movie_id
LEFT JOIN movie_metadata md ON md.tmdb_id = l.tmdb_id"""


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users, movies and pairs of the raw ratings."""
    return prof.approx_distinct_counts(RawTables(spark, folder).ratings_raw)


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of ratings and of ratings per user."""
    return prof.approx_rating_quantiles(RawTables(spark, folder).ratings_raw)


def approx_popular_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-rated movies of the raw ratings with their counts."""
    return prof.approx_popular_movies(RawTables(spark, folder).ratings_raw)


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every input table with its number of columns and rows."""
    return prof.table_inventory(spark, {name: read_table(spark, folder, name)
                                        for name in RAW_TABLES})


TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM information_schema.columns "
    f"WHERE table_name = '{name}') AS INTEGER) AS n_columns, (SELECT count(*) FROM {name}) AS n_rows"
    for name in RAW_TABLES)


def profile_links_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values and repeated rows per column of the links and tags files."""
    t = RawTables(spark, folder)
    return prof.column_profile(spark, {"links_raw": t.links_raw, "tags_raw": t.tags_raw})


def _profile_sql(table: str, cols: list[str]) -> str:
    dup = (f"(SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n "
           f"FROM {table} GROUP BY {', '.join(cols)}))")
    parts = [f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_missing,
       round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) AS pct_missing,
       {dup} AS duplicate_rows FROM {table}""" for c in cols]
    return "\nUNION ALL\n".join(parts)


PROFILE_LINKS_TAGS_SQL = (_profile_sql("links_raw", ["movie_id", "imdb_id", "tmdb_id"])
                          + "\nUNION ALL\n"
                          + _profile_sql("tags_raw", ["user_id", "movie_id", "tag", "ts"]))


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-row quality printout of the raw ratings."""
    t = RawTables(spark, folder)
    return prof.data_quality_report(t.ratings_raw, t.movies_raw)


DATA_QUALITY_REPORT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS missing_user,
       count(*) FILTER (WHERE movie_id IS NULL) AS missing_movie,
       count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS missing_rating,
       count(*) FILTER (WHERE ts IS NULL) AS missing_ts,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM ratings_raw
        GROUP BY user_id, movie_id, rating, ts)) AS duplicate_rows,
       count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)
                        AND (rating < 0.5 OR rating > 5.0)) AS out_of_range,
       (SELECT count(DISTINCT movie_id) FROM movies_raw WHERE movie_id NOT IN
          (SELECT movie_id FROM ratings_raw WHERE rating IS NOT NULL AND movie_id IS NOT NULL))
         AS unrated_movies
FROM ratings_raw"""


def movie_activity_histogram(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of the number of valid ratings per movie, empty bins kept."""
    counts = prof.entity_counts(_valid(RawTables(spark, folder)), "movie_id")
    return prof.histogram(counts, "n", bins)


MOVIE_ACTIVITY_HISTOGRAM_SQL = _histogram_sql(
    with_ctes(VALID_CTE) + ", vals AS (SELECT CAST(count(*) AS DOUBLE) AS v FROM valid "
    "GROUP BY movie_id)", 50)
