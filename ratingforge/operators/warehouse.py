"""Star-schema build: catalogue, valid ratings, dimensions and the fact table.

The rules follow the warehouse DDL: a movie's first line in the movies file is
authoritative, a rating must be present, not NaN and on the 0.5..5.0 scale, and
there is one fact row per (user, movie) - the latest rating, ties to the larger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingforge.functions.columns import is_valid_rating, rating_date
from ratingforge.operators.common import lookup
from ratingforge.operators.keys import append_keys, with_dense_index

NO_GENRES = "(no genres listed)"


def catalogue(movies_raw: DataFrame, fill_genres: bool = True) -> DataFrame:
    """One row per movie_id: title and genres of its line with the smallest line_no.

    ``fill_genres`` replaces null genres with ``(no genres listed)``, as the loader does.
    Columns: movie_id, line_no, title, genres.
    """
    first = (movies_raw.where(F.col("movie_id").isNotNull())
             .groupBy("movie_id")
             .agg(F.min(F.struct("line_no", "title", "genres")).alias("f")))
    genres = F.col("f.genres")
    if fill_genres:
        genres = F.coalesce(genres, F.lit(NO_GENRES))
    return first.select("movie_id", F.col("f.line_no").alias("line_no"),
                        F.col("f.title").alias("title"), genres.alias("genres"))


def catalogue_ids(movies_raw: DataFrame) -> DataFrame:
    """Distinct catalogue movie ids."""
    return movies_raw.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()


# Doubles from 0.5 to 5.0 are whole multiples of 2^-53, so times 2^53 they are whole
# numbers of at most 17 digits.
_RATING_UNITS = float(1 << 53)
_RATING_DIGITS = 17


def last_rating_key(ts: str = "ts", rating: str = "rating") -> Column:
    """"Latest, then larger rating" as one whole number, exact for any ts and rating on the scale."""
    return (F.col(ts).cast("decimal(19,0)") * F.lit(10 ** _RATING_DIGITS).cast("decimal(18,0)")
            + (F.col(rating) * F.lit(_RATING_UNITS)).cast("long").cast("decimal(19,0)"))


def keep_last_rating(df: DataFrame, keys: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Per key, the row with the largest ts, ties to the larger rating.

    A hash aggregate with map-side combining (``max_by`` over a fixed-width key),
    not a window or a sort, so a pair that repeats many times never gathers in
    one task. Few pairs repeat, so combining holds nearly all rows of a task in memory; files
    of ratings are compressed well and a part of one may hold very many rows, so they are dealt
    into parts of bounded size first. Ratings must already be on the scale.
    """
    order = last_rating_key()
    return (df.select(*keys, "rating", "ts").hint("rebalance", *keys, "ts").groupBy(*keys)
            .agg(F.max_by("rating", order).alias("rating"), F.max("ts").alias("ts"))
            .select(*keys, "rating", "ts"))


def drop_invalid(ratings_raw: DataFrame) -> DataFrame:
    """Rows with both ids and a present, non-NaN rating inside 0.5..5.0."""
    return ratings_raw.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                             & is_valid_rating("rating"))


def clean_ratings(ratings_raw: DataFrame) -> DataFrame:
    """Drop missing and out-of-scale rows first, then keep each pair's last rating.

    An invalid later rating therefore never displaces a valid earlier one. The
    catalogue is not consulted. Columns: user_id, movie_id, rating, ts.
    """
    return keep_last_rating(drop_invalid(ratings_raw))


def valid_ratings(ratings_raw: DataFrame, movies_raw: DataFrame) -> DataFrame:
    """Ratings that the warehouse accepts: ``clean_ratings`` of movies in the catalogue.

    The catalogue filter runs before the per-pair aggregation, so rows of unknown
    movies are not shuffled.
    """
    kept = drop_invalid(ratings_raw).join(lookup(catalogue_ids(movies_raw)), "movie_id", "left_semi")
    return keep_last_rating(kept)


def build_dim_movies(movies_raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Movie dimension: catalogue rows keyed 1..M in order of their first line."""
    stamp = F.lit(loaded_at or dt.datetime.now()).cast("timestamp_ntz")
    cat = catalogue(movies_raw)
    keyed = with_dense_index(cat, ["line_no"], "movie_key", start=1)
    return keyed.select(
        "movie_key", "movie_id", "title", "genres",
        F.lit(None).cast("bigint").alias("tmdb_id"),
        F.lit(None).cast("string").alias("imdb_id"),
        stamp.alias("created_at"))


def build_dim_users(ratings_raw: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """User dimension: distinct non-null raters keyed 1..U in ascending user_id."""
    stamp = F.lit(loaded_at or dt.datetime.now()).cast("timestamp_ntz")
    users = ratings_raw.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    keyed = with_dense_index(users, ["user_id"], "user_key", start=1)
    return keyed.select("user_key", "user_id", stamp.alias("created_at"))


def as_fact_rating(rating: str | Column = "rating") -> Column:
    return F.col(rating).cast("decimal(2,1)") if isinstance(rating, str) else rating.cast("decimal(2,1)")


def build_fact_ratings(staged: DataFrame, dim_users: DataFrame, dim_movies: DataFrame,
                       keep_ids: bool = False) -> DataFrame:
    """Swap natural ids for surrogate keys; rows of unknown users or movies vanish.

    ``staged`` holds one row per (user_id, movie_id). rating_id numbers the rows
    1..N in (user_key, movie_key) order. With ``keep_ids`` the natural ids stay
    as columns.
    """
    joined = (staged
              .join(dim_users.select("user_id", "user_key"), "user_id")
              .join(lookup(dim_movies.select("movie_id", "movie_key")), "movie_id"))
    keyed = with_dense_index(joined, ["user_key", "movie_key"], "rating_id", start=1)
    cols = ["rating_id"] + (["user_id", "movie_id"] if keep_ids else []) + [
        "user_key", "movie_key", as_fact_rating("rating").alias("rating"), "ts",
        rating_date("ts").alias("rating_date")]
    return keyed.select(*cols)


def ratings_with_ids(fact: DataFrame, dim_users: DataFrame, dim_movies: DataFrame) -> DataFrame:
    """The fact table as natural-id triples (user_id, movie_id, rating as double)."""
    return (fact.join(dim_users.select("user_key", "user_id"), "user_key")
            .join(lookup(dim_movies.select("movie_key", "movie_id")), "movie_key")
            .select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")))


def insert_if_absent(existing: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``existing`` (the existing row wins)."""
    return new.join(existing.select(*keys), keys, "left_anti")


def append_dim_users(dim_users: DataFrame, ratings_raw: DataFrame,
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    """New users of a batch, keyed after the current maximum in ascending user_id."""
    stamp = F.lit(loaded_at or dt.datetime.now()).cast("timestamp_ntz")
    users = ratings_raw.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    added = append_keys(dim_users, users, "user_id", "user_key", ["user_id"])
    return added.select("user_key", "user_id", stamp.alias("created_at"))


def append_dim_movies(dim_movies: DataFrame, movies_raw: DataFrame,
                      loaded_at: dt.datetime | None = None) -> DataFrame:
    """New catalogue movies of a batch, keyed after the current maximum in line order."""
    stamp = F.lit(loaded_at or dt.datetime.now()).cast("timestamp_ntz")
    added = append_keys(dim_movies, catalogue(movies_raw), "movie_id", "movie_key", ["line_no"])
    return added.select(
        "movie_key", "movie_id", "title", "genres",
        F.lit(None).cast("bigint").alias("tmdb_id"),
        F.lit(None).cast("string").alias("imdb_id"),
        stamp.alias("created_at"))


# Names of the warehouse rules checked before a load, in report order.
RULES = ("rating_not_null", "rating_range", "user_not_null", "movie_not_null", "movie_fk",
         "rating_unique", "movie_unique", "title_not_null", "title_length")
TITLE_MAX_CHARS = 255


def tagged_ratings(ratings_raw: DataFrame, movies_raw: DataFrame) -> DataFrame:
    """Every raw rating row with ``known`` (its movie is in the catalogue) and the first ``reason``
    to reject it: missing_field, bad_rating or unknown_movie; null for a row that can be loaded."""
    r = F.col("rating")
    reason = (F.when(F.col("user_id").isNull() | F.col("movie_id").isNull() | r.isNull(), F.lit("missing_field"))
              .when(~is_valid_rating(r), F.lit("bad_rating")).when(~F.col("known"), F.lit("unknown_movie")))
    ids = catalogue_ids(movies_raw).withColumn("_known", F.lit(True))
    return ratings_raw.select("user_id", "movie_id", "rating", "ts").join(ids, "movie_id", "left") \
        .withColumn("known", F.col("_known").isNotNull()).drop("_known").withColumn("reason", reason)


def constraint_violations(tagged: DataFrame, movies_raw: DataFrame) -> DataFrame:
    """Rows of the raw inputs that would break each warehouse rule, one row per rule.
    ``tagged`` holds the ratings, see ``tagged_ratings``.

    Every count is a single aggregate; the foreign-key count is an anti-join on
    the distinct catalogue ids; uniqueness counts rows beyond the first per key.
    ``load_ok`` is true only when every count is zero.
    """
    spark = tagged.sparkSession
    r = F.col("rating")
    base = tagged.agg(
        F.count_if(r.isNull()).alias("rating_not_null"),
        F.count_if(r.isNotNull() & (F.isnan(r) | (r < 0.5) | (r > 5.0))).alias("rating_range"),
        F.count_if(F.col("user_id").isNull()).alias("user_not_null"),
        F.count_if(F.col("movie_id").isNull()).alias("movie_not_null"),
        F.count_if(F.col("movie_id").isNotNull() & ~F.col("known")).alias("movie_fk")
    ).first()
    fk = base["movie_fk"]
    pairs = tagged.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()) \
        .groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]
    movies = movies_raw.agg(
        F.count_if(F.col("title").isNull()).alias("title_not_null"),
        F.count_if(F.char_length("title") > TITLE_MAX_CHARS).alias("title_length")).first()
    movie_dups = movies_raw.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")) \
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]
    counts = {
        "rating_not_null": base["rating_not_null"], "rating_range": base["rating_range"],
        "user_not_null": base["user_not_null"], "movie_not_null": base["movie_not_null"],
        "movie_fk": fk, "rating_unique": pairs, "movie_unique": movie_dups,
        "title_not_null": movies["title_not_null"], "title_length": movies["title_length"],
    }
    ok = all(int(counts[k]) == 0 for k in RULES)
    return spark.createDataFrame([(k, int(counts[k]), ok) for k in RULES],
                                 "rule string, violations bigint, load_ok boolean")


def rejected_ratings(tagged: DataFrame) -> DataFrame:
    """The rating rows that the load rejects, with the first failing reason."""
    return tagged.where(F.col("reason").isNotNull()).select("user_id", "movie_id", "rating", "ts", "reason")
