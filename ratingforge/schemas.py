"""Declared schemas of the raw inputs and of the warehouse tables."""

from pyspark.sql import types as T

RATINGS_RAW = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

MOVIES_RAW = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

LINKS_RAW = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
])

MOVIE_METADATA = T.StructType([
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("poster_path", T.StringType()),
])

TAGS_RAW = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ts", T.LongType()),
])

RATING_EVENTS = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("rated", T.ArrayType(T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]))),
    T.StructField("era", T.StringType()),
    T.StructField("mood", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

GENRE_PROXY = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("user_id", T.LongType()),
])

# The message body published on the rating topic.
RATING_EVENT_JSON = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

DIM_MOVIES = T.StructType([
    T.StructField("movie_key", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("genres", T.StringType()),
    T.StructField("tmdb_id", T.LongType()),
    T.StructField("imdb_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

DIM_USERS = T.StructType([
    T.StructField("user_key", T.LongType(), False),
    T.StructField("user_id", T.LongType(), False),
    T.StructField("created_at", T.TimestampNTZType()),
])

FACT_RATINGS = T.StructType([
    T.StructField("rating_id", T.LongType(), False),
    T.StructField("user_key", T.LongType(), False),
    T.StructField("movie_key", T.LongType(), False),
    T.StructField("rating", T.DecimalType(2, 1), False),
    T.StructField("ts", T.LongType()),
    T.StructField("rating_date", T.DateType()),
])

# Name of each raw input table and its declared schema.
RAW_TABLES = {
    "ratings_raw": RATINGS_RAW,
    "movies_raw": MOVIES_RAW,
    "links_raw": LINKS_RAW,
    "movie_metadata": MOVIE_METADATA,
    "tags_raw": TAGS_RAW,
    "rating_events": RATING_EVENTS,
    "profiles": PROFILES,
    "genre_proxy": GENRE_PROXY,
}
