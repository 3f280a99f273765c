"""Statistics and data-quality profiles of ratings and the catalogue.

Where an exploration notebook would draw a chart, these return the table
behind it. Global figures are single aggregates with map-side combining;
per-entity figures are grouped aggregates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingforge.functions.columns import (SCALE_MAX, SCALE_MIN, clean_title, genre_list,
                                          rating_date, release_year, short_text, stars,
                                          utc_time, year_month)
from ratingforge.operators.catalogue import genre_tokens
from ratingforge.operators.common import exact_mean_2dp, scalar, top_k
from ratingforge.session import cut_lineage


def _rating_stats(valid: DataFrame, key: str) -> DataFrame:
    dated = valid.withColumn("rating_date", rating_date("ts"))
    return dated.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_ratings"),
        exact_mean_2dp("rating").alias("avg_rating"),
        F.min("rating_date").alias("first_rating"),
        F.max("rating_date").alias("last_rating"))


def user_stats(valid: DataFrame, users: DataFrame) -> DataFrame:
    """Per user: total_ratings (0 when none), avg_rating (2 dp), first and last rating date."""
    stats = _rating_stats(valid, "user_id")
    return (users.select("user_id").join(stats, "user_id", "left")
            .select("user_id", F.coalesce("total_ratings", F.lit(0)).alias("total_ratings"),
                    "avg_rating", "first_rating", "last_rating"))


def movie_stats(valid: DataFrame, cat: DataFrame) -> DataFrame:
    """Per catalogue movie: title, genres, total_ratings (0 when none), avg_rating (2 dp),
    first and last rating date (null when unrated)."""
    stats = _rating_stats(valid, "movie_id")
    return (cat.select("movie_id", "title", "genres").join(stats, "movie_id", "left")
            .select("movie_id", "title", "genres",
                    F.coalesce("total_ratings", F.lit(0)).alias("total_ratings"),
                    "avg_rating", "first_rating", "last_rating"))


def movie_rating_summary(valid: DataFrame) -> DataFrame:
    """Count, unrounded average, minimum and maximum per rated movie."""
    return valid.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))


def warehouse_summary(spark: SparkSession, n_movies: int, n_users: int,
                      valid: DataFrame) -> DataFrame:
    """Load totals: table counts and the mean (2 dp), minimum and maximum fact rating."""
    stored = valid.withColumn("rating", F.col("rating").cast("decimal(2,1)"))  # as in the fact table
    row = stored.agg(F.count(F.lit(1)), exact_mean_2dp("rating"),
                     F.min("rating").cast("double"), F.max("rating").cast("double")).first()
    schema = ("n_movies bigint, n_users bigint, n_ratings bigint, avg_rating double, "
              "min_rating double, max_rating double")
    return spark.createDataFrame([(n_movies, n_users, row[0], row[1], row[2], row[3])], schema)


def matrix_density(valid: DataFrame) -> DataFrame:
    """Distinct users U and items I (exact), ratings N, cells U*I, density and sparsity."""
    agg = valid.agg(F.count_distinct("user_id").alias("n_users"),
                    F.count_distinct("movie_id").alias("n_items"),
                    F.count(F.lit(1)).alias("n_ratings"))
    cells = F.col("n_users") * F.col("n_items")
    fill = F.try_divide(F.col("n_ratings").cast("double"), cells.cast("double"))
    return agg.select(
        "n_users", "n_items", "n_ratings", cells.alias("cells"),
        (F.lit(100.0) * fill).alias("density_pct"), (F.lit(1.0) - fill).alias("sparsity"),
        F.try_divide(F.col("n_ratings").cast("double"), F.col("n_users").cast("double"))
        .alias("ratings_per_user"),
        F.try_divide(F.col("n_ratings").cast("double"), F.col("n_items").cast("double"))
        .alias("ratings_per_item"))


def _is_missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame) -> DataFrame:
    """Missing count and percent (2 dp) per column; NaN is missing in floating columns."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(_is_missing(df, c)).alias(c) for c in cols])
    stacked = agg.select("_n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in cols
    ])).alias("s"))
    return stacked.select(
        "s.column_name", "s.n_missing",
        F.when(F.col("_n") > 0, F.round(F.lit(100.0) * F.col("s.n_missing") / F.col("_n"), 2))
        .alias("pct_missing"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Whole-row repeats beyond each first occurrence; nulls and NaNs compare equal."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicates"))


def out_of_range_expr(rating: str = "rating"):
    r = F.col(rating)
    return r.isNotNull() & ~F.isnan(r) & ((r < SCALE_MIN) | (r > SCALE_MAX))


def out_of_range_count(ratings_raw: DataFrame) -> DataFrame:
    """Ratings below 0.5 or above 5.0; null and NaN are not counted."""
    return ratings_raw.agg(F.count_if(out_of_range_expr()).alias("out_of_range"))


def unrated_movies(cat: DataFrame, rated_movie_ids: DataFrame) -> DataFrame:
    """Catalogue movies without a valid rating, with their number on every row."""
    unrated = cat.join(rated_movie_ids.select("movie_id"), "movie_id", "left_anti") \
        .select("movie_id", "title")
    n = scalar(unrated.agg(F.count(F.lit(1))))
    return unrated.withColumn("n_unrated", F.lit(n).cast("bigint"))


def rating_distribution(valid: DataFrame) -> DataFrame:
    """Count and percent (2 dp) per distinct rating value, ascending."""
    counts = valid.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = scalar(valid.agg(F.count(F.lit(1))))
    w = Window.orderBy("rating")
    return counts.select(F.row_number().over(w).alias("pos"), "rating", "n",
                         F.round(F.lit(100.0) * F.col("n") / F.lit(total), 2).alias("pct"))


def histogram(values: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins kept.

    A constant column gives one bin holding every value. Columns: bin, lower, upper, n.
    """
    spark = values.sparkSession
    v = F.col(col).cast("double")
    lo, hi = values.agg(F.min(v), F.max(v)).first()
    schema = "bin int, lower double, upper double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        n = scalar(values.agg(F.count(v)))
        return spark.createDataFrame([(1, float(lo), float(hi), n)], schema)
    width = (hi - lo) / bins
    bucket = F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = values.where(v.isNotNull()).groupBy(bucket.alias("bin")) \
        .agg(F.count(F.lit(1)).alias("n"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = edges.select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("bin") == bins, F.lit(hi))
        .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"))
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n", F.lit(0)).alias("n"))


def entity_counts(valid: DataFrame, key: str) -> DataFrame:
    """Number of valid ratings per user (or movie) that has any."""
    return valid.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def activity_summary(valid: DataFrame) -> DataFrame:
    """Per side ('user', 'movie'): entities with ratings and the min, mean, max count."""
    def side(name: str, key: str) -> DataFrame:
        return entity_counts(valid, key).agg(
            F.lit(name).alias("side"), F.count(F.lit(1)).alias("n_entities"),
            F.min("n").alias("min_count"), F.avg("n").alias("mean_count"),
            F.max("n").alias("max_count"))
    return side("user", "user_id").unionByName(side("movie", "movie_id"))


def genre_frequency(cat: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` genre tokens by movies (ties by name), percent of movies (2 dp),
    and the number of distinct tokens on every row."""
    tokens = genre_tokens(cat)
    per_genre = tokens.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
    n_cat = scalar(cat.agg(F.count(F.lit(1))))
    n_distinct = scalar(per_genre.agg(F.count(F.lit(1))))
    top = top_k(per_genre, [F.col("n_movies").desc(), F.col("genre")], k)
    return top.select("pos", "genre", "n_movies",
                      F.round(F.lit(100.0) * F.col("n_movies") / F.lit(n_cat), 2)
                      .alias("pct_movies"),
                      F.lit(n_distinct).cast("bigint").alias("n_distinct"))


def genre_combinations(cat: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most common whole genres strings (ties by the string)."""
    per = cat.groupBy("genres").agg(F.count(F.lit(1)).alias("n_movies"))
    return top_k(per, [F.col("n_movies").desc(), F.col("genres")], k) \
        .select("pos", "genres", "n_movies")


def monthly_volume(valid: DataFrame) -> DataFrame:
    """Ratings per UTC month ``yyyy-MM``; months without ratings are absent."""
    return valid.groupBy(year_month("ts").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n_ratings"))


def rating_matrix(ratings_raw: DataFrame, users: int = 50, items: int = 50) -> DataFrame:
    """Mean rating per cell of the first ``users`` users by the first ``items`` movies (by id).

    Rows need both ids and a non-null, non-NaN rating; range is not checked and
    repeats are kept. Empty cells are absent. The id lists are bounded by the
    parameters, so broadcasting them is safe.
    """
    rows = ratings_raw.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                             & F.col("rating").isNotNull() & ~F.isnan("rating"))
    first_users = rows.select("user_id").distinct().orderBy("user_id").limit(users)
    first_items = rows.select("movie_id").distinct().orderBy("movie_id").limit(items)
    cells = (rows.join(F.broadcast(first_users), "user_id", "left_semi")
             .join(F.broadcast(first_items), "movie_id", "left_semi"))
    return cells.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("mean_rating"))


def _present(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def exact_quantiles(values: DataFrame, columns: list[str],
                    probs: tuple[float, ...]) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns with linear interpolation at p*(n-1).

    All columns are stacked as (column, value) pairs and counted. The distinct pairs
    are range-partitioned and their counts added up in order, which gives the ranks
    that each value takes; only the values at the needed ranks are fetched. So no task
    ever holds all distinct values of a column, and a frequent value is one row.
    """
    stacked = values.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("s")).select("s.c", "s.v").where(F.col("v").isNotNull())
    distinct = stacked.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["c"]: r["n"] for r in stacked.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    start, offset = {}, 0
    for c in sorted(counts):
        start[c] = offset
        offset += counts[c]
    wanted = set()
    for c, n in counts.items():
        for p in probs:
            pos = p * (n - 1)
            wanted.update({start[c] + int(math.floor(pos)), start[c] + int(math.ceil(pos))})
    at = {}
    if wanted:
        # Range bounds are sampled anew whenever the exchange runs, so its result is stored.
        parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ranged = cut_lineage(distinct.repartitionByRange(parts, "c", "v")
                             .withColumn("_part", F.spark_partition_id()))
        before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        offsets = ranged.groupBy("_part").agg(F.sum("n").alias("_rows")).select(
            "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
        within = F.sum("n").over(Window.partitionBy("_part").orderBy("c", "v"))
        ends = ranged.withColumn("_within", within).join(F.broadcast(offsets), "_part") \
            .select("v", "n", (F.col("_offset") + F.col("_within")).alias("end"))
        holds = F.exists(F.lit(sorted(wanted)), lambda r: (r < F.col("end")) & (r >= F.col("end") - F.col("n")))
        for row in ends.where(holds).collect():
            at.update({r: row["v"] for r in wanted if row["end"] - row["n"] <= r < row["end"]})
    out = {}
    for c in columns:
        n = counts.get(c, 0)
        qs = []
        for p in probs:
            if n == 0:
                qs.append(None)
                continue
            pos = p * (n - 1)
            lo, hi = int(math.floor(pos)), int(math.ceil(pos))
            a, b = at[start[c] + lo], at[start[c] + hi]
            qs.append(a + (b - a) * (pos - lo))
        out[c] = qs
    return out


QUARTILES = (0.25, 0.5, 0.75)


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: n, mean, sample std, min, exact interpolated quartiles, max.

    Nulls and NaN are skipped. Moments come from one aggregate over all columns;
    quartiles from ``exact_quantiles`` per column.
    """
    spark = df.sparkSession
    columns = columns or [f.name for f in df.schema.fields
                          if isinstance(f.dataType, T.NumericType)]
    present = df.select(*[_present(df, c).cast("double").alias(c) for c in columns])
    aggs = []
    for c in columns:
        aggs += [F.count(c), F.avg(c), F.stddev_samp(c), F.min(c), F.max(c)]
    moments = present.agg(*aggs).first()
    quartiles = exact_quantiles(present, columns, QUARTILES)
    rows = []
    for k, c in enumerate(columns):
        n, mean, std, lo, hi = moments[5 * k: 5 * k + 5]
        q1, med, q3 = quartiles[c]
        rows.append((c, n, mean, std, lo, q1, med, q3, hi))
    return spark.createDataFrame(rows, "column_name string, n bigint, mean double, std double, "
                                       "min double, q1 double, median double, q3 double, max double")


def rating_summary(valid: DataFrame) -> DataFrame:
    """Rows, exact distinct users and movies, mean, interpolated median and sample std.

    The distinct counts run as their own aggregates: mixing them with the median
    in one aggregate would copy every row once per distinct column.
    """
    spark = valid.sparkSession
    moments = valid.agg(F.count(F.lit(1)), F.avg("rating"),
                        F.percentile("rating", F.lit(0.5)), F.stddev_samp("rating")).first()
    n_users = valid.select("user_id").distinct().count()
    n_movies = valid.select("movie_id").distinct().count()
    return spark.createDataFrame(
        [(moments[0], n_users, n_movies, moments[1], moments[2], moments[3])],
        "n_ratings bigint, n_users bigint, n_movies bigint, mean double, median double, std double")


def user_box_stats(valid: DataFrame, users: int = 100) -> DataFrame:
    """Box-plot numbers of the ratings of the ``users`` smallest user ids.

    Quartiles are exact and interpolated; whiskers are the most extreme ratings
    within 1.5 IQR of the box; outliers are the ratings beyond them. The
    percentile aggregate keeps a count per distinct value, so a very active
    user costs memory by distinct ratings, not by rows.
    """
    first = valid.select("user_id").distinct().orderBy("user_id").limit(users)
    rows = valid.join(F.broadcast(first), "user_id", "left_semi").select("user_id", "rating")
    quart = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("rating", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    quart = quart.select("user_id", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("lo_fence", F.col("q1") - 1.5 * F.col("iqr")) \
        .withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr"))
    r = F.col("rating")
    whisk = rows.join(F.broadcast(quart.select("user_id", "lo_fence", "hi_fence")), "user_id") \
        .groupBy("user_id").agg(
            F.min(F.when(r >= F.col("lo_fence"), r)).alias("whisker_low"),
            F.max(F.when(r <= F.col("hi_fence"), r)).alias("whisker_high"),
            F.count_if((r < F.col("lo_fence")) | (r > F.col("hi_fence"))).alias("n_outliers"))
    return quart.join(whisk, "user_id").select(
        "user_id", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def approx_distinct_counts(ratings_raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct users, movies and (user, movie) pairs."""
    rows = ratings_raw.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return rows.agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users"),
        F.approx_count_distinct("movie_id", rsd).cast("double").alias("n_movies"),
        F.approx_count_distinct(F.struct("user_id", "movie_id"), rsd).cast("double")
        .alias("n_pairs"))


QUANTILE_PROBS = (0.25, 0.5, 0.75, 0.9)


def approx_rating_quantiles(ratings_raw: DataFrame, probs=QUANTILE_PROBS,
                            accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles (rank error 1/accuracy) of ratings and of ratings per user."""
    ratings = ratings_raw.where(F.col("rating").isNotNull() & ~F.isnan("rating")
                                & (F.col("rating") >= SCALE_MIN) & (F.col("rating") <= SCALE_MAX))
    per_user = ratings_raw.where(F.col("user_id").isNotNull()).groupBy("user_id") \
        .agg(F.count(F.lit(1)).cast("double").alias("v"))
    p = F.array(*[F.lit(x) for x in probs])

    def measure(name: str, df: DataFrame, col: str) -> DataFrame:
        q = df.agg(F.percentile_approx(F.col(col).cast("double"), p, accuracy).alias("q"))
        return q.select(F.lit(name).alias("measure"),
                        F.explode(F.arrays_zip(p.alias("p"), F.col("q").alias("value"))).alias("z")) \
            .select("measure", F.col("z.p").alias("p"), F.col("z.value").alias("value"))
    return measure("rating", ratings, "rating").unionByName(
        measure("ratings_per_user", per_user, "v"))


def approx_popular_movies(ratings_raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies (every row counts) with their counts.

    Counts are combined map-side, so the shuffle carries one partial count per
    movie and partition; the estimate is exact, which is within any error bound.
    """
    counts = ratings_raw.where(F.col("movie_id").isNotNull()).groupBy("movie_id") \
        .agg(F.count(F.lit(1)).alias("est_count"))
    return top_k(counts, [F.col("est_count").desc(), F.col("movie_id")], k) \
        .select("pos", "movie_id", "est_count")


def table_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Top-level column count and row count of each named table."""
    rows = [(name, len(df.columns), df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, n_columns int, n_rows bigint")


def column_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls (blank strings are not missing), percent (2 dp),
    and the table's whole-row repeats on every row of that table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("_n"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        dups = duplicate_count(df).withColumnRenamed("duplicates", "duplicate_rows")
        stacked = counts.select("_n", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in cols
        ])).alias("s"))
        dup_n = scalar(dups)
        parts.append(stacked.select(
            F.lit(name).alias("table_name"), "s.column_name", F.col("_n").alias("n_rows"),
            "s.n_missing",
            F.when(F.col("_n") > 0, F.round(F.lit(100.0) * F.col("s.n_missing") / F.col("_n"), 2))
            .alias("pct_missing"),
            F.lit(dup_n).cast("bigint").alias("duplicate_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_report(ratings_raw: DataFrame, movies_raw: DataFrame) -> DataFrame:
    """One-row quality printout: rows, missing per column (NaN rating is missing),
    repeated rows, out-of-range ratings and catalogue movies without any rating."""
    r = F.col("rating")
    base = ratings_raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("user_id").isNull()).alias("missing_user"),
        F.count_if(F.col("movie_id").isNull()).alias("missing_movie"),
        F.count_if(r.isNull() | F.isnan(r)).alias("missing_rating"),
        F.count_if(F.col("ts").isNull()).alias("missing_ts"),
        F.count_if(out_of_range_expr()).alias("out_of_range")).first()
    dups = scalar(duplicate_count(ratings_raw))
    rated = ratings_raw.where(r.isNotNull()).select("movie_id")
    unrated = scalar(movies_raw.select("movie_id").distinct()
                     .join(rated, "movie_id", "left_anti").agg(F.count(F.lit(1))))
    spark = ratings_raw.sparkSession
    schema = ("n_rows bigint, missing_user bigint, missing_movie bigint, missing_rating bigint, "
              "missing_ts bigint, duplicate_rows bigint, out_of_range bigint, unrated_movies bigint")
    return spark.createDataFrame([(base["n_rows"], base["missing_user"], base["missing_movie"],
                                   base["missing_rating"], base["missing_ts"], dups,
                                   base["out_of_range"], unrated)], schema)


def movie_cards(cat: DataFrame, valid: DataFrame, links: DataFrame,
                metadata: DataFrame) -> DataFrame:
    """Display fields per catalogue movie: release year, clean title, first three genres,
    whole stars of the mean rating and a shortened overview."""
    means = valid.groupBy("movie_id").agg(F.avg("rating").alias("_mean"))
    over = (links.select("movie_id", "tmdb_id").where(F.col("tmdb_id").isNotNull())
            .join(metadata.select("tmdb_id", "overview"), "tmdb_id")
            .select("movie_id", "overview"))
    return (cat.join(means, "movie_id", "left").join(over, "movie_id", "left")
            .select("movie_id", release_year("title").alias("release_year"),
                    clean_title("title").alias("clean_title"),
                    genre_list("genres", 3).alias("genre_list"),
                    stars("_mean").alias("stars"),
                    short_text("overview").alias("short_overview")))


def user_genre_profile(valid: DataFrame, cat: DataFrame) -> DataFrame:
    """Per user and genre with a rating: number, percent of the user's ratings and mean (2 dp), and last time (UTC).

    A movie counts for each of its genres, so the percentages of a user may add up to more than
    100. The time is null outside the years 1 to 9999.
    """
    totals = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    per_genre = valid.join(genre_tokens(cat), "movie_id").groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), exact_mean_2dp().alias("avg_rating"), F.max("ts").alias("last"))
    return per_genre.join(totals, "user_id").select(
        "user_id", "genre", "n_ratings",
        F.round(F.lit(100.0) * F.col("n_ratings") / F.col("total"), 2).alias("pct_ratings"), "avg_rating",
        utc_time("last").alias("last_rated_at"))
