"""How well lists of recommendations find what users went on to rate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingforge.operators.keys import with_dense_index
from ratingforge.operators.model import FactorModel
from ratingforge.operators.recommend import top_n

METRICS = ("hit_rate", "precision", "recall", "ndcg")


def popular_unseen(train: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, pos, movie_id): the most-rated movies that each user has not rated, ties by movie_id.

    Movies are numbered by popularity. A user's list is then made from the numbers alone: of the
    first n + (own ratings), those that are not among their own.
    """
    counts = train.groupBy("movie_id").agg(F.count("*").alias("n"))
    places = with_dense_index(counts, [F.desc("n"), "movie_id"], "place").select("movie_id", "place")
    last = places.agg(F.max("place")).first()[0] or 0
    seen = train.join(users, "user_id", "left_semi").join(places, "movie_id").groupBy("user_id") \
        .agg(F.collect_list("place").alias("own"))
    first = F.sequence(F.lit(1).cast("long"), F.least(F.lit(last), F.size("own") + F.lit(n)).cast("long"))
    lists = seen.select("user_id", F.posexplode(F.slice(F.array_except(first, "own"), 1, n)).alias("pos", "place"))
    return lists.join(places, "place").select("user_id", (F.col("pos") + 1).alias("pos"), "movie_id")


def discounted(rating: Column, pos: str) -> Column:
    return F.sum(rating / F.log2(F.col(pos) + F.lit(1)))


def list_metrics(lists: DataFrame, test: DataFrame, n: int = 10) -> DataFrame:
    """Per ranker and user: hit_rate, precision, recall and ndcg of lists of ``n``.

    ``lists`` holds ranker, user_id, pos and movie_id; ``test`` the held-out user_id, movie_id and
    rating. A list gains the rating of each movie it finds, less the further down it stands; ndcg
    compares that with the user's held-out ratings in the best order.
    """
    order = Window.partitionBy("user_id").orderBy(F.desc("rating"))
    best = test.withColumn("k", F.row_number().over(order)).where(F.col("k") <= n) \
        .groupBy("user_id").agg(discounted(F.col("rating"), "k").alias("best"))
    totals = test.groupBy("user_id").agg(F.count("*").alias("n_test")).join(best, "user_id")
    found = lists.join(test.select("user_id", "movie_id", "rating"), ["user_id", "movie_id"]) \
        .groupBy("ranker", "user_id").agg(F.count("*").alias("hits"), discounted(F.col("rating"), "pos").alias("gain"))
    return lists.select("ranker", "user_id").distinct().join(totals, "user_id").join(found, ["ranker", "user_id"], "left") \
        .select("ranker", "user_id",
                F.when(F.col("hits") > 0, 1.0).otherwise(0.0).alias("hit_rate"),
                (F.coalesce("hits", F.lit(0)) / F.lit(n)).alias("precision"),
                (F.coalesce("hits", F.lit(0)) / F.col("n_test")).alias("recall"),
                (F.coalesce("gain", F.lit(0.0)) / F.col("best")).alias("ndcg"))


def evaluate_top_n(model: FactorModel, train: DataFrame, test: DataFrame, n: int = 10) -> DataFrame:
    """Mean metrics of the model's top ``n`` and of the most popular movies, one row per ranker.

    Both rank all movies of ``train`` but the user's own, for the users with rows in both tables.
    Without such users n_users is 0 and the metrics are null.
    """
    users = test.select("user_id").distinct().join(train.select("user_id").distinct(), "user_id")
    seen = train.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.collect_list("movie_id").alias("own"))
    lists = {"model": top_n(model, seen, train.select("movie_id").distinct(), n, exclude_col="own"),
             "popular": popular_unseen(train, users, n)}
    ranked = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("ranker"), "user_id", "pos", "movie_id")
                                            for name, df in lists.items()])
    # A user who rated every movie has an empty list, which finds nothing.
    spark = train.sparkSession
    rankers = spark.createDataFrame([(name,) for name in lists], "ranker string")
    everyone = users.join(test, "user_id", "left_semi").select("user_id", F.explode(F.array(*map(F.lit, lists))).alias("ranker"))
    per_user = everyone.join(list_metrics(ranked, test, n), ["ranker", "user_id"], "left").fillna(0.0, list(METRICS))
    means = per_user.groupBy("ranker").agg(F.count("*").alias("n_users"), *[F.avg(m).alias(m) for m in METRICS])
    return rankers.join(means, "ranker", "left").fillna(0, ["n_users"]).select("ranker", "n_users", *METRICS)
