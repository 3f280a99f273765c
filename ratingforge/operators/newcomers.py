"""Recommendations for people whom the model does not know, from a few ratings they gave.

The movies keep their biases and factors. A person's own bias and factors are fitted to the
ratings of the preference form, which takes a small system of linear equations for each form.
From then on a newcomer is scored like any other user.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingforge.functions.columns import is_valid_rating, release_year
from ratingforge.operators.model import USER_DAMPING, FactorModel
from ratingforge.operators.recommend import ERA_YEARS, top_n_by_group

#: Pull of a newcomer's factors towards zero, for each rating given.
FACTOR_DAMPING = 0.2


def usable_ratings(profiles: DataFrame, model: FactorModel) -> DataFrame:
    """(profile_id, movie_id, rating, bias, factors) of the entries that can be learned from:
    known movies with a rating on the scale, of each movie the last such entry."""
    given = profiles.select("profile_id", F.posexplode("rated").alias("nth", "entry")) \
        .select("profile_id", "nth", "entry.movie_id", "entry.rating").where(is_valid_rating("rating"))
    return given.groupBy("profile_id", "movie_id").agg(F.max_by("rating", "nth").alias("rating")) \
        .join(model.items, "movie_id").select("profile_id", "movie_id", "rating", "bias", "factors")


def fold_in(profiles: DataFrame, model: FactorModel) -> FactorModel:
    """The model with the people of ``profiles`` as its users (user_id is their profile_id).

    With n usable ratings r: bias = sum(r - mu - b_i) / (n + 15), and the factors p minimise
    sum(r - mu - b_i - bias - p . q_i)**2 + 0.2 * n * |p|**2. People without usable ratings are left out.
    """
    mu, rank = model.mu, model.rank

    @F.pandas_udf("bias double, factors array<double>")
    def solve(given: pd.Series) -> pd.DataFrame:
        found = []
        for entries in given:
            left = np.array([e["rating"] - mu - e["bias"] for e in entries])
            q = np.array([e["factors"] for e in entries], np.float64).reshape(len(left), rank)
            bias = left.sum() / (len(left) + USER_DAMPING)
            found.append((bias, np.linalg.solve(q.T @ q + FACTOR_DAMPING * len(left) * np.eye(rank), q.T @ (left - bias))))
        return pd.DataFrame(found, columns=["bias", "factors"])

    # In a fixed order, so that sums do not depend on how the rows arrived.
    entries = usable_ratings(profiles, model).groupBy("profile_id") \
        .agg(F.sort_array(F.collect_list(F.struct("movie_id", "rating", "bias", "factors"))).alias("given"))
    people = entries.select(F.col("profile_id").alias("user_id"), solve("given").alias("fit")).select("user_id", "fit.*")
    return FactorModel(mu, people, model.items, rank)


def recommend_for_newcomers(model: FactorModel, profiles: DataFrame, cat: DataFrame, n: int = 12) -> DataFrame:
    """The first ``n`` movies per profile by estimated rating (2 decimals), ties by movie_id.

    Movies that the form rates in any way are left out. An era of ``ERA_YEARS`` keeps the movies
    released in its years, any other era keeps all. Profiles without usable ratings get no rows.
    """
    folded = fold_in(profiles, model)
    movies = model.items.select("movie_id").join(cat.select("movie_id", release_year("title").alias("year")), "movie_id", "left")
    eras = F.array(F.lit("any"), *[F.when(F.col("year").between(*years), F.lit(era)) for era, years in ERA_YEARS.items()])
    candidates = movies.select("movie_id", F.explode(F.array_compact(eras)).alias("era"))
    people = profiles.join(folded.users.select(F.col("user_id").alias("profile_id")), "profile_id", "left_semi").select(
        F.col("profile_id").alias("user_id"),
        F.when(F.col("era").isin(*ERA_YEARS), F.col("era")).otherwise("any").alias("era"),
        F.array_compact(F.col("rated.movie_id")).alias("rated"))
    return top_n_by_group(folded, people, candidates, n, "era", exclude_col="rated") \
        .select(F.col("user_id").alias("profile_id"), "pos", "movie_id", "predicted_rating")
