"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_mean_2dp(rating: str = "rating") -> Column:
    """Mean of a rating column rounded half-up to 2 decimals, computed exactly.

    The sum is taken in decimals that hold every digit of a rating on the scale, so the
    rounding sees the exact mean.
    """
    total = F.sum(F.col(rating).cast("decimal(17,16)"))
    n = F.count(F.col(rating))
    return F.round(total / n, 2).cast("double")


def numbered(df: DataFrame, order: list[Column | str], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1.. in ``order`` to a result already bounded by a limit.

    Only for small, limited results: the window has no partition key.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: list[Column | str], k: int, name: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position; a top-k is planned as
    a per-partition heap (``TakeOrderedAndProject``), never a full sort."""
    return numbered(df.orderBy(*order).limit(k), order, name)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


#: Rows of a lookup table of ids and a few numbers that every executor can hold.
LOOKUP_ROWS = 5_000_000


def lookup(df: DataFrame) -> DataFrame:
    """``df``, with few columns and one row per movie, marked to be looked up in a join and not sorted.

    One movie may hold a large share of all ratings. Brought together by movie, they would meet
    in one task; with a copy of the table in every executor the ratings stay where they are.
    """
    return F.broadcast(df) if df.count() <= LOOKUP_ROWS else df.hint("shuffle_hash")
