"""Scalar Column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowest and highest rating on the star scale.
SCALE_MIN = 0.5
SCALE_MAX = 5.0

# Modulus, multiplier and pair multiplier of the integer hash used for repeatable
# hold-out splits: h = ((user * 1000003 + movie) mod 2147483647) * 48271 mod 2147483647,
# bucket = (h * h + seed) mod 2147483647. No intermediate value leaves a signed 64-bit range.
HASH_MODULUS = 2147483647
HASH_MULTIPLIER = 48271
HASH_PAIR_FACTOR = 1000003


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: str | Column) -> Column:
    """Year of the first ``(dddd)`` in a title, else null."""
    digits = F.regexp_extract(_col(title), r"\(([0-9]{4})\)", 1)
    return F.when(digits != "", digits.cast("int"))


def clean_title(title: str | Column) -> Column:
    """Text before the last ``(`` with outer white space trimmed; unchanged without ``(``."""
    t = _col(title)
    before_last = F.regexp_extract(t, r"(?s)^(.*)\(", 1)
    trimmed = F.regexp_replace(before_last, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
    return F.when(t.contains("("), trimmed).otherwise(t)


def short_text(text: str | Column, n: int = 100) -> Column:
    """Texts longer than ``n`` characters become their first ``n`` and ``...``."""
    t = _col(text)
    return F.when(F.length(t) > n, F.concat(F.substring(t, 1, n), F.lit("..."))).otherwise(t)


def genre_list(genres: str | Column, first: int | None = None) -> Column:
    """Genre tokens split on the literal pipe; optionally the first ``first``, then empties dropped."""
    tokens = F.split(_col(genres), "[|]")
    if first is not None:
        tokens = F.slice(tokens, 1, first)
    return F.filter(tokens, lambda x: x != "")


def stars(score: str | Column) -> Column:
    """Whole stars of a score, by truncation toward minus infinity."""
    return F.floor(_col(score)).cast("int")


def event_time(ts: str | Column) -> Column:
    """Timestamp of epoch seconds."""
    return F.timestamp_seconds(_col(ts))


# Epoch seconds of the first and the last second of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def utc_time(ts: str | Column) -> Column:
    """Date and time in UTC of epoch seconds, whatever the session's zone; null outside the years 1 to 9999."""
    t = _col(ts)
    whole_days = F.floor(t / F.lit(86400)).cast("int")
    since = F.make_dt_interval(whole_days, F.lit(0), F.lit(0), F.pmod(t, F.lit(86400)).cast("decimal(18,6)"))
    return F.when(t.between(FIRST_SECOND, LAST_SECOND), F.lit("1970-01-01").cast("timestamp_ntz") + since)


def epoch_day_floor(ts: str | Column) -> Column:
    """Calendar day (UTC) of epoch seconds, flooring so that -1 is 1969-12-31."""
    return F.date_from_unix_date(F.floor(_col(ts) / F.lit(86400.0)).cast("int"))


def year_month(ts: str | Column) -> Column:
    """``yyyy-MM`` of epoch seconds read in UTC."""
    return F.date_format(epoch_day_floor(ts), "yyyy-MM")


def rating_date(ts: str | Column) -> Column:
    """Warehouse rating date: 1970-01-01 plus ``ts div 86400`` days, truncating toward zero.

    So epoch -1 is 1970-01-01, unlike a calendar conversion.
    """
    t = _col(ts)
    whole_days = ((t - t % F.lit(86400)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(whole_days)


def is_valid_rating(rating: str | Column = "rating") -> Column:
    """Present, not NaN and on the 0.5..5.0 scale (inclusive). Off-grid values pass."""
    r = _col(rating)
    return r.isNotNull() & ~F.isnan(r) & (r >= SCALE_MIN) & (r <= SCALE_MAX)


def pair_bucket(user: str | Column = "user_id", movie: str | Column = "movie_id",
                seed: int = 42) -> Column:
    """Repeatable integer bucket of a (user, movie) pair, the same in any engine."""
    h = ((_col(user) * F.lit(HASH_PAIR_FACTOR) + _col(movie)) % F.lit(HASH_MODULUS)) \
        * F.lit(HASH_MULTIPLIER) % F.lit(HASH_MODULUS)
    return (h * h + F.lit(seed)) % F.lit(HASH_MODULUS)


def seeded_hash(*cols: str | Column, seed: int = 42) -> Column:
    """64-bit hash of the key columns under a seed, independent of partitioning."""
    return F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
