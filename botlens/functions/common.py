"""Small column helpers shared by every report: names, days, shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The automation score at or above which an account counts as a likely bot.
BOT_THRESHOLD = 0.43

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def name_key(name: Column | str) -> Column:
    """Screen name with only the ASCII letters lower-cased.

    Account names compare without case, but ``lower`` would also fold
    non-ASCII letters; ``translate`` touches A-Z only.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.translate(c, _UPPER, _LOWER)


def utc_date(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(c) / F.lit(3600)), F.lit(24)).cast("int")


def round2(x: Column) -> Column:
    """Round to two decimals, ties to even, on the double value.

    ``rint(x * 100) / 100`` matches the rounding of a pandas report; Spark's
    ``round`` rounds half up and ``bround`` works on the decimal expansion.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in double precision, rounded to two decimals.

    Computed in that order; null when ``whole`` is zero or null.
    """
    return round2(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0))


def is_bot(score: Column | str, threshold: float = BOT_THRESHOLD) -> Column:
    """Inclusive threshold test, compared as doubles (0.43 itself counts)."""
    c = F.col(score) if isinstance(score, str) else score
    return c.cast("double") >= F.lit(float(threshold))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a bigint (0 when none)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")
