"""Column functions over tweet-ID lines: validation, file days, ID times, sampling."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milliseconds since 1970 at the epoch of tweet IDs: the top bits of an ID,
# shifted right by 22, count milliseconds from this instant.
ID_EPOCH_MS = 1288834974657
ID_TIME_SHIFT = 22

# A well-formed tweet ID: 19 ASCII digits without a leading zero.
VALID_ID_PATTERN = r"^[1-9][0-9]{18}\z"


def trimmed_line(value: Column | str) -> Column:
    """The line without leading or trailing spaces, tabs, CR and LF."""
    c = F.col(value) if isinstance(value, str) else value
    return F.btrim(c, F.lit(" \t\r\n"))


def is_valid_id(trimmed: Column) -> Column:
    return trimmed.rlike(VALID_ID_PATTERN)


def reject_reason(trimmed: Column) -> Column:
    """Why a trimmed line is not a tweet ID; null for a valid one."""
    return (
        F.when(trimmed == F.lit(""), F.lit("empty"))
        .when(~trimmed.rlike(r"^[0-9]+\z"), F.lit("not_digits"))
        .when(~trimmed.rlike(VALID_ID_PATTERN), F.lit("bad_number"))
    )


def file_day(source_file: Column | str) -> Column:
    """The day written in an ID file's name, ``ids-YYYY-MM-DD-NNN.txt``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.try_to_date(
        F.regexp_extract(c, r"ids-([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd"
    )


def id_time(tweet_id: Column | str) -> Column:
    """Posting time encoded in a tweet ID, millisecond precision.

    The ID is read as an unsigned 64-bit number. Nineteen-digit IDs can exceed
    the signed range, so the shift is done as a decimal division.
    """
    c = F.col(tweet_id) if isinstance(tweet_id, str) else tweet_id
    as_dec = c.try_cast("decimal(20,0)")
    shifted = F.floor(as_dec / F.lit(2**ID_TIME_SHIFT))
    return F.timestamp_millis((shifted + F.lit(ID_EPOCH_MS)).cast("bigint"))


def sample_hash(tweet_id: Column | str, seed: int) -> Column:
    """First 8 hex digits of md5(seed ':' tweet_id), as an unsigned 32-bit number."""
    c = F.col(tweet_id) if isinstance(tweet_id, str) else tweet_id
    digest = F.md5(F.concat(F.lit(f"{int(seed)}:"), c))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_sample(tweet_id: Column | str, fraction: float, seed: int) -> Column:
    """Repeatable sample test: keeps every line of an ID together.

    A smaller fraction with the same seed keeps a subset of a larger one.
    """
    return sample_hash(tweet_id, seed).cast("double") < F.lit(float(fraction) * 2.0**32)


def posted_between(column: str, start: str, end: str) -> Column:
    """Whether a column of tweet IDs, or of raw ID lines, may hold tweets posted from ``start`` to ``end`` (ISO days).

    A plain comparison of texts, which scans can use to skip data. It keeps a day
    more on either side, for times that differ slightly from those in the IDs,
    and all lines that start with white space.
    """
    days = date.fromisoformat(start) - timedelta(1), date.fromisoformat(end) + timedelta(2)
    low, high = (f"{max(0, 86_400_000 * (day - date(1970, 1, 1)).days - ID_EPOCH_MS) << ID_TIME_SHIFT:019}" for day in days)
    return ((F.col(column) >= low) & (F.col(column) < high)) | (F.col(column) < "0")
