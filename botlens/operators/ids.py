"""Tweet-ID lines: validation, quarantine, sampling and what the IDs themselves say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.functions import ids as X
from botlens.functions.common import utc_date


def _with_trimmed(id_lines: DataFrame) -> DataFrame:
    return id_lines.withColumn("_trimmed", X.trimmed_line("value"))


def tweet_ids(id_lines: DataFrame) -> DataFrame:
    """Valid ID lines: (tweet_id, source_file, line_no, file_day).

    The ID is the trimmed line kept as a string; repeated IDs keep every line.
    """
    t = _with_trimmed(id_lines)
    return t.where(X.is_valid_id(F.col("_trimmed"))).select(
        F.col("_trimmed").alias("tweet_id"),
        "source_file",
        "line_no",
        X.file_day("source_file").alias("file_day"),
    )


def rejected_id_lines(id_lines: DataFrame) -> DataFrame:
    """Quarantine of the lines ``tweet_ids`` rejects, with the raw value and a reason.

    Together with ``tweet_ids`` this covers every line exactly once.
    """
    t = _with_trimmed(id_lines).withColumn("reason", X.reject_reason(F.col("_trimmed")))
    return t.where(F.col("reason").isNotNull()).select("source_file", "line_no", "value", "reason")


def sample_tweet_ids(ids: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Seeded, repeatable sample of valid ID lines, taken before any lookup.

    A hash of the ID decides, so all lines of one ID are kept or dropped
    together and the choice does not depend on partitioning or task retries.
    """
    return ids.where(X.in_sample("tweet_id", fraction, seed))


def tweet_id_times(ids: DataFrame) -> DataFrame:
    """Posting time encoded in each distinct valid ID: (tweet_id, id_time, posted_day)."""
    times = ids.select("tweet_id").distinct().withColumn("id_time", X.id_time("tweet_id"))
    return times.withColumn("posted_day", utc_date("id_time"))


def repeated_ids(ids: DataFrame) -> DataFrame:
    """IDs listed on two or more lines: (tweet_id, lines, files, first_file)."""
    return (
        ids.groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
        )
        .where(F.col("lines") >= 2)
    )


def late_id_lines(ids: DataFrame) -> DataFrame:
    """ID lines in a file dated after the tweet's own posting day.

    The posting day is computed per line from the ID itself, so no join is
    needed.
    """
    posted_day = utc_date(X.id_time("tweet_id"))
    return (
        ids.withColumn("posted_day", posted_day)
        .where(F.col("file_day") > F.col("posted_day"))
        .select(
            "source_file",
            "line_no",
            "tweet_id",
            "posted_day",
            "file_day",
            F.datediff("file_day", "posted_day").cast("int").alias("days_late"),
        )
    )


def id_file_quality(id_lines: DataFrame) -> DataFrame:
    """Per ID file: lines, valid, rejected, distinct, repeated and late lines.

    One pass groups lines by (file, ID) and a second by file, so no per-file
    list of IDs is ever collected.
    """
    t = _with_trimmed(id_lines)
    valid = X.is_valid_id(F.col("_trimmed"))
    per_id = (
        t.withColumn("_id", F.when(valid, F.col("_trimmed")))
        .groupBy("source_file", "_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_fday", X.file_day("source_file"))
        .withColumn(
            "_late", F.col("_id").isNotNull() & (utc_date(X.id_time("_id")) < F.col("_fday"))
        )
    )
    return per_id.groupBy("source_file").agg(
        F.first("_fday").alias("file_day"),
        F.sum("_n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_id").isNotNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("valid_lines"),
        F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("rejected_lines"),
        F.count("_id").cast("bigint").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("_id").isNotNull(), F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("repeated_lines"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("_n"))), F.lit(0)).cast("bigint").alias("late_lines"),
    )
