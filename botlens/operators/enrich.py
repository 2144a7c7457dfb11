"""Turn valid ID lines into scored English tweets and the clean rows the reports use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.functions.common import count_where, name_key, percent, utc_date

REPORT_START = "2020-01-01"


def attach_scores(tweets: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join each tweet to its author's score by lower-cased name.

    ``scores`` holds one row per name_key, so the join never multiplies rows.
    The tweets side is skewed (one account may write a tenth of all tweets);
    adaptive execution either broadcasts the score table once its measured
    size is small enough, or splits the hot partitions of a sort-merge join.
    """
    right = scores.select(F.col("name_key").alias("_score_key"), F.col("english_score").alias("bot_score"))
    keyed = tweets.withColumn("_name_key", name_key("screen_name"))
    return keyed.join(right, keyed["_name_key"] == right["_score_key"], "left").drop("_score_key", "_name_key")


def scored_tweets(ids: DataFrame, english: DataFrame, scores: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per valid ID line whose tweet is an English found tweet.

    Repeated ID lines give repeated rows. Columns: tweet_id, source_file,
    line_no, screen_name, is_retweet, posted_at (whole seconds, UTC) and
    bot_score (null when the author has no name or no score), plus any
    ``keep`` columns of ``english``.
    """
    keep = list(keep or [])
    tweets = english.select(
        "tweet_id",
        "screen_name",
        "is_retweet",
        F.date_trunc("second", F.col("created_at")).alias("posted_at"),
        *keep,
    )
    lines = ids.select("tweet_id", "source_file", "line_no").join(tweets, "tweet_id", "inner")
    return attach_scores(lines, scores).select(
        "tweet_id", "source_file", "line_no", "screen_name", "is_retweet", "posted_at", "bot_score", *keep
    )


def clean_tweets(scored: DataFrame, start: str = REPORT_START, keep: list[str] | None = None) -> DataFrame:
    """Rows usable by the daily report: named, scored (not NaN), dated on or after ``start``.

    ``keep`` names extra columns of ``scored`` to carry along.
    """
    day = utc_date("posted_at")
    return (
        scored.where(
            F.col("screen_name").isNotNull()
            & F.col("bot_score").isNotNull()
            & ~F.isnan("bot_score")
            & F.col("posted_at").isNotNull()
            & (day >= F.lit(start).cast("date"))
        )
        .withColumn("date", day)
        .select("tweet_id", "source_file", "line_no", "screen_name", "is_retweet", "date", "bot_score", *(keep or []))
    )


def unscored_share_daily(scored: DataFrame) -> DataFrame:
    """Per UTC day, how many English tweets lack a name or a score."""
    no_name = F.col("screen_name").isNull()
    no_score = F.col("screen_name").isNotNull() & F.col("bot_score").isNull()
    return (
        scored.where(F.col("posted_at").isNotNull())
        .groupBy(utc_date("posted_at").alias("date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            count_where(no_name).alias("no_name"),
            count_where(no_score).alias("no_score"),
        )
        .withColumn("usable", F.col("rows") - F.col("no_name") - F.col("no_score"))
        .withColumn("percent_usable", percent(F.col("usable"), F.col("rows")))
    )
