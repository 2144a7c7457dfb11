"""Approximate aggregates: distinct accounts, score quantiles and heavy hitters.

Each uses a mergeable sketch or a partial aggregate, so the work per day or
per account is bounded no matter how many rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.functions.common import BOT_THRESHOLD, is_bot, name_key

# Relative standard deviation of the HyperLogLog++ sketches (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_distinct_accounts(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Per date, HyperLogLog++ estimates of distinct accounts and of bot accounts."""
    keyed = clean.withColumn("name_key", name_key("screen_name"))
    bot_key = F.when(is_bot("bot_score", threshold), F.col("name_key"))
    return keyed.groupBy("date").agg(
        F.approx_count_distinct("name_key", DISTINCT_RSD).cast("bigint").alias("approx_accounts"),
        F.approx_count_distinct(bot_key, DISTINCT_RSD).cast("bigint").alias("approx_bot_accounts"),
    )


def approx_score_quantiles(clean: DataFrame) -> DataFrame:
    """Per date, the row count and sketch estimates of the median and 90th percentile score.

    ``percentile_approx`` returns a value present in the data whose rank is
    within n / accuracy of the requested one.
    """
    q = F.percentile_approx("bot_score", [0.5, 0.9], QUANTILE_ACCURACY)
    return clean.groupBy("date").agg(F.count(F.lit(1)).cast("bigint").alias("tweets"), q.alias("_q")).select(
        "date", "tweets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_accounts(scored: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts that wrote at least ``share`` of the named English rows.

    Counting per account is a hash aggregate with a map-side partial step, so
    each task ships at most one row per account it saw; the counts are exact,
    which is within any approximation bound. The total is the sum of those
    counts, a one-row aggregate broadcast to compare against; taking it from
    the counts rather than the rows lets both branches share the shuffle above
    the payload parse, so the lookups are parsed once.
    """
    rows = scored.where(F.col("screen_name").isNotNull()).select(name_key("screen_name").alias("name_key"))
    counts = rows.groupBy("name_key").agg(F.count(F.lit(1)).cast("bigint").alias("approx_tweets"))
    total = counts.agg(F.sum("approx_tweets").alias("_total")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where(F.col("approx_tweets") >= F.lit(share) * F.col("_total"))
        .select("name_key", "approx_tweets")
    )
