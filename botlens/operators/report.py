"""Daily, weekly and whole-period bot shares over clean tweets.

Every report here is one hash aggregation of the clean rows (partial
aggregation before the shuffle, so the hot accounts and days never pile up in
one task) followed by arithmetic on a result with one row per period. Periods
with no data are absent, never filled, and series are aligned by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botlens.functions.common import BOT_THRESHOLD, count_where, is_bot, percent, round2

# The score thresholds the sweep reports, each the double nearest the decimal.
SWEEP_THRESHOLDS = (0.1, 0.2, 0.3, 0.4, 0.43, 0.5, 0.6, 0.7, 0.8, 0.9)


def by_period(df: DataFrame, col: str = "date") -> DataFrame:
    """Order a per-period result (one row per day or week) inside a single partition.

    Such a result has at most a few hundred rows whatever the input size, so
    one task sorts it; a global ``orderBy`` would add a sampling pass to
    range-partition it first.
    """
    return df.coalesce(1).sortWithinPartitions(col)


def _counts(threshold: float) -> list[Column]:
    bot = is_bot("bot_score", threshold)
    return [
        F.count(F.lit(1)).cast("bigint").alias("tweets"),
        count_where(bot).alias("bot_tweets"),
        count_where(bot & F.col("is_retweet")).alias("bot_retweets"),
    ]


def _shares(df: DataFrame) -> DataFrame:
    return df.withColumn("percent_bots", percent(F.col("bot_tweets"), F.col("tweets"))).withColumn(
        "bot_retweet_pcnt", percent(F.col("bot_retweets"), F.col("bot_tweets"))
    )


def daily_counts(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Per date: tweets, bot_tweets and bot_retweets, in one aggregation."""
    return clean.groupBy("date").agg(*_counts(threshold))


def daily_tweet_count(clean: DataFrame) -> DataFrame:
    return by_period(clean.groupBy("date").agg(F.count(F.lit(1)).cast("bigint").alias("tweets")))


def daily_bot_count(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Per date with data, the rows from likely bots (0 when none that day)."""
    return by_period(clean.groupBy("date").agg(count_where(is_bot("bot_score", threshold)).alias("bot_tweets")))


def daily_bot_percent(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    return by_period(
        daily_counts(clean, threshold).select("date", percent(F.col("bot_tweets"), F.col("tweets")).alias("percent_bots"))
    )


def daily_bot_retweet_count(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Per date with bot rows: bot_tweets and how many were retweets."""
    return by_period(
        clean.where(is_bot("bot_score", threshold))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("bot_tweets"),
            count_where(F.col("is_retweet")).alias("bot_retweets"),
        )
    )


def daily_bot_retweet_percent(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    return daily_bot_retweet_count(clean, threshold).select(
        "date", percent(F.col("bot_retweets"), F.col("bot_tweets")).alias("bot_retweet_pcnt")
    )


def daily_bot_report(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """The flagship report: per date, percent_bots and bot_retweet_pcnt.

    Both shares come from one conditional aggregation; bot_retweet_pcnt is
    null on a day without bot tweets.
    """
    return by_period(_shares(daily_counts(clean, threshold)).select("date", "percent_bots", "bot_retweet_pcnt"))


def combine_daily(bots: DataFrame, retweets: DataFrame) -> DataFrame:
    """Put a daily bot share and a daily bot-retweet share side by side, aligned by date.

    Every day of ``bots`` is kept; a day without bot tweets has no retweet share (null).
    """
    return by_period(bots.join(retweets, "date", "left").select("date", "percent_bots", "bot_retweet_pcnt"))


def filter_date_range(report: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of a daily report between two dates, both inclusive, ascending."""
    d = F.col("date")
    return by_period(report.where((d >= F.lit(start).cast("date")) & (d <= F.lit(end).cast("date"))))


def weekly_bot_report(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Weekly counts and shares; weeks start on Monday."""
    monday = F.date_sub(F.col("date"), F.pmod(F.dayofweek("date") + F.lit(5), F.lit(7)))
    daily = daily_counts(clean, threshold)
    weekly = daily.groupBy(monday.alias("week_start")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tweets", "bot_tweets", "bot_retweets")]
    )
    return by_period(_shares(weekly), "week_start")


def bot_report_rollup(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Day, month and whole-period rows in one result.

    The clean rows are aggregated once by day; the month and 'all' levels are
    a rollup of that small daily table, so the big input is shuffled once.
    """
    daily = daily_counts(clean, threshold).withColumn("_month", F.trunc("date", "month"))
    rolled = daily.rollup("_month", "date").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("tweets", "bot_tweets", "bot_retweets")],
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("day")).when(F.col("_gid") == 1, F.lit("month")).otherwise(F.lit("all"))
    )
    period = F.when(F.col("_gid") == 0, F.col("date")).when(F.col("_gid") == 1, F.col("_month"))
    return _shares(rolled.select(level.alias("level"), period.alias("period_start"), "tweets", "bot_tweets", "bot_retweets"))


def rolling_bot_share_7d(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Seven-calendar-day trailing sums and bot share for each date with data.

    The window runs over the daily table (one row per day), which is tiny
    whatever the input size.
    """
    daily = daily_counts(clean, threshold).withColumn("_d", F.unix_date("date"))
    w = Window.orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "date",
        F.sum("tweets").over(w).cast("bigint").alias("tweets_7d"),
        F.sum("bot_tweets").over(w).cast("bigint").alias("bot_tweets_7d"),
    ).withColumn("percent_bots_7d", percent(F.col("bot_tweets_7d"), F.col("tweets_7d")))


def daily_bot_share_change(report: DataFrame) -> DataFrame:
    """Day-over-day change of percent_bots against the previous reported day."""
    w = Window.orderBy("date")
    prev_pct = F.lag("percent_bots").over(w)
    return report.select(
        "date",
        "percent_bots",
        F.lag("date").over(w).alias("previous_date"),
        round2(F.col("percent_bots") - prev_pct).alias("change"),
    )


def bot_threshold_sweep(clean: DataFrame, thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """Overall bot share at each threshold, from a single pass over the rows."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("tweets")]
    for i, t in enumerate(thresholds):
        bot = is_bot("bot_score", t)
        aggs.append(count_where(bot).alias(f"b{i}"))
        aggs.append(count_where(bot & F.col("is_retweet")).alias(f"r{i}"))
    wide = clean.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"b{i}").alias("bot_tweets"),
                F.col(f"r{i}").alias("bot_retweets"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return (
        wide.select("tweets", F.inline(rows))
        .select("threshold", "tweets", "bot_tweets", "bot_retweets")
        .withColumn("percent_bots", percent(F.col("bot_tweets"), F.col("tweets")))
    )


def bot_vs_human_retweet_share(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Per date, the retweet share of bot rows next to that of the other rows."""
    bot = is_bot("bot_score", threshold)
    rt = F.col("is_retweet")
    agg = clean.groupBy("date").agg(
        count_where(bot).alias("_b"),
        count_where(bot & rt).alias("_br"),
        count_where(~bot).alias("_h"),
        count_where(~bot & rt).alias("_hr"),
    )
    return agg.select(
        "date",
        percent(F.col("_br"), F.col("_b")).alias("bot_retweet_pcnt"),
        percent(F.col("_hr"), F.col("_h")).alias("human_retweet_pcnt"),
    )


def bot_share_by_retweet_flag(clean: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Bot share among retweets versus original tweets, over the whole period."""
    return (
        clean.groupBy("is_retweet")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("tweets"),
            count_where(is_bot("bot_score", threshold)).alias("bot_tweets"),
        )
        .withColumn("percent_bots", percent(F.col("bot_tweets"), F.col("tweets")))
    )
