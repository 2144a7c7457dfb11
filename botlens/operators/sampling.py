"""Samples of equal size for each day, and what to look up next under a limited number of calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botlens.functions.common import count_where, is_bot, percent, round2, utc_date
from botlens.functions.ids import id_time

#: Groups that a day's IDs are ranked in before the best of each group meet.
_GROUPS = 64


def smallest_hashes(ids: DataFrame, n: int, seed: int) -> DataFrame:
    """(posted_day, tweet_id, position): the ``n`` IDs of each posting day with the smallest MD5 of "seed:tweet_id".

    ``ids`` holds each tweet_id once. Whatever its size, a smaller ``n`` gives the
    beginning of a larger sample. IDs are ranked in many groups first, so that no
    task sorts a whole day.
    """
    drawn = ids.select(
        utc_date(id_time("tweet_id")).alias("posted_day"), "tweet_id", F.md5(F.concat(F.lit(f"{int(seed)}:"), F.col("tweet_id"))).alias("_hash")
    )
    grouped = Window.partitionBy("posted_day", F.pmod(F.xxhash64("tweet_id"), F.lit(_GROUPS))).orderBy("_hash")
    best = drawn.withColumn("_place", F.row_number().over(grouped)).where(F.col("_place") <= n)
    day = Window.partitionBy("posted_day").orderBy("_hash")
    return best.withColumn("position", F.row_number().over(day).cast("bigint")).where(F.col("position") <= n).select("posted_day", "tweet_id", "position")


def wilson_interval(part: Column, whole: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Lower and upper end of the Wilson score interval of ``part / whole``, in rounded percent; null when ``whole`` is 0."""
    n = F.when(whole > 0, whole.cast("double"))
    share = part / n
    middle = share + F.lit(z * z) / (2.0 * n)
    spread = F.lit(z) * F.sqrt(share * (1 - share) / n + F.lit(z * z) / (4.0 * n * n))
    return tuple(round2((middle + sign * spread) / (1 + F.lit(z * z) / n) * 100) for sign in (-1, 1))


def fixed_sample_report(sample: DataFrame, clean: DataFrame) -> DataFrame:
    """Per posting day, the bot share and bot-retweet share of a sample, each with its 95% interval.

    ``sample`` comes from ``smallest_hashes``; of ``clean``, the usable tweets, only
    sampled ones count, and each once however many lines list it.
    """
    usable = clean.groupBy("tweet_id").agg(F.first("is_retweet").alias("is_retweet"), F.first("bot_score").alias("bot_score"))
    bot = F.coalesce(is_bot("bot_score"), F.lit(False))
    counts = sample.join(usable, "tweet_id", "left").groupBy("posted_day").agg(
        F.count(F.lit(1)).alias("sampled"), F.count("bot_score").alias("tweets"), count_where(bot).alias("_bots"), count_where(bot & F.col("is_retweet")).alias("_retweets")
    )
    bots, retweets = F.col("_bots"), F.col("_retweets")
    bots_low, bots_high = wilson_interval(bots, F.col("tweets"))
    retweets_low, retweets_high = wilson_interval(retweets, bots)
    return counts.select(
        "posted_day",
        "sampled",
        "tweets",
        percent(bots, F.col("tweets")).alias("percent_bots"),
        bots_low.alias("bots_low"),
        bots_high.alias("bots_high"),
        percent(retweets, bots).alias("bot_retweet_pcnt"),
        retweets_low.alias("retweets_low"),
        retweets_high.alias("retweets_high"),
    )


def next_lookup_batch(ids: DataFrame, outcomes: DataFrame, budget: int, seed: int) -> DataFrame:
    """(batch_no, tweet_id, posted_day, level): the pending tweets to look up next, at most ``budget``.

    The days with the fewest found tweets fill up first. ``ids`` holds valid ID
    lines and ``outcomes`` one row per tweet looked up, with its outcome. A day's
    pending tweets queue in the order of their hashes, and ``level`` is what the
    day will have once the tweet is found.
    """
    listed = ids.select("tweet_id").distinct().join(outcomes.select("tweet_id", "outcome"), "tweet_id", "left")
    found = listed.where("outcome = 'found'").groupBy(utc_date(id_time("tweet_id")).alias("posted_day")).agg(F.count(F.lit(1)).alias("_found"))
    queue = smallest_hashes(listed.where("outcome is null or outcome = 'pending'"), budget, seed)
    levels = queue.join(found, "posted_day", "left").withColumn("level", F.col("position") + F.coalesce("_found", F.lit(0)))
    batch = levels.orderBy("level", "posted_day").limit(budget)
    numbered = batch.withColumn("batch_no", F.row_number().over(Window.orderBy("level", "posted_day")).cast("bigint"))
    return numbered.select("batch_no", "tweet_id", "posted_day", "level")
