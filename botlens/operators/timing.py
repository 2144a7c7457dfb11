"""Reports that depend on when answers arrived: scores as of a lookup, and the report as of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botlens.functions.common import is_bot, name_key, percent, utc_date
from botlens.operators.enrich import REPORT_START
from botlens.operators.lookups import parse_payloads, score_rows


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / F.lit(3600))


def scores_at_lookup(tweets: DataFrame, score_lookups: DataFrame) -> DataFrame:
    """(tweet_id, name_key, looked_up_at, bot_score, scored_at): the author's score taken closest to the tweet's lookup.

    ``tweets`` has one row per tweet with screen_name and looked_up_at. Of two
    scores equally close the earlier one counts, and of two at one time the
    higher. Tweets of accounts without scores stay, with nulls.

    Tweets and scores of an account are put in the order of time hour by hour,
    and each hour gets the last score before it and the first one after it from
    a short table of hours. No task sees a busy account whole.
    """
    times = score_rows(score_lookups).where("english_score is not null").groupBy("name_key", F.col("requested_at").alias("time")).agg(F.max("english_score").alias("_score"))
    scores = times.select("name_key", "time", F.struct(F.col("time"), F.col("_score").alias("score")).alias("scored"))
    keyed = tweets.where("screen_name is not null").select("tweet_id", name_key("screen_name").alias("name_key"), F.col("looked_up_at").alias("time"))
    events = keyed.unionByName(scores, allowMissingColumns=True).withColumn("hour", _hour("time"))

    hours = events.groupBy("name_key", "hour").agg(F.min("scored").alias("_first"), F.max("scored").alias("_last"))
    account = Window.partitionBy("name_key").orderBy("hour")
    hours = hours.select(
        "name_key",
        "hour",
        F.max("_last").over(account.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.min("_first").over(account.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    within = Window.partitionBy("name_key", "hour").orderBy("time")
    near = events.withColumns(
        {
            "_before": F.max("scored").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
            "_after": F.min("scored").over(within.rangeBetween(Window.currentRow, Window.unboundedFollowing)),
        }
    ).where("tweet_id is not null")
    near = near.join(hours, ["name_key", "hour"]).select(
        "tweet_id", "name_key", F.col("time").alias("looked_up_at"), F.coalesce("_before", "_earlier").alias("_before"), F.coalesce("_after", "_later").alias("_after")
    )
    gap_before = F.unix_micros("looked_up_at") - F.unix_micros("_before.time")
    gap_after = F.unix_micros("_after.time") - F.unix_micros("looked_up_at")
    closest = F.when(F.col("_after").isNull() | (gap_before <= gap_after), F.col("_before")).otherwise(F.col("_after"))
    return near.withColumn("_scored", closest).select("tweet_id", "name_key", "looked_up_at", F.col("_scored.score").alias("bot_score"), F.col("_scored.time").alias("scored_at"))


def _valid_from(rows: DataFrame, key: str, value: Column, order: Column) -> DataFrame:
    """(key, value, since, until): the value that holds for each key from day to day; ``until`` is null for the last one.

    ``rows`` has a row per key and day in ``since``; ``value`` may look back over the key's earlier days.
    """
    days = Window.partitionBy(key).orderBy(order)
    return rows.select(key, value.over(days).alias("value"), "since", F.lead("since").over(days).alias("until"))


def report_revisions(ids: DataFrame, status_lookups: DataFrame, score_lookups: DataFrame, start: str = REPORT_START) -> DataFrame:
    """(as_of, date, tweets, percent_bots, bot_retweet_pcnt): the daily report as it stood after each day with lookups.

    A tweet counts from the day it was first found and its author was first
    scored, and changes when a later answer or a higher score arrives. Only these
    changes are counted, by the day they took effect, and then added up over
    time, so the work does not grow with the number of days reported.
    """
    found = parse_payloads(
        status_lookups.where("http_status = 200 and payload is not null"), keep=["requested_at"], fields=["lang", "screen_name", "created_at", "is_retweet"]
    )
    fields = F.struct("lang", name_key("screen_name").alias("name_key"), utc_date("created_at").alias("date"), "is_retweet")
    answers = found.groupBy("tweet_id", utc_date("requested_at").alias("since")).agg(F.max_by(fields, "requested_at").alias("value"))
    tweets = _valid_from(answers, "tweet_id", F.last("value"), F.col("since")).select("tweet_id", "since", "until", "value.*")
    tweets = tweets.where((F.col("lang") == "en") & F.col("name_key").isNotNull() & (F.col("date") >= F.lit(start).cast("date")))
    tweets = tweets.join(ids.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("lines")), "tweet_id")

    scored = score_rows(score_lookups).where("english_score is not null").groupBy("name_key", utc_date("requested_at").alias("since")).agg(F.max("english_score").alias("score"))
    steps = _valid_from(scored, "name_key", F.max("score"), F.col("since"))
    steps = steps.select("name_key", F.col("since").alias("_since"), F.col("until").alias("_until"), is_bot("value").alias("is_bot"))

    both = tweets.join(steps, "name_key").withColumns({"_from": F.greatest("since", "_since"), "_to": F.least("until", "_until")})
    both = both.where("_to is null or _from < _to")
    change = F.explode(F.array(F.struct(F.col("_from").alias("as_of"), F.col("lines").alias("n")), F.struct(F.col("_to").alias("as_of"), (-F.col("lines")).alias("n"))))
    changes = both.select("date", "is_bot", "is_retweet", change.alias("_change")).where("_change.as_of is not null")
    n = F.col("_change.n")
    daily = changes.groupBy("date", "_change.as_of").agg(
        F.sum(n).alias("tweets"), F.sum(F.when(F.col("is_bot"), n).otherwise(0)).alias("bots"), F.sum(F.when(F.col("is_bot") & F.col("is_retweet"), n).otherwise(0)).alias("retweets")
    )
    requests = status_lookups.select(utc_date("requested_at").alias("as_of")).distinct().union(score_lookups.select(utc_date("requested_at")).distinct()).distinct()
    # Each day reported is repeated for all days with lookups from its first tweet on: some thousands of rows in all.
    first = daily.groupBy("date").agg(F.min("as_of").alias("_first"))
    grid = first.join(F.broadcast(requests), F.col("as_of") >= F.col("_first")).join(daily, ["date", "as_of"], "left")
    so_far = Window.partitionBy("date").orderBy("as_of")
    sums = grid.select("as_of", "date", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in ("tweets", "bots", "retweets")]).where("tweets > 0")
    return sums.select("as_of", "date", "tweets", percent(F.col("bots"), F.col("tweets")).alias("percent_bots"), percent(F.col("retweets"), F.col("bots")).alias("bot_retweet_pcnt"))
