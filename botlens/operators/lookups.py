"""Stored lookup answers: reduce to final outcomes, parse tweets, score accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.functions import payloads as P
from botlens.functions.common import BOT_THRESHOLD, count_where, name_key, percent, utc_date
from botlens.functions.ids import id_time

PARSED_COLUMNS = [
    "tweet_id",
    "payload_form",
    "lang",
    "text",
    "source",
    "screen_name",
    "user_id",
    "created_at",
    "user_created_at",
    "is_retweet",
]

ENGLISH_COLUMNS = ["tweet_id", "screen_name", "user_id", "text", "created_at", "is_retweet"]


def lookup_summary(status_lookups: DataFrame, with_payload: bool = True) -> DataFrame:
    """Per requested tweet ID: attempts, the final answer and the latest status.

    Without the payload, no response body is shuffled: enough wherever only
    outcomes count.

    The final answer is the latest 200 with a payload, else the latest row of
    any kind. The aggregation runs a partial step before the shuffle, so even
    if one ID's retries or copies made up a large share of the table they
    would collapse map-side instead of landing in one task.
    """
    found_row = F.coalesce((F.col("http_status") == F.lit(200)) & F.col("payload").isNotNull(), F.lit(False))
    body = ["payload"] if with_payload else []
    agg = status_lookups.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(
            F.struct("http_status", "requested_at", found_row.alias("found"), *body),
            F.struct(found_row, F.col("requested_at")),
        ).alias("_final"),
        F.max_by(F.col("http_status"), F.col("requested_at")).alias("last_status"),
    )
    status = F.col("_final.http_status")
    outcome = (
        F.when(F.col("_final.found"), F.lit("found"))
        .when(status == 404, F.lit("gone"))
        .when(status == 403, F.lit("forbidden"))
        .otherwise(F.lit("pending"))
    )
    return agg.select(
        "tweet_id",
        outcome.alias("outcome"),
        status.alias("http_status"),
        F.col("_final.requested_at").alias("requested_at"),
        *[F.col(f"_final.{name}").alias(name) for name in body],
        F.col("attempts").cast("bigint").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def final_lookups(status_lookups: DataFrame) -> DataFrame:
    """One final outcome per requested tweet ID (see ``lookup_summary``)."""
    return lookup_summary(status_lookups).drop("last_status")


def hydrated_ids(ids: DataFrame, finals: DataFrame) -> DataFrame:
    """Each valid ID line with its final outcome; lines without lookups keep nulls."""
    right = finals.select("tweet_id", "outcome", "http_status")
    return ids.join(right, "tweet_id", "left").select(
        "tweet_id", "source_file", "line_no", "outcome", "http_status"
    )


def parse_payloads(rows: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Parse the ``payload`` of each row (JSON or dump) into typed tweet fields, or into those named in ``fields`` only.

    Returns ``tweet_id``, the columns in ``keep``, the columns of
    ``PARSED_COLUMNS`` and the author's profile counters (followers_count,
    friends_count, statuses_count, verified), which only JSON payloads carry.

    The fields come out of a one-row generator. Catalyst cannot push a later
    filter on a parsed field below a generator, so filters such as
    ``lang = 'en'`` run after parsing instead of being rewritten into a second
    copy of the regular expressions beneath it.
    """
    keep = list(keep or [])
    payload = F.col("payload")
    json_form = payload.startswith('{"')
    # Dumps are read in layers so that each regular expression runs once per
    # row: the retweet object is blanked once and shared by the outer and user
    # objects, each entry is found in one pass, and its marker is stripped in
    # the next projection. Every layer keeps the previous one's strings as
    # columns, which Catalyst does not inline into their several uses.
    step = (
        rows.select(
            "tweet_id",
            *keep,
            P.payload_form(payload).alias("payload_form"),
            F.when(json_form, P.parse_json_status(payload)).alias("_j"),
            F.when(~json_form, P.blank_retweet(payload)).alias("_nr"),
        )
        .withColumns({"_o": P.blank_user(F.col("_nr")), "_u": P.user_object(F.col("_nr"))})
        .withColumns(
            {
                "_oc": P.marked_entry(F.col("_o"), "created_at"),
                "_ot": P.marked_entry(F.col("_o"), "text"),
                "_ol": P.marked_entry(F.col("_o"), "lang"),
                "_uc": P.marked_entry(F.col("_u"), "created_at"),
                "_un": P.marked_entry(F.col("_u"), "screen_name"),
                "_ui": P.marked_entry(F.col("_u"), "id"),
            }
        )
    )
    is_json = F.col("payload_form") == "json"
    step = step.withColumns(
        {
            "_text": F.when(is_json, F.coalesce(F.col("_j.full_text"), F.col("_j.text"))).otherwise(
                P.unmark(F.col("_ot"))
            ),
            "_oc": P.unmark(F.col("_oc")),
            "_uc": P.unmark(F.col("_uc")),
        }
    )
    text = F.col("_text")
    parsed = {
        "payload_form": F.col("payload_form"),
        "lang": F.when(is_json, F.col("_j.lang")).otherwise(P.unmark(F.col("_ol"))),
        "text": text,
        "source": F.when(is_json, F.col("_j.source")),
        "screen_name": F.when(is_json, F.col("_j.user.screen_name")).otherwise(P.unmark(F.col("_un"))),
        "user_id": F.when(is_json, F.col("_j.user.id")).otherwise(P.unmark(F.col("_ui")).try_cast("bigint")),
        "created_at": F.when(is_json, P.twitter_time(F.col("_j.created_at"))).otherwise(P.calendar_time(F.col("_oc"))),
        "user_created_at": F.when(is_json, P.twitter_time(F.col("_j.user.created_at"))).otherwise(
            P.calendar_time(F.col("_uc"))
        ),
        "is_retweet": P.starts_retweet(text),
        "followers_count": F.when(is_json, F.col("_j.user.followers_count")),
        "friends_count": F.when(is_json, F.col("_j.user.friends_count")),
        "statuses_count": F.when(is_json, F.col("_j.user.statuses_count")),
        "verified": F.when(is_json, F.col("_j.user.verified")),
    }
    row = F.struct(*[parsed[name].alias(name) for name in fields or parsed])
    return step.select("tweet_id", *keep, F.inline(F.array(row)))


def found_tweets(status_lookups: DataFrame, fields: list[str]) -> DataFrame:
    """The named fields of each found tweet, from its latest answer.

    Answers are parsed where they are read, so that only these fields are
    shuffled and never the payloads. ``requested_at`` may be named, too: the
    time of that answer.
    """
    answers = status_lookups.where((F.col("http_status") == 200) & F.col("payload").isNotNull())
    parsed = parse_payloads(answers, keep=["requested_at"], fields=[name for name in fields if name != "requested_at"])
    latest = parsed.groupBy("tweet_id").agg(F.max_by(F.struct(*fields), F.struct("requested_at")).alias("_latest"))
    return latest.select("tweet_id", *[F.col(f"_latest.{name}").alias(name) for name in fields])


def parse_statuses(finals: DataFrame) -> DataFrame:
    """Found tweets parsed into typed fields (see ``parse_payloads``)."""
    return parse_payloads(finals.where(F.col("outcome") == "found").select("tweet_id", "payload"))


def parsed_statuses(finals: DataFrame) -> DataFrame:
    return parse_statuses(finals).select(*PARSED_COLUMNS)


def english_statuses(parsed: DataFrame) -> DataFrame:
    """Found tweets whose own language code is exactly 'en'."""
    return parsed.where(F.col("lang") == F.lit("en")).select(*ENGLISH_COLUMNS)


def score_rows(score_lookups: DataFrame) -> DataFrame:
    """Score lookups with name_key and the english score of each 200 answer."""
    return score_lookups.select(
        name_key("screen_name").alias("name_key"),
        "requested_at",
        "http_status",
        F.when(F.col("http_status") == 200, P.english_score("scores")).alias("english_score"),
    )


def account_scores(score_lookups: DataFrame) -> DataFrame:
    """One english score per account: the highest of its scored answers.

    One partial-then-final hash aggregate by name_key; the hot accounts that
    are scored again and again collapse map-side before the shuffle.
    """
    return (
        score_rows(score_lookups)
        .groupBy("name_key")
        .agg(
            F.max("english_score").alias("english_score"),
            F.count(F.lit(1)).cast("bigint").alias("requests"),
            F.count("english_score").cast("bigint").alias("scored_requests"),
        )
    )


def account_score_spread(score_lookups: DataFrame, threshold: float = BOT_THRESHOLD) -> DataFrame:
    """Accounts scored two or more times, with the range of their scores."""
    return (
        score_rows(score_lookups.where(F.col("http_status") == 200))
        .where(F.col("english_score").isNotNull())
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("scores"),
            F.min("english_score").alias("min_score"),
            F.max("english_score").alias("max_score"),
        )
        .where(F.col("scores") >= 2)
        .withColumn("spread", F.col("max_score") - F.col("min_score"))
        .withColumn(
            "straddles",
            (F.col("min_score") < F.lit(threshold)) & (F.col("max_score") >= F.lit(threshold)),
        )
    )


def pending_status_lookups(ids: DataFrame, summary: DataFrame) -> DataFrame:
    """Distinct listed IDs that still need a lookup: never asked or only transient failures.

    ``summary`` is the output of ``lookup_summary``.
    """
    listed = ids.select("tweet_id").distinct()
    return (
        listed.join(summary.select("tweet_id", "outcome", "attempts", "last_status"), "tweet_id", "left")
        .where(F.col("outcome").isNull() | (F.col("outcome") == "pending"))
        .select(
            "tweet_id",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            "last_status",
        )
    )


def lookup_outcomes_daily(ids: DataFrame, finals: DataFrame) -> DataFrame:
    """Per posting day (from the ID), how many listed tweets ended in each outcome."""
    listed = ids.select("tweet_id").distinct()
    joined = listed.join(finals.select("tweet_id", "outcome"), "tweet_id", "left").withColumn(
        "posted_day", utc_date(id_time("tweet_id"))
    )
    o = F.col("outcome")
    out = joined.groupBy("posted_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("ids"),
        count_where(o == "found").alias("found"),
        count_where(o == "gone").alias("gone"),
        count_where(o == "forbidden").alias("forbidden"),
        count_where(o == "pending").alias("pending"),
        count_where(o.isNull()).alias("never"),
    )
    return out.withColumn("percent_gone", percent(F.col("gone"), F.col("ids") - F.col("never")))


def lookup_requests_daily(status_lookups: DataFrame) -> DataFrame:
    """Per UTC request day, requests and answers by status."""
    s = F.col("http_status")
    return status_lookups.groupBy(utc_date("requested_at").alias("request_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        count_where(s == 200).alias("found"),
        count_where(s == 404).alias("gone"),
        count_where(s == 403).alias("forbidden"),
        count_where(s == 429).alias("rate_limited"),
        count_where(s == 503).alias("over_capacity"),
        count_where(s.isNull()).alias("no_response"),
    )
