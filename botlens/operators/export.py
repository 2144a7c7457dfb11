"""The old result store's tab-separated export: validate, quarantine, compare and merge.

The export was written by an older store that dated every tweet one calendar
month too early, so cleaning shifts dates forward by ``month_offset`` months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botlens.functions.common import name_key, utc_date
from botlens.functions.ids import id_time, is_valid_id, trimmed_line

EXPORT_FIELDS = ("tweet_id", "screen_name", "retweet", "date", "bot_score")
REPORT_START = "2020-01-01"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit("")) | (c == F.lit("\\N"))


def _field(i: int) -> Column:
    raw = F.get(F.col("_fields"), i)
    return F.when(~_missing(raw), raw)


def _export_day(date_text: Column) -> Column:
    """Day of an ISO 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' field; null otherwise."""
    stamp = F.coalesce(
        F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")),
    )
    return F.to_date(stamp)


def _split(export_lines: DataFrame, header: bool) -> DataFrame:
    body = export_lines.where(F.col("line_no") > 1) if header else export_lines
    line = F.regexp_replace(F.col("line"), r"\r\z", "")
    return body.withColumn("_fields", F.split(line, "\t", -1))


def _checked(export_lines: DataFrame, header: bool) -> DataFrame:
    """Every non-header line with its typed fields and the first check it fails."""
    df = _split(export_lines, header).withColumns(
        {
            "_n": F.size("_fields"),
            "tweet_id": _field(0),
            "screen_name": _field(1),
            "_retweet": _field(2),
            "_date": _field(3),
            "_score": _field(4),
        }
    )
    df = df.withColumns(
        {
            "_day": _export_day(F.col("_date")),
            "_score_nan": F.lower(F.col("_score")) == F.lit("nan"),
            "_score_val": F.when(F.col("_score").rlike(_DECIMAL), F.col("_score").try_cast("double")),
        }
    )
    reason = (
        F.when(F.col("_n") != 5, F.lit("field_count"))
        .when(F.col("screen_name").isNull(), F.lit("no_name"))
        .when(F.col("_date").isNull(), F.lit("no_date"))
        .when(F.col("_day").isNull(), F.lit("bad_date"))
        .when(F.col("_day") < F.lit(REPORT_START).cast("date"), F.lit("before_2020"))
        .when(F.col("_score").isNull() | F.col("_score_nan"), F.lit("no_score"))
        .when(F.col("_score_val").isNull() | F.isnan("_score_val"), F.lit("bad_score"))
    )
    return df.withColumn("reason", reason)


def clean_export(export_lines: DataFrame, month_offset: int, header: bool = True) -> DataFrame:
    """Typed, validated export rows with dates shifted by ``month_offset`` months.

    ``month_offset`` is required: 1 for exports of the old store, which wrote
    months one too early, 0 for exports written by this library.
    """
    ok = _checked(export_lines, header).where(F.col("reason").isNull())
    return ok.select(
        "source_file",
        "line_no",
        "tweet_id",
        "screen_name",
        F.col("_retweet").isNotNull().alias("is_retweet"),
        F.add_months(F.col("_day"), int(month_offset)).alias("date"),
        F.col("_score_val").alias("bot_score"),
    )


def export_rejections(export_lines: DataFrame, header: bool = True) -> DataFrame:
    """Non-header export lines the cleaning drops, with the first reason each fails."""
    bad = _checked(export_lines, header).where(F.col("reason").isNotNull())
    return bad.select("source_file", "line_no", "line", "reason")


def _store_pick(clean: DataFrame, *before: Column) -> DataFrame:
    """One target row per tweet_id: least by ``before``, then highest score, latest date and smallest name.

    An aggregation with a partial step, so repeated copies of one line collapse
    map-side however many reruns appended them.
    """
    order = F.struct(
        *before,
        F.col("bot_score").isNull(),
        -F.col("bot_score"),
        F.col("date").isNull(),
        -F.unix_date("date"),
        F.col("screen_name").isNull(),
        F.col("screen_name"),
    )
    cols = [c for c in clean.columns if c != "tweet_id"]
    best = clean.groupBy("tweet_id").agg(F.min_by(F.struct(*cols), order).alias("_best"))
    return best.select("tweet_id", *[F.col(f"_best.{c}").alias(c) for c in cols])


def export_reconciliation(clean: DataFrame, scored: DataFrame) -> DataFrame:
    """Compare the export with a fresh computation, one row per exported tweet ID.

    Rows without a tweet ID are different tweets that match nothing; each keeps a row of its own.
    """
    store = _store_pick(clean.where(F.col("tweet_id").isNotNull())).select(
        "tweet_id",
        F.col("date").alias("store_date"),
        F.col("screen_name").alias("store_name"),
        F.col("bot_score").alias("store_score"),
    )
    run = scored.groupBy("tweet_id").agg(
        F.first(utc_date("posted_at"), ignorenulls=True).alias("run_date"),
        F.first("screen_name", ignorenulls=True).alias("run_name"),
        F.first("bot_score", ignorenulls=True).alias("run_score"),
    ).withColumn("_in_run", F.lit(True))

    def both(a: str, b: str, value: Column) -> Column:
        return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), value)

    unnamed = clean.where(F.col("tweet_id").isNull()).select(
        "tweet_id", F.col("date").alias("store_date"), F.col("screen_name").alias("store_name"), F.col("bot_score").alias("store_score")
    )
    compared = store.join(run, "tweet_id", "left").unionByName(unnamed, allowMissingColumns=True)
    return compared.select(
        "tweet_id",
        "store_date",
        "store_name",
        "store_score",
        F.coalesce(F.col("_in_run"), F.lit(False)).alias("in_run"),
        "run_date",
        "run_name",
        "run_score",
        both("store_date", "run_date", F.col("store_date") == F.col("run_date")).alias("date_match"),
        both("store_name", "run_name", F.col("store_name") == F.col("run_name")).alias("name_match"),
        both("store_score", "run_score", F.col("store_score") - F.col("run_score")).alias("score_diff"),
    )


def merge_scored(target: DataFrame, scored: DataFrame) -> DataFrame:
    """Upsert a run's scored tweets into a store of typed rows, keyed by tweet_id.

    ``target`` has tweet_id, screen_name, is_retweet, date, bot_score.
    A tweet in the run replaces the stored one (origin 'run'); other stored
    tweets keep their best row (origin 'store'). Stored rows without a tweet_id
    match nothing and stay as they are, each for itself. Merging the same run
    again gives the same table.
    """
    named = F.col("screen_name").isNotNull() & F.col("bot_score").isNotNull() & F.col("posted_at").isNotNull()
    updates = scored.where(named).select(
        "tweet_id", "screen_name", "is_retweet", utc_date("posted_at").alias("date"), "bot_score", F.lit("run").alias("origin")
    )
    stored = target.select("tweet_id", "screen_name", "is_retweet", "date", "bot_score", F.lit("store").alias("origin"))
    known = updates.unionByName(stored.where(F.col("tweet_id").isNotNull()))
    picked = _store_pick(known, F.col("origin"))  # 'run' sorts before 'store'
    return picked.unionByName(stored.where(F.col("tweet_id").isNull()))


def _stored_id() -> Column:
    """The tweet ID in the first field, whatever else is wrong with the line; null when that is not one."""
    trimmed = trimmed_line(F.get("_fields", 0))
    return F.when(is_valid_id(trimmed), trimmed)


def lines_without_id(export_lines: DataFrame, header: bool = True) -> DataFrame:
    """Non-header export lines whose first field is not a tweet ID; nothing can be mended in them."""
    return _split(export_lines, header).where(_stored_id().isNull()).select("source_file", "line_no", "line")


def mended_store(export_lines: DataFrame, found: DataFrame, scores: DataFrame, header: bool = True) -> DataFrame:
    """(tweet_id, screen_name, is_retweet, date, bot_score, origin): what can be saved of the old store, one row per tweet.

    The day comes from the tweet ID, so the store's month error does not matter.
    Where the tweet was found again, its name and retweet flag come from there
    (origin 'lookup'), and the score is that of this name, else the highest one
    the store has for it. All other tweets keep their best stored line (origin
    'store'): highest score, then smallest name, then a retweet.
    """
    score = F.col("_score")
    lines = _split(export_lines, header).select(
        _stored_id().alias("tweet_id"), _field(1).alias("screen_name"), _field(2).isNotNull().alias("is_retweet"), _field(4).alias("_score")
    )
    lines = lines.where("tweet_id is not null").withColumn("bot_score", F.when(score.rlike(_DECIMAL), score.try_cast("double")))
    best = F.struct(F.col("bot_score").isNull(), -F.col("bot_score"), F.col("screen_name").isNull(), "screen_name", ~F.col("is_retweet"))
    row = F.struct("screen_name", "is_retweet", "bot_score")
    # One row for each name stored with a tweet, then one for each tweet.
    names = lines.groupBy("tweet_id", name_key("screen_name").alias("name_key")).agg(F.min(F.struct(best.alias("order"), row.alias("row"))).alias("_best"))
    stored = names.groupBy("tweet_id").agg(
        F.min("_best").getField("row").alias("_store"),
        F.map_from_entries(F.collect_list(F.when(F.col("name_key").isNotNull(), F.struct("name_key", F.col("_best.row.bot_score"))))).alias("_scores"),
    )
    again = found.where("screen_name is not null").select(
        "tweet_id", F.struct("screen_name", "is_retweet").alias("_found"), name_key("screen_name").alias("name_key")
    )
    known = scores.select("name_key", F.col("english_score").alias("_known"))
    both = stored.join(again, "tweet_id", "left").join(known, "name_key", "left")
    looked_up = F.col("_found").isNotNull()
    return both.select(
        "tweet_id",
        F.when(looked_up, F.col("_found.screen_name")).otherwise(F.col("_store.screen_name")).alias("screen_name"),
        F.when(looked_up, F.col("_found.is_retweet")).otherwise(F.col("_store.is_retweet")).alias("is_retweet"),
        utc_date(id_time("tweet_id")).alias("date"),
        F.when(looked_up, F.coalesce("_known", F.try_element_at("_scores", "name_key"))).otherwise(F.col("_store.bot_score")).alias("bot_score"),
        F.when(looked_up, "lookup").otherwise("store").alias("origin"),
    )
