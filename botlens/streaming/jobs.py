"""Structured Streaming jobs that keep tables current as files land in a folder.

Every job checkpoints its progress (and any aggregation state) in
``checkpoint``, or keeps what it must remember of each tweet in a table of its
own, batch by batch; after a stop or a crash it restarts from the last committed
micro-batch. Output goes through ``foreachBatch`` into partitions named by the
batch id, written with dynamic partition overwrite, so a replayed batch
replaces its own earlier attempt instead of adding rows twice.

Tables written this way are read with the ``read_*`` functions below, which
either union all batches (append tables) or take, per key, the row of the
latest batch (report snapshots). Account scores and the daily report are tables
of ``sources.parts`` with one current row per key; a replayed batch replaces the
same rows again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botlens.functions.common import BOT_THRESHOLD, count_where, is_bot, name_key, percent
from botlens.operators import enrich, ids, lookups, report
from botlens.schemas import ACCOUNT_SCORES, DAILY_REPORT, SCORE_LOOKUPS, STATUS_LOOKUPS
from botlens.session import nothing_written, use_utc
from botlens.sources import parts
from botlens.sources.text_files import WHOLE_FILE, number_lines

BATCH = "batch_id"
#: Parts of the table of account scores; the same for as long as it lasts.
SCORE_PARTS = 64


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def _run(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an append table written batch by batch."""
    return spark.read.parquet(path).drop(BATCH)


def read_latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row from the latest batch that wrote it (an upsert table)."""
    return _latest_per_key(spark.read.parquet(path), keys)


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk", BATCH)


def read_latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest batch of a snapshot table (a small report rewritten each batch)."""
    df = spark.read.parquet(path)
    latest = df.agg(F.max(BATCH).alias("_latest"))
    return df.join(F.broadcast(latest), df[BATCH] == latest["_latest"]).drop(BATCH, "_latest")


# ---------------------------------------------------------------- ID files


def ingest_id_files(
    spark: SparkSession,
    landing: str,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``{out_dir}/tweet_ids`` and ``{out_dir}/rejected_id_lines`` current as ID files land.

    Each file is read whole so its lines keep their numbers.
    """
    files = (
        spark.readStream.schema(WHOLE_FILE)
        .option("maxFilesPerTrigger", files_per_trigger)
        .text(landing, wholetext=True)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        _write_batch(ids.tweet_ids(lines), f"{out_dir}/tweet_ids", batch_id)
        _write_batch(ids.rejected_id_lines(lines), f"{out_dir}/rejected_id_lines", batch_id)
        lines.unpersist()

    return _run(number_lines(files).writeStream.foreachBatch(write), checkpoint, available_now)


# ---------------------------------------------------------------- lookup streams


def _status_stream(spark: SparkSession, landing: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(STATUS_LOOKUPS).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def lookup_monitor(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Ten-minute counts of lookup requests by answer, rewritten each batch.

    Windows are few (144 a day), so the aggregation keeps every window in
    state and no late row is ever dropped.
    """
    use_utc(spark)
    s = F.col("http_status")
    counts = (
        _status_stream(spark, landing, files_per_trigger)
        .groupBy(F.window("requested_at", "10 minutes"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("requests"),
            count_where(s == 200).alias("found"),
            count_where(s == 404).alias("gone"),
            count_where(s == 403).alias("forbidden"),
            count_where(s == 429).alias("rate_limited"),
            count_where(s == 503).alias("over_capacity"),
            count_where(s.isNull()).alias("no_response"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "requests", "found", "gone", "forbidden", "rate_limited", "over_capacity", "no_response",
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_dir}/lookup_monitor", batch_id)

    return _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_lookup_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest_per_key(spark, f"{out_dir}/lookup_monitor", ["window_start"])


_SIGN = "sign"


def _record_answers(spark: SparkSession, answers: DataFrame, rank: Column, path: str, schema: str, batch_id: int) -> DataFrame:
    """Fold new answers into the one that counts for each tweet; returns what changed.

    The answer with the highest ``rank`` counts. The table at ``path`` holds the
    changes of every batch: a tweet's new answer with sign 1 and, when there was
    one before, that answer with sign -1. Answers that do not beat the present
    one, such as copies of it, change nothing. A batch reads only the changes
    of earlier batches, so one that is run again comes to the same result.
    """
    fields = [name for name in answers.columns if name != "tweet_id"]
    answer = F.struct(rank.alias("_rank"), *fields)
    earlier = _written(spark, path, schema).where((F.col(BATCH) < F.lit(int(batch_id))) & (F.col(_SIGN) == 1))
    both = answers.select("tweet_id", answer.alias("_new"), F.lit(None).alias("_old")).unionByName(
        earlier.select("tweet_id", F.lit(None).alias("_new"), answer.alias("_old"))
    )
    best = both.groupBy("tweet_id").agg(F.max("_new").alias("_new"), F.max("_old").alias("_old"))
    changed = best.where(F.col("_new").isNotNull() & (F.col("_old").isNull() | (F.col("_new._rank") > F.col("_old._rank"))))
    signed = F.array(F.struct(F.lit(1).alias(_SIGN), F.col("_new").alias("_answer")), F.struct(F.lit(-1).alias(_SIGN), F.col("_old").alias("_answer")))
    rows = changed.select("tweet_id", F.inline(signed)).where(F.col("_answer").isNotNull())
    _write_batch(rows.select("tweet_id", _SIGN, *[F.col(f"_answer.{name}").alias(name) for name in fields]), path, batch_id)
    return _written(spark, path, schema).where(F.col(BATCH) == F.lit(int(batch_id))).drop(BATCH)


_FINAL_ANSWERS = (
    "tweet_id string, sign int, requested_at timestamp, lang string, screen_name string, is_retweet boolean, created_at timestamp"
)
_DAILY_TOTALS = "date date, tweets bigint, bot_tweets bigint, bot_retweets bigint"


def daily_report_stream(
    spark: SparkSession,
    landing: str,
    valid_ids: DataFrame,
    scores: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    threshold: float = BOT_THRESHOLD,
) -> StreamingQuery:
    """Keep the daily bot report current while lookup answers stream in.

    ``{out_dir}/final_answers`` holds the latest found answer of every tweet so
    far, reduced to the few fields the report needs; other answers never count
    in it. When a later found answer replaces an earlier one, the old answer is
    taken back with sign -1 and the new one added with sign +1. Each micro-batch
    turns only those changes into signed per-day counts through the static ID
    lines and account scores, and adds them to the previous batch's per-day
    totals, from which it writes the report table anew. Each batch still joins
    its changes with all ID lines, account scores and earlier answers.
    """
    use_utc(spark)
    answers_path, totals_path = f"{out_dir}/final_answers", f"{out_dir}/daily_totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        found = batch.where((F.col("http_status") == 200) & F.col("payload").isNotNull())
        fields = ["lang", "screen_name", "is_retweet", "created_at"]
        answers = lookups.parse_payloads(found, keep=["requested_at"], fields=fields)
        changes = _record_answers(spark, answers, F.col("requested_at"), answers_path, _FINAL_ANSWERS, batch_id)
        english = changes.where(F.col("lang") == "en").select("tweet_id", "sign", "screen_name", "is_retweet", "created_at")
        scored = enrich.scored_tweets(valid_ids, english, scores, keep=["sign"])
        clean = enrich.clean_tweets(scored, keep=["sign"])
        bot = is_bot("bot_score", threshold)
        delta = clean.groupBy("date").agg(
            F.sum("sign").cast("bigint").alias("tweets"),
            F.sum(F.when(bot, F.col("sign")).otherwise(0)).cast("bigint").alias("bot_tweets"),
            F.sum(F.when(bot & F.col("is_retweet"), F.col("sign")).otherwise(0)).cast("bigint").alias("bot_retweets"),
        )
        totals = (
            _previous_totals(spark, totals_path, batch_id)
            .unionByName(delta)
            .groupBy("date")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tweets", "bot_tweets", "bot_retweets")])
        )
        # Days whose tweets were all retracted stay as zero rows, so a newer
        # snapshot always exists once any day had data.
        _write_batch(totals, totals_path, batch_id)
        # A few hundred days: the whole report is replaced by that of the new totals.
        current = _written(spark, totals_path, _DAILY_TOTALS).where(F.col(BATCH) == batch_id)
        shares = current.where("tweets > 0").select(
            "date",
            percent(F.col("bot_tweets"), F.col("tweets")).alias("percent_bots"),
            percent(F.col("bot_retweets"), F.col("bot_tweets")).alias("bot_retweet_pcnt"),
        )
        parts.change_table(spark, f"{out_dir}/daily_bot_report", DAILY_REPORT, F.year("date"), current, lambda _: shares)

    return _run(_status_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(write), checkpoint, available_now)


def _previous_totals(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Per-day totals written by the latest batch before ``batch_id`` (none before the first)."""
    try:
        written = spark.read.parquet(path).where(F.col(BATCH) < F.lit(int(batch_id)))
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], _DAILY_TOTALS)
    latest = written.agg(F.max(BATCH).alias("_latest"))
    return written.join(F.broadcast(latest), written[BATCH] == latest["_latest"]).select(
        "date", "tweets", "bot_tweets", "bot_retweets"
    )


def read_daily_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily bot report as of the latest batch."""
    return report.by_period(parts.read_table(spark, f"{out_dir}/daily_bot_report", DAILY_REPORT))


_FIRST_ANSWERS = "tweet_id string, sign int, requested_at timestamp, created_at timestamp, is_bot boolean"
_HOURS = "hour_start timestamp, tweets bigint, bot_tweets bigint, closed boolean"
_LATE = "tweet_id string, created_at timestamp, requested_at timestamp, is_bot boolean, sign int"


def hourly_bot_share_watermarked(
    spark: SparkSession,
    landing: str,
    scores: DataFrame,
    out_dir: str,
    checkpoint: str,
    lateness: str = "120 days",
    files_per_trigger: int = 1,
    available_now: bool = True,
    threshold: float = BOT_THRESHOLD,
) -> StreamingQuery:
    """Hourly bot share on tweet time; an hour closes once requests reach its end plus ``lateness``.

    Answers arrive in request order, months after posting and in no order of
    tweet time, so lateness is decided per tweet: it is late when its earliest
    found answer was requested at or after the closing time of its hour.
    ``{out_dir}/first_answers`` holds that answer for every tweet. Each
    micro-batch compares its answers with all of these, and adds the
    changes to ``{out_dir}/hourly_bot_share``, where an hour is written
    when its counts change and when it closes, and puts late tweets into
    ``{out_dir}/late_tweets``. A closed hour changes only if requests come out
    of order, so the result does not depend on how they are cut into batches.
    """
    use_utc(spark)
    scored = scores.where(F.col("english_score").isNotNull()).select("name_key", "english_score")
    counted = (F.col("lang") == "en") & F.col("english_score").isNotNull()
    closes_at = F.col("hour_start") + F.expr("INTERVAL '1 hour'") + F.expr(f"INTERVAL '{lateness}'")
    hours_path, late_path, times_path = f"{out_dir}/hourly_bot_share", f"{out_dir}/late_tweets", f"{out_dir}/request_times"

    def write(batch: DataFrame, batch_id: int) -> None:
        found = F.coalesce((F.col("http_status") == 200) & F.col("payload").isNotNull(), F.lit(False))
        rows = batch.withColumns({"_found": found, "payload": F.when(found, F.col("payload"))})
        # Payloads are read and parsed once; the few fields wait on disk for both of their uses.
        parsed = lookups.parse_payloads(rows, keep=["requested_at", "_found"], fields=["lang", "screen_name", "created_at"])
        parsed.persist(StorageLevel.DISK_ONLY)
        _write_batch(parsed.agg(F.max("requested_at").alias("requested_at")), times_path, batch_id)
        latest = _written(spark, times_path, "requested_at timestamp").agg(F.max(F.unix_micros("requested_at"))).first()[0]
        answers = parsed.where("_found")
        # Answers that do not count have no created_at, but still come first.
        answers = answers.withColumn("name_key", name_key("screen_name")).join(scored, "name_key", "left").select(
            "tweet_id",
            "requested_at",
            F.when(counted, F.col("created_at")).alias("created_at"),
            F.coalesce(counted & is_bot("english_score", threshold), F.lit(False)).alias("is_bot"),
        )
        earliest = -F.unix_micros("requested_at")
        changes = _record_answers(spark, answers, earliest, f"{out_dir}/first_answers", _FIRST_ANSWERS, batch_id)
        parsed.unpersist()
        tweets = (
            changes.where(F.col("created_at").isNotNull())
            .withColumn("hour_start", F.date_trunc("hour", "created_at"))
            .withColumn("_late", F.col("requested_at") >= closes_at)
        )
        _write_batch(tweets.where("_late").select("tweet_id", "created_at", "requested_at", "is_bot", "sign"), late_path, batch_id)
        delta = (
            tweets.where(~F.col("_late"))
            .groupBy("hour_start")
            .agg(F.sum("sign").alias("tweets"), F.sum(F.when(F.col("is_bot"), F.col("sign")).otherwise(0)).alias("bot_tweets"))
            .where((F.col("tweets") != 0) | (F.col("bot_tweets") != 0))
            .select("hour_start", "tweets", "bot_tweets", F.lit(False).alias("closed"), F.lit(True).alias("_changed"))
        )
        before = _latest_per_key(_written(spark, hours_path, _HOURS).where(F.col(BATCH) < F.lit(int(batch_id))), ["hour_start"])
        hours = (
            before.withColumn("_changed", F.lit(False))
            .unionByName(delta)
            .groupBy("hour_start")
            .agg(
                *[F.sum(c).cast("bigint").alias(c) for c in ("tweets", "bot_tweets")],
                F.max("closed").alias("_was_closed"),
                F.max("_changed").alias("_changed"),
            )
            .withColumn("closed", F.coalesce(closes_at <= F.timestamp_micros(F.lit(latest).cast("bigint")), F.lit(False)))
            .where(F.col("_changed") | (F.col("closed") & ~F.col("_was_closed")))
        )
        _write_batch(hours.select("hour_start", "tweets", "bot_tweets", "closed"), hours_path, batch_id)

    return _run(_status_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(write), checkpoint, available_now)


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all batches at ``path`` with their batch id; none before the first."""
    schema = f"{schema}, {BATCH} bigint"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        return spark.createDataFrame([], schema)


def read_late_tweets(spark: SparkSession, out_dir: str) -> DataFrame:
    """Tweets whose earliest found answer was requested after their hour had closed."""
    late = _written(spark, f"{out_dir}/late_tweets", _LATE).groupBy("tweet_id", "created_at", "requested_at", "is_bot")
    return late.agg(F.sum("sign").alias("_n")).where("_n > 0").drop("_n")


def read_hourly_bot_share(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every hour with scored English tweets, open ones too; late tweets are only counted as such."""
    hours = _latest_per_key(_written(spark, f"{out_dir}/hourly_bot_share", _HOURS), ["hour_start"])
    late = (
        read_late_tweets(spark, out_dir)
        .groupBy(F.date_trunc("hour", "created_at").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("late_tweets"))
    )
    both = hours.join(late, "hour_start", "full").select(
        "hour_start",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tweets", "bot_tweets", "late_tweets")],
        # An hour without a row of its own has late tweets only, so it has closed.
        F.coalesce("closed", F.lit(True)).alias("closed"),
    )
    return report.by_period(
        both.where((F.col("tweets") > 0) | (F.col("late_tweets") > 0)).select(
            "hour_start", "tweets", "bot_tweets", percent(F.col("bot_tweets"), F.col("tweets")).alias("percent_bots"), "late_tweets", "closed"
        ),
        "hour_start",
    )


# ---------------------------------------------------------------- score upserts


def score_upserts(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain one current score per account as score answers stream in.

    The streaming aggregation emits, each batch, the new totals of the
    accounts it touched; they replace the rows of these accounts in the score
    table, which holds one row per account.
    """
    s = lookups.score_rows(
        spark.readStream.schema(SCORE_LOOKUPS).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    )
    per = s.groupBy("name_key").agg(
        F.max("english_score").alias("english_score"),
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count("english_score").cast("bigint").alias("scored_requests"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/account_scores"
        parts.upsert(batch.sparkSession, path, ACCOUNT_SCORES, parts.hash_part("name_key", SCORE_PARTS), batch, "name_key")

    return _run(per.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def read_account_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return parts.read_table(spark, f"{out_dir}/account_scores", ACCOUNT_SCORES)
