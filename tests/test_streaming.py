"""Streams fed in phases with restarts end equal to the batch jobs, with no loss or duplicates."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from botlens.operators import ids
from botlens.plans import inputs, jobs, jobs_sql
from botlens.sources import tables
from botlens.streaming import jobs as streams
from helpers import diff, duck, duck_rows, spark_rows, write_line_files


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def _land(spark, df, landing, k, phases=3):
    """Move the k-th requested_at slice of ``df`` into ``landing`` as finished files."""
    lo, hi = df.agg(F.min(F.unix_micros("requested_at")), F.max(F.unix_micros("requested_at"))).first()
    step = (hi - lo) // phases + 1
    part = df.where((F.unix_micros("requested_at") >= lo + k * step) & (F.unix_micros("requested_at") < lo + (k + 1) * step))
    stage = tempfile.mkdtemp(prefix="stage-", dir="/tmp") + "/p"
    part.repartition(2).write.parquet(stage)
    os.makedirs(landing, exist_ok=True)
    for p in glob.glob(f"{stage}/part-*.parquet"):
        os.rename(p, os.path.join(landing, os.path.basename(p)))


def _dirs():
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    return f"{base}/landing", f"{base}/out", f"{base}/checkpoint"


def test_id_file_stream_survives_restarts(spark, folder):
    landing, out, ck = _dirs()
    lines = tables.id_lines(spark, folder)
    names = sorted(r.source_file for r in lines.select("source_file").distinct().collect())
    for group in (names[:5], names[5:20], names[20:]):
        write_line_files(lines.where(F.col("source_file").isin(group)), "value", landing)
        streams.ingest_id_files(spark, landing, out, ck, files_per_trigger=4).awaitTermination()
    # A restart with nothing new adds nothing.
    streams.ingest_id_files(spark, landing, out, ck).awaitTermination()
    assert spark_rows(streams.read_appended(spark, f"{out}/tweet_ids")) == spark_rows(ids.tweet_ids(lines))
    assert spark_rows(streams.read_appended(spark, f"{out}/rejected_id_lines")) == spark_rows(ids.rejected_id_lines(lines))


def test_lookup_streams_end_equal_to_batch(spark, folder):
    status = tables.status_lookups(spark, folder)
    scores_raw = tables.score_lookups(spark, folder)
    report_dirs, monitor_dirs, score_dirs = _dirs(), _dirs(), _dirs()
    valid = ids.tweet_ids(tables.id_lines(spark, folder))
    scores = inputs.scores(spark, folder)
    for k in range(3):
        _land(spark, status, report_dirs[0], k)
        streams.daily_report_stream(spark, report_dirs[0], valid, scores, *report_dirs[1:]).awaitTermination()
        _land(spark, status, monitor_dirs[0], k)
        streams.lookup_monitor(spark, *monitor_dirs).awaitTermination()
        _land(spark, scores_raw, score_dirs[0], k)
        streams.score_upserts(spark, *score_dirs).awaitTermination()
    assert spark_rows(streams.read_daily_report(spark, report_dirs[1])) == spark_rows(jobs.daily_bot_report(spark, folder))
    assert spark_rows(streams.read_account_scores(spark, score_dirs[1])) == spark_rows(jobs.account_scores(spark, folder))
    stored = spark.read.parquet(f"{score_dirs[1]}/account_scores").where("held")
    assert stored.count() == stored.select("name_key").distinct().count()
    monitor = streams.read_lookup_monitor(spark, monitor_dirs[1])
    assert monitor.agg(F.sum("requests")).first()[0] == status.count()
    assert monitor.where(F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 10 MINUTES")).count() == 0


@pytest.mark.parametrize("days", [30, 120])
def test_watermarked_hourly_share_counts_each_tweet_once(spark, folder, days):
    landing, out, ck = _dirs()
    status = tables.status_lookups(spark, folder)
    scores = inputs.scores(spark, folder)
    # The two files of a slice overlap in request time, so their batches come out of order.
    for k in range(3):
        _land(spark, status, landing, k)
        streams.hourly_bot_share_watermarked(spark, landing, scores, out, ck, lateness=f"{days} days").awaitTermination()
    hourly = streams.read_hourly_bot_share(spark, out)
    assert hourly.count() > 0
    assert hourly.groupBy("hour_start").count().where("count > 1").count() == 0
    assert all(0 <= r.percent_bots <= 100 for r in hourly.where("tweets > 0").collect())
    got = spark_rows(hourly)
    want = duck_rows(duck(folder), jobs_sql.STREAM_HOURLY_BOT_SHARE_WATERMARKED_SQL.replace("120 DAY", f"{days} DAY"))
    assert got == want, diff(got, want)
    assert streams.read_late_tweets(spark, out).count() == sum(r.late_tweets for r in hourly.collect()) > 0


def test_hourly_share_reads_each_lookup_once(spark):
    import datetime as dt

    landing, out, ck = _dirs()
    # Made-up lookups: only answers with status 200 and a payload hold a tweet; the last request of all closes its hour.
    payload = '{"created_at": "Tue Mar 31 07:08:09 +0000 2020", "full_text": "hi", "lang": "en", "user": {"id": 7, "screen_name": "Bot_7"}}'
    rows = [
        ("1", dt.datetime(2020, 6, 3), 200, payload),
        ("1", dt.datetime(2020, 6, 2), 404, payload),
        ("2", dt.datetime(2020, 6, 1), None, payload),
        ("3", dt.datetime(2020, 6, 1), 200, None),
        ("4", dt.datetime(2021, 6, 1), 429, None),
    ]
    spark.createDataFrame(rows, "tweet_id string, requested_at timestamp, http_status int, payload string").coalesce(1).write.parquet(landing)
    scores = spark.createDataFrame([("bot_7", 0.9)], "name_key string, english_score double")
    query = streams.hourly_bot_share_watermarked(spark, landing, scores, out, ck)
    query.awaitTermination()
    assert [tuple(r) for r in streams.read_hourly_bot_share(spark, out).collect()] == [(dt.datetime(2020, 3, 31, 7), 1, 1, 100.0, 0, True)]
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == len(rows)


def test_later_found_answer_replaces_earlier_one_across_batches(spark):
    import datetime as dt

    landing, out, ck = _dirs()
    # Made-up lookups: a rate-limited answer, then the found tweet, then a copy of it.
    payload = (
        '{"created_at": "Tue Mar 31 07:08:09 +0000 2020", "full_text": "RT @src: hi", "lang": "en", '
        '"user": {"id": 7, "screen_name": "Bot_7"}}'
    )
    tid = "1244925427958636544"
    batches = [
        [(tid, dt.datetime(2020, 6, 10, 0, 0), 429, None)],
        [(tid, dt.datetime(2020, 6, 11, 0, 0), 200, payload)],
        [(tid, dt.datetime(2020, 6, 11, 0, 0), 200, payload), (tid, dt.datetime(2020, 6, 9, 0, 0), 404, None)],
    ]
    ids_ = spark.createDataFrame([(tid, "ids-2020-03-31-000.txt", 1), (tid, "ids-2020-04-01-000.txt", 5)],
                                 "tweet_id string, source_file string, line_no bigint")
    scores = spark.createDataFrame([("bot_7", 0.9, 1, 1)], "name_key string, english_score double, requests bigint, scored_requests bigint")
    reports = []
    for rows in batches:
        stage = tempfile.mkdtemp(prefix="stage-", dir="/tmp") + "/p"
        spark.createDataFrame(rows, "tweet_id string, requested_at timestamp, http_status int, payload string").coalesce(1).write.parquet(stage)
        os.makedirs(landing, exist_ok=True)
        for p in glob.glob(f"{stage}/part-*.parquet"):
            os.rename(p, os.path.join(landing, os.path.basename(p)))
        streams.daily_report_stream(spark, landing, ids_, scores, out, ck).awaitTermination()
        try:
            reports.append([tuple(r) for r in streams.read_daily_report(spark, out).collect()])
        except Exception:
            reports.append([])
    assert reports[0] == []
    assert reports[1] == [(dt.date(2020, 3, 31), 100.0, 100.0)]
    assert reports[2] == reports[1]
    totals = streams.read_latest_snapshot(spark, f"{out}/daily_totals").collect()
    assert [(r.tweets, r.bot_tweets, r.bot_retweets) for r in totals] == [(2, 2, 2)]


def _changes(spark, path, rank, batches):
    """What each batch changes; ``batches`` are lists of made-up (tweet_id, hour of the request)."""
    schema = "tweet_id string, sign int, hour int"
    return [
        sorted(
            tuple(r)
            for r in streams._record_answers(
                spark, spark.createDataFrame(rows, "tweet_id string, hour int"), rank, path, schema, number
            ).collect()
        )
        for number, rows in batches
    ]


def test_only_an_earlier_answer_replaces_a_first_answer(spark, tmp_path):
    batches = [(0, [("a", 5), ("a", 7), ("b", 3)]), (1, [("a", 4), ("b", 3), ("b", 9)])]
    # The last batch is run again, as after a crash.
    got = _changes(spark, str(tmp_path / "first"), -F.col("hour"), [*batches, batches[-1]])
    assert got == [[("a", 1, 5), ("b", 1, 3)], [("a", -1, 5), ("a", 1, 4)], [("a", -1, 5), ("a", 1, 4)]]


def test_only_a_later_answer_replaces_a_final_answer(spark, tmp_path):
    got = _changes(spark, str(tmp_path / "final"), F.col("hour"), [(0, [("a", 5), ("b", 3)]), (1, [("a", 4), ("b", 3)]), (2, [("a", 6)])])
    assert got == [[("a", 1, 5), ("b", 1, 3)], [], [("a", -1, 5), ("a", 1, 6)]]
