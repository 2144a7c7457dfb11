"""Properties the results must keep whatever the data: coverage, sums, bounds, monotonicity."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from botlens.operators import approx, export, ids, report
from botlens.plans import inputs, jobs
from botlens.sources import tables

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_id_lines_split_exactly_once(spark, data_root, folder):
    lines = tables.id_lines(spark, os.path.join(data_root, folder))
    valid = ids.tweet_ids(lines).select("source_file", "line_no")
    bad = ids.rejected_id_lines(lines).select("source_file", "line_no")
    assert valid.count() + bad.count() == lines.count()
    assert valid.join(bad, ["source_file", "line_no"]).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_export_law(spark, data_root, folder):
    lines = tables.export_lines(spark, os.path.join(data_root, folder))
    headers = lines.where("line_no = 1").count()
    kept = export.clean_export(lines, 1).count()
    dropped = export.export_rejections(lines).count()
    assert kept + dropped + headers == lines.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_bounds_and_threshold_monotonicity(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rep = jobs.daily_bot_report(spark, d).collect()
    assert all(0 <= r.percent_bots <= 100 for r in rep)
    assert all(r.bot_retweet_pcnt is None or 0 <= r.bot_retweet_pcnt <= 100 for r in rep)
    sweep = sorted(jobs.bot_threshold_sweep(spark, d).collect(), key=lambda r: r.threshold)
    counts = [r.bot_tweets for r in sweep]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollup_sums(spark, data_root, folder):
    rows = jobs.bot_report_rollup(spark, os.path.join(data_root, folder)).collect()
    days = [r for r in rows if r.level == "day"]
    months = [r for r in rows if r.level == "month"]
    (total,) = [r for r in rows if r.level == "all"]
    for m in months:
        in_month = [d for d in days if (d.period_start.year, d.period_start.month) == (m.period_start.year, m.period_start.month)]
        assert sum(d.tweets for d in in_month) == m.tweets
        assert sum(d.bot_tweets for d in in_month) == m.bot_tweets
    assert sum(m.tweets for m in months) == total.tweets
    assert total.period_start is None


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookup_outcomes_add_up(spark, data_root, folder):
    for r in jobs.lookup_outcomes_daily(spark, os.path.join(data_root, folder)).collect():
        assert r.found + r.gone + r.forbidden + r.pending + r.never == r.ids


def test_sample_subset_law(spark, data_root):
    valid = inputs.valid_ids(spark, os.path.join(data_root, "sf0.01"))
    small = ids.sample_tweet_ids(valid, 0.05, 42).select("source_file", "line_no")
    large = ids.sample_tweet_ids(valid, 0.2, 42).select("source_file", "line_no")
    assert small.count() > 0
    assert small.join(large, ["source_file", "line_no"], "left_anti").count() == 0


def test_hydration_keeps_row_count(spark, data_root):
    d = os.path.join(data_root, "odd")
    assert jobs.hydrated_ids(spark, d).count() == jobs.tweet_ids(spark, d).count()


def test_results_ignore_partitioning(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    clean = inputs.clean(spark, d)
    a = sorted(tuple(r) for r in report.daily_bot_report(clean).collect())
    b = sorted(tuple(r) for r in report.daily_bot_report(clean.repartition(13, "tweet_id")).collect())
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_queries_within_their_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    clean = inputs.clean(spark, d)
    exact = {r.date: r for r in jobs.daily_distinct_bot_accounts(spark, d).collect()}
    for r in approx.approx_daily_distinct_accounts(clean).collect():
        e = exact[r.date]
        assert abs(r.approx_accounts - e.accounts) <= 0.05 * e.accounts
        assert abs(r.approx_bot_accounts - e.bot_accounts) <= 0.05 * max(e.bot_accounts, 1)
    by_day: dict = {}
    for row in clean.select("date", "bot_score").collect():
        by_day.setdefault(row.date, []).append(row.bot_score)
    for r in approx.approx_score_quantiles(clean).collect():
        values = sorted(by_day[r.date])
        n = len(values)
        assert r.tweets == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
    scored = inputs.scored(spark, d).where(F.col("screen_name").isNotNull())
    n = scored.count()
    exact_counts = {
        r.k: r.c for r in scored.groupBy(F.translate("screen_name", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("k")).agg(F.count("*").alias("c")).collect()
    }
    got = {r.name_key: r.approx_tweets for r in approx.approx_top_accounts(scored).collect()}
    assert {k for k, c in exact_counts.items() if c >= 0.01 * n} <= set(got)
    assert all(exact_counts[k] >= 0.005 * n and abs(exact_counts[k] - v) <= 0.001 * n for k, v in got.items())


@pytest.mark.parametrize("name", ["daily_bot_report", "daily_tweet_count", "dashboard_series", "weekly_bot_report"])
def test_reports_come_out_in_period_order(spark, data_root, name):
    rows = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")).collect()
    keys = [r[0] for r in rows]
    assert keys == sorted(keys) and len(keys) == len(set(keys))


@pytest.mark.parametrize("job", ["lookup_outcomes_daily", "hydrated_ids", "pending_status_lookups", "daily_bot_report"])
def test_payloads_are_not_shuffled(spark, data_root, job):
    plan = getattr(jobs, job)(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by(struct(" in plan
    assert ", payload, payload#" not in plan  # no aggregated struct has the payload as a field


def test_a_date_range_is_applied_at_the_scans(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    part = jobs.dashboard_series(spark, data_dir, "2020-03-31", "2020-04-02")
    plan = part._jdf.queryExecution().explainString(part.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "GreaterThanOrEqual(tweet_id,12" in plan and "GreaterThanOrEqual(value,12" in plan
    whole = jobs.daily_bot_report(spark, data_dir).where("date between '2020-03-31' and '2020-04-02'")
    assert part.collect() == whole.collect() and part.count() == 3
