"""A dirty export worked by hand: cleaning, quarantine reasons and the report over it."""

from __future__ import annotations

import datetime as dt

from botlens.operators import export, report

# Export lines made up for the test; one old-store file with a header line.
LINES = [
    "tweet_id\tscreen_name\tretweet\tdate\tbot_score",
    "1001\tann\tRT\t2020-02-03 10:00:00\t0.43",
    "1002\tann\t\t2020-02-03 23:59:59\t0.43",
    "1003\tbo_b\tRT\t2020-02-03 00:00:00\t0.42999",
    "1004\tcy\tRT\t2020-02-04 08:00:00\t0.1",
    "1005\tdee\tRT\t2020-02-05 08:00:00\t0.9",
    "1005\tdee\tRT\t2020-02-05 08:00:00\t0.9",
    "1006\t\tRT\t2020-02-05 09:00:00\t0.9",
    "1007\teve\tRT\t\\N\t0.9",
    "1008\tfay\tRT\tnot a date\t0.9",
    "1009\tgus\t\t2020-02-05 09:00:00\t\\N",
    "1010\that\t\t2020-02-05 09:00:00\tNaN",
    "1011\tivy\t\t2020-02-05 09:00:00\tabc",
    "1012\tjo\t\t2019-12-31 09:00:00\t0.9",
    "1013\tkit\t\t2020-01-31 09:00:00\t0.5\r",
    "1014\tlee\tRT\t2020-02-05",
]


def _lines(spark):
    rows = [("f.tsv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_clean_export_and_reasons(spark):
    lines = _lines(spark)
    clean = export.clean_export(lines, month_offset=1)
    kept = sorted(r.tweet_id for r in clean.collect())
    assert kept == ["1001", "1002", "1003", "1004", "1005", "1005", "1013"]
    kit = clean.where("tweet_id = '1013'").first()
    assert kit.date == dt.date(2020, 2, 29) and kit.bot_score == 0.5 and kit.is_retweet is False
    reasons = {r.line_no: r.reason for r in export.export_rejections(lines).collect()}
    assert reasons == {
        8: "no_name",
        9: "no_date",
        10: "bad_date",
        11: "no_score",
        12: "no_score",
        13: "bad_score",
        14: "before_2020",
        16: "field_count",
    }
    assert clean.count() + len(reasons) + 1 == len(LINES)


def test_report_over_dirty_export(spark):
    clean = export.clean_export(_lines(spark), month_offset=1)
    got = [tuple(r) for r in report.daily_bot_report(clean).collect()]
    assert got == [
        (dt.date(2020, 2, 29), 100.0, 0.0),
        (dt.date(2020, 3, 3), 66.67, 50.0),
        (dt.date(2020, 3, 4), 0.0, None),
        (dt.date(2020, 3, 5), 100.0, 100.0),
    ]


def test_month_offset_zero_keeps_dates(spark):
    clean = export.clean_export(_lines(spark), month_offset=0)
    assert clean.where("tweet_id = '1013'").first().date == dt.date(2020, 1, 31)
