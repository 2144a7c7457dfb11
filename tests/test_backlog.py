"""The backlog forecast on request windows worked out by hand."""

from __future__ import annotations

from botlens.operators.backlog import backlog_forecast


def _requests(spark, rows):
    df = spark.createDataFrame(rows, "at string, http_status int")
    return df.selectExpr("to_timestamp(at) as requested_at", "http_status")


def test_hours_follow_from_the_mean_answers_of_active_windows(spark):
    # 10:00 has three requests, one refused; 10:30 has four, all answered; the window between them is idle.
    status = _requests(
        spark,
        [("2020-04-01 10:00:00", 200), ("2020-04-01 10:07:00", 429), ("2020-04-01 10:14:59", None)]
        + [("2020-04-01 10:30:00", 404)] * 4,
    )
    ids = spark.createDataFrame([(str(i),) for i in range(7)], "tweet_id string")
    names = spark.createDataFrame([("a",), ("b",)], "name_key string")
    rows = {r.service: r for r in backlog_forecast(status, _requests(spark, []), ids, names).collect()}
    tweets, scores = rows["tweets"], rows["scores"]
    assert (tweets.pending, tweets.active_windows, tweets.requests, tweets.refused) == (7, 2, 7, 1)
    assert (tweets.percent_refused, tweets.answers_per_window) == (14.29, 3.0)
    assert (tweets.windows_needed, tweets.hours_needed) == (3, 0.75)
    assert (scores.pending, scores.active_windows, scores.windows_needed, scores.hours_needed) == (2, 0, None, None)
