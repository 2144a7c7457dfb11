"""The report as of a day equals the daily report over what was known by then."""

from __future__ import annotations

import os

import pytest

from botlens.plans import jobs, jobs_sql
from helpers import duck, duck_rows, normalise


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_day_equals_the_report_over_earlier_answers(spark, data_root, folder):
    rows = jobs.report_revisions(spark, os.path.join(data_root, folder)).collect()
    con = duck(os.path.join(data_root, folder))
    days = [d for (d,) in con.execute("SELECT DISTINCT CAST(timezone('UTC', requested_at) AS DATE) FROM (SELECT requested_at FROM status_lookups UNION ALL SELECT requested_at FROM score_lookups) ORDER BY 1").fetchall()]
    assert {r.as_of for r in rows} <= set(days) and max(r.as_of for r in rows) == days[-1]
    for name in ("status_lookups", "score_lookups"):
        con.execute(f"CREATE TABLE all_{name} AS SELECT * FROM {name}")
    for day in [*days[::12], days[-1]]:
        for name in ("status_lookups", "score_lookups"):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM all_{name} WHERE CAST(timezone('UTC', requested_at) AS DATE) <= DATE '{day}'")
        want = duck_rows(con, jobs_sql.DAILY_BOT_REPORT_SQL)
        assert normalise([(r.date, r.percent_bots, r.bot_retweet_pcnt) for r in rows if r.as_of == day]) == want
    final = {r.date: r.tweets for r in rows if r.as_of == days[-1]}
    assert final == dict(con.execute(jobs_sql.DAILY_TWEET_COUNT_SQL).fetchall())
