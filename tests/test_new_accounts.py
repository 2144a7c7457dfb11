"""New accounts per day: hand-built rows with odd cases, and laws on the sample tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from botlens.operators import accounts
from botlens.plans import jobs, inputs

D1, D2, D3 = dt.date(2020, 3, 3), dt.date(2020, 3, 4), dt.date(2020, 3, 5)


def test_new_accounts_by_hand(spark):
    # Made-up clean rows: 'Bot_A' and 'bot_a' are one account; 'late' first posts on day 3;
    # day 2 brings no new account; 'edge' sits exactly on the threshold.
    rows = [
        ("1", "Bot_A", False, D1, 0.9),
        ("2", "bot_a", True, D2, 0.9),
        ("3", "human", False, D1, 0.1),
        ("4", "human", False, D2, 0.1),
        ("5", "edge", True, D1, 0.43),
        ("6", "late", False, D3, 0.2),
        ("7", "human", False, D3, 0.1),
    ]
    clean = spark.createDataFrame(rows, "tweet_id string, screen_name string, is_retweet boolean, date date, bot_score double")
    got = [tuple(r) for r in accounts.new_bot_accounts_daily(clean).orderBy("date").collect()]
    assert got == [
        (D1, 3, 3, 2, 3, 2, 66.67),
        (D2, 2, 0, 0, 3, 2, None),
        (D3, 2, 1, 0, 4, 2, 0.0),
    ]


def test_new_accounts_laws(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = jobs.new_bot_accounts_daily(spark, d).orderBy("date").collect()
    clean = inputs.clean(spark, d)
    keys = clean.select(F.translate("screen_name", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("k"))
    distinct_accounts = keys.distinct().count()
    assert sum(r.new_accounts for r in rows) == distinct_accounts == rows[-1].total_accounts
    running = 0
    for r in rows:
        running += r.new_accounts
        assert r.total_accounts == running
        assert 0 <= r.new_bot_accounts <= r.new_accounts <= r.accounts
        assert r.total_bot_accounts <= r.total_accounts
