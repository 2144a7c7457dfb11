"""Ordered and graph jobs against plain-Python brute force on small built inputs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from botlens.operators import accounts, graph
from botlens.plans import inputs


def _bursts_by_hand(rows, gap=60, min_tweets=5):
    out = []
    by_key: dict = {}
    for key, tid, ts in sorted(set(rows), key=lambda r: (r[0], r[2], r[1])):
        by_key.setdefault(key, []).append(ts)
    for key, times in by_key.items():
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                if n >= min_tweets:
                    out.append((key, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        if n >= min_tweets:
            out.append((key, start, prev, n))
    return sorted(out)


def test_bursts_cross_bucket_edges(spark):
    base = dt.datetime(2020, 3, 3, 0, 58, 0)
    rows = []
    # Made-up posting times: a burst that crosses the hour boundary, a gap of
    # exactly 60 s (kept together), 61 s (split), a repeated tweet and a quiet account.
    offsets = [0, 30, 60, 90, 120, 150, 211, 271, 300, 310, 320, 5000, 5010, 5020, 5030, 5040, 5040]
    for i, off in enumerate(offsets):
        rows.append(("Hot_Account", f"{i}", base + dt.timedelta(seconds=off)))
    rows.append(("Hot_Account", "3", base + dt.timedelta(seconds=90)))
    for i in range(4):
        rows.append(("quiet", f"q{i}", base + dt.timedelta(seconds=10 * i)))
    df = spark.createDataFrame(
        [(t, s, False, ts, None) for s, t, ts in rows],
        "tweet_id string, screen_name string, is_retweet boolean, posted_at timestamp, bot_score double",
    )
    scores = spark.createDataFrame([("hot_account", 0.9)], "name_key string, english_score double")
    for bucket in (60, 3600, 86400):
        got = sorted(
            (r.name_key, r.burst_start, r.burst_end, r.tweets)
            for r in accounts.account_bursts(df, scores, bucket_seconds=bucket).collect()
        )
        want = _bursts_by_hand([(s.lower(), t, ts) for s, t, ts in rows])
        assert got == want, bucket


def test_bursts_match_single_scan_on_real_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = inputs.scored(spark, d)
    rows = [
        (r.screen_name.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), r.tweet_id, r.posted_at)
        for r in scored.where("screen_name is not null and posted_at is not null").collect()
    ]
    got = sorted(
        (r.name_key, r.burst_start, r.burst_end, r.tweets)
        for r in accounts.account_bursts(scored, inputs.scores(spark, d), bucket_seconds=600).collect()
    )
    assert got == _bursts_by_hand(rows)


def _components(edges):
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups: dict = {}
    for node, group in edges:
        groups.setdefault(group, []).append(node)
    for members in groups.values():
        if len(set(members)) < 2:
            continue
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comps: dict = {}
    for node in list(parent):
        comps.setdefault(find(node), set()).add(node)
    out = {}
    for members in comps.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_connected_components_chain(spark):
    # A made-up chain a-b-c-d through three groups, a separate pair and a singleton group.
    edges = [("d", "g3"), ("c", "g3"), ("c", "g2"), ("b", "g2"), ("b", "g1"), ("a", "g1"), ("x", "g4"), ("y", "g4"), ("z", "g5")]
    df = spark.createDataFrame(edges, "name_key string, group string")
    sizes = df.groupBy("group").agg(F.count("*").alias("n")).where("n >= 2").select("group")
    labels = graph.connected_components(df.join(sizes, "group"))
    got = {r.name_key: r.label for r in labels.collect()}
    want = _components(edges)
    assert got == {k: v[0] for k, v in want.items()}


def test_retweet_clusters_match_union_find(spark, data_root):
    d = os.path.join(data_root, "odd")
    english = inputs.english(spark, d)
    edges = [(r.name_key, r.group) for r in graph.retweet_groups(english).collect()]
    want = _components(edges)
    got = {r.name_key: (r.cluster, r.cluster_size) for r in graph.coordinated_retweet_clusters(english).collect()}
    assert got == want


def test_connected_components_long_chain_and_hub(spark):
    # A made-up chain of 60 accounts through overlapping groups, listed in a
    # scrambled order, plus a hub group joining 40 accounts and a separate pair.
    names = [f"acc{(i * 37) % 60:02d}" for i in range(60)]
    edges = []
    for i in range(59):
        edges += [(names[i], f"chain{i}"), (names[i + 1], f"chain{i}")]
    edges += [(f"hub{i:02d}", "hub") for i in range(40)]
    edges += [("hub00", "bridge"), ("acc59", "bridge"), ("p1", "pair"), ("p2", "pair"), ("solo", "alone")]
    df = spark.createDataFrame(edges, "name_key string, group string")
    sizes = df.groupBy("group").agg(F.count("*").alias("n")).where("n >= 2").select("group")
    got = {r.name_key: r.label for r in graph.connected_components(df.join(sizes, "group")).collect()}
    want = _components(edges)
    assert got == {k: v[0] for k, v in want.items()}
