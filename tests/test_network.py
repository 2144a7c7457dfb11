"""Influence in the retweet network against a directly solved small graph."""

from __future__ import annotations

import random

import numpy as np
import pytest

from botlens.operators import network


def solved(edges, skipped=()):
    """PageRank with damping 0.85 as the solution of its linear equations."""
    names = sorted({n for u, v, _ in edges for n in (u, v)})
    at, count = {n: i for i, n in enumerate(names)}, len(names)
    weights = np.zeros((count, count))
    for u, v, tweets in edges:
        if u not in skipped:
            weights[at[u], at[v]] = tweets
    sums = weights.sum(axis=1, keepdims=True)
    passing = np.where(sums > 0, weights / np.maximum(sums, 1), 1 / count)
    return dict(zip(names, np.linalg.solve(np.eye(count) - 0.85 * passing.T, np.full(count, 0.15 / count))))


def random_edges(rng, accounts):
    pairs = {(f"a{rng.randrange(accounts)}", f"a{rng.randrange(accounts) ** 2 // accounts}") for _ in range(3 * accounts)}
    return [(u, v, rng.choice([1, 1, 2, 50])) for u, v in pairs if u != v]


@pytest.mark.parametrize(
    "edges",
    [
        [("a", "b", 1), ("b", "a", 3)],
        [("a", "b", 2), ("c", "b", 1), ("c", "d", 1)],
        random_edges(random.Random(4), 60),
    ],
    ids=["two in a circle", "no circle", "random"],
)
def test_influence_solves_its_equations(spark, edges):
    bots = {"a", "a1", "a2", "a7"}
    scores = spark.createDataFrame([*((b, 0.43) for b in bots), ("b", 0.42), ("c", None)], "name_key string, english_score double")
    got = network.retweet_influence(spark.createDataFrame(edges, "u string, v string, tweets bigint"), scores).collect()
    for column, want in (("influence", solved(edges)), ("organic_influence", solved(edges, bots))):
        assert {r.name_key: r[column] for r in got} == pytest.approx(want, rel=1e-3)
        assert sum(r[column] for r in got) == pytest.approx(1)


def test_edges_count_tweets_and_leave_out_oneself(spark):
    rows = [("Ann", "RT @bob: hi"), ("ann", "RT @BOB: again"), ("ann", "RT @Ann: me"), ("ann", "no retweet"), (None, "RT @bob: hi"), ("bob", None)]
    edges = network.retweet_edges(spark.createDataFrame(rows, "screen_name string, text string"))
    assert [tuple(r) for r in edges.collect()] == [("ann", "bob", 2)]


def test_no_retweets(spark):
    nothing = spark.createDataFrame([], "u string, v string, tweets bigint")
    assert network.retweet_influence(nothing, spark.createDataFrame([], "name_key string, english_score double")).count() == 0


def test_rounds_send_no_table_to_every_task(spark, monkeypatch):
    plans = []

    def noted(df, name):
        if name == "influence":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    materialize = network.materialize
    monkeypatch.setattr(network, "materialize", noted)
    edges = spark.createDataFrame([("a", "b", 1), ("b", "c", 2)], "u string, v string, tweets bigint")
    network.retweet_influence(edges, spark.createDataFrame([("a", 0.1)], "name_key string, english_score double")).collect()
    assert len(plans) > 1 and not any("BroadcastHashJoin" in plan for plan in plans)
