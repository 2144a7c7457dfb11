"""Remote lookups: one client per task, one call per distinct key, refusals waited out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from botlens.operators import remote


class CountingTweetClient:
    """A made-up tweet service: IDs ending in 0 time out, others are not found."""

    def get_status(self, tweet_id):
        if tweet_id.endswith("0"):
            raise remote.NoResponse()
        return 404, '{"errors": [{"code": 144}]}'


class RefusingScoreClient:
    """A made-up scoring service that refuses each name twice before answering."""

    def __init__(self):
        self.refusals = {}

    def score(self, name):
        n = self.refusals.get(name, 0)
        if n < 2:
            self.refusals[name] = n + 1
            raise remote.RateLimited(retry_after=0.0)
        return 200, '{"english": 0.5}'


class BrokenScoreClient:
    def score(self, name):
        raise ValueError("unexpected answer")


def test_one_answer_per_distinct_id(spark):
    ids = spark.createDataFrame([(f"12{i % 7}",) for i in range(40)], "tweet_id string")
    rows = remote.lookup_statuses(ids, CountingTweetClient, partitions=3).collect()
    assert sorted(r.tweet_id for r in rows) == sorted({f"12{i % 7}" for i in range(40)})
    assert {r.http_status for r in rows if r.tweet_id.endswith("0")} == {None}


def test_rate_limits_are_waited_out(spark):
    names = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "screen_name string")
    waits = []
    rows = remote.lookup_scores(names, RefusingScoreClient, partitions=2, sleep=waits.append).collect()
    assert sorted((r.screen_name, r.http_status) for r in rows) == [("a", 200), ("b", 200)]


class HintedClient:
    """A made-up service for tweets and scores that answers with what it is told about the key."""

    def get_status(self, tweet_id, hint):
        return 200, hint

    score = get_status


def test_clients_get_the_hints_of_their_key(spark):
    keys = spark.createDataFrame([("1", "a"), ("2", None), ("1", "a")], "k string, hint string")
    statuses = remote.lookup_statuses(keys.withColumnRenamed("k", "tweet_id"), HintedClient, partitions=2, hints=["hint"])
    scores = remote.lookup_scores(keys, HintedClient, partitions=2, key="k", hints=["hint"])
    assert sorted((r.tweet_id, r.payload) for r in statuses.collect()) == [("1", "a"), ("2", None)]
    assert sorted((r.screen_name, r.scores) for r in scores.collect()) == [("1", "a"), ("2", None)]


def test_unexpected_errors_fail_the_job(spark):
    names = spark.createDataFrame([("a",)], "screen_name string")
    with pytest.raises(Exception):
        remote.lookup_scores(names, BrokenScoreClient, partitions=1).collect()


def test_stored_answers_feed_the_lookup_jobs(spark, tmp_path):
    ids = spark.createDataFrame([("1",), ("2",)], "tweet_id string")
    answers = remote.lookup_statuses(ids, CountingTweetClient, partitions=1)
    stored = remote.store_answers(answers, str(tmp_path / "answers"))
    again = remote.store_answers(answers, str(tmp_path / "answers"))
    assert stored.count() == 2 and again.count() == 2
    assert spark.read.parquet(str(tmp_path / "answers")).count() == 4


def _logging_client(log: str, broken: str | None = None):
    """A made-up tweet service that notes each ID it answers and fails on ``broken``."""

    class Client:
        def get_status(self, tweet_id):
            if tweet_id == broken:
                raise ValueError("unexpected answer")
            with open(log, "a", encoding="utf-8") as fh:
                fh.write(tweet_id + "\n")
            return 404, None

    return Client


def test_a_failed_run_keeps_its_answers_and_the_next_asks_for_the_rest(spark, tmp_path):
    ids = spark.createDataFrame([(str(i),) for i in range(40)], "tweet_id string")
    groups = {r.tweet_id: r.g for r in ids.withColumn("g", F.pmod(F.xxhash64("tweet_id"), F.lit(4))).collect()}
    broken = next(i for i, g in groups.items() if g == 3)
    path, log = str(tmp_path / "answers"), str(tmp_path / "second")

    def run(client):
        return remote.ask_missing(
            ids, lambda part: remote.lookup_statuses(part, client, partitions=2), path, "tweet_id", "tweet_id", keys_a_group=10
        )

    with pytest.raises(Exception, match="unexpected answer"):
        run(_logging_client(str(tmp_path / "first"), broken))
    kept = {r.tweet_id for r in spark.read.parquet(path).collect()}
    assert kept == {i for i, g in groups.items() if g < 3}
    rows = run(_logging_client(log)).collect()
    assert sorted(r.tweet_id for r in rows) == sorted(groups)
    with open(log, encoding="utf-8") as fh:
        assert sorted(fh.read().split()) == sorted(set(groups) - kept)


def test_nothing_to_ask(spark, tmp_path):
    none = spark.createDataFrame([], "tweet_id string")
    answers = remote.ask_missing(
        none, lambda part: remote.lookup_statuses(part, CountingTweetClient, partitions=1), str(tmp_path / "none"), "tweet_id", "tweet_id"
    )
    assert answers.columns == ["tweet_id", "requested_at", "http_status", "payload"] and answers.isEmpty()


class NotedClient:
    """A made-up service that answers with the note it gets beside the ID."""

    def get_status(self, tweet_id, note):
        return 200, note


def test_each_group_gets_the_hints_of_its_keys(spark, tmp_path):
    ids = spark.createDataFrame([(str(i),) for i in range(40)], "tweet_id string")
    hints = spark.createDataFrame([(str(i), f"note {i}") for i in range(100)], "tweet_id string, note string")
    groups = []

    def ask(part):
        groups.append(part.count())
        return remote.lookup_statuses(part, NotedClient, partitions=2, hints=["note"])

    answers = remote.ask_missing(ids, ask, str(tmp_path / "answers"), "tweet_id", "tweet_id", keys_a_group=10, hints=hints)
    assert {r.tweet_id: r.payload for r in answers.collect()} == {str(i): f"note {i}" for i in range(40)}
    assert len(groups) == 4 and sum(groups) == 40
