"""Stores that are changed in place: untouched parts, reruns, renames, deletions."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from botlens.plans import inputs, stores
from botlens.schemas import BOT_REGISTRY, REMOVED_TWEETS
from botlens.session import fresh_dir
from botlens.sources import parts

TWEETS = "tweet_id string, screen_name string, user_id bigint, created_at timestamp, user_created_at timestamp, is_retweet boolean"


def part_files(path):
    return {name: sorted(os.listdir(name)) for name in glob.glob(f"{path}/part=*")}


def test_a_change_leaves_other_parts_alone(spark):
    path, key = fresh_dir(spark, "table"), parts.hash_part("id", 5)
    rows = spark.range(40).withColumn("n", F.lit(1))
    parts.upsert(spark, path, rows.schema, key, rows, "id")
    before = part_files(path)
    parts.upsert(spark, path, rows.schema, key, rows.where("id = 7").withColumn("n", F.lit(2)), "id")
    after = part_files(path)
    assert sum(before[name] != after[name] for name in before) == 1 and before.keys() == after.keys()
    got = {r.id: r.n for r in parts.read_table(spark, path, rows.schema).collect()}
    assert got == {n: 2 if n == 7 else 1 for n in range(40)}
    parts.change_table(spark, path, rows.schema, key, rows, lambda current: current.limit(0))
    assert parts.read_table(spark, path, rows.schema).count() == 0


@pytest.fixture()
def tweets(spark):
    """Made up for the test: account 1 renames itself twice, and account 2 takes over one of its names."""

    def make(*rows):
        full = [(str(n), name, user, dt.datetime(2020, 4, day) if day else None, dt.datetime(2019, 1, 1), n % 2 == 0) for n, (name, user, day) in enumerate(rows)]
        return spark.createDataFrame(full, TWEETS)

    return make


def test_registry_follows_renames_and_updates_in_place(spark, tweets):
    path = fresh_dir(spark, "registry")
    scores = spark.createDataFrame([("old", 0.9), ("new", 0.1), ("calm", 0.2), ("busy", 0.6)], "name_key string, english_score double")
    first = tweets(("Old", 1, 1), ("new", 1, 3), (None, 1, 9), ("old", 2, 2), ("calm", 3, 1), ("busy", 4, 1), ("x", None, 1))
    for _ in range(2):
        got = {r.user_id: r for r in stores.update_bot_registry(spark, path, first, scores).collect()}
        assert stores.parts.read_table(spark, path, BOT_REGISTRY).count() == len(got)
        assert {n: (r.screen_name, r.other_names, r.bot_score, r.tweets) for n, r in got.items()} == {
            1: ("new", ["Old"], 0.9, 3),
            2: ("old", [], 0.9, 1),
            4: ("busy", [], 0.6, 1),
        }
        assert got[1].last_seen == dt.datetime(2020, 4, 9)
    # Later, the oldest tweets are no longer known, account 4 turns out to be calm, and account 2 is not seen at all.
    rescored = scores.where("name_key != 'busy'").union(spark.createDataFrame([("busy", 0.3), ("newest", 0.8)]))
    later = stores.update_bot_registry(spark, path, tweets(("newest", 1, 20), ("busy", 4, 21)), rescored)
    assert {r.user_id: (r.screen_name, r.other_names) for r in later.collect()} == {1: ("newest", ["Old", "new"]), 2: ("old", [])}


def test_purge_deletes_only_what_was_removed(spark, data_root):
    scored = inputs.scored(spark, os.path.join(data_root, "odd")).cache()
    path, removed = fresh_dir(spark, "store"), fresh_dir(spark, "removed")
    assert stores.store_scored_tweets(spark, path, scored).count() == scored.count()
    # Answers made up for the test, by the last digit of the ID.
    statuses = {0: 404, 1: 403, 2: 200, 3: 429}
    digit = F.substring("tweet_id", -1, 1).cast("int")
    answer = F.create_map(*[F.lit(v) for pair in statuses.items() for v in pair])

    def ask(ids):
        return ids.select("tweet_id", F.current_timestamp().alias("requested_at"), F.try_element_at(answer, digit).alias("http_status"))

    for _ in range(2):
        left = stores.purge_removed_tweets(spark, path, removed, ask)
        assert sorted(map(str, left.collect())) == sorted(map(str, scored.where(digit > 1).collect()))
        gone = parts.read_table(spark, removed, REMOVED_TWEETS).collect()
        assert sorted(r.tweet_id for r in gone) == sorted(r.tweet_id for r in scored.where(digit <= 1).select("tweet_id").distinct().collect())
    assert gone
