"""Laws of the shards: whole rows, gapless slots, stable keys, random order."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from botlens.llm import sharding
from botlens.session import fresh_dir


def write_and_read(spark, docs, shards, **settings):
    path = fresh_dir(spark, "shards")
    sharding.write_shards(docs, path, shards, **settings)
    return sharding.read_shards(spark, path, docs.schema)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up for the test: repeated texts and rows, nulls, one long text, and a column named like one of the shards'."""
    rows = [(n, f"text {n % 70} é" * (n % 9), n % 3) for n in range(3000)]
    rows += [(3000, None, None), (3001, "", 1), (3002, "long " * 200_000, 1), (None, "no key", 1), (None, None, 2)]
    rows += [(5, "again", 1)] * 40 + [(6, f"other text {n}", 1) for n in range(40)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, place int")


@pytest.mark.parametrize("bucket_bytes", [2000, 1 << 30])
def test_shards_hold_every_row_once_in_gapless_slots(spark, corpus, bucket_bytes):
    rows = write_and_read(spark, corpus, 5, bucket_bytes=bucket_bytes)
    assert Counter(rows.select("doc.*").collect()) == Counter(corpus.collect())
    for shard in range(5):
        slots = sorted(r.slot for r in rows.where(F.col("shard") == shard).collect())
        assert slots == list(range(len(slots))) and len(slots) > 400


def test_the_layout_does_not_depend_on_partitions(spark, corpus):
    once, again = (write_and_read(spark, docs, 4, bucket_bytes=5000) for docs in (corpus, corpus.repartition(13)))
    assert sorted(once.collect(), key=str) == sorted(again.collect(), key=str)
    assert sorted(once.collect(), key=str) != sorted(write_and_read(spark, corpus, 4, bucket_bytes=5000, seed=2).collect(), key=str)


def test_order_is_random(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same").alias("text"))
    rows = write_and_read(spark, docs, 1).orderBy("slot").collect()
    ids = [r.doc.doc_id for r in rows]
    rising = sum(a < b for a, b in zip(ids, ids[1:]))
    assert 1850 < rising < 2150
    assert abs(sum(ids[:2000]) / 2000 - 2000) < 100


def test_one_more_shard_only_takes_rows_into_itself(spark):
    key = F.col("id")
    moves = spark.range(20_000).select(sharding.shard_of(key, 9).alias("before"), sharding.shard_of(key, 10).alias("after"))
    counts = {(r.before, r.after): r["count"] for r in moves.groupBy("before", "after").count().collect()}
    assert all(before == after or after == 9 for before, after in counts)
    assert all(150 < counts[before, 9] < 300 for before in range(9))


def test_empty_table(spark, documents):
    assert write_and_read(spark, documents(), 3).count() == 0
