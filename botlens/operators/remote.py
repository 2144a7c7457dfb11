"""Call the tweet lookup and account scoring services from Spark tasks.

Each task builds one client from ``client_factory`` and calls it once per key
of its partition; the distinct keys are spread over ``partitions`` tasks, and
that number bounds the concurrent requests. Answers come back as rows in the
layout of the stored lookup tables (``status_lookups`` and ``score_lookups``),
so they can be appended to them and reduced by the same jobs as before.

Client interface (any object with these methods):

* ``get_status(tweet_id) -> (http_status, payload)``; raise ``NoResponse``
  when no answer came, which is stored as a row with null status and payload.
* ``score(screen_name) -> (http_status, scores)``; raise ``RateLimited`` to be
  waited out: the task sleeps ``retry_after`` seconds and asks again. Any
  other exception fails the task, as an unexpected service error should.

Columns of the keys' table named in ``hints`` are passed to these methods after
the key, for clients that need more than the key to ask.

Remote calls are not repeatable, so answers should be stored before they are
used. ``ask_missing`` does that group by group and, when started again after a
failure, asks only for what is still missing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.schemas import SCORE_LOOKUPS, STATUS_LOOKUPS
from botlens.session import fresh_dir, materialize, nothing_written

_GROUP = "ask_group"


class NoResponse(Exception):
    """The service gave no answer (timeout, dropped connection)."""


class RateLimited(Exception):
    """The service refused for now; ask again after ``retry_after`` seconds."""

    def __init__(self, retry_after: float = 900.0):
        super().__init__(f"rate limited, retry after {retry_after}s")
        self.retry_after = retry_after


def _now() -> datetime:
    return datetime.now(timezone.utc)


def lookup_statuses(
    ids: DataFrame,
    client_factory: Callable[[], object],
    partitions: int,
    key: str = "tweet_id",
    hints: Sequence[str] = (),
) -> DataFrame:
    """One answer row per distinct ID: (tweet_id, requested_at, http_status, payload)."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            out = []
            for tweet_id, *more in batch[[key, *hints]].itertuples(index=False, name=None):
                asked = _now()
                try:
                    status, payload = client.get_status(tweet_id, *more)
                except NoResponse:
                    status, payload = None, None
                out.append((tweet_id, asked, status, payload))
            yield pd.DataFrame(out, columns=["tweet_id", "requested_at", "http_status", "payload"]).astype(
                {"http_status": "Int32"}
            )

    keys = ids.select(key, *hints).dropDuplicates([key]).repartition(partitions, key)
    return keys.mapInPandas(call, STATUS_LOOKUPS)


def lookup_scores(
    names: DataFrame,
    client_factory: Callable[[], object],
    partitions: int,
    key: str = "screen_name",
    sleep: Callable[[float], None] = time.sleep,
    hints: Sequence[str] = (),
) -> DataFrame:
    """One final answer row per distinct name, after waiting out rate limits."""

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            out = []
            for name, *more in batch[[key, *hints]].itertuples(index=False, name=None):
                while True:
                    asked = _now()
                    try:
                        status, scores = client.score(name, *more)
                        break
                    except RateLimited as limit:
                        sleep(limit.retry_after)
                out.append((name, asked, status, scores))
            yield pd.DataFrame(out, columns=["screen_name", "requested_at", "http_status", "scores"]).astype(
                {"http_status": "int32"}
            )

    keys = names.select(key, *hints).where(F.col(key).isNotNull()).dropDuplicates([key]).repartition(partitions, key)
    return keys.mapInPandas(call, SCORE_LOOKUPS)


def _append_answers(answers: DataFrame, path: str) -> str:
    batch = uuid.uuid4().hex
    answers.withColumn("answer_batch", F.lit(batch)).write.mode("append").partitionBy("answer_batch").parquet(path)
    return batch


def store_answers(answers: DataFrame, path: str) -> DataFrame:
    """Append answers to a stored lookup table (Parquet); returns the rows of this append.

    Each append is its own ``answer_batch`` partition, written through Spark's
    job commit, so a failed call run leaves nothing behind and earlier answers
    are never touched.
    """
    batch = _append_answers(answers, path)
    stored = answers.sparkSession.read.parquet(path)
    return stored.where(F.col("answer_batch") == F.lit(batch)).drop("answer_batch")


def ask_missing(
    keys: DataFrame,
    ask: Callable[[DataFrame], DataFrame],
    path: str,
    key: str,
    answer_key: str,
    keys_a_group: int = 20_000,
    hints: DataFrame | None = None,
) -> DataFrame:
    """Get an answer for every distinct ``key`` of ``keys`` that has none at ``path``; returns all answers stored there.

    ``ask`` turns a table of keys into answer rows, which name the key in
    ``answer_key``. Keys are asked in groups of about ``keys_a_group``, and a
    group's answers are stored before the next group is asked. An unexpected
    error is raised and costs the answers of one group at most; the next call
    with the same ``path`` goes on with the keys still missing.

    The columns of ``hints``, a table with at most one row per ``key``, are
    handed to ``ask`` beside the keys. All keys are joined with it and divided
    into groups once, so that asking a group reads that group only.
    """
    spark = keys.sparkSession
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    stored = True
    try:
        answered = spark.read.parquet(path).select(F.col(answer_key).alias(key))
        wanted = wanted.join(answered, key, "left_anti")
    except AnalysisException as error:
        if not nothing_written(error):
            raise
        stored = False
    wanted = materialize(wanted, "keys-to-ask")
    groups = -(-wanted.count() // keys_a_group)
    if hints is not None:
        wanted = wanted.join(hints, key, "left")
    if not groups and not stored:
        return ask(wanted)
    if groups > 1:
        folder = fresh_dir(spark, "groups-to-ask")
        grouped = wanted.withColumn(_GROUP, F.pmod(F.xxhash64(key), F.lit(groups)))
        grouped.repartition(_GROUP).write.partitionBy(_GROUP).parquet(folder)
        wanted = spark.read.parquet(folder)
    for group in range(groups):
        _append_answers(ask(wanted.where(F.col(_GROUP) == group).drop(_GROUP) if groups > 1 else wanted), path)
    return spark.read.parquet(path).drop("answer_batch")
