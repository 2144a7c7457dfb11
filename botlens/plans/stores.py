"""Stores that later runs change in place: the registry of likely bots, and scored tweets.

Both are tables of ``sources.parts``: a run rewrites only the parts it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botlens.functions.common import utc_date
from botlens.functions.ids import id_time
from botlens.operators.registry import assessed_accounts, updated_registry
from botlens.operators.remote import ask_missing
from botlens.schemas import BOT_REGISTRY, REMOVED_TWEETS, SCORED_TWEETS
from botlens.session import fresh_dir, materialize, use_utc
from botlens.sources import parts

#: Parts of the account registry; the same for as long as a registry lasts.
ACCOUNT_PARTS = 64


def _posting_day() -> Column:
    return utc_date(id_time("tweet_id"))


def update_bot_registry(spark: SparkSession, path: str, tweets: DataFrame, scores: DataFrame) -> DataFrame:
    """Assess the authors of ``tweets`` and update the registry at ``path``; returns the registry.

    ``tweets`` and ``scores`` should hold all that is known of an account, not
    only what is new: its row is replaced, and running the same update again
    changes nothing.
    """
    assessed = materialize(assessed_accounts(tweets, scores), "assessed-accounts")
    part = parts.hash_part("user_id", ACCOUNT_PARTS)
    parts.change_table(spark, path, BOT_REGISTRY, part, assessed, lambda registry: updated_registry(registry, assessed))
    return parts.read_table(spark, path, BOT_REGISTRY)


def store_scored_tweets(spark: SparkSession, path: str, scored: DataFrame) -> DataFrame:
    """Put scored tweets into the store at ``path``, in place of earlier rows of the same tweets; returns the store."""
    use_utc(spark)
    parts.upsert(spark, path, SCORED_TWEETS, _posting_day(), scored, "tweet_id")
    return parts.read_table(spark, path, SCORED_TWEETS)


def purge_removed_tweets(
    spark: SparkSession, path: str, removed_path: str, ask: Callable[[DataFrame], DataFrame], hints: DataFrame | None = None
) -> DataFrame:
    """Ask for every stored tweet again and delete those that were removed; returns what stays.

    ``ask`` turns a table of tweet IDs into answers (tweet_id, requested_at,
    http_status), as ``operators.remote.lookup_statuses`` does; ``hints`` may hold
    more columns for it by tweet_id. A tweet answered
    404 or 403 is gone or withheld: all its rows leave the store at ``path``, and
    its ID and nothing of its content is listed at ``removed_path``. Any other answer, or
    none, proves nothing, and the rows stay. IDs are listed before rows are
    deleted, so a run that breaks off leaves none unlisted.
    """
    use_utc(spark)
    store = parts.read_table(spark, path, SCORED_TWEETS)
    answers = ask_missing(store, lambda ids: ask(ids).select("tweet_id", "requested_at", "http_status"), fresh_dir(spark, "purge-answers"), "tweet_id", "tweet_id", hints=hints)
    removed = materialize(answers.where(F.col("http_status").isin(404, 403)), "removed-tweets")
    parts.upsert(spark, removed_path, REMOVED_TWEETS, _posting_day(), removed, "tweet_id")
    parts.change_table(spark, path, SCORED_TWEETS, _posting_day(), removed, lambda rows: rows.join(removed, "tweet_id", "left_anti"))
    return parts.read_table(spark, path, SCORED_TWEETS)
