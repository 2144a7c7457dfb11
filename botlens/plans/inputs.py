"""The shared chain from raw tables to clean tweets, as lazy DataFrames.

Each builder reads the raw Parquet tables in ``data_dir`` and returns a lazy
plan; nothing runs until a job's result is written or collected. Because the
chain is one plan, Catalyst prunes columns down to the Parquet scans and
reuses exchanges that two branches of a job share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botlens.operators import enrich, ids, lookups
from botlens.session import use_utc
from botlens.sources import tables


def id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.id_lines(spark, data_dir)


def valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.tweet_ids(id_rows(spark, data_dir))


def summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return lookups.lookup_summary(tables.status_lookups(spark, data_dir), with_payload=False)


def finals(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return lookups.final_lookups(tables.status_lookups(spark, data_dir))


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Found tweets with every parsed field, including the profile counters."""
    return lookups.parse_statuses(finals(spark, data_dir))


def english(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.english_statuses(parsed(spark, data_dir))


def english_fields(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """The named fields of each English tweet; payloads are parsed at the scan and not shuffled."""
    use_utc(spark)
    return lookups.found_tweets(tables.status_lookups(spark, data_dir), ["lang", *fields]).where("lang = 'en'")


def english_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author, time and retweet flag of each English tweet: all that the reports need."""
    return english_fields(spark, data_dir, ["screen_name", "created_at", "is_retweet"])


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return lookups.account_scores(tables.score_lookups(spark, data_dir))


def scored(spark: SparkSession, data_dir: str, id_lines: DataFrame | None = None) -> DataFrame:
    """Scored English tweets, one per valid ID line (optionally of given lines)."""
    lines = ids.tweet_ids(id_lines) if id_lines is not None else valid_ids(spark, data_dir)
    return enrich.scored_tweets(lines, english_authors(spark, data_dir), scores(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.clean_tweets(scored(spark, data_dir))
