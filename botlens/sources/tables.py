"""Read the raw input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botlens.schemas import RAW_TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, ``{data_dir}/{name}.parquet``, with its declared schema.

    A declared schema skips inference and lets Parquet prune columns and push
    filters for whatever the caller selects.
    """
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "id_lines")


def status_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_lookups")


def score_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_lookups")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_lines")
