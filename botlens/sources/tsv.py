"""Tab-separated export of the result store, in the layout the report job reads.

Every field is written as text: the date as 'yyyy-MM-dd HH:mm:ss' in UTC and
the score as the shortest decimal that reads back to the same 32-bit float.
Nulls are written as ``\\N`` and empty strings stay empty; each file starts
with the header line and lines end with LF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botlens.session import use_utc
from botlens.sources.text_files import read_numbered_lines
from botlens.sources.store import STORE_COLUMNS, read_jdbc_store

EXPORT_HEADER = ("tweet_id", "screen_name", "retweet", "date", "bot_score")
NULL_MARK = "\\N"


def store_as_text(store: DataFrame) -> DataFrame:
    """Store rows with every field rendered as export text (nulls kept as null)."""
    return store.select(
        F.col("tweet_id").cast("string").alias("tweet_id"),
        F.col("screen_name").cast("string").alias("screen_name"),
        F.col("retweet").cast("string").alias("retweet"),
        F.date_format(F.col("date"), "yyyy-MM-dd HH:mm:ss").alias("date"),
        F.col("score").cast("float").cast("string").alias("bot_score"),
    )


def write_tsv(store: DataFrame, path: str) -> None:
    """Write the store as tab-separated files with a header line."""
    (
        store_as_text(store.select(*STORE_COLUMNS))
        .write.mode("errorifexists")
        .option("sep", "\t")
        .option("header", True)
        .option("nullValue", NULL_MARK)
        .option("emptyValue", "")
        .option("lineSep", "\n")
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_tsv_fields(spark: SparkSession, path: str) -> DataFrame:
    """The written fields back as raw text, header lines skipped, ``\\N`` kept as is."""
    lines = read_numbered_lines(spark, f"{path.rstrip('/')}/*.csv", "line").where(F.col("line_no") > 1)
    fields = F.split(F.col("line"), "\t", -1)
    return lines.select(*[F.get(fields, i).alias(name) for i, name in enumerate(EXPORT_HEADER)])


def export_jdbc_table(
    spark: SparkSession, url: str, table: str, path: str, properties: dict[str, str] | None = None
) -> None:
    """Copy a result store kept in a database table to TSV files the report job reads."""
    use_utc(spark)
    write_tsv(read_jdbc_store(spark, url, table, properties), path)
