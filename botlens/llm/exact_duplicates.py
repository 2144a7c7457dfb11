"""Exact deduplication as a stream with durable keyed state.

Documents are read as a stream of files. The state, kept on disk by RocksDB and
checkpointed to the shared folder, holds one entry for each digest of a text
and never expires: the digest, the identifier of the document that stays (the
largest doc_id), the file and row where its text lies, and how often the text
was seen. A later run with the same store goes on from there and reads new
files only.

A digest that was seen more than once is a hit, and hits are checked on the
full texts: all texts under a digest are equal when the smallest and the
largest are. Should different texts ever share a digest, they are grouped by
the texts themselves.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botlens.llm.sizes import small_enough
from botlens.session import fresh_dir, materialize

SCHEMA = "doc_id bigint, text string"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # no disk space held for stores that are small
}


@contextmanager
def _durable_state(spark: SparkSession):
    """State stores on disk for streams started inside; the session's own settings come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _texts(docs: DataFrame, digest_chars: int) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(text, 256)
    return docs.select("doc_id", text.alias("text"), digest.alias("text_sha256"), F.substring(digest, 1, digest_chars).alias("digest"))


def take_in(spark: SparkSession, path: str, store: str, digest_chars: int = 64, bytes_a_batch: int = 1 << 40) -> None:
    """Add the documents files at ``path`` that ``store`` has not seen yet to its keyed state.

    Each batch writes the state entries it changed to a folder of its own, so
    a batch that runs again after a failure replaces itself.
    """
    either = f"{path[:-1]}[{path[-1]}]"  # a stream reads a single file only by a pattern
    files = spark.readStream.schema(SCHEMA).option("maxBytesPerTrigger", bytes_a_batch).parquet(either)
    located = files.select("doc_id", "text", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    text = F.coalesce("text", F.lit(""))
    seen = (
        located.select(F.substring(F.sha2(text, 256), 1, digest_chars).alias("digest"), "doc_id", "file", "row")
        .groupBy("digest")
        .agg(F.max(F.struct("doc_id", "file", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size"))
    )

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{store}/entries/batch={batch}")

    with _durable_state(spark):
        query = (
            seen.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(keep)
            .start()
        )
        query.awaitTermination()


def entries(spark: SparkSession, store: str) -> DataFrame:
    """(digest, keep_id, file, row, group_size): the store's current entry of each digest."""
    schema = "digest string, stays struct<doc_id: bigint, file: string, row: bigint>, group_size bigint, batch bigint"
    changes = spark.read.schema(schema).parquet(f"{store}/entries")
    latest = changes.groupBy("digest").agg(F.max_by(F.struct("stays", "group_size"), "batch").alias("last"))
    return latest.select("digest", F.col("last.stays.doc_id").alias("keep_id"), "last.stays.file", "last.stays.row", "last.group_size")


def exact_duplicates(spark: SparkSession, path: str, digest_chars: int = 64) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of the documents at ``path``.

    Texts are equal when all their bytes are; a null text counts as empty. Of
    equal texts the row with the largest doc_id stays. Rows that repeat a
    doc_id and its text share one verdict. A row without doc_id yields to any
    row of the same text that has one; a group without any doc_id has a null
    keep_id, and its rows stay.
    """
    store = fresh_dir(spark, "exact-duplicates")
    if spark.read.schema(SCHEMA).parquet(path).isEmpty():
        return spark.createDataFrame([], "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string")
    take_in(spark, path, store, digest_chars)
    current = entries(spark, store).select("digest", "keep_id", "group_size")
    texts = _texts(spark.read.schema(SCHEMA).parquet(path), digest_chars)

    hits = small_enough(current.where("group_size > 1").select("digest"))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(64)).alias("_part")
    ends = (
        texts.join(hits, "digest", "left_semi")
        .groupBy("digest", spread)
        .agg(F.min("text").alias("low"), F.max("text").alias("high"))
        .groupBy("digest")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    clashes = materialize(ends.where("low != high").select("digest"), "digest-clashes")

    found = texts.select("doc_id", "text_sha256", "digest").join(current, "digest")
    if not clashes.isEmpty():
        apart = texts.join(clashes, "digest", "left_semi")
        groups = apart.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        apart = apart.join(groups, "text").select("digest", "doc_id", "text_sha256", "keep_id", "group_size")
        found = found.join(clashes, "digest", "left_anti").unionByName(apart)
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
