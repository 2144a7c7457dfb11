"""Shuffle a corpus into shards in two passes.

The first pass scatters the documents by seeded hashes: over the shards, and
within a shard over buckets that fit into a task's memory. The second pass puts
each bucket into random order with a Fisher-Yates shuffle and writes it. Buckets
one after the other make up a shard, so neither a shard nor the corpus is ever
held or sorted whole.

A document's key and the number of shards alone decide its shard. With one shard
more, the new one draws its documents evenly from all others, and no document
moves between those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from botlens.llm.sizes import small_enough

#: Text in a bucket, about. A task holds a few copies of one bucket at a time.
BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int, seed: int = 1) -> Column:
    """The shard whose hash with the key is highest."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda i: F.struct(F.xxhash64(key, i, F.lit(seed)).alias("draw"), i.alias("shard")))
    return F.array_max(draws).getField("shard")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``docs`` to ``path`` as Parquet, in folders shard=0, shard=1, ..., each in random order.

    Rows are (bucket, place, doc): ``doc`` holds all columns of ``docs``, whatever
    their names, and ``place`` is the position in the bucket. The order depends
    on doc_id, text and ``seed`` only. Rows that share a doc_id share a shard, and so
    do those without one; their texts spread them over its buckets. A null text
    stays null. An empty table leaves an empty folder.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    total = docs.agg(F.coalesce(F.sum(size.cast("bigint")), F.lit(0))).first()[0]
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    scattered = docs.select(
        shard_of(F.col("doc_id"), shards, seed).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(buckets)).cast("bigint").alias("bucket"),
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
    )

    def shuffled(key: tuple, bucket: pa.Table) -> pa.Table:
        doc = bucket.column("doc").combine_chunks()
        known = pa.table({"doc_id": pc.struct_field(doc, "doc_id"), "text": pc.struct_field(doc, "text")})
        ordered = pc.sort_indices(known, [("doc_id", "ascending"), ("text", "ascending")]).to_numpy()
        order = np.random.default_rng([seed, *(part.as_py() for part in key)]).permutation(ordered)
        return bucket.take(pa.array(order)).append_column("place", pa.array(np.arange(len(order))))

    schema = StructType([*scattered.schema, StructField("place", LongType())])
    ordered = scattered.groupBy("shard", "bucket").applyInArrow(shuffled, schema).sortWithinPartitions("shard", "bucket", "place")
    ordered.write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """(shard, slot, doc): written shards with each document's position in its shard, from 0 without gaps.

    ``schema`` is that of the documents.
    """
    stored = [StructField("bucket", LongType()), StructField("place", LongType()), StructField("doc", schema), StructField("shard", IntegerType())]
    rows = spark.read.schema(StructType(stored)).parquet(path)
    counts = rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("_docs"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "bucket", F.coalesce(F.sum("_docs").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(small_enough(starts), ["shard", "bucket"]).select("shard", (F.col("_start") + F.col("place")).alias("slot"), "doc")
