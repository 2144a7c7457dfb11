"""From raw documents to token ids: the stages of a training corpus, each written before the next one reads it.

Every stage takes the documents that the stage before it kept. All but the last
return whole documents; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botlens.llm import bpe, exact_duplicates, mixing, near_duplicates, quality
from botlens.llm.queries import word_tokenizer
from botlens.llm.sizes import small_enough
from botlens.session import fresh_dir, materialize


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``verdicts`` (doc_id, kept) turns down."""
    dropped = materialize(verdicts.where("not kept").select("doc_id"), "dropped")
    return docs.join(small_enough(dropped), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for good text of their language."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return _without(docs, quality.judge(docs, good))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text. The texts are written first: the operator reads a stream of files."""
    path = fresh_dir(spark, "dedup-input")
    docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").write.parquet(path)
    return _without(docs, exact_duplicates.exact_duplicates(spark, path))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    return _without(docs, near_duplicates.near_duplicates(docs, shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a mix of the sources by weight; some come more than once, some in part."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, tokens): token ids packed as little-endian 32-bit integers."""
    return bpe.encode(docs, word_tokenizer())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_duplicates),
    ("MinHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
