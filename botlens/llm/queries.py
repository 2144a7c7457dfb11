"""Each text operator applied to a folder of tables, with the settings used for real corpora."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botlens.llm import (
    bpe,
    clustering,
    exact_duplicates,
    fingerprints,
    mixing,
    near_duplicates,
    phrases,
    quality,
    scoring,
    sharding,
    toxicity,
    url_filter,
)
from botlens.session import fresh_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the text decoded from them."""
    tokenizer = word_tokenizer()
    decoded = bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_duplicates.exact_duplicates(spark, f"{data_dir.rstrip('/')}/documents.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it stays."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return quality.judge(_table(spark, data_dir, "documents"), good)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out (one in five, by crc32 of doc_id)."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = toxicity.fit(*toxicity.sample(docs, _table(spark, data_dir, "labels").where(~held_out)))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by the rules above or by the reputation of its host."""
    return url_filter.judge(_table(spark, data_dir, "pages"), URL_RULES)


def next_text_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its spliced text, and how alike it is to that and to the next document."""
    compared = fingerprints.compare_with_next(_table(spark, data_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under models learned from four fifths of them."""
    return scoring.score(spark, f"{data_dir.rstrip('/')}/documents.parquet")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, and how far its members are from their centroid."""
    assigned, centroids = clustering.cluster(_table(spark, data_dir, "embeddings"), clusters=16, rounds=3, dims=64, scale=64)
    digests = [(n, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for n, c in enumerate(centroids.tolist())]
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.crossJoin(assigned.agg(F.sum("distance").alias("inertia")))
    about = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Where each document lies in the shuffled shards, and where it would with one shard more."""
    docs, path = _table(spark, data_dir, "documents"), fresh_dir(spark, "shards")
    sharding.write_shards(docs, path, shards)
    return sharding.read_shards(spark, path, docs.schema).select(
        "doc.doc_id",
        (F.coalesce(F.octet_length("doc.text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc.doc_id"), shards + 1).alias("grown_shard"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that stick together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"), least=100, keep=2000)
