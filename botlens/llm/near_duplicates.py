"""Groups of documents that share most of their word shingles.

Every text becomes the set of its distinct n-word shingles. Texts with equal
sets are one class and only its smallest document goes on. A class gets a
MinHash signature of 8-bit symbols, and signatures are joined by a multi-index
Hamming join: the signature is split into chunks of six symbols, and a chunk is
looked up with each of its symbols left out in turn, so two signatures meet
when some chunk differs in at most one symbol. By the pigeonhole principle that
finds every pair of signatures that differ in fewer than two symbols a chunk,
and nearly all pairs beyond. The number of chunks follows from the similarity
asked for: a pair exactly at it is missed with a chance of ``MISS`` at most.

Classes that meet, directly or through others, form a candidate cluster. Each
meeting place links its members to its smallest one only, so copies cost one
row each, never a row per pair. Inside a cluster the full shingle sets are
compared, and only the links that hold connect documents. A cluster whose sets
exceed ``BLOCK`` shingles is cut into blocks, and every pair of blocks is
compared by a task of its own: no task grows with the cluster and no link is
lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.llm.text import WordHashes, memory_returned, shingles, slices, words
from botlens.operators.graph import connected_components
from botlens.session import materialize, use_small_batches

#: Symbols in a chunk of a signature; one of them may differ.
CHUNK = 6
#: Greatest chance that a pair exactly at the threshold shares no looked-up chunk.
MISS = 2e-6
#: Shingles compared by one task at a time.
BLOCK = 1_000_000


def chunks_needed(similarity: float) -> int:
    """Chunks after which a pair of this similarity is missed with a chance of ``MISS`` at most."""
    meets = similarity**CHUNK + CHUNK * (1 - similarity) * similarity ** (CHUNK - 1)
    return 1 if meets >= 1 else max(1, math.ceil(math.log(MISS) / math.log(1 - meets)))


class MinHash:
    """Signatures of shingle sets: the low byte of the least value under each of ``size`` hash functions."""

    def __init__(self, size: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 2**31, size, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
        self.shifts = rng.integers(0, 2**32, size, np.uint32)[:, None]

    def of(self, items: np.ndarray) -> bytes:
        items = (items >> np.uint64(32)).astype(np.uint32)[None, :]
        least = None
        for start in range(0, items.shape[1], 2048):
            part = (items[:, start : start + 2048] * self.factors + self.shifts).min(axis=1)
            least = part if least is None else np.minimum(least, part)
        return least.astype(np.uint8).tobytes()


def signatures(docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """(doc_id, n_shingles, set_key, signature); the last two are null for a text without words."""
    size = CHUNK * chunks_needed(similarity)

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, minhash = WordHashes(), MinHash(size)
        for part in slices(batches):
            sets = [shingles(hashes.of(words(text)), shingle_words) for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([minhash.of(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_shingles bigint, set_key binary, signature binary"
    )


def chunk_keys(classes: DataFrame) -> DataFrame:
    """(key, node): each chunk of each signature with one symbol left out in turn."""

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 10_000):
            symbols = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint8)
            symbols = symbols.reshape(part.num_rows, -1, CHUNK).astype(np.int64)
            places = np.arange(symbols.shape[1], dtype=np.int64)[None, :] * CHUNK
            keys = []
            for left_out in range(CHUNK):
                key = np.broadcast_to(places + left_out, symbols.shape[:2]).copy()
                for at in range(CHUNK):
                    if at != left_out:
                        key = (key << 8) | symbols[:, :, at]
                keys.append(key)
            flat = np.stack(keys, axis=2).reshape(-1)
            nodes = np.repeat(part.column(0).to_numpy(), symbols.shape[1] * CHUNK)
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(nodes)], ["key", "node"])

    return classes.select("node", "signature").mapInArrow(run, "key bigint, node bigint")


def candidate_clusters(classes: DataFrame) -> DataFrame:
    """(node, cluster) for the classes whose signatures meet others, directly or through a chain."""
    keys = chunk_keys(classes)
    meeting = keys.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("_last"))
    meeting = meeting.where(F.col("centre") < F.col("_last")).select("key", "centre")
    links = keys.join(meeting, "key").select("node", "centre").distinct()
    return connected_components(links, node="node", group="centre").withColumnRenamed("label", "cluster")


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect exactly the sets connected by links of at least this similarity.

    Walks from set to set and compares each one reached with those not reached
    yet, so a group of copies costs few comparisons, and every link between
    sets of different components would have been found.
    """
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    own = [flat[end - size : end] for end, size in zip(ends, sizes)]
    marked = np.zeros(flat.max() + 1, np.int32)
    waiting = np.argsort(sizes, kind="stable")
    pairs = []

    def gather() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.concatenate([[0], np.cumsum(sizes[waiting])])
        return np.concatenate([own[i] for i in waiting]), starts, np.ones(len(waiting), bool)

    items, starts, open_ = gather()
    while open_.any():
        first = int(np.argmax(open_))
        open_[first] = False
        reached = [int(waiting[first])]
        while reached and open_.any():
            at = reached.pop()
            low = np.searchsorted(sizes[waiting], -(-sizes[at] * percent // 100), "left")
            high = np.searchsorted(sizes[waiting], sizes[at] * 100 // percent, "right")
            if low >= high:
                continue
            marked[own[at]] = 1
            shared = np.add.reduceat(marked[items[starts[low] : starts[high]]], starts[low:high] - starts[low])
            marked[own[at]] = 0
            alike = 100 * shared >= percent * (sizes[at] + sizes[waiting[low:high]] - shared)
            for found in np.flatnonzero(alike & open_[low:high]) + low:
                open_[found] = False
                reached.append(int(waiting[found]))
                pairs.append((at, int(waiting[found])))
            if open_.sum() * 2 < len(open_) and open_.any():
                waiting = waiting[open_]
                items, starts, open_ = gather()
    return pairs


def confirmed_links(docs: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, other): links that hold on the full shingle sets, enough to connect what is connected."""
    sized = clusters.join(clusters.groupBy("cluster").agg(F.sum("n_shingles").alias("_total")), "cluster")
    blocks = F.ceil(F.col("_total") / F.lit(BLOCK))
    mine = F.pmod(F.xxhash64("node"), blocks)
    placed = sized.select(
        "cluster", "node", mine.alias("_mine"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("_other")
    ).select(
        "cluster", "node", F.least("_mine", "_other").alias("low"), F.greatest("_mine", "_other").alias("high")
    )
    texts = docs.select(F.col("doc_id").alias("node"), "text")
    members = texts.join(placed, "node").select("cluster", "low", "high", "node", "text")

    def compare(members: pa.Table) -> pa.Table:
        hashes = WordHashes()
        nodes = members.column("node").to_numpy()
        sets = [shingles(hashes.of(words(text.as_py())), shingle_words) for text in members.column("text")]
        pairs = similar_pairs(sets, percent) if len(sets) > 1 else []
        left, right = (nodes[[p[side] for p in pairs]] if pairs else [] for side in (0, 1))
        return pa.table({"node": pa.array(left, pa.int64()), "other": pa.array(right, pa.int64())})

    return members.groupBy("cluster", "low", "high").applyInArrow(compare, "node bigint, other bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent`` hundredths; ``component_id`` is the smallest doc_id
    reachable over links, and that document is the one kept.

    A text of fewer words than a shingle is one shingle as a whole. Null, empty
    and white-space texts have no shingles, link with nothing and are kept. A
    repeated doc_id shares one component in all its rows. A row without doc_id
    is kept, with a null component. Other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    found = materialize(
        signatures(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), shingle_words, percent / 100),
        "near-signatures",
    )
    classes = (
        found.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles"))
    )
    clusters = candidate_clusters(classes).join(classes.select("node", "n_shingles"), "node")
    links = materialize(confirmed_links(docs, clusters, shingle_words, percent), "near-links")
    both = links.select("node", F.col("node").alias("group")).unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("group")))
    components = connected_components(both, node="node", group="group")
    labels = classes.select("set_key", "node").join(components, "node", "left").select(
        "set_key", F.coalesce("label", "node").alias("component")
    )
    return (
        found.join(labels, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
