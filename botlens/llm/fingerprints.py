"""Document fingerprints by consistent weighted sampling of words.

A text is a set of words weighted by how often they occur. For each place of
the fingerprint every word gets a gamma-based random sample that depends on the
word, its weight and the place only, and the word with the least sample is
taken. Two fingerprints agree in a place with a probability equal to the
generalised Jaccard similarity of the weighted sets: the sum of the smaller
weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.llm.text import mix, slices, words
from botlens.session import materialize

#: Samples in a fingerprint, each kept as 32 bits.
PLACES = 64


class WeightedSampler:
    """Samples of weighted words, remembering those met last."""

    def __init__(self, places: int = PLACES, keep: int = 150_000, seed: int = 1):
        self.places, self.keep = places, keep
        self.rows: dict[tuple[bytes, int], int] = {}
        self.least = np.zeros((keep, places), np.float32)
        self.codes = np.zeros((keep, places), np.uint32)
        self.streams = mix(np.arange(1, 5 * places + 1, dtype=np.uint64) + np.uint64(seed << 32)).reshape(5, places)

    def _draw(self, items: list[tuple[bytes, int]]) -> None:
        import xxhash

        keys = np.fromiter((xxhash.xxh3_64_intdigest(word) for word, _ in items), np.uint64, len(items))
        weights = np.log(np.fromiter((n for _, n in items), np.float64, len(items)))[:, None]
        bits = mix(keys[None, :, None] ^ self.streams[:, None, :])
        u = ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53
        rate, scale = -np.log(u[0] * u[1]), -np.log(u[2] * u[3])  # both from Gamma(2, 1)
        step = np.floor(weights / rate + u[4])
        rows = slice(len(self.rows), len(self.rows) + len(items))
        self.least[rows] = np.log(scale) - rate * (step - u[4]) - rate
        self.codes[rows] = mix(keys[:, None] ^ mix(step.astype(np.int64).astype(np.uint64) + np.uint64(7))).astype(np.uint32)
        self.rows.update(zip(items, range(rows.start, rows.stop)))

    def fingerprint(self, text: str | None) -> np.ndarray:
        """One 32-bit code for each place; all zero for a text without words."""
        items = list(Counter(words(text)).items())
        if not items:
            return np.zeros(self.places, np.uint32)
        least, codes = [], []
        for start in range(0, len(items), self.keep):
            part = items[start : start + self.keep]
            new = [item for item in part if item not in self.rows]
            if len(self.rows) + len(new) > self.keep:
                self.rows.clear()
                new = part
            if new:
                self._draw(new)
            at = np.fromiter(map(self.rows.__getitem__, part), np.int64, len(part))
            samples = self.least[at]
            best = samples.argmin(axis=0)
            least.append(samples[best, np.arange(self.places)])
            codes.append(self.codes[at[best], np.arange(self.places)])
        if len(least) == 1:
            return codes[0]
        return np.stack(codes)[np.stack(least).argmin(axis=0), np.arange(self.places)]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of places in which two fingerprints agree: an estimate of the similarity of their texts."""
    return float((one == other).mean())


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint): ``PLACES`` little-endian 32-bit codes for each row. A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for part in slices(batches):
            codes = [sampler.fingerprint(text).tobytes() for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(codes, pa.binary())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, fingerprint binary")


def splice(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by the first characters of ``following``, as many or all."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


SPLICED = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _spliced(sampler: WeightedSampler, this: tuple[int, str], following: str, after: np.ndarray, own: np.ndarray) -> tuple:
    edited = splice(this[1], following)
    changed = sampler.fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return (this[0], len(this[1]), digest, own.tobytes(), changed.tobytes(), likeness(own, changed), likeness(own, after))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text spliced with the next one in the order of doc_id.

    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next); ``splice`` makes the edited text itself. After the last document comes the first; a lone document is
    followed by itself. Rows without doc_id come first, and rows that share a
    doc_id follow each other in the order of their texts. A null text counts as
    empty, and two empty texts are alike.

    Documents are sorted into ranges of doc_id and each range is read once, row
    by row. Only the first and last document of each range meet in a last step.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.binary()), ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    with_end = schema.append(pa.field("end", pa.int32())).append(pa.field("text", pa.string()))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, last, own = WeightedSampler(), None, None
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                codes = sampler.fingerprint(text)
                if last is None:
                    rows.append((doc_id, *[None] * 6, 0, text))
                else:
                    rows.append((*_spliced(sampler, last, text, codes, own), None, None))
                last, own = (doc_id, text), codes
            yield _batch(rows, with_end)
        if last is not None:
            yield _batch([(last[0], *[None] * 6, 1, last[1])], with_end)

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, first, last = WeightedSampler(), None, None
        for part in slices(batches):
            rows = []
            for doc_id, text, end in zip(*(part.column(i).to_pylist() for i in range(3))):
                if end:
                    last = (doc_id, text)
                elif first is None:
                    first = text
                else:
                    rows.append(_spliced(sampler, last, text, sampler.fingerprint(text), sampler.fingerprint(last[1])))
            yield _batch(rows, schema)
        if last is not None:
            yield _batch([_spliced(sampler, last, first, sampler.fingerprint(first), sampler.fingerprint(last[1]))], schema)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    read = materialize(ordered.mapInArrow(within, f"{SPLICED}, end int, text string").withColumn("range", F.spark_partition_id()), "fingerprint-ranges")
    ends = read.where("end is not null").select("doc_id", "text", "end", "range")
    joints = ends.repartition(1).sortWithinPartitions("range", "end").select("doc_id", "text", "end").mapInArrow(between, SPLICED)
    return read.where("end is null").drop("end", "text", "range").unionByName(joints)
