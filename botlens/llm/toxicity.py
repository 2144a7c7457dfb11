"""Toxicity by compression distance: does a text compress better beside toxic or beside ordinary text?

Two zstandard dictionaries are made from labelled documents: one of the words
that toxic texts use in many different places and ordinary texts do not, one of
the usual words of ordinary texts. A window is one word between spaces. Each
window is compressed with either dictionary, and the pair of lengths is looked
up in a table learned from the same documents: how much more often such a pair
occurs in toxic texts. The strongest windows of a text decide, against a
threshold calibrated on the labels.

Lengths are all that counts, so parts of words and new endings are recognised
too. Every window stands between two copies of a lead-in that both dictionaries
hold, because zstandard neither compresses very short inputs nor looks for
matches at the very end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.llm.sizes import small_enough
from botlens.llm.text import slices

#: Labelled documents of each class that the dictionaries and the table are learned from, at most.
SAMPLE = 4000
#: Words in the dictionary of ordinary text.
ORDINARY_WORDS = 5000
#: Different words before a word that make it a word of its class, and how much more usual it must be there.
LEAST_PLACES, MORE_USUAL = 5, 10
#: How much worse it is to take an ordinary text for toxic than to miss a toxic one.
FALSE_ALARM_COST = 10
#: Windows that decide.
STRONGEST = 3

LEAD_IN = b"\x01window\x02starts\x03here\x04"
PUNCTUATION = bytes.maketrans(b".,;:!?\"()[]{}", b" " * 13)


def windows(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(PUNCTUATION).split()


def _places(texts: list[str]) -> Counter:
    """How many different words each word follows; copies of a text add nothing."""
    pairs = set()
    for text in texts:
        found = windows(text)
        pairs.update(zip([b"", *found], found))
    return Counter(word for _, word in pairs)


@dataclass
class Model:
    """Two dictionaries, the evidence of each pair of compressed lengths, and the calibrated threshold."""

    toxic: bytes
    ordinary: bytes
    evidence: dict[tuple[int, int], float] = field(default_factory=dict)
    threshold: float = 1.0


class Lengths(dict):
    """Window -> its compressed lengths with the toxic and with the ordinary dictionary."""

    def __init__(self, model: Model, keep: int = 200_000):
        super().__init__()
        self.keep = keep
        self.compressors = []
        for content in (model.toxic, model.ordinary):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=3)
            self.compressors.append(zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False))

    def __missing__(self, window: bytes) -> tuple[int, int]:
        if len(self) >= self.keep:
            self.clear()
        data = LEAD_IN + b" " + window + b" " + LEAD_IN
        pair = self[window] = tuple(len(c.compress(data)) for c in self.compressors)
        return pair


def _weight(model: Model, lengths: Lengths, text: str | None) -> float:
    """Evidence of the strongest different windows of a text."""
    found = sorted((model.evidence.get(lengths[w], 0.0) for w in set(windows(text))), reverse=True)
    return sum(e for e in found[:STRONGEST] if e > 0)


def fit(toxic: list[str], ordinary: list[str]) -> Model:
    """Learn from texts of either class: the dictionaries from one half, lengths and threshold from the other.

    Without texts of both classes no text gets any evidence.
    """
    if len(toxic) < 2 or len(ordinary) < 2:
        return Model(LEAD_IN, LEAD_IN)
    here, there = _places(toxic[::2]), _places(ordinary[::2])
    toxic, ordinary = toxic[1::2], ordinary[1::2]
    share = MORE_USUAL * max(1, sum(here.values())) / max(1, sum(there.values()))
    marks = sorted((w for w, n in here.items() if n >= LEAST_PLACES and n > share * (there[w] + 1)), key=lambda w: (here[w], w))
    usual = sorted(there, key=lambda w: (-there[w], w))[:ORDINARY_WORDS][::-1]
    model = Model(*(b" " + b" ".join(part) + b" " + LEAD_IN for part in (marks, usual)))
    lengths = Lengths(model)
    in_toxic, in_ordinary = (Counter(p for text in texts for p in {lengths[w] for w in windows(text)}) for texts in (toxic, ordinary))
    for pair in in_toxic:
        ratio = (in_toxic[pair] + 0.5) / (len(toxic) + 1) / ((in_ordinary[pair] + 0.5) / (len(ordinary) + 1))
        model.evidence[pair] = math.log(ratio)
    high, low = (np.array([_weight(model, lengths, text) for text in texts]) for texts in (toxic, ordinary))
    tried = np.unique(np.concatenate([high, low]))
    at = int(np.argmax([(high > t).mean() - FALSE_ALARM_COST * (low > t).mean() for t in tried]))
    model.threshold = float((tried[at] + tried[min(at + 1, len(tried) - 1)]) / 2) or 1.0
    return model


def sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[str]]:
    """Toxic and ordinary texts to learn from: of each class the ``SAMPLE`` first by a hash of doc_id.

    Documents are chosen by doc_id alone, so only the chosen texts travel. Of
    rows that repeat a doc_id the smallest text is taken.
    """
    known = small_enough(labels.where("doc_id is not null and toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"]))
    present = docs.select("doc_id").join(known, "doc_id").dropDuplicates(["doc_id"])
    place = F.xxhash64("doc_id").alias("place")
    parts = []
    for toxic in (1, 0):
        chosen = present.where(F.col("toxic") == toxic).select("doc_id", place).orderBy("place", "doc_id").limit(SAMPLE)
        texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("place", "doc_id").agg(F.min("text").alias("text"))
        parts.append([row.text or "" for row in sorted(texts.collect(), key=lambda row: (row.place, row.doc_id))])
    return parts[0], parts[1]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score): 0 to 1, from 0.5 on the text is taken as toxic. Null and empty texts get the lowest score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        lengths = Lengths(model)
        for part in slices(batches):
            weights = np.array([_weight(model, lengths, text) for text in part.column(1).to_pylist()])
            scores = 1 / (1 + np.exp(4 * (1 - weights / model.threshold)))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")
