"""Helpers that the text operators share: walking Arrow batches, hashing words and shingles.

Words are the maximal runs of bytes other than ASCII white space, with A-Z
lower-cased. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import xxhash

#: Rows turned into Python objects at once; bounds a task's memory on tables with long texts.
ROWS_AT_ONCE = 256


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def memory_returned(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, a function for ``mapInArrow``, that ends by returning what Arrow keeps of its memory to the system.

    A Python worker waits for the next task, and would hold that memory
    meanwhile, beside the executor's own.
    """

    @wraps(run)
    def run_and_return(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return run_and_return


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a null."""
    return (text or "").encode().lower().split()


class WordHashes(dict):
    """Word to 64-bit hash, kept for the words met last.

    Forgetting is only a matter of speed: a word's hash never changes.
    """

    def __init__(self, keep: int = 300_000):
        super().__init__()
        self.keep = keep

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.keep:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on each other (splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    count = len(hashes) - size + 1
    rolled = np.full(count, size, np.uint64)
    for offset in range(size):
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[offset : offset + count])
    return np.unique(rolled)
