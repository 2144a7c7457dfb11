"""Phrases whose words occur together far more often than their parts would by chance.

Each task counts word sequences in a HAT-trie: a shallow trie of word numbers
over hash tables, where a table that grows too large is burst into several with
longer prefixes. When a trie is full, it leaves the task as a sorted run.
Runs are merged in ranges of equal prefixes, cut so that the ranges are equally
large; the phrases of a very frequent word may fill several.

A phrase is as frequent as its rarest pair of neighbouring words at most. Hashes
of pairs are therefore counted first, in bulk, and the tries only take phrases in
which all pairs are frequent enough. Which pairs are is sent to the tasks as a bit
array of fixed size; pairs that share a hash or a bit cost time, but change no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botlens.llm.sizes import small_enough
from botlens.llm.text import memory_returned, slices
from botlens.session import materialize

#: Longest phrases, in words.
LONGEST = 5
#: Phrases in a trie before it leaves the task, about 400 MB.
TRIE_PHRASES = 4_000_000
#: Phrases in a hash table of the trie before it is burst.
BURST = 50_000
#: Bits that tell frequent pairs: 8 MB.
PAIR_BITS = 1 << 26
#: Shifts the hash of a pair's second word, so that a pair and its reverse differ.
PAIR_SHIFT = 7
#: Hashes of pairs collected before they are counted.
PENDING_PAIRS = 4_000_000
#: Sorted phrases sent to Spark at once.
RUN_ROWS = 20_000
#: Bytes of text cut into words at once; a longer text is cut alone.
TEXT_BYTES = 1_000_000

_ENDS, _CAPITALS = b".,;:!?\n\x0b\x0c\r", bytes(range(ord("A"), ord("Z") + 1))
_SIMPLER = bytes.maketrans(_ENDS + _CAPITALS, b"." * len(_ENDS) + _CAPITALS.lower())


class Pieces:
    """The lower-cased words of each stretch of text between punctuation or line breaks.

    ``distinct`` holds each word once, and ``places`` has the place in it of
    every word in the texts. Place 0 is a full stop, which parts two pieces.
    """

    def __init__(self, texts: list[bytes]):
        text = b".".join([b"", *texts, b""]).translate(_SIMPLER).replace(b".", b" . ").strip()
        # Texts may hold bytes that are no UTF-8; words are cut at ASCII white space only.
        words = pc.ascii_split_whitespace(pc.cast(pa.array([text], pa.large_binary()), pa.large_string(), safe=False))
        coded = words.flatten().dictionary_encode()
        self.distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        self.places = coded.indices.to_numpy()

    def words(self) -> list[bytes]:
        """All words in order, with a full stop between two pieces."""
        return self.distinct[self.places].tolist()

    def __iter__(self) -> Iterator[list[bytes]]:
        words, ends = self.words(), np.flatnonzero(self.places == 0).tolist()
        return (words[start + 1 : end] for start, end in zip(ends, ends[1:]) if end > start + 1)


def pieces(text: bytes | None) -> Pieces:
    """The pieces of a single text."""
    return Pieces([text or b""])


class WordNumbers(dict):
    """A four-byte number for each word, by first appearance."""

    def __missing__(self, word: bytes) -> bytes:
        number = self[word] = len(self).to_bytes(4, "little")
        return number


class PhraseTrie:
    """Counts phrases, held as strings of four-byte word numbers.

    ``tables`` maps the first bytes of these strings to a hash table of all
    phrases that start so. At first that is one byte, so many words share a
    table. Where tables grow too large they are burst: one byte more tells apart
    the phrases below that first byte, until a word, or the next one, has its own.
    """

    def __init__(self, burst: int = BURST):
        self.burst_at = burst
        self.numbers = WordNumbers()
        self.depths = [1] * 256
        self.tables: dict[bytes, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
        #: Single words need no prefix.
        self.words: dict[bytes, int] = defaultdict(int)

    def add_words(self, found: Pieces) -> None:
        """Count single words."""
        counts = np.bincount(found.places, minlength=1).tolist()
        for word, count in zip(found.distinct[1:], counts[1:]):
            self.words[self.numbers[word]] += count

    def add(self, words: list[bytes], shortest: int, longest: int) -> None:
        """Count every phrase of ``shortest`` to ``longest`` words in a stretch of words."""
        numbers = [*map(self.numbers.__getitem__, words)]
        if shortest == 1:
            for number in numbers:
                self.words[number] += 1
        packed, tables, depths = b"".join(numbers), self.tables, self.depths
        for size in range(4 * max(2, shortest), min(4 * longest, len(packed)) + 4, 4):
            for start in range(0, len(packed) - size + 4, 4):
                phrase = packed[start : start + size]
                tables[phrase[: depths[phrase[0]]]][phrase] += 1

    def settle(self) -> int:
        """Burst the tables that have grown too large; returns the number of phrases."""
        for first in {prefix[0] for prefix, table in self.tables.items() if len(table) > self.burst_at}:
            self.depths[first] += 1
            for old in [prefix for prefix in self.tables if prefix[0] == first]:
                for phrase, count in self.tables.pop(old).items():
                    self.tables[phrase[: self.depths[first]]][phrase] = count
        return len(self.words) + sum(map(len, self.tables.values()))

    def runs(self, lang: str) -> Iterator[pa.RecordBatch]:
        """All phrases, sorted by their words, as rows (lang, phrase, words, count)."""
        tables = [self.words, *self.tables.values()]
        phrases = list(chain.from_iterable(tables))
        counts = np.fromiter(chain.from_iterable(table.values() for table in tables), np.int64, len(phrases))
        lengths = np.fromiter(map(len, phrases), np.int32, len(phrases)) // 4
        words = np.array(sorted(self.numbers), object)
        rank = np.empty(len(words), np.int32)
        rank[[int.from_bytes(self.numbers[word], "little") for word in words]] = np.arange(len(words))
        ranked = rank[np.frombuffer(b"".join(phrases), np.int32)]
        starts = np.cumsum(lengths) - lengths
        # A phrase sorts before the longer ones that start with it.
        places = [np.where(lengths > i, ranked[np.minimum(starts + i, len(ranked) - 1)], -1) for i in range(lengths.max(initial=0))]
        order = np.lexsort(places[::-1]) if places else starts
        vocabulary = pa.array(words, pa.binary())
        for start in range(0, len(order), RUN_ROWS):
            part = order[start : start + RUN_ROWS]
            sizes = lengths[part]
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            flat = ranked[np.arange(ends[-1]) + np.repeat(starts[part] - ends[:-1], sizes)]
            phrase = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), vocabulary.take(pa.array(flat))), b" ")
            columns = [pa.array([lang]).take(pa.array(np.zeros(len(part), np.int8))), phrase.cast(pa.string()), pa.array(sizes), pa.array(counts[part])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "count"])


class WordPairs:
    """Hashes the pairs of neighbouring words in a language."""

    def __init__(self, lang: str):
        self.seed = xxhash.xxh64_intdigest(lang.encode(), 42)

    def of(self, found: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each word with the next one, and whether both are in one piece."""
        distinct = np.fromiter((xxhash.xxh64_intdigest(word, self.seed) for word in found.distinct), np.uint64, len(found.distinct))
        hashes, inside = distinct[found.places], found.places > 0
        return hashes[:-1] ^ hashes[1:] >> np.uint64(PAIR_SHIFT), inside[:-1] & inside[1:]


class FrequentPairs(WordPairs):
    """Tells which pairs of neighbouring words may be frequent in a language."""

    def __init__(self, bits: bytes, lang: str):
        super().__init__(lang)
        self.bits = np.frombuffer(bits, np.uint8)

    def stretches(self, found: Pieces) -> Iterator[list[bytes]]:
        """The stretches of two or more words of a piece in which every pair may be frequent."""
        pairs, together = self.of(found)
        bit = pairs % np.uint64(8 * len(self.bits))
        frequent = np.zeros(len(pairs) + 2, np.int8)  # at i: whether words i - 1 and i are such a pair
        frequent[1:-1] = self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & together
        words, edges = found.words(), np.diff(frequent)
        for start, stop in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
            yield words[start : stop + 1]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Pieces]]:
    """(lang, pieces) of about ``TEXT_BYTES`` of text at a time."""
    waiting, size = defaultdict(list), 0
    for part in slices(batches):
        for lang, text in zip(part.column(0).to_pylist(), pc.cast(part.column(1), pa.binary()).to_pylist()):
            if text:
                waiting[lang].append(text)
                size += len(text)
            if size >= TEXT_BYTES:
                yield from ((lang, Pieces(texts)) for lang, texts in waiting.items())
                waiting, size = defaultdict(list), 0
    yield from ((lang, Pieces(texts)) for lang, texts in waiting.items())


def count_pairs(docs: DataFrame) -> DataFrame:
    """(pair, n): how often pairs of neighbouring words with the same hash occur. ``docs`` has lang and text."""

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            pairs, n = np.unique(np.concatenate(waiting), return_counts=True)
            for start in range(0, len(pairs), 100_000):
                part = slice(start, start + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[part].view(np.int64)), pa.array(n[part])], ["pair", "n"])

        for lang, found in _pieces(batches):
            pairs, together = WordPairs(lang).of(found)
            waiting.append(pairs[together])
            size += len(waiting[-1])
            if size >= PENDING_PAIRS:
                yield from counted()
                waiting, size = [], 0
        if waiting:
            yield from counted()

    # Few pairs come twice from one task, so they are summed after the shuffle only.
    pairs = docs.select("lang", "text").mapInArrow(run, "pair bigint, n bigint").repartition("pair")
    return pairs.groupBy("pair").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, shortest: int, longest: int, stretches: Callable[[str], Callable] | None = None, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """(lang, phrase, words, count): how often each phrase of ``shortest`` to ``longest`` words occurs.

    ``docs`` has lang and text. ``stretches`` gives for a language the function that
    picks the stretches to count in from the pieces of texts; without it, all pieces count.
    Single words always count in all pieces.
    """

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)
        picks: dict[str, Callable] = {}
        for lang, found in _pieces(batches):
            if lang not in picks:
                picks[lang] = stretches(lang) if stretches else iter
            trie = tries[lang]
            if shortest == 1:
                trie.add_words(found)
            for words in picks[lang](found):
                trie.add(words, max(2, shortest), longest)
            sizes = {lang: trie.settle() for lang, trie in tries.items()}
            while sum(sizes.values()) >= trie_phrases:
                largest = max(sizes, key=sizes.get)
                del sizes[largest]
                yield from tries.pop(largest).runs(largest)
        for lang in sorted(tries):
            yield from tries[lang].runs(lang)

    runs = materialize(docs.select("lang", "text").mapInArrow(run, "lang string, phrase string, words int, count bigint"), "phrase-runs")
    return runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def pair_bits(pairs: DataFrame, bits: int = PAIR_BITS) -> bytes:
    """A bit array of fixed size in which the bit of every hash ``pair`` in ``pairs`` is set."""
    bit = F.col("pair").bitwiseAND(bits - 1) + 1
    parts = pairs.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("place"))
    array = bytearray(bits // 8)
    for row in parts.groupBy("part").agg(F.bitmap_construct_agg("place").alias("bits")).collect():
        start = (row.part - 1) * len(row.bits)
        array[start : start + len(row.bits)] = row.bits
    return bytes(array)


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, a) of all phrases of up to ``LONGEST`` words that occur ``least`` times, and (lang, n) of all words."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(pair_bits(count_pairs(docs).where(F.col("n") >= least)))
    counts = count_phrases(docs, 1, LONGEST, lambda lang: FrequentPairs(shared.value, lang).stretches)
    counts = materialize(counts.where((F.col("count") >= least) | (F.col("words") == 1)), "phrase-counts")
    sizes = counts.where("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    return materialize(counts.where(F.col("count") >= least).withColumnRenamed("count", "a"), "frequent-phrases"), sizes


def collocations(docs: DataFrame, least: int = 100, keep: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of each language that stick together most.

    ``a`` counts a phrase of 2 to 5 words, ``n`` all words of its language, and
    ``l`` and ``r`` the two parts of the phrase at the cut that explains it best:
    the one with the lowest score floor(1000 * a * n / (l * r)), the first of
    equals. Only phrases that occur ``least`` times are looked at, and none that
    always occurs within the same longer one. Each language has its first
    ``keep`` phrases by score, count and text.

    Documents without lang form the language "und"; those without text or words
    add nothing. Repeated rows count again, and other columns are not read.
    """
    found, sizes = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    longer = found.where("words > 2").select("lang", F.explode(F.array(F.slice(words, F.lit(1), F.col("words") - 1), F.slice(words, F.lit(2), F.col("words") - 1))).alias("_part"), "a")
    covered = longer.groupBy("lang", F.array_join("_part", " ").alias("phrase")).agg(F.max("a").alias("_longer"))
    open_ = found.where("words > 1").join(covered, ["lang", "phrase"], "left").where("_longer is null or _longer < a")

    cuts = open_.select("lang", "phrase", "a", "words", words.alias("_w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("_w", F.lit(1), F.col("k")), " ").alias("_left"), F.array_join(F.slice("_w", F.col("k") + 1, F.col("words")), " ").alias("_right"))
    counts = found.select("lang", F.col("phrase").alias("_left"), F.col("a").alias("l"))
    cuts = cuts.join(counts, ["lang", "_left"]).join(counts.withColumnsRenamed({"_left": "_right", "l": "r"}), ["lang", "_right"]).join(small_enough(sizes), "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    cuts = cuts.withColumns({"_over": exact["a"] * exact["n"] * F.lit(1000).cast("decimal(4,0)"), "_under": exact["l"] * exact["r"]}).withColumn("score", F.expr("_over div _under"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("_best"))
    best = best.select("lang", "phrase", "a", "_best.l", "_best.r", "n", "_best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
