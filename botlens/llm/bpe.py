"""Byte-pair encoding of whole texts into packed token ids, and decoding back to token strings.

The merges of a word are replayed with a priority queue of merge ranks over a
doubly linked list of symbols: the lowest rank is popped, its two symbols are
joined in place, and the two new neighbouring pairs are queued. Entries whose
symbols have changed since are stale and skipped, so a word of n symbols costs
O(n log n) however long it is.

White space always separates words, so a text is cut there first and each
piece and each word in it are remembered; natural text repeats its words, and
most come from that memory. Normalising and splitting follow the tokenizer
file. The file is read where the job starts and sent to the tasks, because the
executors may not see it; a vocabulary file has a fixed size.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from botlens.llm.text import memory_returned, slices
from botlens.session import use_small_batches

#: What the tokenizer's white-space rule splits at: Unicode White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: str.split also splits at these, which are no white space for the tokenizer.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Words, and pieces between white space, that a task remembers, and the most characters of one.
REMEMBERED = 200_000
LONGEST_REMEMBERED = 100


class Recent(dict):
    """Results of ``work`` for the keys met lately; forgetting one only costs the time to work it out again.

    When ``keep`` keys are held they become the older half, from which those
    still in use come back, so frequent keys are never worked out twice.
    """

    def __init__(self, work: Callable[[str], bytes], keep: int = REMEMBERED):
        super().__init__()
        self.work, self.keep, self.older = work, keep, {}

    def __missing__(self, key: str) -> bytes:
        found = self.older.get(key)
        if found is None:
            found = self.work(key)
            if len(key) > LONGEST_REMEMBERED:
                return found
        if len(self) >= self.keep:
            self.older = dict(self)
            self.clear()
        self[key] = found
        return found


class WordEncoder:
    """Encodes texts into token ids, packed as little-endian 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        library = Tokenizer.from_str(tokenizer_json)
        self.normalise = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.vocab = spec["model"]["vocab"]
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.ranks, self.joined = {}, []
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            self.ranks[self.vocab[left], self.vocab[right]] = rank
            self.joined.append(self.vocab[(left.removesuffix(self.suffix) if self.suffix else left) + right])
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = Recent(self.merge)
        self.pieces = Recent(self.encode_piece)

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of a piece of text without white space."""
        packed = []
        for part in self.special_pattern.split(piece) if self.special_pattern else [piece]:
            if part in self.special:
                packed.append(self.special[part].to_bytes(4, "little"))
            elif part:
                packed += [self.words[word] for word, _ in self.split(self.normalise(part))]
        return b"".join(packed)

    def merge(self, word: str) -> bytes:
        """Token ids of one word, by lowest merge rank first and leftmost first among equals."""
        ranks, joined = self.ranks, self.joined
        symbols = [self.vocab.get(c) for c in word[:-1]] + [self.vocab.get(word[-1:] + self.suffix)]
        symbols = [s for s in symbols if s is not None]
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        queue = [(ranks[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            rank, at = heapq.heappop(queue)
            right = after[at]
            if right < 0 or ranks.get((symbols[at], symbols[right])) != rank:
                continue  # stale: one of the two symbols has been joined since
            symbols[at], symbols[right] = joined[rank], None
            following = after[at] = after[right]
            if following >= 0:
                before[following] = at
                if (found := ranks.get((symbols[at], symbols[following]))) is not None:
                    heapq.heappush(queue, (found, at))
            previous = before[at]
            if previous >= 0 and (found := ranks.get((symbols[previous], symbols[at]))) is not None:
                heapq.heappush(queue, (found, previous))
        return array("I", [s for s in symbols if s is not None]).tobytes()

    def encode(self, text: str) -> bytes:
        pieces = WHITE_SPACE.split(text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))


def token_strings(tokenizer_json: str) -> dict[int, str]:
    """Token id -> its vocabulary string."""
    spec = json.loads(tokenizer_json)
    strings = {i: s for s, i in spec["model"]["vocab"].items()}
    return strings | {token["id"]: token["content"] for token in spec["added_tokens"]}


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tokens): each text's token ids, packed as little-endian 32-bit integers.

    One row per input row, repeated ids included. A null text counts as empty
    and has no tokens. Other columns are not read.
    """
    use_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for part in slices(batches):
            tokens = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    return rows.mapInArrow(run, "doc_id bigint, tokens binary")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, tokens, decoded): the vocabulary strings of the tokens, joined by single spaces.

    A null or empty token list decodes to an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = token_strings(shared.value)
        for part in slices(batches):
            texts = [
                " ".join(map(strings.__getitem__, memoryview(tokens or b"").cast("I")))
                for tokens in part.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "tokens", "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id bigint, tokens binary, decoded string")
