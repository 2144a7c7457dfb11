"""Language-model scores: the probability of each text under a byte model learned from the corpus.

The model is prediction by partial matching. A trie of byte contexts, up to
``ORDER`` bytes long, counts what followed them in the training texts. A byte is
predicted from the longest context known; if it never followed there, the model
escapes to the next shorter context, where the bytes already ruled out no longer
take part (symbol exclusion). The escape estimate gives half of each different
follower's first occurrence to the unseen (method D).

The trie is a table of n-grams, and the probability of a byte depends on the
last ``ORDER`` + 1 bytes only, so each different n-gram is worked out once, by
joins of the counts. Nothing is sent whole to a task: documents are read in
blocks of neighbouring rows, every block asks once for the n-grams and words it
holds, and gets their figures back beside its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botlens.llm.blocks import packed, unpacked
from botlens.llm.text import memory_returned, mix, slices, words
from botlens.session import materialize, use_small_batches

ORDER = 5
#: Neighbouring rows that are scored by one task.
BLOCK_ROWS = 8192
#: n-grams collected before they are counted.
PENDING = 2_000_000
END = b"\n"


def stream(tokens: list[bytes]) -> bytes:
    """The bytes the model codes: each word and a space, then an end mark. No other words give the same bytes."""
    return b" ".join([*tokens, END])


def ngrams(data: bytes) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it in one integer; before the text there are end marks."""
    codes = np.frombuffer(END * ORDER + data, np.uint8).astype(np.int64)
    grams = np.zeros(len(data), np.int64)
    for at in range(ORDER + 1):
        grams <<= 8
        grams |= codes[at : at + len(data)]
    return grams


#: Each byte as a 64-bit number, and the multiplier of each place in a word.
LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
PLACES = np.multiply.accumulate(np.full(1024, 0x9E3779B97F4A7C15, np.uint64))


def word_keys(data: bytes) -> np.ndarray:
    """Keys of the words in a ``stream``, hashed all at once: negative, where those of n-grams are not."""
    codes = np.frombuffer(data, np.uint8)[: -len(END)]
    ends = np.flatnonzero(codes == ord(" "))
    if not len(ends):
        return np.zeros(0, np.int64)
    starts = np.concatenate([[0], ends[:-1] + 1])
    lengths = ends + 1 - starts
    longest = lengths.max()
    places = PLACES if longest <= len(PLACES) else np.multiply.accumulate(np.full(longest, PLACES[0]))
    sums = np.add.reduceat(LETTERS[codes] * places[np.arange(len(codes)) - np.repeat(starts, lengths)], starts)
    return -1 - (mix(sums) >> np.uint64(1)).astype(np.int64)


class Places:
    """Finds where integers are in ``keys``, which are sorted and distinct.

    A table of hashes knows the place of most keys; the others, whose slot in it
    went to another key, are searched for.
    """

    def __init__(self, keys: np.ndarray):
        bits = (2 * len(keys)).bit_length()
        self.keys, self.shift = keys, np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, np.int64)
        self.table[self.slots(keys)] = np.arange(len(keys))

    def slots(self, values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * PLACES[0] >> self.shift).view(np.int64)

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each value; of values that are no keys, any place."""
        at = self.table[self.slots(wanted)]
        others = np.flatnonzero(self.keys[at] != wanted)
        at[others] = np.minimum(np.searchsorted(self.keys, wanted[others]), len(self.keys) - 1)
        return at


def _located(spark: SparkSession, path: str) -> DataFrame:
    docs = spark.read.schema("doc_id bigint, text string").parquet(path)
    place = F.floor(F.col("_metadata.row_index") / BLOCK_ROWS)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(True))
    return docs.select(F.xxhash64("_metadata.file_path", place).alias("block"), "doc_id", "text", held_out.alias("held_out"))


def _added(one: tuple[np.ndarray, ...] | None, other: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """Counts of distinct keys, summed where a key is in both: (keys, learned, seen)."""
    if one is None:
        return other
    keys, learned, seen = (np.concatenate(pair) for pair in zip(one, other))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(learned[order], starts), np.add.reduceat(seen[order], starts)


def corpus_keys(docs: DataFrame) -> DataFrame:
    """(block, key, learned, seen): n-grams and words of each block, with their counts in training texts and in all."""

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list[np.ndarray]] = {True: [], False: []}
        counts, current, size = None, None, 0

        def counted() -> tuple[np.ndarray, ...] | None:
            total = counts
            for held_out, parts in waiting.items():
                if parts:
                    keys, n = np.unique(np.concatenate(parts), return_counts=True)
                    total = _added(total, (keys, np.zeros_like(n) if held_out else n, n))
                    parts.clear()
            return total

        def finished(block: int, columns: tuple[np.ndarray, ...] | None) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(columns[0]) if columns else 0, 100_000):
                part = [pa.array(c[start : start + 100_000]) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part[0]), block)), *part], ["block", "key", "learned", "seen"])

        for part in slices(batches):  # rows of a block follow each other, so one block at a time is held
            for block, text, held_out in zip(*(part.column(i).to_pylist() for i in (0, 2, 3))):
                if block != current:
                    yield from finished(current, counted())
                    counts, current, size = None, block, 0
                data = stream(words(text))
                waiting[held_out] += [ngrams(data), word_keys(data)]
                size += len(waiting[held_out][-2])
                if size > PENDING:
                    counts, size = counted(), 0
        yield from finished(current, counted())

    return docs.mapInArrow(run, "block bigint, key bigint, learned bigint, seen bigint")


def _last(gram: str, size: int) -> Column:
    """The last ``size`` bytes of a packed n-gram."""
    return F.col(gram).bitwiseAND((1 << 8 * size) - 1)


def code_lengths(grams: DataFrame) -> DataFrame:
    """(key, value): log10 probability of each n-gram's last byte after the others, from ``grams`` (key, learned)."""
    counts = {ORDER: grams.where("learned > 0").select(F.col("key").alias("gram"), F.col("learned").alias("n"))}
    for order in range(ORDER - 1, -1, -1):
        counts[order] = materialize(counts[order + 1].groupBy(_last("gram", order + 1).alias("gram")).agg(F.sum("n").alias("n")), f"contexts-{order}")
    contexts = {}
    for order in range(ORDER + 1):
        # beside the count and number of followers: how often these same followers come after the next shorter context
        table = counts[order].withColumn("context", F.shiftright("gram", 8))
        if order:
            shorter = counts[order - 1].select(F.col("gram").alias("_short"), F.col("n").alias("_n"))
            table = table.withColumn("_short", _last("gram", order)).join(shorter, "_short")
        else:
            table = table.withColumn("_n", F.lit(0))
        contexts[order] = table.groupBy("context").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds"), F.sum("_n").alias("below"))

    known = counts[ORDER].withColumn("context", F.shiftright("gram", 8)).join(contexts[ORDER], "context")
    known = known.select(F.col("gram").alias("key"), F.log10((2 * F.col("n") - 1) / (2 * F.col("all"))).alias("value"))
    # The rest escape from context to context. out and out_kinds: count and number of the bytes ruled out so far.
    rest = grams.where("learned = 0").select("key", F.lit(0.0).alias("value"), F.lit(False).alias("done"), F.lit(0).cast("bigint").alias("out"), F.lit(0).cast("bigint").alias("out_kinds"))
    for order in range(ORDER, -1, -1):
        rest = rest.withColumn("gram", _last("key", order + 1)).withColumn("context", F.shiftright("gram", 8))
        rest = rest.join(contexts[order], "context", "left").join(counts[order], "gram", "left")
        left, kinds = F.col("all") - F.col("out"), F.col("kinds") - F.col("out_kinds")
        step = F.when(F.col("done") | F.col("all").isNull() | (left <= 0), 0.0)
        step = step.when(F.col("n").isNotNull(), F.log10((2 * F.col("n") - 1) / (2 * left))).otherwise(F.log10(kinds / (2 * left)))
        rest = rest.select(
            "key",
            (F.col("value") + step).alias("value"),
            (F.col("done") | F.col("n").isNotNull()).alias("done"),
            F.coalesce("below", "out").alias("out"),
            F.coalesce("kinds", "out_kinds").alias("out_kinds"),
        )
    unseen = F.when(F.col("done"), 0.0).otherwise(-F.log10(256 - F.col("out_kinds")))
    return known.unionByName(rest.select("key", (F.col("value") + unseen).alias("value")))


def score(spark: SparkSession, path: str) -> DataFrame:
    """Scores of every row of the documents at ``path``.

    (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score): the
    log10 probabilities of the text under single-word frequencies and under the
    byte model. Both learn from the documents whose crc32 of doc_id leaves a
    remainder other than 1 by 5; the others are held out, and so are rows
    without doc_id. A null text counts as empty: its only token is the end.
    """
    use_small_batches(spark)
    docs = _located(spark, path)
    # One row for each different n-gram and word, with the blocks that ask for it: texts are cut up and requests shuffled only once.
    requests = corpus_keys(docs).repartition("key").groupBy("key")
    table = materialize(requests.agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen"), F.collect_list("block").alias("blocks")), "corpus-keys")
    texts = docs.where("not held_out").count()
    total, kinds = table.where("key < 0").agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count(F.when(F.col("learned") > 0, 1))).first()
    total, kinds = total + texts, kinds + (texts > 0)

    # A word that occurs once in all is in training exactly if its document is: no need to send it back.
    frequencies = table.where("key < 0 and seen > 1").select("key", F.col("learned").cast("double").alias("value"))
    values = materialize(frequencies.unionByName(code_lengths(table.where("key >= 0"))), "corpus-values")
    answers = table.select("key", "blocks").join(values, "key").select(F.explode("blocks").alias("block"), "key", "value")
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def run(texts_: pa.Table, answers_: pa.Table) -> pa.Table:
        answered = pa.concat_tables([part.select(["key", "value"]) for part in unpacked(answers_)])
        order = np.argsort(answered.column("key").to_numpy())
        keys = answered.column("key").to_numpy()[order]
        figures = answered.column("value").to_numpy()[order]
        places, rows = Places(keys), []
        for part in unpacked(texts_):
            for doc_id, text, held_out in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "held_out"))):
                data = stream(words(text))
                grams = ngrams(data)
                at = places.of(grams)
                if (keys[at] != grams).any():
                    raise RuntimeError("documents changed while they were being scored")
                wanted = word_keys(data)
                place = places.of(wanted)
                counts = np.where(keys[place] == wanted, figures[place], float(not held_out))
                counts = np.append(counts, texts)
                base = np.log10((counts + 0.5) / (total + 0.5 * (kinds + 1))).sum()
                rows.append((doc_id, held_out, len(counts), int((counts > 0).sum()), total, float(base), float(figures[at].sum())))
        return pa.table([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)] if rows else [pa.array([], t.type) for t in schema], names=schema.names)

    answered = packed(answers, sort=["block", "key"])
    return packed(docs).groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        run, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
