"""Quality filter: how surprising a text is to an n-gram model of trusted text in its language.

The model is an interpolated modified Kneser-Ney model over the bytes of a text,
one for each language. Words are set apart by one space, and a word that only
repeats the word before it becomes a single mark: n-grams do not reach back far
enough to notice repetition by themselves. Eight marks take turns, so that one
long run in a trusted text does not make all others look usual.

Counts of the trusted texts are summed over all tasks and stay spread over them.
Documents are read in blocks of neighbouring rows. A block asks for the different
n-grams it holds, joins of the sharded counts answer with their probabilities,
and the answers meet the block's texts again for each document's perplexity.

By chance alone short texts stray further from the usual perplexity of their
language than long ones, so a document's distance from it is measured in the
spread to expect at its length. A document is rejected when that distance is
beyond the ``QUANTILE`` of trusted texts of its language that the model has not
counted: one in ``CALIBRATING`` is set aside for that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botlens.llm.blocks import packed as _packed
from botlens.llm.blocks import unpacked
from botlens.llm.sizes import small_enough
from botlens.llm.text import memory_returned, slices
from botlens.session import materialize, use_small_batches

#: Bytes of an n-gram. Its language is a number above them in the same integer.
ORDER = 5
GRAM_BITS = 8 * ORDER
#: Share of the trusted texts of a language that the filter keeps.
QUANTILE = 0.995
#: One trusted text in so many, by a hash of doc_id, sets the limits instead of being counted.
CALIBRATING = 3
#: From about this many bytes on, texts differ by their content rather than by chance.
LONG_TEXT = 2000
#: Trusted texts at which a language's own limit weighs as much as that of all languages.
PRIOR_TEXTS = 50
#: Neighbouring rows that are scored by one task.
BLOCK_ROWS = 8192
#: n-grams collected before they are counted.
PENDING = 2_000_000

#: Marks for repeated words; they take turns by the word's place in the text.
REPEATED = [bytes([mark]) for mark in range(1, 9)]


def ngrams(text: str | None, tongue: int = 0) -> np.ndarray:
    """The n-grams of a text, each packed into one integer, from before its first byte to after its last."""
    found = (text or "").encode().split()
    spaced = [REPEATED[at % 8] if word == last else b" " + word for at, (last, word) in enumerate(zip([None, *found], found))]
    data = b"".join(spaced)
    codes = np.frombuffer(bytes(ORDER - 1) + data + bytes(1), np.uint8).astype(np.int64)
    packed = np.full(len(codes) - ORDER + 1, tongue, np.int64)
    for at in range(ORDER):
        packed = packed << 8 | codes[at : at + len(packed)]
    return packed


def block_counts(docs: DataFrame) -> DataFrame:
    """(block, gram, n): the n-grams of each block of ``docs`` (block, tongue, text), whose rows follow each other."""

    @memory_returned
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, total, size, current = [], None, 0, None

        def counted() -> tuple[np.ndarray, np.ndarray] | None:
            if not waiting:
                return total
            grams, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            if total is not None:
                grams, n = (np.concatenate(pair) for pair in zip(total, (grams, n)))
                order = np.argsort(grams, kind="stable")
                grams = grams[order]
                starts = np.flatnonzero(np.diff(grams, prepend=-1))
                grams, n = grams[starts], np.add.reduceat(n[order], starts)
            return grams, n

        def finished(columns: tuple[np.ndarray, np.ndarray] | None) -> Iterator[pa.RecordBatch]:
            for start in range(0, len(columns[0]) if columns else 0, 100_000):
                part = [pa.array(c[start : start + 100_000]) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part[0]), current)), *part], ["block", "gram", "n"])

        for part in slices(batches):
            for block, tongue, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                if block != current:
                    yield from finished(counted())
                    total, current, size = None, block, 0
                waiting.append(ngrams(text, tongue))
                size += len(waiting[-1])
                if size > PENDING:
                    total, size = counted(), 0
        yield from finished(counted())

    return docs.select("block", "tongue", "text").mapInArrow(run, "block bigint, gram bigint, n bigint")


def _tail(order: int) -> Column:
    """The last ``order`` bytes of an n-gram, with its language."""
    return F.col("gram").bitwiseAND(-1 << GRAM_BITS | (1 << 8 * order) - 1)


def _context() -> Column:
    """An n-gram without its last byte, with its language."""
    return F.shiftright(F.col("gram").bitwiseAND((1 << GRAM_BITS) - 1), 8).bitwiseOR(F.col("gram").bitwiseAND(-1 << GRAM_BITS))


def _discounted(counts: DataFrame) -> DataFrame:
    """``counts`` (gram, n) with what is taken off each, from how many n-grams of its language occur once to four times."""
    tongue = F.shiftright("gram", GRAM_BITS)
    of = [F.count(F.when(F.col("n") == i, 1)).alias(f"_{i}") for i in range(1, 5)]
    known = counts.groupBy(tongue.alias("_tongue")).agg(*of)
    ratio = F.col("_1") / F.greatest(F.lit(1), F.col("_1") + 2 * F.col("_2"))
    off = [
        F.least(F.lit(float(i)), F.greatest(F.lit(0.1), i - (i + 1) * ratio * F.col(f"_{i + 1}") / F.greatest(F.lit(1), F.col(f"_{i}"))))
        for i in (1, 2, 3)
    ]
    joined = counts.join(F.broadcast(known), tongue == F.col("_tongue"))
    return joined.select("gram", "n", F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2]).alias("off"))


def kneser_ney(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """(gram, log_p): log10 probability of the last byte after the others, for each different ``gram`` of ``asked``.

    ``counts`` (gram, n) has the n-grams of the trusted texts.
    """
    wanted = {ORDER: asked.select("gram")}
    tables = {ORDER: materialize(_discounted(counts), "quality-counts")}
    for order in range(ORDER - 1, 0, -1):  # shorter n-grams count the different bytes seen before them
        # written, because every shorter order needs them again
        wanted[order] = materialize(wanted[order + 1].select(_tail(order).alias("gram")).distinct(), "quality-wanted")
        shorter = tables[order + 1].groupBy(_tail(order).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        tables[order] = materialize(_discounted(shorter), "quality-counts")
    p = None
    for order in range(1, ORDER + 1):
        after = tables[order].groupBy(_context().alias("_context")).agg(F.sum("n").alias("_all"), F.sum("off").alias("_off"))
        joined = wanted[order].join(tables[order], "gram", "left").withColumn("_context", _context()).join(after, "_context", "left")
        if p is None:
            joined = joined.withColumn("_short", F.lit(1 / 256))
        else:
            joined = joined.withColumn("_tail", _tail(order - 1)).join(p.select(F.col("gram").alias("_tail"), F.col("p").alias("_short")), "_tail")
        own = F.coalesce((F.col("n") - F.col("off")) / F.col("_all"), F.lit(0.0))
        p = joined.select("gram", (own + F.coalesce(F.col("_off") / F.col("_all"), F.lit(1.0)) * F.col("_short")).alias("p"))
    return p.select("gram", F.log10("p").alias("log_p"))


def surprisals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """(doc_id, lang, tongue, symbols, surprisal) for ``docs`` (block, tongue, text, doc_id, lang).

    The number of n-grams of each document and their summed -log10 probability.
    """
    # One row for each different n-gram, with the blocks that ask for it: requests are shuffled only once.
    requests = block_counts(docs).select("block", "gram").repartition("gram")
    asked = materialize(requests.groupBy("gram").agg(F.collect_list("block").alias("blocks")), "quality-requests")
    values = kneser_ney(counts, asked)
    answers = asked.join(values, "gram").select(F.explode("blocks").alias("block"), "gram", F.col("log_p").cast("float").alias("log_p"))
    schema = "doc_id bigint, lang string, tongue bigint, symbols bigint, surprisal double"

    def run(texts: pa.Table, answered: pa.Table) -> pa.Table:
        known = pa.concat_tables([part.select(["gram", "log_p"]) for part in unpacked(answered)])
        order = np.argsort(known.column("gram").to_numpy())
        grams = known.column("gram").to_numpy()[order]
        log_p = known.column("log_p").to_numpy()[order]
        parts = []
        for part in unpacked(texts):
            symbols, surprisal = [], []
            for tongue, text in zip(part.column("tongue").to_pylist(), part.column("text").to_pylist()):
                found = np.sort(ngrams(text, tongue))  # neighbours are looked up faster
                at = np.searchsorted(grams, found)
                symbols.append(len(found))
                surprisal.append(-float(log_p[at].sum(dtype=np.float64)))
            kept = [part.column(c).combine_chunks() for c in ("doc_id", "lang", "tongue")]
            parts.append(pa.table([*kept, pa.array(symbols, pa.int64()), pa.array(surprisal, pa.float64())], names=["doc_id", "lang", "tongue", "symbols", "surprisal"]))
        return pa.concat_tables(parts)

    answered = _packed(answers, sort=["block", "gram"])
    return _packed(docs).groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(run, schema)


def _in_blocks(docs: DataFrame) -> DataFrame:
    """(block, doc_id, lang, text): the rows with the number of their block, the same whenever they are read."""
    columns = [F.col("doc_id").cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")]
    block = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS)).alias("block")
    try:
        return docs.select(block, *columns)
    except AnalysisException:  # not read from files: write them, so that rows have a place
        return materialize(docs.select(*columns), "quality-texts").select(block, "doc_id", "lang", "text")


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept) for every row of ``docs``.

    ``trusted`` has the doc_id of documents known to be good. A document is kept
    when its perplexity is at most the threshold for its language and length; a
    null language is a language of its own. Documents in languages without any
    trusted text cannot be judged: they are kept, and have no perplexity. Null
    texts count as empty. Rows that repeat a doc_id are judged each by itself,
    and so are rows without doc_id.
    """
    use_small_batches(docs.sparkSession)
    rows = _in_blocks(docs)
    good = small_enough(trusted.select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct())
    set_aside = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATING)) == 0
    learned = rows.join(good.where(~set_aside), "doc_id", "left_semi")
    names = sorted((r.lang for r in learned.select("lang").distinct().collect()), key=lambda name: (name is not None, name))
    tongues = docs.sparkSession.createDataFrame(list(enumerate(names)), "tongue bigint, _lang string")

    def numbered(table: DataFrame) -> DataFrame:
        joined = table.join(F.broadcast(tongues), F.col("lang").eqNullSafe(F.col("_lang")), "left")
        return joined.select("block", "tongue", "text", "doc_id", "lang")

    counts = block_counts(numbered(learned).withColumn("block", F.lit(0).cast("bigint"))).groupBy("gram").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "quality-counts")
    known = numbered(rows)
    scored = materialize(surprisals(known.where("tongue is not null"), counts), "quality-scores")

    mean = F.col("surprisal") / F.col("symbols")
    spread = F.sqrt(1 / F.col("symbols") + F.lit(1 / LONG_TEXT))
    sample = scored.join(good.where(set_aside), "doc_id", "left_semi")
    middle = F.broadcast(sample.groupBy("tongue").agg(F.percentile_approx(mean, 0.5, F.lit(10_000)).alias("_middle")))
    distance = (mean - F.col("_middle")) / spread
    strays = materialize(sample.join(middle, "tongue").select("tongue", "_middle", distance.alias("_distance")), "quality-strays")
    limit = F.percentile_approx("_distance", QUANTILE, F.lit(10_000))
    overall, centre = strays.agg(F.coalesce(limit, F.lit(0.0)), F.coalesce(F.max("_middle"), F.lit(8.0))).first()
    limits = strays.groupBy("tongue").agg(F.first("_middle").alias("_middle"), limit.alias("_own"), F.count(F.lit(1)).alias("_n"))
    limits = limits.select("tongue", "_middle", ((F.col("_own") * F.col("_n") + overall * PRIOR_TEXTS) / (F.col("_n") + PRIOR_TEXTS)).alias("_limit"))
    highest = F.coalesce("_middle", F.lit(centre)) + F.coalesce("_limit", F.lit(overall)) * spread
    judged = scored.join(F.broadcast(limits), "tongue", "left").select(
        "doc_id", "lang", F.pow(F.lit(10.0), mean).alias("perplexity"), F.pow(F.lit(10.0), highest).alias("threshold"), (mean <= highest).alias("kept")
    )
    nothing = F.lit(None).cast("double")
    unknown = known.where("tongue is null").select("doc_id", "lang", nothing.alias("perplexity"), nothing.alias("threshold"), F.lit(True).alias("kept"))
    return judged.unionByName(unknown)
