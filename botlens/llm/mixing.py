"""Mix the sources of a corpus to target weights.

The mix is dealt out in blocks of equally many words. Sainte-Lague
apportionment gives each block to the highest quotient, first among the
sources by their targets, then among the shards of each source by their sizes,
so every shard gets a whole number of blocks. A shard reads its documents in a
seeded order, round and round, until its blocks are full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A document is used this many times at most.
MOST_REPEATS = 3
#: Most words in a block; small corpora have smaller blocks, down to one word.
BLOCK_WORDS = 64
#: Documents in a shard, about.
SHARD_DOCS = 1000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def targets(sources: DataFrame) -> DataFrame:
    """``sources`` (source, source_size) with each source's ``target`` of words.

    Sources in code point order, null last, weigh 1, 2, 3, 1, ... and share all
    words by weight. None gets more than ``MOST_REPEATS`` times its own size;
    what it cannot take goes to the others, by weight again.
    """
    ranked = sources.withColumn(
        "_weight", (F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1
    ).withColumn("_most", MOST_REPEATS * F.col("source_size"))
    # By rising room for a unit of weight, a source is full before those after it. What is left then, for each unit
    # of weight that is left, rises up to the first source that does not fill up: the level of all the open ones.
    everything = Window.partitionBy(F.lit(1))
    filling = everything.orderBy(F.col("_most") / F.col("_weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))
    levels = ranked.withColumn("_level", left / weight_left)
    target = F.least(F.col("_most").cast("double"), F.max("_level").over(everything) * F.col("_weight"))
    return levels.select("source", "source_size", "docs", target.alias("target"))


def apportion(parties: DataFrame, house: list[str], order: list[str], votes: str, seats: str) -> DataFrame:
    """``parties`` with ``won``: the whole number of seats each party of a house gets by Sainte-Lague.

    Seats go to the highest of the quotients votes / 1, votes / 3, votes / 5, ...;
    ties go by ``order``. Rounding each party's exact share is the right result
    for a nearby number of seats; from there the missing seats are added, or the
    surplus taken back, by the same quotients. A party can gain or lose one seat
    more than its share of the difference, so few quotients are looked at.
    """
    whole = Window.partitionBy(*house)
    votes_all, seats_all = F.sum(votes).over(whole), F.col(seats)
    share = F.when(votes_all > 0, F.col(votes) / votes_all * seats_all).otherwise(0.0)
    start = parties.withColumn("_start", F.floor(share + 0.5))
    start = start.withColumn("_missing", seats_all - F.sum("_start").over(whole)).withColumn(
        "_tried",
        F.when(
            (F.col("_missing") != 0) & (votes_all > 0),
            F.ceil(F.col(votes) / votes_all * (F.abs("_missing") + F.count(F.lit(1)).over(whole))) + 1,
        ).otherwise(0),
    )
    step = F.signum("_missing").cast("bigint")
    seat = F.when(step > 0, F.col("_start") + F.col("_step")).otherwise(F.col("_start") - F.col("_step") + 1)
    tried = (
        start.where("_tried > 0")
        .select(*house, *[c for c in order if c not in house], votes, "_start", "_missing", F.explode(F.sequence(F.lit(1).cast("bigint"), "_tried")).alias("_step"))
        .withColumn("_seat", seat)
        .where(F.col("_seat") > 0)
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") - 1))
    )
    best = whole.orderBy(-step * F.col("_quotient"), *[F.asc_nulls_last(c) for c in order])
    changed = (
        tried.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") <= F.abs("_missing"))
        .withColumn("_by", step)
        .groupBy(*[F.col(c).alias(f"_own_{c}") for c in order])
        .agg(F.sum("_by").alias("_change"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"_own_{c}")) for c in order]
    won = (F.col("_start") + F.coalesce("_change", F.lit(0))).cast("bigint").alias("won")
    return start.join(changed, same, "left").select(*parties.columns, won)


def mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of each document the mix takes.

    ``taken`` counts repeats and is at most ``MOST_REPEATS`` times ``size``. A
    null text has size 0, and a null source is a source of its own. The order
    of documents, and so the result, depends on doc_id and ``seed`` only;
    repeated rows are documents of their own. Other columns are not read.
    """
    return mix_sizes(sizes(docs), seed)


def sizes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count("text").alias("size"))


def mix_sizes(sized: DataFrame, seed: int = 1) -> DataFrame:
    """``mix`` for documents whose sizes are known: (doc_id, source, size)."""
    sized = materialize(sized, "mix-sizes")
    sources = materialize(
        targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))), "mix-sources"
    )
    words, number = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count(F.lit(1))).first()
    block = max(1, min(BLOCK_WORDS, words // (1000 * max(1, number))))
    quotas = apportion(
        sources.withColumn("_house", F.lit(1)).withColumn("_seats", F.lit(round(words / block))), ["_house"], ["source"], "target", "_seats"
    ).select(F.col("source").alias("_source"), "source_size", "target", F.col("won").alias("quota"), F.ceil(F.col("docs") / SHARD_DOCS).alias("_shards"))

    placed = sized.join(quotas, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_shards")))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("quota"))
    dealt = apportion(shards, ["source"], ["source", "shard"], "shard_size", "quota").select(
        F.col("source").alias("_source"),
        F.col("shard").alias("_shard"),
        "shard_size",
        F.least(F.col("won") * block, MOST_REPEATS * F.col("shard_size")).alias("words"),
    )
    reading = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    read = placed.withColumn("_before", F.sum("size").over(reading.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    read = read.join(dealt, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    last = F.col("words") - rounds * F.col("shard_size") - F.col("_before")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(last, F.col("size")))
    return read.select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The documents of the mix, whole and with the columns of ``docs``.

    A document comes as often as the mix takes its words, rounded to whole
    copies: one of which less than half is taken is left out. Documents without
    words are never taken. Rows that share a doc_id count as the largest of them
    in the mix and then come equally often, and rows without doc_id, which the
    mix cannot tell apart, come once each.
    """
    largest = sizes(docs).where("doc_id is not null").groupBy("doc_id").agg(F.max(F.struct("size", "source")).alias("_most"))
    taken = mix_sizes(largest.select("doc_id", "_most.source", "_most.size"), seed).where("taken > 0")
    copies = taken.select("doc_id", F.floor(F.col("taken") / F.col("size") + 0.5).alias("copies"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.struct(*[docs[c] for c in docs.columns]).alias("doc")).join(copies, "doc_id", "left")
    times = F.when(F.col("doc_id").isNull(), 1).otherwise(F.coalesce("copies", F.lit(0)))
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("doc.*")
