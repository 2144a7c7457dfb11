"""The n-gram model against plain formulas, and the filter on held-out labelled documents."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from botlens.llm import quality

ORDER = quality.ORDER


def plain_model(texts):
    """log10 P(last byte | others) of an n-gram, worked out from the definition on byte strings."""
    tables = {ORDER: Counter(g for text in texts for g in spelled(text))}
    for order in range(ORDER - 1, 0, -1):
        tables[order] = Counter(g[1:] for g in tables[order + 1])
    offs, after = {}, {}
    for order, table in tables.items():
        of = [sum(n == i for n in table.values()) for i in range(1, 5)]
        ratio = of[0] / max(1, of[0] + 2 * of[1])
        offs[order] = [min(i, max(0.1, i - (i + 1) * ratio * of[i] / max(1, of[i - 1]))) for i in (1, 2, 3)]
        for gram, n in table.items():
            after.setdefault(gram[:-1], []).append(n)

    def p(gram):
        if not gram:
            return 1 / 256
        off, followers, n = offs[len(gram)], after.get(gram[:-1]), tables[len(gram)].get(gram, 0)
        if not followers:
            return p(gram[1:])
        own = n - off[min(n, 3) - 1] if n else 0
        return (own + sum(off[min(f, 3) - 1] for f in followers) * p(gram[1:])) / sum(followers)

    return lambda gram: np.log10(p(gram))


def spelled(text):
    return [int(g).to_bytes(ORDER, "big") for g in quality.ngrams(text)]


def test_perplexities_equal_a_plain_model_of_each_language(spark):
    rng = random.Random(4)
    texts = {n: " ".join("".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(rng.randint(1, 60))) for n in range(120)}
    texts |= {120: "", 121: None, 122: "never seen 漢字", 123: "ab ab ab ab"}
    langs = {n: ["x", None][n % 2] for n in texts}
    docs = spark.createDataFrame([(n, text, langs[n]) for n, text in texts.items()], "doc_id bigint, text string, lang string")
    trusted = spark.range(100).withColumnRenamed("id", "doc_id")
    counted = {r.doc_id for r in trusted.where(F.pmod(F.xxhash64("doc_id"), F.lit(quality.CALIBRATING)) != 0).collect()}
    models = {lang: plain_model([texts[n] for n in counted if langs[n] == lang]) for lang in ("x", None)}
    rows = quality.judge(docs, trusted).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = -np.mean([models[row.lang](gram) for gram in spelled(texts[row.doc_id])])
        assert np.log10(row.perplexity) == pytest.approx(expected, rel=1e-4)


def test_rejects_junk_and_keeps_good_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    judged = quality.judge(docs, labels.where((F.col("quality") == 1) & ~held_out))
    assert judged.count() == docs.count()
    got = {tuple(r)[:2]: r["count"] for r in judged.join(labels.where(held_out), "doc_id").groupBy("quality", "kept").count().collect()}
    good, junk = (got.get((q, True), 0) / (got.get((q, True), 0) + got.get((q, False), 0)) for q in (1, 0))
    assert good >= 0.99 and junk <= 0.05


def test_odd_rows(spark, documents):
    nobody = spark.createDataFrame([], "doc_id bigint")
    assert quality.judge(documents(), nobody).count() == 0
    docs = documents((1, None), (2, ""), (3, "x" * 50_000), (None, "text"), (4, "again"), (4, "again"))
    assert [r.kept for r in quality.judge(docs, nobody).collect()] == [True] * 6
    some = spark.createDataFrame([(4,), (None,), (9,)], "doc_id bigint")
    clashing = docs.withColumn("block", F.lit("a")).withColumn("tongue", F.lit("b"))
    assert quality.judge(clashing, some).count() == 6


def test_rows_of_a_block_are_packed_together(spark):
    rows = spark.range(20_000, numPartitions=1).select((F.col("id") % 4).alias("block"), (-F.col("id")).alias("gram"))
    packed = quality._packed(rows, sort=["block", "gram"]).collect()
    assert sorted(r.block for r in packed) == [0, 1, 2, 3]
    assert sum(len(r.rows) for r in packed) < 20_000 * 4
    for block, value in packed:
        table = pa.ipc.open_stream(bytes(value)).read_all()
        assert set(table.column("block").to_pylist()) == {block}
        assert table.column("gram").to_pylist() == [-n for n in range(19_996 + block, -1, -4)]


def test_shorter_ngrams_are_worked_out_once(spark, capsys):
    grams = spark.range(1000).select(F.col("id").alias("gram"))
    quality.kneser_ney(grams.withColumn("n", F.lit(1).cast("bigint")), grams).explain()
    assert 0 < capsys.readouterr().out.count("HashAggregate") <= 2 * quality.ORDER
