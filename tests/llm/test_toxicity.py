"""Accuracy on labelled documents that the model has not seen, and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from botlens.llm import toxicity


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = toxicity.fit(*toxicity.sample(docs, labels.where(~held_out)))
    scored = toxicity.score(docs.join(labels.where(held_out), "doc_id", "left_semi"), model).join(labels, "doc_id")
    found = {r.toxic: r.caught for r in scored.groupBy("toxic").agg(F.avg((F.col("score") >= 0.5).cast("int")).alias("caught")).collect()}
    assert found[1] >= 0.7 and found[0] <= 0.01


def test_odd_rows(documents):
    # Made up for the test.
    model = toxicity.fit([f"w{i} horrible x{i}" for i in range(30)], [f"w{i} nice x{i}" for i in range(30)])
    rows = toxicity.score(documents(None, "", "so horrible", "so nice", "x" * 100_000), model).collect()
    assert [r.score >= 0.5 for r in sorted(rows)] == [False, False, True, False, False]
    nothing = toxicity.fit([], ["a"])
    assert toxicity.score(documents("horrible"), nothing).first().score < 0.5
    assert toxicity.score(documents(), model).count() == 0
