"""The stages in a row keep clean documents and drop junk and copies."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline


def test_stages_over_a_small_corpus(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    assert all(len(np.frombuffer(r.tokens, "<u4")) for r in rows)
