"""Exact deduplication against a plain grouping of whole texts, also with clashing digests and growing input."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from botlens.llm import exact_duplicates as exact

# Made up for the test.
TEXTS = ["", None, " ", "a", "A", "a ", "long " * 3000, "é", "é"] + [f"copy {i % 7}" for i in range(60)]


def grouped(texts):
    groups = defaultdict(list)
    for number, text in texts:
        groups[text or ""].append(number)
    return {
        (number, max(g), len(g), number == max(g), hashlib.sha256(text.encode()).hexdigest())
        for text, g in groups.items()
        for number in g
    }


@pytest.mark.parametrize("digest_chars", [64, 1])
def test_equals_grouping_by_text(spark, documents, tmp_path, digest_chars):
    order = list(range(len(TEXTS)))
    random.Random(1).shuffle(order)
    texts = list(zip(order, TEXTS))
    path = str(tmp_path / "documents.parquet")
    documents(*texts).write.parquet(path)
    got = {tuple(r) for r in exact.exact_duplicates(spark, path, digest_chars).collect()}
    assert got == grouped(texts)


def test_empty_table_and_missing_ids(spark, documents, tmp_path):
    documents().write.parquet(str(tmp_path / "none"))
    assert exact.exact_duplicates(spark, str(tmp_path / "none")).count() == 0
    documents((1, "x"), (1, "x"), (None, "x"), (None, "y")).write.parquet(str(tmp_path / "some"))
    rows = exact.exact_duplicates(spark, str(tmp_path / "some")).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in rows) == [
        ("1", "1", 3, True), ("1", "1", 3, True), ("None", "1", 3, False), ("None", "None", 1, True)
    ]


def test_a_single_file(spark, documents, tmp_path):
    documents((1, "x"), (2, "x")).coalesce(1).write.parquet(str(tmp_path / "folder"))
    file = next((tmp_path / "folder").glob("*.parquet"))
    assert sorted((r.doc_id, r.kept) for r in exact.exact_duplicates(spark, str(file)).collect()) == [(1, False), (2, True)]


def test_a_store_goes_on_with_new_files(spark, documents, tmp_path):
    path, store = str(tmp_path / "documents"), str(tmp_path / "store")
    documents((1, "x"), (2, "y")).write.parquet(path)
    exact.take_in(spark, path, store)
    documents((3, "x"), (4, "z")).write.mode("append").parquet(path)
    exact.take_in(spark, path, store)
    assert sorted((r.keep_id, r.group_size) for r in exact.entries(spark, store).collect()) == [(2, 1), (3, 2), (4, 1)]
