"""Phrase counts and collocations against plain counting in Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from botlens.llm import phrases


def plain_counts(rows, longest=5):
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang or "und", *words[i : i + size]) for i in range(len(words) - size + 1))
    return counts, sizes


def plain_collocations(rows, least, keep):
    counts, sizes = plain_counts(rows)
    found = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    hidden = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) - 1 and counts[(p[0], *p[i:j])] <= a}
    out = {}
    for p, a in found.items():
        if p in hidden:
            continue
        lang, words, n = p[0], p[1:], sizes[p[0]]
        cuts = [(1000 * a * n // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]], counts[lang, *words[k:]], n))
    return {
        (lang, rank, text.decode(), -a, left, right, n, -score)
        for lang, best in out.items()
        for rank, (score, a, text, left, right, n) in enumerate(sorted(best)[:keep], 1)
    }


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: skewed words, set phrases, odd separators, letters that only some lower-casing changes."""
    rng = random.Random(3)
    words = ["the", "The", "of", "É", "é", "İ", "x y", "new", "york", "times", "don't", "a-b", *[f"w{n}" for n in range(30)]]
    sets = ["New York Times", "at the end of the", "one two three four five six", "ß ẞ", "of the"]
    texts = []
    for _ in range(500):
        parts = [rng.choice(sets) if rng.random() < 0.2 else words[min(rng.randrange(42), rng.randrange(42))] for _ in range(rng.randrange(40))]
        texts.append("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b", " ! "]) for p in parts))
    return [(rng.choice(["en", "en", "en", "de", None]), t) for t in texts] + [("en", None), ("en", ""), ("fr", " . "), ("und", "of the"), (None, "of the")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(lang, text, "clash") for lang, text in rows], "lang string, text string, phrase string").repartition(4)


def test_collocations_equal_plain_counting(docs, rows):
    for least, keep in ((12, 2000), (3, 15)):
        got = {tuple(r) for r in phrases.collocations(docs, least, keep).collect()}
        assert got == plain_collocations(rows, least, keep) and len(got) > 20


@pytest.mark.parametrize("burst", [1, 5, 10**6])
def test_bursting_changes_no_count(rows, burst):
    trie = phrases.PhraseTrie(burst)
    for _, text in rows:
        for piece in phrases.pieces(None if text is None else text.encode()):
            trie.add(piece, 1, 4)
        trie.settle()
    got = [tuple(row.values()) for batch in trie.runs("en") for row in batch.to_pylist()]
    counts, _ = plain_counts([("en", text) for _, text in rows], 4)
    assert {(phrase, words): count for _, phrase, words, count in got} == {(" ".join(p[1:]), len(p) - 1): a for p, a in counts.items()}
    assert len(got) == len(counts) and got == sorted(got, key=lambda row: row[1].encode().split(b" "))


@pytest.mark.parametrize("at_once", [1, 300, 10**6])
def test_texts_cut_together_keep_their_own_pieces(monkeypatch, at_once):
    monkeypatch.setattr(phrases, "TEXT_BYTES", at_once)
    # Made up for the test: white space and ends of pieces at the edges, no text, no words, no UTF-8.
    texts = [b" New york", b"York. ", None, b"", b" . ,", b"new\tYork,\x1ctimes\x0btimes ", "É é\u00a0É".encode(), b"\xff A\xfe a"] * 20
    langs = ["en", "de", "en", "fr", "fr", "en", "de", "de"] * 20
    batch = pa.RecordBatch.from_arrays([pa.array(langs), pa.array(texts, pa.binary())], ["lang", "text"])
    found = [*phrases._pieces(iter([batch]))]
    assert len(found) == {1: 120, 300: len(found), 10**6: 3}[at_once]
    expected = Counter()
    for lang, text in zip(langs, texts):
        lower = re.sub(b"[A-Z]", lambda m: m[0].lower(), text or b"")
        expected.update((lang, *words) for words in map(bytes.split, re.split(rb"[.,;:!?\n\x0b\x0c\r]", lower)) if words)
    assert Counter((lang, *words) for lang, cut in found for words in cut) == expected


def test_runs_that_leave_early_are_merged(docs, rows):
    counts, _ = plain_counts([(lang, text) for lang, text in rows if lang], 2)
    got = phrases.count_phrases(docs.where("lang is not null"), 1, 2, trie_phrases=50).collect()
    assert {(r.lang, *r.phrase.split(" ")): r["count"] for r in got} == dict(counts) and len(got) == len(counts)


def test_only_phrases_of_frequent_pairs_are_counted_one_by_one(docs, rows):
    known = docs.where("lang is not null")
    counts, _ = plain_counts([(lang, text) for lang, text in rows if lang], 3)
    bits = phrases.pair_bits(phrases.count_pairs(known).where("n >= 12"))
    got = phrases.count_phrases(known, 1, 3, lambda lang: phrases.FrequentPairs(bits, lang).stretches).collect()
    frequent = {p for p, a in counts.items() if len(p) == 3 and a >= 12}
    expected = {p: a for p, a in counts.items() if len(p) == 2 or {(p[0], *p[i : i + 2]) for i in range(1, len(p) - 1)} <= frequent}
    found = {(r.lang, *r.phrase.split(" ")): r["count"] for r in got}
    assert {p: a for p, a in found.items() if len(p) < 4} == {p: a for p, a in expected.items() if len(p) < 4}
    assert all(found[p] == a for p, a in expected.items() if a >= 12)


def test_products_beyond_64_bits_are_exact(spark, monkeypatch):
    million = 10**6
    found = spark.createDataFrame([("en", "a", 1, 5 * million**2 + 7), ("en", "b", 1, 3 * million**2 + 1), ("en", "a b", 2, 2 * million**2 + 9)], "lang string, phrase string, words int, a bigint")
    sizes = spark.createDataFrame([("en", 9 * million**2 + 11)], "lang string, n bigint")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda docs, least: (found, sizes))
    (row,) = phrases.collocations(None).collect()
    assert row.score == 1000 * row.a * row.n // (row.l * row.r)


def test_empty_table(spark, documents):
    assert phrases.collocations(documents()).count() == 0
