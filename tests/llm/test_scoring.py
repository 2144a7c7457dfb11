"""Scores against a byte-by-byte model with explicit exclusion sets."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from botlens.llm import scoring

ORDER = scoring.ORDER


def plain_model(texts):
    """Probability of a byte after a context, walking down the contexts with a set of excluded bytes."""
    follow = defaultdict(Counter)
    for data in texts:
        padded = b"\n" * ORDER + data
        for at in range(ORDER, len(padded)):
            for size in range(ORDER + 1):
                follow[padded[at - size : at]][padded[at]] += 1

    def p(context, byte):
        out, value = set(), 1.0
        for size in range(ORDER, -1, -1):
            table = {b: n for b, n in follow.get(context[ORDER - size :], {}).items() if b not in out}
            if not table:
                continue
            if byte in table:
                return value * (2 * table[byte] - 1) / (2 * sum(table.values()))
            value *= len(table) / (2 * sum(table.values()))
            out |= set(table)
        return value / (256 - len(out))

    return p


@pytest.fixture(scope="module")
def texts():
    """Made up for the test."""
    rng = random.Random(8)
    syllables = ["the", "on", "ti", "é", "X", "a", "re"]
    out = [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(40))) for _ in range(60)]
    return [*enumerate([*out, None, "", "  \n", "unseen Ω words!", "word " * 3000])]


def test_equals_the_plain_model(spark, documents, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_ROWS", 7)
    path = str(tmp_path / "documents")
    documents(*texts).write.parquet(path)
    got = {r.doc_id: r for r in scoring.score(spark, path).collect()}
    held = {n: zlib.crc32(str(n).encode()) % 5 == 1 for n, _ in texts}
    tokens = {n: (t or "").encode().lower().split() for n, t in texts}
    p = plain_model([scoring.stream(tokens[n]) for n in tokens if not held[n]])
    counts = Counter(w for n in tokens if not held[n] for w in [*tokens[n], None])
    total = sum(counts.values())
    assert len(got) == len(texts)
    for n, own in tokens.items():
        padded = b"\n" * ORDER + scoring.stream(own)
        score = sum(math.log10(p(padded[at - ORDER : at], padded[at])) for at in range(ORDER, len(padded)))
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*own, None])
        row = got[n]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[n], len(own) + 1, sum(counts[w] > 0 for w in [*own, None]), total)
        assert row.score == pytest.approx(score) and row.base_score == pytest.approx(base)
    assert sum(p(b"ethe ", b) for b in range(256)) == pytest.approx(1)


def test_empty_table(spark, documents, tmp_path):
    documents().write.parquet(str(tmp_path / "none"))
    assert scoring.score(spark, str(tmp_path / "none")).count() == 0


def test_places_of_known_and_unknown_keys():
    keys = np.unique(np.random.default_rng(2).integers(-(2**62), 2**62, 5000))
    wanted = np.concatenate([keys[::-1], keys + 1])
    at = scoring.Places(keys).of(wanted)
    assert (at[: len(keys)] == np.arange(len(keys))[::-1]).all() and ((keys[at] == wanted) == np.isin(wanted, keys)).all()
    assert scoring.Places(keys[:1]).of(keys[:2]).tolist() == [0, 0]


def test_texts_are_cut_up_for_requests_only_once(spark, documents, tmp_path, monkeypatch):
    calls, whole = [], scoring.corpus_keys
    monkeypatch.setattr(scoring, "corpus_keys", lambda docs: calls.append(1) or whole(docs))
    path = str(tmp_path / "documents")
    documents("one two", "two three").write.parquet(path)
    assert scoring.score(spark, path).count() == 2 and len(calls) == 1
