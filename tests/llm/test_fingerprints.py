"""Agreement of fingerprints against the similarity worked out on whole word counts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from botlens.llm import fingerprints as fp


def similarity(one, other):
    a, b = Counter(one.lower().split()), Counter(other.lower().split())
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_agreement_estimates_the_weighted_similarity():
    rng = random.Random(2)
    sampler, errors = fp.WeightedSampler(places=512, keep=500), []
    for _ in range(60):
        base = [f"w{min(rng.randrange(1, 60), rng.randrange(1, 60))}" for _ in range(rng.randrange(20, 200))]
        one = " ".join(base)
        other = " ".join(w if rng.random() > 0.3 else f"v{rng.randrange(50)}" for w in base)
        errors.append(fp.likeness(sampler.fingerprint(one), sampler.fingerprint(other)) - similarity(one, other))
    assert abs(np.mean(errors)) < 0.01 and np.abs(errors).max() < 0.1


def test_a_full_memory_changes_nothing():
    text = " ".join(f"w{i % 900}" for i in range(2000))
    assert (fp.WeightedSampler(keep=50).fingerprint(text) == fp.WeightedSampler().fingerprint(text)).all()


@pytest.mark.parametrize("count", [1, 2, 300])
def test_every_document_meets_the_next(documents, count):
    rng = random.Random(count)
    ids = rng.sample(range(-5000, 5000), count)
    texts = {n: " ".join(f"é{rng.randrange(80)}" for _ in range(rng.randrange(60))) or None for n in ids}
    rows = {r.doc_id: r for r in fp.compare_with_next(documents(*texts.items())).collect()}
    order = sorted(ids)
    assert sorted(rows) == order
    sampler = fp.WeightedSampler()
    for at, n in enumerate(order):
        this, after = texts[n] or "", texts[order[(at + 1) % count]] or ""
        quarter = len(this) // 4
        edited = this[: len(this) - quarter] + after[:quarter]
        assert rows[n].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[n].n_chars == len(this)
        own = sampler.fingerprint(this)
        assert rows[n].fingerprint == own.tobytes()
        assert rows[n].near_next == fp.likeness(own, sampler.fingerprint(after))
        assert rows[n].near_edited == fp.likeness(own, sampler.fingerprint(edited))


def test_empty_table_and_repeated_rows(documents):
    assert fp.compare_with_next(documents()).count() == 0
    assert fp.compare_with_next(documents((1, "a"), (1, "a"), (None, "b"))).count() == 3
    assert fp.fingerprints(documents(None, "a")).count() == 2
