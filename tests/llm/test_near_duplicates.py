"""Near-duplicate groups equal those of a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

import pytest

from botlens.llm import near_duplicates as near


def brute_force(texts, size, percent):
    """doc_id -> (shingles, smallest doc_id reachable), by comparing all pairs."""
    sets = {}
    for number, text in texts:
        found = (text or "").encode().lower().split()
        cut = min(size, len(found))
        sets[number] = {tuple(found[i : i + cut]) for i in range(len(found) - cut + 1)} if found else set()
    smallest = {number: number for number in sets}

    def root(a):
        while smallest[a] != a:
            a = smallest[a]
        return a

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((root(a), root(b)))
                smallest[high] = low
    return {number: (len(sets[number]), root(number)) for number in sets}


def edited(rng, found, rate):
    return " ".join(f"w{rng.randrange(5000)}" if rng.random() < rate else word for word in found)


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: copies with few to many edits, shared passages, short and empty texts."""
    rng = random.Random(3)
    out = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 9, 40, 200, 900]))]
        out += [edited(rng, base, rng.choice([0, 0.01, 0.02, 0.04, 0.08])) for _ in range(12)]
    passage = " ".join(f"p{i}" for i in range(60))
    out += [passage + " " + " ".join(f"w{rng.randrange(5000)}" for _ in range(40)) for _ in range(40)]
    out += [None, "", " \n", "One", "one", "ONE two", "one  two", "É x", "é x"]
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_equals_all_pairs(documents, texts, size, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(documents(*texts), size, percent).collect()}
    assert got == brute_force(texts, size, percent)


def test_clusters_cut_into_blocks_lose_no_link(documents, texts, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 500)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(documents(*texts), 3, 85).collect()}
    assert got == brute_force(texts, 3, 85)


def test_empty_table_repeated_and_missing_ids(documents):
    assert near.near_duplicates(documents()).count() == 0
    rows = near.near_duplicates(documents((5, "a b c"), (5, "a b c"), (7, "a b c"), (None, "a b c"), (8, None))).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in rows) == [
        ("5", "5", True), ("5", "5", True), ("7", "5", False), ("8", "8", True), ("None", "None", True)
    ]
