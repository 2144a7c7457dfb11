"""The mix against seat-by-seat apportionment and step-by-step resharing."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from botlens.llm import mixing


def reshared(sizes):
    """Targets by clipping and sharing out again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: i % 3 + 1 for i, name in enumerate(names)}
    fixed: dict = {}
    while True:
        left = sum(sizes.values()) - sum(fixed.values())
        open_ = [n for n in names if n not in fixed]
        share = {n: left * weight[n] / sum(weight[o] for o in open_) for n in open_}
        over = [n for n in open_ if share[n] > 3 * sizes[n]]
        if not over:
            return fixed | share
        fixed |= {n: 3 * sizes[n] for n in over}


def seat_by_seat(votes, seats):
    won = dict.fromkeys(votes, 0)
    for _ in range(seats):
        won[min(votes, key=lambda p: (-votes[p] / (2 * won[p] + 1), p))] += 1
    return won


def test_apportionment_equals_dealing_seat_by_seat(spark):
    rng = random.Random(5)
    rows, want = [], {}
    for house in range(40):
        votes = {p: rng.choice([0, 1, 3, 7, 1000, 99999, rng.randrange(1, 500)]) for p in range(rng.randrange(1, 12))}
        seats = rng.randrange(60) if sum(votes.values()) else 0
        rows += [(house, p, v, seats) for p, v in votes.items()]
        want |= {(house, p): w for p, w in seat_by_seat(votes, seats).items()}
    table = spark.createDataFrame(rows, "house int, party int, votes bigint, seats bigint")
    got = mixing.apportion(table, ["house"], ["house", "party"], "votes", "seats").collect()
    assert {(r.house, r.party): r.won for r in got} == want


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up for the test: one large source, many small ones, a null source and odd texts."""
    rng = random.Random(2)
    rows = [(i, rng.choice(["big"] * 6 + ["b", "c", "d", "é", None]), "w " * rng.randrange(200)) for i in range(3000)]
    rows += [(3000, "tiny", "one two"), (3001, "empty", None), (3002, "empty", " ")]
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string"), rows


def test_targets_and_taken_words(corpus):
    docs, rows = corpus
    sizes: dict = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want, source_of = reshared(sizes), {number: source for number, source, _ in rows}
    got = mixing.mix(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(source_of)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= mixing.BLOCK_WORDS, source
    assert {tuple(r) for r in mixing.mix(docs.repartition(5)).collect()} == {tuple(r) for r in got}


def test_mixed_documents_come_whole(spark, corpus):
    docs, rows = corpus
    want = Counter({r.doc_id: int(r.taken / r.size + 0.5) for r in mixing.mix(docs).collect() if r.taken})
    got = mixing.mixed_documents(docs).collect()
    assert Counter(r.doc_id for r in got) == +want
    assert set(map(tuple, got)) <= set(rows)


def test_mixed_documents_without_or_with_repeated_ids(spark):
    rows = [(n, "a", "one two three", n) for n in range(50)] + [(7, "a", "another text", 1), (None, "a", "no id", 1), (None, None, None, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, text string, copies int")
    got = mixing.mixed_documents(docs)
    assert got.schema == docs.schema and Counter(got.collect()) == Counter(docs.collect())


def test_empty_table(documents):
    assert mixing.mix(documents()).count() == 0
