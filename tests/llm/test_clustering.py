"""Clusters against plain k-means in Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from botlens.llm import clustering

SCHEMA = "vec_id bigint, embedding array<double>, vector string"


def plain(rows, clusters, rounds, dims, scale):
    """(vec_id, cluster, distance) and centroids by comparing every distance."""
    kept = [(n, v) for n, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(n, [math.floor(scale * x) for x in v]) for n, v in kept]
    drawn = sorted(kept, key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())
    centroids = [v for _, v in drawn[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for i, vectors in members.items():
            centroids[i] = [sum(column) // len(vectors) for column in zip(*vectors)]
    return sorted((n, nearest(v)[1], nearest(v)[0]) for n, v in kept), centroids


@pytest.mark.parametrize("dims", [1, 3, 8])
def test_clusters_equal_plain_kmeans(spark, dims):
    rng = random.Random(dims)
    rows = [(n, [rng.choice([-1.5, -0.1, 0.0, 0.25, 1.0, rng.uniform(-2, 2)]) for _ in range(dims)]) for n in range(400)]
    rows += [(400, None), (401, []), (402, [1.0] * (dims + 1)), (403, [float("nan")] * dims), (404, [None] * dims), (405, [float("-inf")] * dims)]
    rows += [(406, rows[0][1]), (407, [30000.0] * dims)]
    table = spark.createDataFrame([(n, v, "clashes with a column of the operator") for n, v in rows], SCHEMA).repartition(5)
    assigned, centroids = clustering.cluster(table, clusters=7, rounds=3, dims=dims, scale=4)
    want, want_centroids = plain(rows, 7, 3, dims, 4)
    assert sorted(tuple(r) for r in assigned.collect()) == want
    assert centroids.tolist() == want_centroids


def test_a_vector_between_two_centroids_goes_to_the_smaller_number():
    tournament = clustering.Tournament(np.array([[4], [0], [4], [2]]))
    assert tournament.nearest(np.array([[4], [3], [2], [1], [0], [-9]])).tolist() == [0, 0, 3, 1, 1, 1]


def test_components_too_large_for_exact_distances_are_left_out(spark):
    most = clustering.largest_component(2)
    rows = [(1, [float(most), -float(most)], ""), (2, [float(most + 1), 0.0], ""), (3, [1e300, 1e308], ""), (4, [-float(most), float(most)], "")]
    assigned, _ = clustering.cluster(spark.createDataFrame(rows, SCHEMA), clusters=1, rounds=0, dims=2, scale=1)
    assert {r.vec_id for r in assigned.collect()} == {1, 4}
    assert {r.distance for r in assigned.collect()} == {0, 2 * (2 * most) ** 2}


def test_empty_table(spark):
    assigned, centroids = clustering.cluster(spark.createDataFrame([], SCHEMA), clusters=3, rounds=2, dims=4, scale=1)
    assert assigned.count() == 0 and len(centroids) == 0
