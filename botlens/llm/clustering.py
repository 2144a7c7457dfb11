"""K-means on whole-number vectors, where a tournament of bisecting planes finds the nearest centroid.

The plane halfway between two centroids tells which of them is nearer: one
linear test with a whole-number normal and threshold, worked out beforehand for
every pair. A vector passes through k - 1 such tests; each knocks one centroid
out, and a vector right on a plane stays with the smaller number. Only the
distance to the winner is then worked out. All arithmetic is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botlens.llm.text import slices
from botlens.session import materialize

#: Vectors compared at once in a task.
ROWS = 4096


def largest_component(dims: int) -> int:
    """Components up to this size keep every product sum of ``dims`` components within 64 bits."""
    return math.isqrt(2**60 // dims)


def whole_numbers(column: pa.Array, dims: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of an Arrow list column can be used, and these as floor(scale * x), 32-bit."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), dims), False).to_numpy(zero_copy_only=False)
    values = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    with np.errstate(over="ignore", invalid="ignore"):
        values = np.floor(scale * values)
        fits = (np.abs(values) <= largest_component(dims)).all(axis=1)  # false for NaN and infinite components, too
    usable[usable] = fits
    return usable, values[fits].astype(np.int32)


def pack(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """(vec_id, vector): the usable vectors of a table as packed 32-bit whole numbers, floor(scale * x) each.

    Left out are null vectors, those without exactly ``dims`` components, with a
    null, NaN or infinite component, or with one beyond ``largest_component``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ROWS):
            usable, values = whole_numbers(part.column(1), dims, scale)
            packed = pa.Array.from_buffers(pa.binary(4 * dims), len(values), [None, pa.py_buffer(values.tobytes())])
            yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(usable)), packed.cast(pa.binary())], ["vec_id", "vector"])

    rows = vectors.select(vectors[id_col].cast("bigint").alias("vec_id"), vectors[vector_col].alias("vector"))
    return rows.mapInArrow(run, "vec_id bigint, vector binary")


def unpack(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, dims).astype(np.int64)


class Tournament:
    """Finds the nearest of some centroids by sign tests on the planes between them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        #: A vector v is nearer to b than to a where normals[a, b] * v > limits[a, b].
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.limits = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each vector, the smaller one where two are equally near."""
        best = np.zeros(len(vectors), np.intp)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, rival])
            best[side > self.limits[best, rival]] = rival
        return best

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[clusters]) ** 2).sum(axis=1)


def first_centroids(packed: DataFrame, clusters: int, dims: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of "seed:vec_id", in that order; fewer where the table has fewer."""
    drawn = packed.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector")
    rows = drawn.limit(clusters).collect()
    return np.array([np.frombuffer(r.vector, np.int32) for r in rows], np.int64).reshape(-1, dims)


def moved_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by floor(sum / count) of its vectors; one without vectors stays.

    A task adds its vectors up for each cluster, so only clusters x components
    numbers leave it, and as many reach the driver.
    """
    dims = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for part in slices(batches, ROWS):
            vectors = unpack(part.column(1), dims)
            clusters = tournament.nearest(vectors)
            np.add.at(sums, clusters, vectors)
            counts += np.bincount(clusters, minlength=len(counts))
        cluster, place = (axis.ravel() for axis in np.indices(sums.shape))
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (cluster, place, sums.ravel(), np.repeat(counts, dims))], ["cluster", "place", "total", "count"])

    parts = packed.mapInArrow(run, "cluster bigint, place bigint, total bigint, count bigint")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("count").alias("count")).collect():
        if row["count"]:
            moved[row.cluster, row.place] = int(row.total) // row["count"]
    return moved


def assign(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of every vector and the squared distance to it."""
    dims = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for part in slices(batches, ROWS):
            vectors = unpack(part.column(1), dims)
            clusters = tournament.nearest(vectors)
            found = [part.column(0), pa.array(clusters.astype(np.int32)), pa.array(tournament.distances(vectors, clusters))]
            yield pa.RecordBatch.from_arrays(found, ["vec_id", "cluster", "distance"])

    return packed.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")


def cluster(
    vectors: DataFrame, clusters: int, rounds: int, dims: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 1
) -> tuple[DataFrame, np.ndarray]:
    """Assign every usable vector to one of ``clusters`` centroids after some ``rounds`` of k-means.

    Returns (vec_id, cluster, distance), a written table, and the centroids. See
    ``pack`` for the vectors left out. Every row counts, also those that repeat
    a vec_id. Without usable vectors the table is empty and there are no
    centroids. The planes take clusters² x dims numbers in each task: made for
    up to some hundred clusters.
    """
    packed = materialize(pack(vectors, id_col, vector_col, dims, scale), "packed-vectors")
    centroids = first_centroids(packed, clusters, dims, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(packed, centroids)
    return materialize(assign(packed, centroids), "clusters"), centroids
