"""Exact k-means over whole-number vectors, with centroids filtered by an n-simplex projection.

A few vectors serve as pivots. The distances between them span a simplex, and
a vector's distances to them place it as the apex over that simplex. These
few apex coordinates are worked out once and kept beside the vectors. The
Euclidean distance of two apexes never exceeds that of the vectors; with one
apex mirrored at the simplex's base it is never below. So centroids whose
lower bound exceeds another one's upper bound are ruled out, and only the
others are compared by exact distance.

In each round every task hands on one exact sum a cluster. Only these sums
and the centroids reach the driver, however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.session import write_table

LARGEST = 1 << 27
BATCH = 1 << 12


class Simplex:
    """The base that some pivots span; pivots that lie in the span of earlier ones are left out."""

    def __init__(self, pivots: np.ndarray):
        self.pivots, base = pivots[:1], np.zeros((0, 0))
        for pivot in pivots[1:]:
            apex = self._place(square_distances(pivot[None], self.pivots), base)[0]
            if apex[-1] ** 2 > 1e-6 * (apex**2).sum():
                base = np.vstack([np.hstack([base, np.zeros((len(base), 1))]), apex])
                self.pivots = np.vstack([self.pivots, pivot])
        self.base = base

    @staticmethod
    def _place(squares: np.ndarray, base: np.ndarray) -> np.ndarray:
        squares = squares.astype(np.float64)
        inner = (squares[:, :1] + (base**2).sum(axis=1) - squares[:, 1:]) / 2
        flat = np.linalg.solve(base, inner.T).T if len(base) else inner
        height = np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(axis=1), 0))
        return np.column_stack([flat, height])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of ``vectors`` from their distances to the pivots; the last is the height over the base."""
        return self._place(square_distances(vectors, self.pivots), self.base)


def square_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole numbers, a row per vector."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centres], axis=1)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centres: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``centres`` for each vector, the first of equally near ones, and its squared distance.

    Only centres that the bounds leave open are measured.
    """
    theirs = simplex.apexes(centres)
    across = ((apexes[:, None, :-1] - theirs[None, :, :-1]) ** 2).sum(axis=2)
    lower = across + (apexes[:, None, -1] - theirs[None, :, -1]) ** 2
    upper = across + (apexes[:, None, -1] + theirs[None, :, -1]) ** 2
    # Rounding moves a bound by far less than this share of the squares that it comes from.
    slack = 1e-6 * ((apexes**2).sum(axis=1) + (theirs**2).sum(axis=1).max()) + 1e-6
    open_ = lower <= (upper.min(axis=1) + slack)[:, None]
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    chosen = np.zeros(len(vectors), np.int64)
    for number, centre in enumerate(centres):
        rows = np.flatnonzero(open_[:, number])
        squares = ((vectors[rows] - centre) ** 2).sum(axis=1)
        closer = squares < best[rows]
        best[rows[closer]], chosen[rows[closer]] = squares[closer], number
    return chosen, best


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, size: int, scale: float) -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)``, of vectors with ``size`` finite components.

    Vectors with a component beyond ``LARGEST`` are left out too, as squared
    distances would not fit a long.
    """
    def fits(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return x.isNotNull() & ~F.isnan(x) & (F.abs(scaled) < LARGEST)

    usable = (F.size(vector_col) == size) & F.forall(vector_col, fits)
    return table.where(usable).select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype)


def cluster_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, scale: float = 1024.0, clusters: int = 8, rounds: int = 10, seed: str = "3") -> DataFrame:
    """One row per usable vector: ``id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``. Each round assigns every vector to the nearest centroid,
    ties to the smaller number, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays. Distances are squared, and
    inertia is their sum over the cluster and over all.

    Null vectors, and those of another length or with null, non-finite or
    huge components, take no part. With fewer vectors than ``clusters`` each
    starts a centroid. Repeated ids count each for itself; null ids start a
    centroid only if there are too few others. An empty table gives no rows.
    """
    vectors = write_table(whole_vectors(table, id_col, vector_col, size, scale), "whole-vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(drawn.asc_nulls_last(), "vector").select("vector").limit(clusters).collect()
    centres = np.array([r[0] for r in first], np.int64).reshape(len(first), size)
    kind = vectors.schema["id"].dataType.simpleString()
    if not len(centres):
        return vectors.select("id", *(F.lit(0).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"))), F.lit("").alias("centroid_sha256"))
    simplex = Simplex(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch["vector"], np.int64))
            ends = pa.array(np.arange(len(apexes) + 1, dtype=np.int32) * apexes.shape[1])
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))], names=["id", "vector", "apex"])

    placed = write_table(vectors.mapInArrow(place, f"id {kind}, vector array<int>, apex array<double>"), "placed-vectors")

    def assigned(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                some = batch.slice(at, BATCH)
                rows = _matrix(some["vector"], np.int64)
                yield some["id"], rows, *nearest(rows, _matrix(some["apex"], np.float64), centres, simplex)

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
            for _, rows, chosen, _ in assigned(batches, centres):
                counts += np.bincount(chosen, minlength=len(counts))
                for number in np.unique(chosen):
                    sums[number] += rows[chosen == number].sum(axis=0)
            place = np.arange(sums.size)
            yield pa.RecordBatch.from_arrays([pa.array(place // size), pa.array(place % size), pa.array(sums.ravel()), pa.array(np.repeat(counts, size))], names=["cluster", "axis", "total", "n"])

        sums = placed.mapInArrow(add_up, "cluster long, axis long, total long, n long").groupBy("cluster", "axis")
        centres = centres.copy()
        for cluster, axis, total, n in sums.agg(F.sum(F.col("total").cast("decimal(28,0)")), F.sum("n")).collect():  # clusters x size rows
            if n:
                centres[cluster, axis] = int(total) // n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, chosen, squares in assigned(batches, centres):
            yield pa.RecordBatch.from_arrays([ids, pa.array(chosen.astype(np.int32)), pa.array(squares)], names=["id", "cluster", "distance"])

    found = write_table(placed.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "assigned-vectors")
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # a row a cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    per_cluster = F.array(*(F.lit(inertia.get(i, 0)).cast("long") for i in range(len(centres))))
    return found.select(
        "id",
        "cluster",
        "distance",
        F.get(per_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), F.col("cluster")).alias("centroid_sha256"),
    )
