"""Clusters of vectors against k-means in plain whole numbers."""

import hashlib
import math
import os
import random

import numpy as np
import pyarrow.parquet as pq

from civicgrid.llm.centroids import Simplex, cluster_vectors, nearest, square_distances
from civicgrid.llm.queries import vector_clusters

COLUMNS = ["cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def slow_clusters(rows, size, k, rounds=10):
    kept = [(i, [math.floor(1024.0 * x) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centres)):
            mine = [v for (_, v), (_, c) in zip(kept, found) if c == n]
            if mine:
                centres[n] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    inertia = [sum(d for d, c in found if c == n) for n in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (c, d, inertia[c], sum(inertia), digests[c]) for (i, _), (d, c) in zip(kept, found)}


def clusters(table, **how):
    return {r["id"]: tuple(r[c] for c in COLUMNS) for r in cluster_vectors(table, **how).collect()}


def test_random_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(6)]) for i in range(400)]
    rows += [(i, [1.0] * 6) for i in range(400, 500)] + [(i, [float(i % 2)] * 6) for i in range(500, 540)]
    rows += [(600, None), (601, [1.0] * 5), (602, [1.0] * 5 + [None]), (603, [math.nan] * 6), (604, [math.inf] * 6), (605, [])]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, cluster string")
    assert clusters(table, size=6) == slow_clusters(rows, 6, 8)


def test_few_and_equal_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [0.5, -0.001])], [(i, [2.0, 3.0]) for i in range(20)], [(i, [float(i), 2.0 * i]) for i in range(5)]):
        assert clusters(spark.createDataFrame(rows, kind), size=2) == slow_clusters(rows, 2, 8)
    assert len(clusters(spark.createDataFrame([(None, [1.0, 1.0]), (1, [1e9, 0.0])], kind), size=2)) == 1


def test_bounds_leave_few_centres_to_measure():
    rng = np.random.default_rng(0)
    centres = rng.integers(-2000, 2000, (8, 64))
    vectors = centres[rng.integers(0, 8, 500)] + rng.integers(-50, 50, (500, 64))
    simplex = Simplex(centres)
    apexes, theirs = simplex.apexes(vectors), simplex.apexes(centres)
    exact = square_distances(vectors, centres)
    gap = ((apexes[:, None] - theirs[None]) ** 2).sum(axis=2)
    assert (gap <= exact + 1).all() and (gap > 0.5 * exact).mean() > 0.8
    chosen, best = nearest(vectors, apexes, centres, simplex)
    assert (chosen == exact.argmin(axis=1)).all() and (best == exact.min(axis=1)).all()


def test_all_stored_vectors(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = pq.read_table(f"{root}/embeddings.parquet", columns=["vec_id", "embedding"])
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    got = {r["vec_id"]: tuple(r[c] for c in COLUMNS) for r in vector_clusters(spark, root).collect()}
    assert got == slow_clusters(rows, 64, 8)
