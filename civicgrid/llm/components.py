"""Connected components of a graph of links, by alternating star steps.

Each round points every node's larger neighbours, then its smaller ones, at
the smallest node it knows. A few rounds leave one star per component. Links
stay in written tables; only their number and a checksum reach the driver.
Graphs of up to ``SMALL`` links, a few megabytes, are finished by one task,
as rounds of joins would take far longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.session import write_table

SMALL = 1 << 20


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("low").alias("a"), "b").where("a < b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(least, "b").select(F.col("low").alias("a"), F.col("a").alias("b"))
    own = least.select(F.col("low").alias("a"), "b")
    return moved.unionByName(own).where("a < b").distinct()


def _in_one_task(links: DataFrame) -> DataFrame:
    """``(node, root)`` of a small graph."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = pa.Table.from_batches(batches)
        ends = pa.chunked_array([*links["a"].chunks, *links["b"].chunks]).combine_chunks()
        nodes = ends.unique()
        nodes = nodes.take(pc.sort_indices(nodes))
        a, b = pc.index_in(ends, nodes).to_numpy().reshape(2, -1)
        root, before = np.arange(len(nodes)), None
        while before is None or (root != before).any():
            before = root.copy()
            low = np.minimum(root[a], root[b])
            for end in (a, b):
                np.minimum.at(root, root[end], low)
            root = root[root]
        yield pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(root))], names=["node", "root"])

    kind = links.schema["a"].dataType.simpleString()
    return write_table(links.coalesce(1).mapInArrow(run, f"node {kind}, root {kind}"), "components")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``, a < b; the root is its component's smallest node."""
    current = write_table(links, "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if 0 < state[0] <= SMALL:
            return _in_one_task(current)
        if state == before or state[0] == 0:
            break
        before = state
        current = write_table(_small_star(_large_star(current)), "links")
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("root"))
    return leaves.unionByName(current.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
