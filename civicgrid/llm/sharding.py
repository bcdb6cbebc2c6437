"""Shards of near-equal size that keep equal texts together.

Texts are ordered by a hash, and runs of equal hash ranges ("groups") are
never split. The smallest shard capacity for which cutting that order needs no
more than the wanted number of shards is found by binary search. A group that
sets this capacity alone gets a shard of its own, and the search goes on for the
groups on either side of it; the rest is cut near even shares. Only the sizes of
the groups, at most ``GROUPS`` numbers however large the corpus, reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from civicgrid.session import write_table

GROUPS = 1 << 16
STRIPES = 1 << 10


def _fill(ends: list[int], start: int, stop: int, capacity: int, most: int) -> int:
    """How many shards of ``capacity`` the groups from ``start`` to ``stop`` fill in order; ``most + 1`` if more than ``most``."""
    used = 0
    while start < stop and used <= most:
        start = bisect_right(ends, ends[start] + capacity, start, stop + 1) - 1
        used += 1
    return used


def _even_cuts(ends: list[int], start: int, stop: int, capacity: int, shards: int) -> list[int]:
    """Cuts of the groups from ``start`` to ``stop`` near even shares, none above ``capacity``."""
    latest = [stop]  # the first group from which 0, 1, ... shards are enough
    for _ in range(shards - 1):
        latest.append(bisect_left(ends, ends[latest[-1]] - capacity, start, latest[-1]))
    cuts = []
    for left in range(shards - 1, 0, -1):
        furthest = bisect_right(ends, ends[start] + capacity, start, stop + 1) - 1
        share = ends[start] + (ends[stop] - ends[start]) / (left + 1)
        at = bisect_left(ends, share, start, stop)
        if at > start and share - ends[at - 1] < ends[at] - share:
            at -= 1
        # Each shard gets a group while there are enough of them.
        start = min(max(at, latest[left], start + 1), furthest, max(stop - left, start + 1))
        cuts.append(start)
    return cuts + [stop]


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """End positions of ``shards`` runs of ``sizes`` whose largest total is as small as can be.

    A group so large that it alone decides this gets a run of its own, and the
    largest total of the other runs is again as small as can be.
    """
    filled = [i for i, size in enumerate(sizes) if size]
    ends = [0, *accumulate(sizes[i] for i in filled)]
    parts, alone, left = [(0, len(filled))] if filled else [], [], shards
    while parts:
        largest, where = max((sizes[filled[i]], i) for start, stop in parts for i in range(start, stop))
        total = sum(ends[stop] - ends[start] for start, stop in parts)
        low, high = max(largest, -(-total // left)), total
        while low < high:
            middle = (low + high) // 2
            if sum(_fill(ends, *part, middle, left) for part in parts) > left:
                low = middle + 1
            else:
                high = middle
        if low > largest:
            break
        alone.append(where + 1)
        left -= 1
        split = [piece for start, stop in parts for piece in ([(start, where), (where + 1, stop)] if start <= where < stop else [(start, stop)])]
        parts = [(start, stop) for start, stop in split if start < stop]

    counts = [_fill(ends, *part, low, left) for part in parts]
    for _ in range(left - sum(counts) if parts else 0):
        fullest = max(range(len(parts)), key=lambda i: (ends[parts[i][1]] - ends[parts[i][0]]) / counts[i])
        counts[fullest] += 1
    cuts = alone + [cut for part, count in zip(parts, counts) for cut in _even_cuts(ends, *part, low, count)]
    found = sorted(filled[cut - 1] + 1 for cut in cuts)[: shards - 1]
    return found + [len(sizes)] * (shards - len(found))


def _dense_positions(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: gapless from 0 within each value of ``group``.

    Rows are dealt into stripes by a hash of ``order``, numbered there, and
    lifted by the number of rows in earlier stripes, so that no task holds a
    whole group. Rows equal in all of ``order`` are numbered in any order.
    """
    striped = rows.withColumn("__stripe", F.pmod(F.xxhash64(*order), F.lit(STRIPES)))
    before = Window.partitionBy(group).orderBy("__stripe").rowsBetween(Window.unboundedPreceding, -1)
    lifts = (
        striped.groupBy(group, "__stripe")
        .agg(F.count("*").alias("__rows"))
        .select(group, "__stripe", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__lift"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "__stripe").orderBy(*order))
    return (
        striped.withColumn("__inside", inside)
        .join(lifts, [group, "__stripe"])
        .withColumn(name, (F.col("__inside") - 1 + F.col("__lift")).cast("long"))
        .drop("__stripe", "__inside", "__lift")
    )


def shard_by_size(rows: DataFrame, size: Column, atom: Column, order: list[str], shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in its shard).

    Rows with an equal ``atom`` share a shard, and the largest shard is as
    small as cutting the ordered groups allows. ``size`` must be a long of 0
    or more. Columns named ``shard`` or ``slot`` are replaced. Pass slim rows:
    all columns given are shuffled once. An empty table gives no rows.
    """
    cell = F.pmod(F.xxhash64(atom), F.lit(GROUPS)).cast("int")
    placed = write_table(rows.drop("shard", "slot").withColumn("__group", cell).withColumn("__size", size), "shard-rows")
    groups = sorted(placed.groupBy("__group").agg(F.sum("__size").alias("total")).collect())
    cuts = minimax_cuts([g["total"] for g in groups], shards)
    # The last group of each shard but the last; empty trailing shards repeat the last group.
    bounds = [groups[c - 1]["__group"] if c else -1 for c in cuts[:-1]]
    shard = sum((F.when(F.col("__group") > b, 1).otherwise(0) for b in bounds), F.lit(0))
    numbered = _dense_positions(placed.withColumn("shard", shard.cast(T.IntegerType())), "shard", order, "slot")
    return numbered.drop("__group", "__size")
