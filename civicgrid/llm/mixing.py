"""Mixing of sources to target weights, dealt exactly over output shards.

Each source's documents fall into blocks by a hash. A source's target decides
how often it is passed through in full and which permuted blocks make up the
rest. How many blocks of each source every output shard gets is drawn down a
binary tree of shards: each node splits its quotas between its halves by a
multivariate hypergeometric draw, so all quotas are met exactly and every
shard is a fair sample of the mix. Shards then take disjoint runs of the
permuted blocks and are shuffled on their own.

Every source is cut into as many blocks, however many sources there are.
Sources are planned in groups of ``GROUP_SOURCES``, each in a task of its own
and each with its own tree; only sums over all sources reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.operators.running import with_running_total
from civicgrid.session import write_table

BLOCKS_PER_SOURCE = 1 << 10
GROUP_SOURCES = 1 << 8
BROADCAST_BLOCKS = 1 << 17


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def with_targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """``sources (size, weight)`` with a ``target``: together ``share`` times all sizes by weight, none above ``most`` times its own size.

    What a capped source can't take is shared again among the others, until
    nobody new is capped.
    """
    size, weight = F.col("size"), F.col("weight")
    unit, capped = 0.0, -1
    while True:
        full = weight * unit > most * size
        total, taken, open_weight, found = sources.agg(
            F.sum("size"), F.sum(F.when(full, most * size)), F.sum(F.when(~full, weight)), F.count_if(full)
        ).first()
        if found == capped or not open_weight:
            return sources.withColumn("target", F.when(full, most * size).otherwise(weight * unit).cast("double"))
        capped, unit = found, (share * total - (taken or 0)) / open_weight


def choose_blocks(sizes: Sequence[int], target: float, most: int) -> list[int]:
    """How often each block is taken: full passes, and of one more pass the blocks, in order, that still fit.

    The block that then comes closest to closing the gap is added if that
    helps. No block is taken more than ``most`` times.
    """
    total = sum(sizes)
    passes = min(most, int(target // total)) if total else 1
    times, gap = [passes] * len(sizes), target - passes * total
    if passes == most:
        return times
    rest = []
    for i, size in enumerate(sizes):
        if size <= gap:
            times[i] += 1
            gap -= size
        else:
            rest.append(i)
    nearest = min(rest, key=lambda i: abs(gap - sizes[i]), default=None)
    if nearest is not None and abs(gap - sizes[nearest]) < gap:
        times[nearest] += 1
    return times


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Quotas per (shard, source) that add up exactly, by hypergeometric splits down a tree."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = int(quotas.sum()) * left // shards
    part = rng.multivariate_hypergeometric(quotas, drawn, method="marginals")
    return np.concatenate([split_quotas(part, left, rng), split_quotas(quotas - part, shards - left, rng)])


def _plan_group(table: pa.Table, most: int, shards: int, seed: int) -> pa.Table:
    """Which shards take each block of some sources."""
    rows = table.sort_by([("number", "ascending"), ("block", "ascending")])
    numbers = rows["number"].to_numpy()
    starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1]))
    names, blocks, sizes, targets = (rows[c].to_pylist() for c in ("source", "block", "size", "target"))
    taken: list[list[int]] = [[] for _ in names]
    draws = []
    for start, stop in zip(starts, [*starts[1:], len(numbers)]):
        order = sorted(range(start, stop), key=lambda i: (xxhash.xxh64_intdigest(f"{seed} {blocks[i]} {names[i]}"), blocks[i]))
        times = choose_blocks([sizes[i] for i in order], targets[start], most)
        # One pass after the other, so that a block's copies lie far apart.
        draws.append([i for turn in range(most) for i, n in zip(order, times) if n > turn])
    first = int(numbers[0]) // GROUP_SOURCES
    quotas = split_quotas(np.array(list(map(len, draws)), np.int64), shards, np.random.default_rng([seed, first] if first else seed))
    for column, drawn in enumerate(draws):
        for i, shard in zip(drawn, np.repeat(np.arange(shards), quotas[:, column]).tolist()):
            taken[i].append(shard)
    return rows.select(["source", "block", "source_size", "target"]).append_column("draws", pa.array(taken, pa.list_(pa.int32())))


def _with_draws(
    docs: DataFrame, size: Column, id_col: str, source_col: str, weights: Sequence[float], share: float, most: int, shards: int, seed: int
) -> DataFrame:
    """``docs`` with ``__size``, ``__source_size``, ``__target`` and ``__draws``."""
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS_PER_SOURCE)).cast("int")
    dealt = docs.withColumns({"__size": size.cast("long"), "__source": key, "__block": block})
    blocks = write_table(dealt.groupBy(F.col("__source").alias("source"), F.col("__block").alias("block")).agg(F.sum("__size").alias("size")), "source-blocks")
    sources = blocks.groupBy("source").agg(F.sum("size").alias("size")).withColumn("all", F.lit(0))
    numbered = with_running_total(sources, "all", [F.col("source") == "", F.col("source")], "size", "number", "before")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") - 1) % len(weights))
    numbered = write_table(numbered.select("source", "size", (F.col("number") - 1).alias("number"), weight.alias("weight")), "sources")
    targets = with_targets(numbered, share, most).select("source", "number", F.col("size").alias("source_size"), "target")
    plan = blocks.join(targets, "source").groupBy(F.floor(F.col("number") / GROUP_SOURCES)).applyInArrow(
        lambda table: _plan_group(table, most, shards, seed), "source string, block int, source_size long, target double, draws array<int>"
    )
    plan = write_table(plan.withColumnsRenamed({c: f"__{c}" for c in plan.columns}), "source-plan")
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_BLOCKS else plan
    return dealt.join(plan, ["__source", "__block"]).drop("__source", "__block")


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``draws``.

    Sources in code point order, null last, take the ``weights`` in turn.
    Targets add up to ``share`` times all sizes and stop at ``most`` times
    the source's own. ``draws`` lists the shards that take the document, once
    for each time it is taken; it may be empty. The same rows give the same
    draws, in any order. Columns of these names are replaced.
    """
    mixed = _with_draws(docs, size, id_col, source_col, weights, share, most, shards, seed)
    names = ("size", "source_size", "target", "draws")
    return mixed.drop(*names).withColumnsRenamed({f"__{n}": n for n in names})


def draw_mix(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    shards: int = 16,
    seed: int = 0,
) -> DataFrame:
    """The mixed documents as ``mix_sources`` draws them: a row of ``docs`` for each time one is taken.

    Rows of a shard lie together, in an order shuffled by a hash; large
    shards span several partitions.
    """
    mixed = _with_draws(docs, size, id_col, source_col, weights, share, most, shards, seed)
    drawn = mixed.select(*docs.columns, F.posexplode("__draws").alias("__turn", "__shard"))
    place = F.xxhash64(F.lit(seed), F.col(id_col), F.col("__turn"))
    spread = drawn.repartition("__shard", F.pmod(place, F.lit(64)))
    return spread.sortWithinPartitions("__shard", place).select(*docs.columns)
