"""Near-duplicate groups by SimHash.

Each text becomes a 64-bit fingerprint of its word shingles. Fingerprints are
embedded as 32 two-bit segments, each holding its number of set bits. The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so a grid range join on the embedding finds every pair worth checking,
and the differing bits are then counted exactly.

Equal texts share a fingerprint and are joined as one node, so large groups
of copies cost nothing. Cells that many fingerprints share are linked through
the values one bit away instead of pair by pair: two fingerprints are at most
two bits apart exactly if they share such a value, and at most 65 of them can.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.llm.components import connected_components
from civicgrid.llm.text import map_texts
from civicgrid.session import write_table

SEED = 42
BLOCK = 1 << 16
LOW_BITS = 0x5555555555555555


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit SimHash of one text's shingles; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    total = len(words) - shingle_words + 1
    counts = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        size = min(BLOCK, total - start)
        parts = [words[start + i : start + i + size] for i in range(shingle_words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*parts)), repeat(SEED)), np.uint64, size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(size, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: ``id_col`` and its ``fingerprint`` as a signed long.

    A null text counts as empty. Other columns are not read.
    """
    source = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[id_col, "fingerprint"])

    kind = source.schema[0].dataType.simpleString()
    return map_texts(source, run, f"`{id_col}` {kind}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_counts(fingerprint: Column) -> Column:
    """The 32 per-segment bit counts (0 to 2) of a fingerprint, two bits each, in one long."""
    upper = F.shiftrightunsigned(fingerprint, 1)
    both = F.shiftleft(fingerprint.bitwiseAND(upper).bitwiseAND(F.lit(LOW_BITS)), 1)
    return both.bitwiseOR(fingerprint.bitwiseXOR(upper).bitwiseAND(F.lit(LOW_BITS)))


def manhattan(a: Column, b: Column) -> Column:
    """Sum over the segments of the absolute difference of their bit counts."""
    odd = a.bitwiseXOR(b)
    low = odd.bitwiseAND(F.lit(LOW_BITS))
    # 0 against 2 differs in the high bit alone; 1 against 2 differs in both and counts once.
    twos = F.shiftrightunsigned(odd, 1).bitwiseAND(F.lit(LOW_BITS)).bitwiseAND(F.bitwise_not(low))
    return F.bit_count(low) + 2 * F.bit_count(twos)


def _cell_masks(max_bits: int) -> list[int]:
    """Masks that keep all but ``max_bits`` of the axis groups of the grid.

    Embeddings at distance ``max_bits`` or less differ on at most so many
    axes, so they fall into the same cell under at least one mask.
    """
    groups = max_bits + 4
    cuts = [32 * g // groups for g in range(groups + 1)]
    group_masks = [sum(3 << (2 * axis) for axis in range(a, b)) for a, b in zip(cuts, cuts[1:])]
    return [_signed(sum(kept)) for kept in combinations(group_masks, 4)]


def links(nodes: DataFrame, max_bits: int = 2, crowded: int = 64) -> DataFrame:
    """Links ``(a, b)``, a < b, that connect all fingerprints within ``max_bits`` bits.

    ``nodes`` holds distinct ``fingerprint`` values. In cells of up to
    ``crowded`` members every pair is checked; in fuller cells members are
    linked through shared values one bit away, which connects the same
    fingerprints. That needs ``max_bits`` of 2 at most.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    counts = segment_counts(F.col("fingerprint"))
    masks = _cell_masks(max_bits)
    cells = nodes.select("fingerprint", counts.alias("counts"), F.posexplode(F.array(*[counts.bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "cell"))
    sizes = cells.groupBy("mask", "cell").agg(F.count("*").alias("members")).where("members > 1")
    shared = write_table(cells.join(sizes, ["mask", "cell"]), "simhash-cells")

    few = shared.where(F.col("members") <= crowded)
    left = few.select("mask", "cell", F.col("fingerprint").alias("a"), F.col("counts").alias("a_counts"))
    right = few.select("mask", "cell", F.col("fingerprint").alias("b"), F.col("counts").alias("b_counts"))
    pairs = (
        left.join(right, ["mask", "cell"])
        .where(F.col("a") < F.col("b"))
        .where(manhattan(F.col("a_counts"), F.col("b_counts")) <= max_bits)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
    )

    many = shared.where(F.col("members") > crowded).select("fingerprint").distinct()
    near = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])
    if max_bits == 2:
        balls = many.select("fingerprint", F.explode(near).alias("value"))
    else:
        # The lower of a value and its one-bit neighbour names that bit's edge, which only those two share.
        edges = F.transform(near, lambda v: F.struct(F.least(v, F.col("fingerprint")).alias("x"), F.greatest(v, F.col("fingerprint")).alias("y")))
        balls = many.select("fingerprint", F.explode(edges).alias("value")) if max_bits else many.select("fingerprint", F.col("fingerprint").alias("value"))
    met = balls.groupBy("value").agg(F.collect_list("fingerprint").alias("met")).where(F.size("met") > 1)
    stars = met.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a < b")
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Null ids never name a group unless it holds
    nothing else; an empty table gives no rows.
    """
    marked = write_table(fingerprints(docs, id_col, text_col, shingle_words), "simhash-fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    found = connected_components(links(nodes, max_bits))
    rooted = nodes.join(found, nodes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = write_table(rooted, "simhash-groups")
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    The one that stays has the smallest hash of id and text, so reruns agree
    and null or repeated ids do no harm. Of exactly repeated rows one stays.
    """
    keyed = docs.withColumn("__row", F.xxhash64(id_col, text_col))
    groups = near_duplicate_groups(keyed, "__row", text_col, shingle_words, max_bits)
    kept = groups.where(F.col("__row") == F.col("component_id")).select("__row").distinct()
    return keyed.join(kept, "__row", "left_semi").dropDuplicates(["__row", id_col]).select(*docs.columns)
