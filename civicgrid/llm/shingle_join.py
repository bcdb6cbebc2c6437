"""Documents whose sets of word shingles nearly agree, joined by signature trees.

The join is exact and keeps all links between different sets, in three steps.

1. Every set deals its shingles into so many parts, by hash, that two similar
   sets must agree in a whole part: there are more parts than shingles in
   which they can differ. Sets that share a part form loose groups. Copies of
   a set count once.
2. The sets of a loose group are put into a signature tree. A node holds the
   OR-combined bitmaps of its sets' shingles and the range of their sizes.
   The tree is walked against itself, and pairs of nodes are left out if even
   the largest possible overlap is too small, or if all their sets are
   connected already. What remains is compared shingle by shingle.
3. A loose group too large for one task is cut into blocks that all meet the
   first block. Sets that this leaves outside the group's largest class then
   meet every block.

Shingles are known by 64-bit hashes, and sets by 128-bit ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civicgrid.llm.components import connected_components
from civicgrid.llm.text import map_texts, split_words, text_slices
from civicgrid.session import write_table

SLICE_BYTES = 1 << 21
FANOUT = 16
BLOCK_SHINGLES = 1 << 20
BROADCAST_ROWS = 1 << 21
ODD = np.array([0xD6E8FEB86659FD93, 0xA5A3564B8F3A9C4D, 0xC2B2AE3D27D4EB4F, 0x9FB21C651E98DF25], np.uint64)


def _mix(values: np.ndarray, turn: int = 0) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * ODD[turn]
    values = (values ^ (values >> np.uint64(29))) * ODD[turn + 1]
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, A-Z lower-cased, as sorted hashes.

    A text with fewer words has one shingle of all its words; one without any has none.
    """
    split = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(map(xxh64_intdigest, split.distinct.to_pylist()), np.uint64, len(split.distinct))[split.ids]
    place = np.cumprod(np.full(words, ODD[0]))
    whole = max(0, len(hashes) - words + 1)
    runs = _mix(sum(hashes[i : i + whole] * place[i] for i in range(words)) + np.uint64(words)) if whole else hashes[:0]
    for end, size in zip(np.cumsum(split.sizes).tolist(), split.sizes.tolist()):
        if size >= words:
            yield np.unique(runs[end - size : end - words + 1])
        else:
            few = hashes[end - size : end]
            yield _mix((few * place[:size]).sum(keepdims=True, dtype=np.uint64) + np.uint64(size)) if size else few


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return b"".join(_mix(shingles, turn).sum(dtype=np.uint64).tobytes() for turn in (0, 1))


@dataclass(frozen=True)
class Likeness:
    """Sets are alike if they share ``percent`` of their union."""

    percent: int

    def smallest(self, size: int) -> int:
        """The smallest set that can be like one of ``size``."""
        return -(-size * self.percent // 100)

    def most_different(self, both: int) -> int:
        """How many shingles can be in one set alone, if both have ``both`` in all."""
        return both * (100 - self.percent) // (100 + self.percent)

    def part_hashes(self, shingles: np.ndarray, deal: int = 0) -> np.ndarray:
        """Hashes of the parts of a set; those of two alike but different sets have one in common.

        Sizes fall into classes, and a set deals out parts for each class in
        which a set like it, but no smaller, can be. Each ``deal`` parts the
        sets in another way.
        """
        if deal:
            shingles = np.sort(_mix(shingles + np.uint64(deal)))
        found = [np.zeros(0, np.uint64)]
        top = 1
        while self.smallest(top) <= len(shingles) or top <= len(shingles):
            bottom, top = top, max(top + 1, top * 6 // 5)  # the class holds sizes from bottom up to, but not including, top
            differ = self.most_different(2 * (top - 1))
            if top <= len(shingles) or self.smallest(bottom) > len(shingles) or not differ:
                continue
            spare = differ // 16
            parts = differ + 1 + spare
            part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            part, sums = part[first], np.add.reduceat(_mix(shingles, 1), first)
            if parts - len(part) > spare:  # the parts that agree may all be empty
                empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part)
                part, sums = np.append(part, empty), np.append(sums, np.zeros_like(empty))
            found.append(_mix(sums + part * ODD[2] + np.uint64(top) * ODD[3 : 4], 2))
        return np.concatenate(found)


class SignatureTree:
    """A tree over sets of hashes, each node with a bitmap, the range of sizes and the most shingles that share a bit."""

    def __init__(self, sets: list[np.ndarray]):
        order = np.argsort(np.array([s[0] for s in sets]), kind="stable")  # alike sets often share their smallest hash
        self.order, self.sets = order, [sets[i] for i in order]
        sizes = np.array([len(s) for s in self.sets])
        width = 1 << int(np.clip(np.ceil(np.log2(4 * sizes.mean())), 8, 16))
        bitmaps = np.empty((len(sets), width // 64), np.uint64)
        for i, s in enumerate(self.sets):
            bits = np.zeros(width, bool)
            bits[s & np.uint64(width - 1)] = True
            bitmaps[i] = np.packbits(bits).view(np.uint64)
        self.levels = [(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            bitmaps, low, high, extra = self.levels[-1]
            first = np.arange(0, len(bitmaps), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, first), np.minimum.reduceat(low, first), np.maximum.reduceat(high, first), np.maximum.reduceat(extra, first)))

    def may_meet(self, level: int, a: slice, b: slice, like: Likeness) -> np.ndarray:
        """Which pairs of nodes may hold alike sets, by sizes and by the most that their bitmaps let them share."""
        bitmaps, low, high, extra = self.levels[level]
        shared = np.bitwise_count(bitmaps[a, None] & bitmaps[None, b]).sum(axis=2, dtype=np.int64)
        most = np.minimum(shared + np.minimum(extra[a, None], extra[None, b]), np.minimum(high[a, None], high[None, b]))
        return (100 + like.percent) * most >= like.percent * (low[a, None] + low[None, b])

    def links(self, classes: np.ndarray, like: Likeness) -> list[tuple[int, int]]:
        """Pairs of alike sets that connect all sets which such pairs can connect.

        Sets with equal ``classes`` are known to be connected.
        """
        classes = classes[self.order]
        found = []
        pending = [(len(self.levels) - 1, 0, 0)]
        while pending:
            level, i, j = pending.pop()
            if level == 0:
                continue
            span = FANOUT**level
            inside = np.append(classes[i * span : (i + 1) * span], classes[j * span : (j + 1) * span])
            if (inside == inside[0]).all():
                continue
            a, b = (slice(n * FANOUT, min((n + 1) * FANOUT, len(self.levels[level - 1][0]))) for n in (i, j))
            open_ = self.may_meet(level - 1, a, b, like)
            if i == j:
                open_ = np.triu(open_, 1 if level == 1 else 0)
            if level > 1:
                near = sorted(np.argwhere(open_).tolist(), key=lambda p: i == j and p[0] == p[1])  # a node against itself goes first
                pending += [(level - 1, a.start + x, b.start + y) for x, y in near]
                continue
            for x in np.flatnonzero(open_.any(axis=1)):
                one = a.start + x
                others = b.start + np.flatnonzero(open_[x])
                others = others[classes[others] != classes[one]]
                for other in others[self._alike(one, others, like)] if len(others) else []:
                    if classes[other] != classes[one]:
                        classes[classes == classes[other]] = classes[one]
                        found.append((int(self.order[one]), int(self.order[other])))
        return found

    def _alike(self, one: int, others: np.ndarray, like: Likeness) -> np.ndarray:
        mine = self.sets[one]
        theirs = [self.sets[i] for i in others]
        sizes = np.array([len(s) for s in theirs])
        values = np.concatenate(theirs)
        hit = mine[np.minimum(np.searchsorted(mine, values), len(mine) - 1)] == values
        shared = np.add.reduceat(hit, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * shared >= like.percent * (len(mine) + sizes - shared)


def _share_a_part(parts: DataFrame) -> DataFrame:
    """``(node, root)`` for all nodes of ``parts (part, node)`` that share a part with another one, directly or through others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lead = None, None
        for batch in batches:
            part, node = batch["part"].to_numpy(), batch["node"].to_numpy()
            if not len(part):
                continue
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            leads = node[starts]
            if part[0] == last:
                leads[0] = lead
            last, lead = part[-1], leads[-1]
            pairs = np.stack([np.repeat(leads, np.diff(np.append(starts, len(part)))), node])
            pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    ordered = parts.repartition("part").sortWithinPartitions("part", "node")
    return connected_components(ordered.mapInArrow(run, "a long, b long").distinct())


def _node(key: bytes) -> int:
    """The number by which a set's key is known in graphs."""
    return int.from_bytes(key[:8], "little", signed=True)


def _parts(docs: DataFrame, text_col: str, words: int, like: Likeness) -> DataFrame:
    """``(part, node)`` for all parts of each set, once a task.

    They go straight into the join: written beside the documents they would take about as much room again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for _, texts in text_slices(batch["text"], SLICE_BYTES):
                nodes, parts = [], [np.zeros(0, np.uint64)]
                for shingles in shingle_sets(texts, words):
                    key = set_key(shingles) if len(shingles) else None
                    if key and key not in seen:
                        seen.add(key)
                        nodes.append(_node(key))
                        parts.append(like.part_hashes(shingles))
                node = np.repeat(np.array(nodes, np.int64), list(map(len, parts[1:])))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(parts).view(np.int64)), pa.array(node)], names=["part", "node"])

    return map_texts(docs.select(F.col(text_col).cast("string").alias("text")), run, "part long, node long")


def _mark(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Per document its number of shingles, and its set's key and node number."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_slices(batch["text"], SLICE_BYTES):
                sizes, keys = [], []
                for shingles in shingle_sets(texts, words):
                    sizes.append(len(shingles))
                    keys.append(set_key(shingles) if len(shingles) else None)
                rows = slice(first, first + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"][rows],
                        batch["text_hash"][rows],
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array([k and _node(k) for k in keys], pa.int64()),
                    ],
                    names=["id", "text_hash", "size", "key", "node"],
                )

    kind = source.schema["id"].dataType.simpleString()
    return write_table(map_texts(source, run, f"id {kind}, text_hash long, size long, key binary, node long"), "shingle-sets")


def _gather(docs: DataFrame, text_col: str, words: int, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the ``shingles`` of each set, worked out again from one text that has them."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.xxhash64(F.col(text_col).cast("string")).alias("text_hash"))
    hashes = wanted.select("text_hash").distinct()
    few = wanted.count() <= BROADCAST_ROWS
    source = texts.join(F.broadcast(hashes) if few else hashes, "text_hash", "left_semi").select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            for _, texts in text_slices(batch["text"], SLICE_BYTES):
                new = {}
                for shingles in shingle_sets(texts, words):
                    key = set_key(shingles)
                    if key not in seen:
                        seen.add(key)
                        new[key] = shingles.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(list(new), pa.binary()), pa.array(list(new.values()), pa.binary())], names=["key", "shingles"])

    sets = map_texts(source, run, "key binary, shingles binary").groupBy("key").agg(F.first("shingles").alias("shingles"))
    return wanted.drop("text_hash").join(sets, "key")


def _with_blocks(members: DataFrame, *group: str) -> DataFrame:
    """``members`` with how many ``blocks`` their group needs, and their own ``block``.

    Both sides of the join may be shuffled, so ``members`` should come without their shingles.
    """
    totals = members.groupBy(*group).agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    return members.join(totals, list(group)).withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))


def _connect(tasks: DataFrame, like: Likeness) -> DataFrame:
    """Links ``(a, b)``, a < b, between alike sets of the same root and task that connect different classes."""

    def run(table: pa.Table) -> pa.Table:
        keys, at = np.unique(np.array(table["key"].to_pylist(), object), return_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].take(pa.array(at)).to_pylist()]
        classes = table["class"].take(pa.array(at)).combine_chunks().dictionary_encode().indices.to_numpy()
        pairs = [sorted((keys[i], keys[j])) for i, j in SignatureTree(sets).links(classes, like)] if len(keys) > 1 else []
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.binary()), "b": pa.array([p[1] for p in pairs], pa.binary())})

    return tasks.select("root", "task", "key", "class", "shingles").groupBy("root", "task").applyInArrow(run, "a binary, b binary")


def _all_blocks(blocks: str):
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _connect_large(members: DataFrame, found: DataFrame, like: Likeness) -> DataFrame:
    """The links that groups of several blocks still lack: those of sets outside each group's largest class."""
    classes = connected_components(found.join(members.select(F.col("key").alias("a")), "a", "left_semi"))
    known = members.join(classes.select(F.col("node").alias("key"), F.col("root").alias("top")), "key", "left").withColumn("class", F.coalesce("top", "key"))
    largest = known.groupBy("root", "class").agg(F.sum("size").alias("total")).groupBy("root").agg(F.max_by("class", F.struct("total", "class")).alias("largest"))
    known = write_table(known.join(largest, "root").select("root", "key", "size", "shingles", "class", "blocks", "block", (F.col("class") != F.col("largest")).alias("outside")), "shingle-classes")
    outside = _with_blocks(known.where("outside").drop("blocks", "block"), "root").join(known.select("root", F.col("blocks").alias("all_blocks")).distinct(), "root")
    counts = outside.select("root", F.col("blocks").alias("rows")).distinct()
    name = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    rows = outside.withColumn("task", F.explode(F.transform(_all_blocks("all_blocks"), lambda c: name(F.col("block"), c))))
    columns = known.join(counts, "root").withColumn("task", F.explode(F.transform(_all_blocks("rows"), lambda r: name(r, F.col("block")))))
    slim = ["root", "task", "key", "class", "shingles"]
    return _connect(rows.select(*slim).unionByName(columns.select(*slim)), like)


def shingle_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of distinct ``words``-word shingles
    share ``percent`` percent of their union or more. ``component_id`` is the
    smallest id reachable over links, the document's own included.

    A text with fewer words has one shingle of them all. Null and empty texts
    have none, and are linked with nothing. Null ids never name a group that
    has another id; rows with repeated ids count each for itself. An empty
    table gives no rows, and other columns are not read.
    """
    like = Likeness(percent)
    marked = _mark(docs, id_col, text_col, words)
    groups = _share_a_part(_parts(docs, text_col, words, like))
    distinct = marked.where("size > 0").groupBy("key", "node", "size").agg(F.min("text_hash").alias("text_hash"))
    wanted = write_table(distinct.join(groups, "node").select("key", "node", "size", "text_hash", "root"), "shingle-groups")
    wanted = write_table(_with_blocks(wanted, "root"), "shingle-groups")
    members = write_table(_gather(docs, text_col, words, wanted), "shingle-members")

    # Chance agreements join large groups of unlike sets, but hardly ever again when the parts are dealt anew.
    large, deal = members.where("blocks > 1"), 0
    settled = [members.where("blocks = 1")]
    left = large.count()
    while left:
        deal += 1
        parts = large.select("root", "node", "shingles")

        def redeal(batches: Iterator[pa.RecordBatch], deal: int = deal) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(batch["root"].to_numpy().view(np.uint64), batch["shingles"].to_pylist())
                found = [_mix(like.part_hashes(np.frombuffer(shingles, np.uint64), deal) ^ root) for root, shingles in rows]
                node = np.repeat(batch["node"].to_numpy(), list(map(len, found)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)), pa.array(node)], names=["part", "node"])

        again = _share_a_part(map_texts(parts, redeal, "part long, node long"))
        regrouped = _with_blocks(large.select("key", "node", "size").join(again, "node"), "root")
        large = write_table(regrouped.join(large.select("key", "shingles"), "key"), "shingle-members")
        settled.append(large.where("blocks = 1"))
        large = large.where("blocks > 1")
        before, left = left, large.count()
        if left > before / 2:
            break

    small = settled[0]
    for more in settled[1:]:
        small = small.unionByName(more)
    tasks = small.withColumn("task", F.lit(0)).unionByName(
        large.withColumn("task", F.explode(F.when(F.col("block") == 0, _all_blocks("blocks")).otherwise(F.array("block"))))
    )
    links = write_table(_connect(tasks.withColumn("class", F.col("key")), like), "shingle-links")
    if left:
        links = links.unionByName(_connect_large(large, links, like))

    classes = connected_components(links).select(F.col("node").alias("key"), F.col("root").alias("top"))
    named = distinct.select("key").join(classes, "key", "left").select("key", F.coalesce("top", "key").alias("top"))
    rows = marked.select("id", "size", "key").join(named, "key", "left")
    lowest = rows.where("top is not null").groupBy("top").agg(F.min("id").alias("lowest"))
    return rows.join(lowest, "top", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("top").isNull(), F.col("id")).otherwise(F.col("lowest")).alias("component_id")
    )
