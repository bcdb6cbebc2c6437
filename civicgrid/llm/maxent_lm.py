"""A hashed maximum-entropy language model with a class-factored softmax.

A word is chosen in steps: its class, then ever smaller groups of the class's
words, each by a softmax in context, and last by its share of the smallest
group. Classes gather words whose first letters tend to follow the same
words; groups go by the words' hashes. Every softmax starts from the counts
and adds weights of hashed context features: the last word, the ones before
it (skips), and the last two together (an n-gram).

Training is distributed: in every round each task takes gradient steps over
its own texts, and the steps are averaged by feature. Word counts come from
all training texts. Frequent words travel with the model, at most
``HEAD_WORDS`` of them; the others are looked up by a join.

Words are known by 64-bit hashes. The unseen words of a smallest group share
one outcome that counts as seen zero times, so all outcomes add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civicgrid.llm.text import map_texts, split_words, text_slices
from civicgrid.session import write_table

CLASSES = 16  # and groups of a class, and of a group
LEVELS = 3
NODES = sum(CLASSES**level for level in range(LEVELS))
LEAVES = CLASSES**LEVELS
BUCKET_BITS = 18
UNITS = 2048
CONTEXTS = 128
HEAD_WORDS = 1 << 18
STEP_TOKENS = 1 << 12
TASK_TOKENS = 1 << 21
SCORE_TOKENS = 1 << 12
BLOCK_ROWS = 64
SLICE_BYTES = 1 << 21
END = np.uint64(0x9E3779B97F4A7C15)
MIX = np.array([0xD6E8FEB86659FD93, 0xA5A3564B8F3A9C4D, 0xC2B2AE3D27D4EB4F, 0x9FB21C651E98DF25], np.uint64)


@dataclass
class Tokens:
    """Words of some texts: every text's words and then its end."""

    hashes: np.ndarray  # of distinct words
    units: np.ndarray  # groups of first letters, of distinct words
    ids: np.ndarray  # into the distinct words, a token each
    ends: np.ndarray  # after the last token of each text


def tokenise(texts: pa.Array) -> Tokens:
    """Split at ASCII white space with A-Z lower-cased; null counts as empty."""
    words = split_words(pc.ascii_lower(texts))
    distinct = words.distinct
    hashes = np.fromiter(map(xxh64_intdigest, distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint64, len(distinct))

    starts = np.frombuffer(distinct.buffers()[1], np.int32)[distinct.offset : distinct.offset + len(distinct) + 1].astype(np.int64)
    letters = np.frombuffer(distinct.buffers()[2] or b"", np.uint8)
    first = np.zeros(len(distinct), np.uint64)
    for i in range(3):
        has = starts[1:] - starts[:-1] > i
        first[has] = (first[has] << np.uint64(8)) | letters[starts[:-1][has] + i]
    units = ((first * MIX[0]) >> np.uint64(64 - 11)).astype(np.int64)

    ends = np.cumsum(words.sizes + 1)
    ids = np.full(int(ends[-1]) if len(ends) else 0, len(distinct), np.int64)
    inside = np.ones(len(ids), bool)
    inside[ends - 1] = False
    ids[inside] = words.ids
    return Tokens(np.append(hashes, END), np.append(units, UNITS), ids, ends)


def _before(values: np.ndarray, starts: np.ndarray, back: int) -> np.ndarray:
    """``values`` ``back`` tokens earlier, 0 before a text's start."""
    out = np.zeros_like(values)
    out[back:] = values[:-back] if len(values) > back else 0
    for i in range(back):
        at = starts + i
        out[at[at < len(out)]] = 0
    return out


def context_features(tokens: Tokens) -> np.ndarray:
    """Hashes of each token's four context features."""
    words = tokens.hashes[tokens.ids]
    starts = np.concatenate([[0], tokens.ends[:-1]]).astype(np.int64)
    one, two, three = (_before(words, starts, back) for back in (1, 2, 3))
    return np.stack([one * MIX[0], two * MIX[1], three * MIX[2], (one ^ (two * MIX[1])) * MIX[3]], axis=1)


def choices(hashes: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For words of these classes, the softmax of each level, numbered from the top, and what it has to choose; a row a level.

    The last softmax and choice together tell the smallest group.
    """
    nodes, chosen = [np.zeros(len(hashes), np.int64)], [classes]
    for level in range(1, LEVELS):
        nodes.append(nodes[-1] * CLASSES + chosen[-1] + 1)
        chosen.append(((hashes >> np.uint64(64 - 4 * level)) & np.uint64(CLASSES - 1)).astype(np.int64))
    return np.array(nodes), np.array(chosen)


def leaf_of(nodes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The number of each word's smallest group."""
    return (nodes[-1] - (NODES - CLASSES ** (LEVELS - 1))) * CLASSES + chosen[-1]


@dataclass
class MaxentModel:
    """Weights per feature bucket, log shares by counts in every softmax, classes of units, and the counts behind words' shares."""

    weights: np.ndarray
    shares: np.ndarray
    classes: np.ndarray
    leaf_totals: np.ndarray
    head: np.ndarray
    head_counts: np.ndarray
    tokens: int
    words: int
    counts: DataFrame | None = None

    def buckets(self, features: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Where the weights of ``features`` in these softmaxes are."""
        mixed = (features ^ (nodes.astype(np.uint64) * MIX[3])[:, None]) * MIX[1]
        return (mixed >> np.uint64(65 - len(self.weights).bit_length())).astype(np.uint32)

    def scores(self, buckets: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Log probabilities of all choices in these softmaxes."""
        total = self.shares.take(nodes, axis=0)
        for i in range(buckets.shape[1]):
            total += self.weights.take(buckets[:, i], axis=0)
        highest = total
        while highest.shape[1] > 1:  # much faster than max() over short rows
            half = highest.shape[1] // 2
            highest = np.maximum(highest[:, :half], highest[:, half:])
        total -= highest
        total -= np.log(np.exp(total) @ np.ones((total.shape[1], 1), np.float32))
        return total


def _count_words(train: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Counts of all words (word, unit, n), and how often each unit follows each context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        follows = np.zeros(UNITS * CONTEXTS, np.int64)
        names = ["word", "unit", "n", "follows"]
        for batch in batches:
            for _, texts in text_slices(batch.column(0), SLICE_BYTES):
                tokens = tokenise(texts)
                n = np.bincount(tokens.ids, minlength=len(tokens.hashes))
                yield pa.RecordBatch.from_arrays([pa.array(tokens.hashes.view(np.int64)), pa.array(tokens.units), pa.array(n), pa.nulls(len(n), pa.binary())], names=names)
                starts = np.concatenate([[0], tokens.ends[:-1]]).astype(np.int64)
                context = (_before(tokens.hashes[tokens.ids], starts, 1) * MIX[1]) >> np.uint64(64 - 7)
                units = tokens.units[tokens.ids]
                inner = units < UNITS
                follows += np.bincount(units[inner] * CONTEXTS + context[inner].astype(np.int64), minlength=len(follows))
        rows = follows.reshape(-1, CONTEXTS).astype(np.int64)
        used = np.flatnonzero(rows.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.nulls(len(used), pa.int64()), pa.array(used), pa.nulls(len(used), pa.int64()), pa.array([r.tobytes() for r in rows[used]], pa.binary())], names=names)

    found = write_table(map_texts(train, run, "word long, unit long, n long, follows binary"), "word-counts-by-task")
    counts = write_table(found.where("follows is null").groupBy("word", "unit").agg(F.sum("n").alias("n")), "word-counts")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for unit, row in zip(*(c.to_pylist() for c in batch.columns)):
                totals[unit] = totals.get(unit, 0) + np.frombuffer(row, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=["unit", "follows"])

    summed = found.where("follows is not null").select("unit", "follows").repartition("unit").mapInArrow(add, "unit long, follows binary").collect()
    follows = np.zeros((UNITS, CONTEXTS))
    for unit, row in summed:
        follows[unit] = np.frombuffer(row, np.int64)
    return counts, follows


def group_units(follows: np.ndarray, classes: int) -> np.ndarray:
    """Classes of units that follow the same contexts, by weighted k-means from the most frequent units on."""
    totals = follows.sum(axis=1)
    points = np.sqrt(follows / np.maximum(totals, 1)[:, None])
    centres = [points[np.argmax(totals)]]
    apart = np.full(len(points), np.inf)
    for _ in range(1, classes):
        apart = np.minimum(apart, ((points - centres[-1]) ** 2).sum(axis=1))
        centres.append(points[np.argmax(apart * totals)])
    middle = np.array(centres)
    for _ in range(25):
        nearest = np.argmin((middle**2).sum(axis=1) - 2 * points @ middle.T, axis=1)
        for c in range(classes):
            mine = nearest == c
            if totals[mine].sum():
                middle[c] = np.average(points[mine], axis=0, weights=totals[mine])
    return nearest


def aligned(table: np.ndarray) -> np.ndarray:
    """A copy whose rows of ``CLASSES`` numbers each fill one line of the processor's cache."""
    room = np.empty(table.nbytes + 64, np.uint8)
    start = -room.ctypes.data % 64
    copy = room[start : start + table.nbytes].view(table.dtype).reshape(table.shape)
    copy[:] = table
    return copy


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """``table[rows] = values``, faster, as each row is moved as one item."""
    row = np.dtype((np.void, table.itemsize * table.shape[1]))
    np.put(table.view(row), rows, values.view(row))


def take_step(model: MaxentModel, squares: np.ndarray, touched: np.ndarray, features: np.ndarray, nodes: np.ndarray, chosen: np.ndarray, rate: float) -> None:
    """Move ``model`` down the gradient of some tokens' choices; ``squares`` and ``touched`` add up slopes and uses by bucket."""
    used = model.buckets(features, nodes)
    error = model.scores(used, nodes)
    np.exp(error, out=error)
    error[np.arange(len(chosen)), chosen] -= 1
    flat = used.ravel()
    # Uses in the order of their buckets: sorting plain numbers is faster than argsort.
    keys = np.sort((flat.astype(np.uint64) << np.uint64(32)) | np.arange(len(flat), dtype=np.uint64))
    order = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64) // used.shape[1]
    ranked = (keys >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    rows = ranked[first]
    times = np.diff(np.append(first, len(flat)))
    slope = error.take(order[first], axis=0)
    often = times > 1
    if often.any():
        slope[often] = np.add.reduceat(error.take(order[np.repeat(often, times)], axis=0), np.cumsum(times[often]) - times[often], axis=0)
    total = squares.take(rows, axis=0)
    total += slope * slope
    _put_rows(squares, rows, total)
    slope *= rate
    slope /= np.sqrt(total, out=total)
    _put_rows(model.weights, rows, model.weights.take(rows, axis=0) - slope)
    touched[rows] += times


def _train_round(train: DataFrame, model: MaxentModel, rate: float) -> None:
    """Let every task take gradient steps over its texts, then move the model by their average."""
    start, shares, classes = model.weights, model.shares, model.classes

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = MaxentModel(aligned(start), shares, classes, *[None] * 3, 0, 0)
        squares, touched = aligned(np.full(start.shape, 1e-2, np.float32)), np.zeros(len(start), np.int64)
        for batch in batches:
            for _, texts in text_slices(batch.column(0), SLICE_BYTES):
                tokens = tokenise(texts)
                features = context_features(tokens)
                nodes, chosen = choices(tokens.hashes, classes[tokens.units])
                for at in range(0, len(features), STEP_TOKENS):
                    ids = tokens.ids[at : at + STEP_TOKENS]
                    for level in range(LEVELS):
                        take_step(own, squares, touched, features[at : at + STEP_TOKENS], nodes[level][ids], chosen[level][ids], rate)
        own.weights -= start
        blocks = np.flatnonzero(touched.reshape(-1, BLOCK_ROWS).any(axis=1))
        for some in np.array_split(blocks, len(blocks) // 512 + 1):
            cut = [slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS) for b in some]
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array([own.weights[c].tobytes() for c in cut], pa.binary()), pa.array([touched[c].tobytes() for c in cut], pa.binary())], names=["block", "moved", "weight"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for block, moved, weight in zip(*(c.to_pylist() for c in batch.columns)):
                weight = np.frombuffer(weight, np.int64)
                total = sums.setdefault(block, [np.zeros((BLOCK_ROWS, CLASSES)), np.zeros(BLOCK_ROWS)])
                total[0] += np.frombuffer(moved, np.float32).reshape(BLOCK_ROWS, CLASSES) * weight[:, None]
                total[1] += weight
        means = [(m / np.maximum(w, 1)[:, None]).astype(np.float32).tobytes() for m, w in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(means, pa.binary())], names=["block", "moved"])

    moves = map_texts(train, steps, "block long, moved binary, weight binary").repartition("block").mapInArrow(average, "block long, moved binary")
    weights = start.copy()
    for block, moved in moves.collect():  # as large as the model
        weights[block * BLOCK_ROWS : (block + 1) * BLOCK_ROWS] += np.frombuffer(moved, np.float32).reshape(BLOCK_ROWS, CLASSES)
    model.weights = weights


def _group_totals(counts: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add-one counts of the smallest groups, and the log shares they give the choices of every softmax."""
    parts = counts.groupBy("unit", F.shiftrightunsigned("word", 64 - 4 * (LEVELS - 1)).alias("group")).agg((F.sum("n") + F.count("*")).alias("n"))
    by_leaf = parts.groupBy((F.get(F.lit(classes), F.col("unit").cast("int")) * (LEAVES // CLASSES) + F.col("group")).alias("leaf")).agg(F.sum("n"))
    totals = np.ones(LEAVES)
    for leaf, n in by_leaf.collect():  # LEAVES rows at most
        totals[leaf] += n
    levels = [totals.reshape(CLASSES**level, CLASSES, -1).sum(axis=2) for level in range(LEVELS)]
    return totals, np.log(np.vstack([t / t.sum(axis=1, keepdims=True) for t in levels])).astype(np.float32)


def fit_maxent(train: DataFrame, text_col: str = "text", rounds: int = 2, rate: float = 0.1) -> MaxentModel:
    """Fit the model to all texts of ``train``; each text is used for counting, and for steps in one round."""
    texts = train.select(F.col(text_col).cast("string").alias("text"))
    counts, follows = _count_words(texts)
    classes = np.append(group_units(follows, CLASSES - 1), CLASSES - 1)
    tokens, words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    leaf_totals, shares = _group_totals(counts, classes)

    # The lowest count that leaves no more than HEAD_WORDS words.
    steps = sorted(counts.groupBy("n").agg(F.count("*")).collect(), reverse=True)
    within = np.cumsum([s[1] for s in steps]) <= HEAD_WORDS
    lowest = min((s[0] for s, fits in zip(steps, within) if fits), default=1 << 62)
    head = counts.where(F.col("n") >= lowest).select("word", "n").toArrow()
    hashes = head["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    model = MaxentModel(
        np.zeros((1 << BUCKET_BITS, CLASSES), np.float32), shares, classes, leaf_totals,
        hashes[order], head["n"].to_numpy()[order], tokens, words, counts,
    )
    for turn in range(rounds):
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        # Each task hands on as much as the model's size, so small partitions are trained on together.
        _train_round(part.coalesce(tokens // TASK_TOKENS + 1), model, rate)
    return model


def score_texts(docs: DataFrame, model: MaxentModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text and its end. The
    base is the add-one estimate from word counts alone. A null text counts
    as empty; repeated ids are scored each for itself.
    """
    counts, model = model.counts, MaxentModel(**{**model.__dict__, "counts": None})
    source = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = source.schema[0].dataType.simpleString()
    space = np.log10(model.tokens + model.words + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        leaf_logs = np.log10(model.leaf_totals)
        logs = np.log10(model.head_counts + 1)
        names = ["row", "word", id_col, "n_tokens", "n_known", "base_score", "score", "times"]
        for batch in batches:
            for first, texts in text_slices(batch.column(1), SLICE_BYTES):
                tokens = tokenise(texts)
                place = np.minimum(np.searchsorted(model.head, tokens.hashes), max(0, len(model.head) - 1))
                known = model.head[place] == tokens.hashes if len(model.head) else np.zeros(len(tokens.hashes), bool)
                log_count = np.where(known, logs[place], 0) if len(model.head) else np.zeros(len(known))
                nodes, chosen = choices(tokens.hashes, model.classes[tokens.units])
                features, in_context = context_features(tokens), np.zeros(len(tokens.ids))
                for at in range(0, len(in_context), SCORE_TOKENS):
                    some = slice(at, at + SCORE_TOKENS)
                    for level in range(LEVELS):
                        node, choice = nodes[level][tokens.ids[some]], chosen[level][tokens.ids[some]]
                        logs_of_all = model.scores(model.buckets(features[some], node), node)
                        in_context[some] += logs_of_all[np.arange(len(choice)), choice]
                starts = np.concatenate([[0], tokens.ends[:-1]])
                per_token = log_count[tokens.ids]
                sizes = np.diff(np.append(0, tokens.ends))
                own = row + np.arange(len(texts))
                seen = np.add.reduceat(per_token, starts)
                score = seen + np.add.reduceat(in_context / np.log(10) - leaf_logs[leaf_of(nodes, chosen)][tokens.ids], starts)
                n_known = np.add.reduceat(known[tokens.ids].astype(np.int64), starts)
                # A document's own row needs no lookup; its key only spreads such rows.
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(own), batch.column(0).slice(first, len(texts)), pa.array(sizes), pa.array(n_known), pa.array(seen - sizes * space), pa.array(score), pa.nulls(len(texts), pa.int64())], names=names)
                rare = np.flatnonzero(~known[tokens.ids])
                cells, times = np.unique(np.repeat(np.arange(len(texts)), sizes)[rare] * len(known) + tokens.ids[rare], return_counts=True)
                empty = [pa.nulls(len(cells), t) for t in (batch.schema[0].type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                rare_words = tokens.hashes[cells % len(known)].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own[cells // len(known)]), pa.array(rare_words), *empty, pa.array(times)], names=names)
                row += len(texts)

    parts = map_texts(source, run, f"row long, word long, `{id_col}` {kind}, n_tokens long, n_known long, base_score double, score double, times long")
    looked_up = parts.join(counts.select("word", "n"), "word", "left")
    more = F.coalesce(F.sum(F.col("times") * F.log10(F.col("n") + 1)), F.lit(0.0))
    found = F.coalesce(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))), F.lit(0))
    return looked_up.groupBy("row").agg(
        F.max(id_col).alias(id_col),
        F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + found).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.max("base_score") + more).alias("base_score"),
        (F.max("score") + more).alias("score"),
    ).drop("row")
