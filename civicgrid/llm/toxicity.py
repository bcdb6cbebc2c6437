"""Toxicity filter: a chain of linear classifiers, one per category.

Each category has a logistic model over the words that labelled documents of
that category favour. A model later in the chain also sees the probabilities
of the earlier categories. It is trained with out-of-fold probabilities, so
it learns to trust them no more than they deserve on new texts.

The chain is fitted on a bounded sample of labelled documents: words are
counted and chosen by Spark, and only the chosen words' counts reach the
driver. Every document is scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.llm.text import map_texts
from civicgrid.session import write_table

WORD = re.compile(r"[^\W_]+")
FOLDS = 5


@dataclass
class Chain:
    """Fitted models: ``columns`` numbers the words; a model has a weight per word, then per earlier category, then its bias."""

    categories: list[str]
    columns: dict[str, int]
    weights: list[np.ndarray]
    thresholds: list[float]

    def probabilities(self, text: str | None) -> list[float]:
        """The categories' probabilities for one text; null counts as empty."""
        at, values = word_features(text, self.columns)
        out: list[float] = []
        for weights in self.weights:
            z = weights[at] @ values + weights[len(self.columns) : -1] @ np.array(out) + weights[-1]
            out.append(float(1 / (1 + np.exp(-z))))
        return out


def word_features(text: str | None, columns: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the known words in ``text``, and how often they occur for its length, on a log scale."""
    words = WORD.findall((text or "").lower())
    found = Counter(filter(columns.__contains__, words))
    at = np.fromiter((columns[w] for w in found), np.int64, len(found))
    return at, np.log1p(np.fromiter(found.values(), np.float64, len(found)) * 200 / (len(words) + 50))


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, more: np.ndarray, target: np.ndarray, width: int, steps: int = 300) -> np.ndarray:
    """Weights of a lightly regularised logistic model over sparse ``values`` and the dense columns ``more``."""
    dense = np.hstack([more, np.ones((len(target), 1))])
    weights = np.zeros(width + dense.shape[1])
    rate = np.clip(target.mean(), 1e-4, 1 - 1e-4)
    weights[-1] = np.log(rate / (1 - rate))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        z = np.bincount(rows, values * weights[columns], len(target)) + dense @ weights[width:]
        error = 1 / (1 + np.exp(-z)) - target
        slope = np.concatenate([np.bincount(columns, values * error[rows], width), dense.T @ error]) / len(target)
        slope[:-1] += 1e-5 * weights[:-1]
        first += 0.1 * (slope - first)
        second += 0.01 * (slope**2 - second)
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def _best_threshold(scores: np.ndarray, target: np.ndarray) -> float:
    """The probability from which on a category counts as present: the best F1 among those more often right than wrong.

    It lies halfway to the next lower score.
    """
    order = np.argsort(-scores, kind="stable")
    ranked, hits = scores[order], np.cumsum(target[order])
    counts = np.arange(1, len(order) + 1)
    usable = np.append(ranked[1:] < ranked[:-1], True) & (2 * hits > counts)
    f1 = np.where(usable, 2 * hits / (counts + target.sum()), 0)
    if not len(f1) or f1.max() == 0:
        return 2.0
    at = int(np.argmax(f1))
    return float((ranked[at] + ranked[at + 1]) / 2) if at + 1 < len(ranked) else float(ranked[at])


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    max_training: int = 20_000,
    max_words: int = 4_000,
    least_evidence: float = 5.0,
) -> Chain:
    """Fit a chain in the order of ``categories``, columns of ``labels`` that hold 0, 1 or null.

    Of the labelled documents, at most ``max_training`` are used, chosen by a
    hash of their ids. A word is used if its documents belong to a category
    ``least_evidence`` standard errors more often than others do. Without
    labels, or for a category with only one value, nothing is ever flagged.
    """
    categories = list(categories)
    sample = labels.select(F.col(id_col).alias("__id"), *[F.col(c).cast("int").alias(f"__{c}") for c in categories])
    sample = sample.where("__id is not null").orderBy(F.xxhash64("__id"), "__id").limit(max_training)
    marks = [f"__{c}" for c in categories]
    chosen = write_table(docs.join(F.broadcast(sample), docs[id_col] == sample["__id"]).select(F.col(text_col).alias("text"), *marks), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {m: Counter() for m in marks}
        total: Counter = Counter()
        for batch in batches:
            for text, *marked in zip(*(c.to_pylist() for c in batch.columns)):
                words = set(WORD.findall((text or "").lower()))
                total.update(words)
                for mark, value in zip(marks, marked):
                    if value == 1:
                        seen[mark].update(words)
        columns = [list(total), list(total.values()), *([seen[m][w] for w in total] for m in marks)]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], names=["word", "n", *marks])

    counts = map_texts(chosen, count, "word string, n long, " + ", ".join(f"`{m}` long" for m in marks)).groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(m).alias(m) for m in marks])
    totals = chosen.agg(F.count("*"), *[F.coalesce(F.avg(m), F.lit(0.0)) for m in marks]).first()
    evidence = [(F.col(m) - F.col("n") * p) / F.sqrt(F.col("n") * p * (1 - p)) for m, p in zip(marks, totals[1:]) if 0 < p < 1]
    if not evidence:
        return Chain(categories, {}, [np.append(np.zeros(i), -20.0) for i in range(len(categories))], [2.0] * len(categories))
    strongest = F.greatest(*evidence, F.lit(0.0))
    words = counts.where("n >= 3").select("word", strongest.alias("evidence")).where(F.col("evidence") >= least_evidence)
    columns = {r["word"]: i for i, r in enumerate(words.orderBy(F.desc("evidence"), "word").limit(max_words).collect())}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_features(t.as_py(), columns) for t in batch.column(0)]
            arrays = [pa.array([f[i] for f in found], pa.list_(kind)) for i, kind in enumerate((pa.int64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*arrays, *batch.columns[1:]], names=["at", "value", *marks])

    table = map_texts(chosen, features, "at array<long>, value array<double>, " + ", ".join(f"`{m}` int" for m in marks)).toPandas()
    sizes = table["at"].map(len).to_numpy(np.int64)
    rows = np.repeat(np.arange(len(table)), sizes)
    at, values = np.concatenate(table["at"].to_list()).astype(np.int64), np.concatenate(table["value"].to_list())
    folds = np.random.default_rng(0).permutation(len(table)) % FOLDS

    chain = Chain(categories, columns, [], [])
    earlier = np.zeros((len(table), 0))
    for mark in marks:
        target = table[mark].to_numpy(np.float64)

        def fit(used: np.ndarray) -> np.ndarray:
            used = used & ~np.isnan(target)
            if not 0 < target[used].sum() < used.sum():
                return np.append(np.zeros(len(columns) + earlier.shape[1]), -20.0)
            place, mine = np.cumsum(used) - 1, used[rows]
            return fit_logistic(place[rows[mine]], at[mine], values[mine], earlier[used], target[used], len(columns))

        held_out = np.zeros(len(table))
        for fold in range(FOLDS):
            weights = fit(folds != fold)
            z = np.bincount(rows, values * weights[at], len(table)) + earlier @ weights[len(columns) : -1] + weights[-1]
            held_out = np.where(folds == fold, 1 / (1 + np.exp(-z)), held_out)
        chain.weights.append(fit(np.ones(len(table), bool)))
        known = ~np.isnan(target)
        chain.thresholds.append(_best_threshold(held_out[known], target[known]))
        earlier = np.column_stack([earlier, held_out])
    return chain


def classify(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """``docs`` with ``<category>_probability`` and ``is_<category>`` for each category; such columns are replaced."""
    names = [n for c in chain.categories for n in (f"{c}_probability", f"is_{c}")]
    kept = docs.drop(*names)
    place = kept.columns.index(text_col)
    schema = kept.select("*", *[F.lit(0.0 if i % 2 == 0 else False).alias(n) for i, n in enumerate(names)]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([chain.probabilities(t.as_py()) for t in batch.column(place)]).reshape(batch.num_rows, -1)
            added = [c for i, t in enumerate(chain.thresholds) for c in (pa.array(scores[:, i]), pa.array(scores[:, i] >= t))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=schema.names)

    return map_texts(kept, run, schema)
