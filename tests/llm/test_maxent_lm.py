"""The language model: exact counts, outcomes that add up to one, and held-out gain over word counts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from civicgrid.llm import maxent_lm
from civicgrid.llm.maxent_lm import MaxentModel, aligned, choices, context_features, fit_maxent, leaf_of, score_texts, take_step, tokenise

KIND = "doc_id long, text string, word string"


def make(seed, n):
    """Made-up texts in two "languages" that share no words; a few are null, empty or repeated."""
    rng = random.Random(seed)
    lexicons = [[a + b + c for a in first for b in "aeiou" for c in "rstlmn"] for first in ("bdg", "kpv")]
    rows = [" ".join(w.title() for w in rng.choices(rng.choice(lexicons), k=rng.choice((1, 20, 200)))) for _ in range(n)]
    return [None, "", " \n", rows[0], *rows]


def words_of(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def test_tokens_and_contexts():
    texts = [" A b\x0bC ", None, "", "É ünï", "a"]
    got = tokenise(pa.array(texts))
    assert got.ends.tolist() == [4, 5, 6, 9, 11]
    hashes = got.hashes[got.ids].tolist()
    expected = [h for t in texts for h in [*(xxh64_intdigest(w) for w in words_of(t)[:-1]), int(maxent_lm.END)]]
    assert hashes == expected
    features = context_features(got)
    assert (features[[0, 4, 5, 6, 9]] == features[0]).all() and (features[1] == features[10]).all()
    assert (features[2] != features[1]).any()


def test_step_follows_the_slopes():
    """A step over cache-aligned tables moves every bucket by the sum of its uses' slopes."""
    rng = np.random.default_rng(3)
    start = rng.normal(size=(64, maxent_lm.CLASSES)).astype(np.float32)
    shares = rng.normal(size=(maxent_lm.NODES, maxent_lm.CLASSES)).astype(np.float32)
    model = MaxentModel(aligned(start), shares, *[None] * 4, 0, 0)
    squares, touched = aligned(np.full(start.shape, 1e-2, np.float32)), np.zeros(len(start), np.int64)
    assert model.weights.ctypes.data % 64 == squares.ctypes.data % 64 == 0
    features = rng.integers(0, 1 << 63, (30, 4)).astype(np.uint64)
    nodes, chosen = rng.integers(0, maxent_lm.NODES, 30), rng.integers(0, maxent_lm.CLASSES, 30)
    used = model.buckets(features, nodes)
    slopes, times = np.zeros(start.shape), np.zeros(len(start), int)
    for buckets, node, choice in zip(used, nodes, chosen):
        error = np.exp(shares[node] + start[buckets].sum(axis=0), dtype=float)
        error /= error.sum()
        error[choice] -= 1
        for bucket in buckets:
            slopes[bucket] += error
            times[bucket] += 1
    take_step(model, squares, touched, features, nodes, chosen, 0.1)
    assert (touched == times).all() and times.max() > 2 and times.min() == 0
    assert squares == pytest.approx(1e-2 + slopes**2, rel=1e-3)
    assert model.weights == pytest.approx(start - 0.1 * slopes / np.sqrt(1e-2 + slopes**2), abs=1e-4)


@pytest.mark.parametrize("head", [1 << 18, 10])
def test_scores(spark, monkeypatch, head):
    monkeypatch.setattr(maxent_lm, "HEAD_WORDS", head)
    monkeypatch.setattr(maxent_lm, "TASK_TOKENS", 1000)
    train, test = make(11, 400), make(12, 60) + ["unseen words here"]
    model = fit_maxent(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(train)], KIND).repartition(3))
    assert len(model.head) <= head
    seen = Counter(w for t in train for w in words_of(t))
    total = sum(seen.values())
    got = score_texts(spark.createDataFrame([(i, t, "clash") for i, t in enumerate(test)] + [(1, "again", None)], KIND), model).toPandas()
    assert len(got) == len(test) + 1 and (got.train_tokens == total).all()
    got = got[got.n_tokens.ne(2) | got.doc_id.ne(1)].set_index("doc_id")
    for i, text in enumerate(test):
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words_of(text))
        assert got.base_score[i] == pytest.approx(base) and got.n_tokens[i] == len(words_of(text))
        assert got.n_known[i] == sum(seen[w] > 0 for w in words_of(text))
    assert got.score.sum() > 0.97 * got.base_score.sum()

    # All outcomes after one context: every known word, and the unseen words of each smallest group.
    context = context_features(tokenise(pa.array(["bar " * 3])))[-1:]
    nodes = np.arange(maxent_lm.NODES)
    after = np.exp(model.scores(model.buckets(context.repeat(len(nodes), axis=0), nodes), nodes))
    rows = model.counts.toPandas()
    path, chosen = choices(rows.word.to_numpy().view(np.uint64), model.classes[rows.unit])
    mass = np.ones(maxent_lm.LEAVES)
    np.add.at(mass, leaf_of(path, chosen), rows.n + 1)
    assert mass == pytest.approx(model.leaf_totals)
    reached = np.ones(1)
    for level in range(maxent_lm.LEVELS):
        first = sum(maxent_lm.CLASSES**above for above in range(level))
        reached = (reached[:, None] * after[first : first + len(reached)]).ravel()
    assert float((reached * mass / model.leaf_totals).sum()) == pytest.approx(1, abs=1e-5)


def test_context_tells_words_of_a_class_apart(spark):
    """Words with the same first letters are of one class, and here equally frequent."""
    rng = random.Random(5)
    pairs = ["red cartoon", "blue cartel"]
    model = fit_maxent(spark.createDataFrame([(i, " ".join(rng.choices(pairs, k=50)), None) for i in range(400)], KIND).repartition(2))
    tests = ["red cartoon", "red cartel", "blue cartel", "blue cartoon"]
    got = score_texts(spark.createDataFrame([(i, t, None) for i, t in enumerate(tests)], KIND), model).toPandas().set_index("doc_id").score
    assert got[0] > got[1] + 0.5 and got[2] > got[3] + 0.5


def test_empty_tables(spark):
    none = spark.createDataFrame([], KIND)
    model = fit_maxent(none)
    assert score_texts(none, model).count() == 0
    got = score_texts(spark.createDataFrame([(1, "a b", "x")], KIND), model).first()
    assert (got.n_tokens, got.n_known, got.train_tokens, got.base_score) == (3, 0, 0, 0)
