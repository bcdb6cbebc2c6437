"""Groups of texts with alike shingle sets against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from civicgrid.llm import shingle_join
from civicgrid.llm.shingle_join import Likeness, SignatureTree, shingle_groups, shingle_sets

KIND = "doc_id long, text string, key string, root int"


def slow_set(text, words=4):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def slow_groups(sets, percent):
    """The smallest reachable position of each set, by repeated passes over all pairs."""
    root = list(range(len(sets)))
    alike = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    changed = True
    while changed:
        changed = False
        for i, j in alike:
            low = min(root[i], root[j])
            changed |= root[i] != low or root[j] != low
            root[i] = root[j] = low
    return root


def made_up_texts(rng, passage_words=60):
    """Texts with near copies at all distances, a shared passage, repeats and odd ones."""
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=passage_words)
    texts = []
    for size in (1, 3, 4, 5, 8, 12, 20, 40, 90, 200, 300):
        for _ in range(4):
            base = rng.choices(words, k=size)
            texts.append(base)
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.randint(0, 1 + size // 40)):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append(copy[: rng.randint(max(1, size * 9 // 10), size)])
    texts += [passage + rng.choices(words, k=rng.randint(0, 40)) for _ in range(80)]
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    return texts + texts[:10] + [None, "", " \n", "One two", "one\tTWO", "Été a b c d", "été a b c d"]


@pytest.mark.parametrize("block", [1 << 20, 3000, 300])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", block)
    texts = made_up_texts(random.Random(block))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], KIND)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(docs).collect()}
    sets = [slow_set(t) for t in texts]
    roots = slow_groups(sets, 85)
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, roots))}
    assert len(set(roots)) < len(texts) - 100


def test_alike_sets_share_a_part():
    rng = np.random.default_rng(1)
    for percent in (50, 85, 100):
        like = Likeness(percent)
        for size in [*range(1, 60), 100, 500, 3000]:
            for _ in range(5):
                one = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
                gone = rng.integers(0, size - like.smallest(size) + 1)
                new = rng.integers(0, 1 << 63, like.most_different(2 * size) + 1, np.uint64)
                other = np.unique(np.append(rng.permutation(one)[gone:], new[: rng.integers(0, len(new) + 1)]))
                shared = len(np.intersect1d(one, other))
                if 100 * shared >= percent * (len(one) + len(other) - shared) and shared < max(len(one), len(other)):
                    for deal in (0, 1):
                        assert np.intersect1d(like.part_hashes(one, deal), like.part_hashes(other, deal)).size


def test_tree_connects_what_all_pairs_connect():
    texts = [t for t in made_up_texts(random.Random(4)) if t and t.strip()]
    sets = list(shingle_sets(pa.array(texts), 4))
    for percent in (60, 85):
        classes = list(range(len(sets)))
        for i, j in SignatureTree(sets).links(np.arange(len(sets)), Likeness(percent)):
            low, high = sorted((classes[i], classes[j]))
            classes = [low if c == high else c for c in classes]
        assert classes == slow_groups([slow_set(t) for t in texts], percent)


def test_null_and_repeated_ids_and_no_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (None, None), (7, text), (7, text), (5, "")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in shingle_groups(docs).collect()), key=str)
    assert got == sorted([(None, 4, 7), (None, 0, None), (7, 4, 7), (7, 4, 7), (5, 0, 5)], key=str)
    assert shingle_groups(docs.limit(0)).count() == 0
