"""Near-duplicate groups against a brute-force version over all pairs."""

import random

import pandas as pd
import pytest
import xxhash

from civicgrid.llm import components
from civicgrid.llm.components import connected_components
from civicgrid.llm.simhash import drop_near_duplicates, links, near_duplicate_groups, text_fingerprint


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, near):
    """Smallest reachable index for each value, by repeated passes over all pairs."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if near(a, b) and root[j] < root[i]:
                    root[i] = root[j]
                    changed = True
    return root


def test_fingerprint_of_one_text():
    for text in (None, "", " \n", "One", "One two", "a b c", "A b c d É e " * 40, "x " * 70_000):
        assert text_fingerprint(text and text.encode()) == slow_fingerprint(text)


def test_groups_of_texts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.choice((3, 5, 60)))) for _ in range(60)]
    texts += [t + " z" for t in texts[:20]] + texts[:5] + [None, "", " "]
    rows = [(i, t, 0, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int, component_id string")
    got = near_duplicate_groups(docs).toPandas().set_index("doc_id")
    prints = [slow_fingerprint(t) for t in texts]
    assert [int(got.fingerprint[i]) % (1 << 64) for i in range(len(texts))] == prints
    assert [got.component_id[i] for i in range(len(texts))] == slow_groups(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    kept = drop_near_duplicates(docs).toPandas()
    assert list(kept.columns) == docs.columns
    assert len(kept) == got.component_id.nunique() == got.component_id[kept.doc_id].nunique()


def test_crowded_and_sparse_cells_connect_alike(spark):
    rng = random.Random(2)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    values = set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(40):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            values.add(signed(value))
    values = sorted(values)
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for most in (0, 1, 2):
        root = slow_groups(values, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= most)
        for crowded in (1, 64):
            found = connected_components(links(nodes, most, crowded)).toPandas()
            roots = dict(zip(found.node, found.root))
            assert [roots.get(v, v) for v in values] == [values[r] for r in root]


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "d e f"), (3, "a b c"), (3, "a b c"), (4, None)], "doc_id long, text string")
    groups = near_duplicate_groups(docs).toPandas()
    assert len(groups) == 5
    kept = drop_near_duplicates(docs).toPandas()
    assert sorted(kept.text.fillna("")) == ["", "a b c", "d e f"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0


@pytest.mark.parametrize("small", [0, 1 << 17])
def test_components_of_a_path_and_a_star(spark, monkeypatch, small):
    monkeypatch.setattr(components, "SMALL", small)
    path = [(i, i + 1) for i in range(50)]
    star = [(100, i) for i in range(101, 400)]
    found = connected_components(spark.createDataFrame(path + star, "a long, b long")).toPandas()
    assert dict(zip(found.node, found.root)) == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 400)}
    assert isinstance(found, pd.DataFrame) and found.node.is_unique
    rng = random.Random(8)
    links = [tuple(sorted(rng.sample(range(300), 2))) for _ in range(160)]
    root = slow_groups(list(range(300)), lambda a, b: a == b or (min(a, b), max(a, b)) in links)
    names = [f"{i:03}".encode() for i in range(300)]
    found = connected_components(spark.createDataFrame([(names[a], names[b]) for a, b in links], "a binary, b binary")).collect()
    assert {bytes(r.node): bytes(r.root) for r in found} == {names[n]: names[root[n]] for link in links for n in link}
