"""Distances between sources against SQL over the same rows and plain loops."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from oracle import assert_matches_sql

from civicgrid.llm import divergence
from civicgrid.llm.divergence import source_divergence
from civicgrid.llm.queries import SOURCE_DIVERGENCE_AUDIT_SQL, source_divergence_audit

KIND = "text string, lang string, source string, term string, n int"


def slow_pairs(rows, least):
    """All pairs, by a loop over every term of the language."""
    docs = [[(x or "") for x in r] for r in rows]
    held, count, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        held[lang].update(set(terms))
        count[lang, source].update(terms)
        groups[lang].add(source)
    out = {}
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least]
        total = {s: sum(count[lang, s][t] for t in kept) + 2 * len(kept) for s in sources}
        share = {(s, t): 1 + 10**9 * (count[lang, s][t] + 2) // total[s] for s in sources for t in kept}
        for a in sources:
            for b in sources - {a}:
                out[lang, a, b] = sum((share[a, t] - share[b, t]) ** 2 // (share[a, t] + share[b, t]) for t in kept)
    return out


@pytest.mark.parametrize("small", [False, True])
def test_pairs_of_random_texts(spark, monkeypatch, small):
    if small:  # several blocks of terms and slabs of rows
        monkeypatch.setattr(divergence, "LEAST_BLOCK", 16)
        monkeypatch.setattr(divergence, "MOST_BLOCK", 64)
        monkeypatch.setattr(divergence, "SLAB_CELLS", 20)
        monkeypatch.setattr(divergence, "SLICE_BYTES", 100)
    rng = random.Random(3)
    words = ["été", "Tea", "tea", "a1b", "ß", "x-y", " ", "日本"] + [f"{c}{d}" for c in "abcdefgh" for d in "ijklm"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice("de"), rng.choice("rstuvwxyz")) for _ in range(150)]
    rows += [(None, "d", "silent"), ("only here", "d", None), ("", None, "a"), ("tea", None, "b"), ("tea", "", "b")] + [("tea " * 500, "e", "r")] * 30
    pairs, terms = source_divergence(spark.createDataFrame([(*r, "clash", 1) for r in rows], KIND), 3)
    got = {(r.lang, r.source, r.peer): r.value for r in pairs.collect()}
    assert got == slow_pairs(rows, 3)
    assert terms.where("source = 'silent'").count() == 0


def test_empty_table(spark):
    assert [t.count() for t in source_divergence(spark.createDataFrame([], KIND))] == [0, 0]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_matches_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches_sql(source_divergence_audit(spark, root), SOURCE_DIVERGENCE_AUDIT_SQL, root)
