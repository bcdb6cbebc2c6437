"""Phrase fingerprints: the parse, and likeness against the true overlap of the phrase sets."""

import random

import pytest
from pyspark.sql import functions as F

from civicgrid.llm.lz_fingerprint import likeness, phrases, signatures, with_fingerprints


def test_phrases_are_new_each_time():
    assert phrases("aababcabcd") == ["a", "ab", "abc", "abcd"]
    assert phrases("aaaa") == ["a", "aa"]
    assert phrases("") == []
    rng = random.Random(8)
    for size in (0, 1, 7, 5000):
        text = "".join(rng.choices("abc é\n", k=size))
        expected, start = {}, 0
        for stop in range(1, size + 1):
            if text[start:stop] not in expected or stop == size:
                expected[text[start:stop]] = None
                start = stop
        assert phrases(text) == list(expected)


def test_texts_that_begin_alike_are_parsed_alike():
    rng = random.Random(10)
    text = "".join(rng.choices("ab", k=600))
    versions = [text, text[:400] + "ba" * 50, text[:401], None, text[:3], text + "b", text + "b", "", text]
    assert signatures(versions) == [signatures([v])[0] for v in versions]


def test_likeness_estimates_the_overlap(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(6)]
    pairs = [(a, b) for a in texts[:2] for b in (a, a[:3000] + texts[5][:1000], a[:1000] + texts[4][:3000], texts[3])]
    rows = [(i, a, b, 1.0) for i, (a, b) in enumerate(pairs)] + [(98, None, "", 0.0), (99, None, "abc", 0.0)]
    table = spark.createDataFrame(rows, "id long, a string, b string, fa double")
    got = with_fingerprints(table, {"a": "fa", "b": "fb"}).withColumn("near", likeness(F.col("fa"), F.col("fb"))).toPandas().set_index("id")
    assert list(got.columns) == ["fa", "fb", "near"]
    for i, (a, b) in enumerate(pairs):
        true = len({*phrases(a)} & {*phrases(b)}) / len({*phrases(a), *phrases(b)})
        assert got.near[i] == pytest.approx(true, abs=0.15)
        assert got.fa[i] == signatures([a])[0] and (a != b or got.near[i] == 1)
    assert got.near[98] == 1 and got.near[99] == 0


def test_empty_table(spark):
    assert with_fingerprints(spark.createDataFrame([], "a string"), {"a": "a"}).count() == 0
