"""The toxicity chain: accuracy on held-out documents, and odd rows. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from civicgrid.llm.toxicity import classify, fit_chain

MEAN = ["snark", "grumble", "sneer"]
SHOUT = ["blare", "yell"]
KIND = "doc_id long, text string, is_toxic string"


def make(seed, n):
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(400)]
    rows = []
    for i in range(n):
        loud = rng.random() < 0.3
        toxic = rng.random() < (0.6 if loud else 0.05)
        text = rng.choices(words, k=rng.choice((8, 60, 600)))
        size = len(text)
        for there, own in ((loud, SHOUT), (toxic, MEAN)):
            if there:
                for _ in range(2 + size // 30):
                    text[rng.randrange(size)] = rng.choice(own).upper() + "!,"
        rows.append((i, " ".join(text), int(loud), int(toxic)))
    return rows


def test_held_out_accuracy(spark):
    train, test = make(1, 1500), make(2, 500)
    docs = spark.createDataFrame([(i, t, "clash") for i, t, *_ in train], KIND)
    labels = spark.createDataFrame([(i, a, b) for i, _, a, b in train if i % 7] + [(99999, 1, 1), (None, 1, 0), (3, None, None)], "doc_id long, loud int, toxic int")
    chain = fit_chain(docs, labels, ["loud", "toxic"])
    assert set(map(str.lower, MEAN + SHOUT)) <= set(chain.columns)
    got = classify(spark.createDataFrame([(i, t, "clash") for i, t, *_ in test], KIND), chain).toPandas().sort_values("doc_id")
    for column, place in (("loud", 2), ("toxic", 3)):
        assert np.mean(got[f"is_{column}"].to_numpy(bool) == np.array([r[place] for r in test], bool)) > 0.97
    # The later model has a weight for the earlier category.
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "snark " * 9, None)], KIND)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (none, spark.createDataFrame([(1, 1)], "doc_id long, toxic int")):
        got = classify(docs, fit_chain(docs, labels, ["toxic"])).toPandas()
        assert len(got) == 3 and not got.is_toxic.any()
        assert got.toxic_probability.max() == pytest.approx(0, abs=1e-6)
    assert classify(docs.limit(0), fit_chain(docs, none, ["toxic"])).count() == 0
