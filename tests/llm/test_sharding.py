"""Shards of near-equal size: cuts against brute force, and what the table promises."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from civicgrid.llm.sharding import minimax_cuts, shard_by_size


def largest(sizes, cuts):
    return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))


def test_cuts_are_the_best_there_are():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [rng.choice((0, 1, 2, 9)) for _ in range(rng.randint(1, 8))]
        shards = rng.randint(1, 4)
        cuts = minimax_cuts(sizes, shards)
        assert len(cuts) == shards and cuts[-1] == len(sizes) and cuts == sorted(cuts)
        every = combinations(sorted([*range(len(sizes) + 1)] * shards), shards - 1)
        assert largest(sizes, cuts) == min(largest(sizes, [*c, len(sizes)]) for c in every)
    assert minimax_cuts([], 3) == [0, 0, 0]


def test_an_oversized_group_leaves_the_other_shards_even():
    for hot in ({400: 5000}, {0: 5000}, {999: 1100}, {300: 4000, 301: 3000}):
        sizes = [hot.get(i, 10) for i in range(1000)]
        cuts = minimax_cuts(sizes, 16)
        totals = sorted(sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts))
        others = totals[: -len(hot)]
        assert totals[-len(hot) :] == sorted(hot.values())
        assert min(others) > 0.8 * sum(others) / len(others) and max(others) < 1.2 * sum(others) / len(others)
    assert minimax_cuts([3, 3, 3, 3], 3) in ([1, 2, 4], [1, 3, 4], [2, 3, 4])


def test_shards_keep_equal_texts_and_every_row(spark):
    rng = random.Random(4)
    texts = [None, "", *("t%d" % rng.randint(0, 300) * rng.randint(1, 9) for _ in range(2000)), *["hot"] * 500]
    rows = [(i if i % 100 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    got = shard_by_size(docs, size, F.col("text"), ["doc_id"], shards=5).toPandas()
    assert sorted(map(str, got.text)) == sorted(map(str, texts))
    assert (got.groupby(got.text.fillna("none?")).shard.nunique() == 1).all()
    for _, slots in got.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    totals = got.text.fillna("").str.len().add(1).groupby(got.shard).sum()
    assert len(totals) == 5 and totals.max() < 1.2 * totals.sum() / 5


def test_empty_table(spark):
    assert shard_by_size(spark.createDataFrame([], "doc_id long"), F.lit(1), F.col("doc_id"), ["doc_id"]).count() == 0
