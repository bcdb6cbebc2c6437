"""Source mixing: targets, exact quotas, and what becomes of every document."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicgrid.llm.mixing import choose_blocks, draw_mix, mix_sources, split_quotas, with_targets, word_count


def capped_targets(sizes, weights, share, most):
    """Targets by weight; what capped ones leave is shared again."""
    targets, left, open_ = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


@pytest.mark.parametrize("sizes,targets", [([100, 100, 100], [200, 500 / 3, 250 / 3]), ([10, 10], [15, 15]), ([0, 4], [0, 6]), ([], []), ([0, 0], [0, 0]), ([1, 5, 50, 500], None)])
def test_targets_share_by_weight_below_their_caps(spark, sizes, targets):
    weights = [1, 1] if sizes == [10, 10] else [5, 2, 1, 5][: len(sizes)]
    sources = spark.createDataFrame([(i, n, float(w)) for i, (n, w) in enumerate(zip(sizes, weights))], "i int, size long, weight double")
    got = [r.target for r in with_targets(sources, 1.5, 2).orderBy("i").collect()]
    assert got == pytest.approx(capped_targets(sizes, weights, 1.5, 2))
    assert targets is None or got == pytest.approx(targets)


def test_blocks_come_near_the_target():
    rng = random.Random(6)
    for _ in range(100):
        sizes = [rng.randint(0, 50) for _ in range(30)]
        target = rng.random() * 2 * sum(sizes)
        times = choose_blocks(sizes, target, 2)
        assert max(times) <= 2
        assert abs(sum(s * n for s, n in zip(sizes, times)) - target) <= 25


def test_quotas_add_up():
    quotas = np.array([0, 7, 1000, 31])
    dealt = split_quotas(quotas, 5, np.random.default_rng(1))
    assert dealt.shape == (5, 4) and (dealt >= 0).all()
    assert dealt.sum(axis=0).tolist() == quotas.tolist()
    assert np.ptp(dealt.sum(axis=1)) <= 3


def test_mix_of_all_documents(spark):
    rng = random.Random(7)
    rows = [(i, " ".join("w" * rng.choice((0, 5, 40))), rng.choice(("b", "a", None, "é", "", "hot", "hot", "hot")), -1) for i in range(1500)]
    rows.append((None, None, None, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(docs, word_count(F.col("text"))).toPandas()
    assert len(got) == len(rows)
    got["taken"] = got["draws"].map(len) * got["size"]
    assert got["draws"].map(len).max() <= 2
    names = ["", "a", "b", "hot", "é", None]
    by_name = {n: got[got.source.isna()] if n is None else got[got.source == n] for n in names}
    wanted = capped_targets([int(g["size"].sum()) for g in by_name.values()], [5, 2, 1, 5, 2, 1], 1.5, 2)
    for group, target in zip(by_name.values(), wanted):
        assert group.target.iloc[0] == pytest.approx(target)
        assert (group.source_size == group["size"].sum()).all()
        assert abs(group.taken.sum() - target) <= 20
    again = mix_sources(docs.repartition(7, "text"), word_count(F.col("text"))).toPandas()
    first, second = ([list(x) for x in t.sort_values("doc_id")["draws"]] for t in (got, again))
    assert first == second

    drawn = draw_mix(docs, word_count(F.col("text")))
    assert drawn.columns == docs.columns
    assert drawn.toPandas().doc_id.value_counts().to_dict() == {d: len(x) for d, x in zip(got.doc_id, got["draws"]) if len(x) and d == d}


def test_many_sources_all_come_near_their_targets(spark):
    docs = spark.range(70_000 * 5).select(F.col("id").alias("doc_id"), (F.col("id") % 70_000).cast("string").alias("source"), (F.col("id") % 3 + 4).alias("n"))
    mixed = mix_sources(docs, F.col("n"))
    taken = mixed.groupBy("source").agg(F.sum(F.size("draws") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"))
    # Half a document is the nearest possible; now and then two or three share a block.
    off = F.abs(F.col("taken") - F.col("target"))
    found = taken.agg(F.count("*"), F.max(off), F.count_if(off > 3.01), F.count_if(F.col("taken") > 2 * F.col("size"))).first()
    assert found[0] == 70_000 and found[1] <= 9.01 and found[2] < 200 and found[3] == 0
    shards = mixed.select(F.explode("draws").alias("shard")).groupBy("shard").count().toPandas()["count"]
    assert len(shards) == 16 and shards.max() < 1.05 * shards.min()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs, word_count(F.col("text"))).count() == 0
    assert draw_mix(docs, word_count(F.col("text"))).count() == 0
