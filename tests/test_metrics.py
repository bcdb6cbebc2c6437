"""Ranking metrics against the worked case and a brute-force computation."""

import random

from civicgrid.operators.metrics import classification_report, ranking_metrics, recall_at_k


def test_worked_case(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, p double")
    m = ranking_metrics(df).first()
    assert abs(m["roc_auc"] - 0.75) < 1e-12
    assert abs(m["average_precision"] - 0.8333333333333334) < 1e-12
    assert abs(m["brier"] - 0.158125) < 1e-12


def test_matches_brute_force_with_ties(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(1500)]
    m = ranking_metrics(spark.createDataFrame(rows, "label int, p double")).first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    auc = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    ap, tp, fp = 0.0, 0, 0
    for s in sorted({s for _, s in rows}, reverse=True):
        p = sum(1 for y, x in rows if x == s and y == 1)
        n = sum(1 for y, x in rows if x == s and y == 0)
        tp, fp = tp + p, fp + n
        ap += p / len(pos) * tp / (tp + fp)
    assert abs(m["roc_auc"] - auc) < 1e-9
    assert abs(m["average_precision"] - ap) < 1e-9
    k = recall_at_k(spark.createDataFrame(rows, "label int, p double")).first()
    assert k["k"] == 150


def test_classification_report_supports(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.6), (1, 0.7), (1, 0.2), (1, 0.9)], "label int, p double")
    r = {x["row_label"]: x for x in classification_report(df).collect()}
    assert r["0"]["support"] == 2 and r["1"]["support"] == 3 and r["accuracy"]["support"] == 5
    assert abs(r["accuracy"]["precision"] - 0.6) < 1e-12
