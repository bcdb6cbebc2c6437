"""Exact evaluation metrics for scored rows ``(label, score)``.

ROC AUC and average precision need running sums over scores in order. A
single global window would pull every row into one task, so the running sums
are computed in score buckets: approximate quantiles cut the scores into
``buckets`` ranges, each bucket sums its own rows in a window partitioned by
bucket, and the bucket totals (at most ``buckets`` rows, a proven bound) give
each bucket its offset. The result is exact; only the bucketing is
approximate, and ties always fall in one bucket because the bucket is a
function of the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def descending_prefix(df: DataFrame, key: str, cols: list[str], buckets: int = 64) -> DataFrame:
    """Add ``cum_<col>``: the sum of ``col`` over rows with ``key`` >= this row's key.

    ``df`` must have one row per distinct ``key``.
    """
    probs = [i / buckets for i in range(1, buckets)]
    # ``buckets - 1`` cut points: a small, fixed-size lookup.
    cuts = sorted(set(df.agg(F.percentile_approx(F.col(key), probs, 10000)).first()[0] or []))
    # Bucket = number of cut points above the key (0 holds the highest keys).
    bucket = F.lit(0)
    for c in cuts:
        bucket = bucket + F.when(F.col(key) < F.lit(c), 1).otherwise(0)
    b = df.withColumn("__b", bucket)
    totals = b.groupBy("__b").agg(*[F.sum(c).alias(f"__t_{c}") for c in cols])
    # At most ``buckets`` rows: a running sum over them is tiny.
    wb = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__b", *[F.coalesce(F.sum(f"__t_{c}").over(wb), F.lit(0)).alias(f"__o_{c}") for c in cols]
    )
    w = Window.partitionBy("__b").orderBy(F.col(key).desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumns({f"__l_{c}": F.sum(c).over(w) for c in cols})
    out = local.join(F.broadcast(offsets), "__b")
    out = out.withColumns({f"cum_{c}": F.col(f"__l_{c}") + F.col(f"__o_{c}") for c in cols})
    return out.drop("__b", *[f"__l_{c}" for c in cols], *[f"__o_{c}" for c in cols])


def ranking_metrics(scored: DataFrame, label: str = "label", score: str = "p") -> DataFrame:
    """One row: roc_auc (ties count half), average_precision and brier."""
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("neg"),
    )
    cum = descending_prefix(per_score, "s", ["pos", "neg"])
    sums = cum.agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * F.col("cum_neg")).alias("pos_x_cumneg"),
        F.sum(F.col("pos") * F.col("neg")).alias("pos_x_neg"),
        F.sum(F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("ap_num"),
        F.sum(F.col("pos") * F.pow(F.col("s") - 1.0, 2) + F.col("neg") * F.pow(F.col("s"), 2)).alias("sq"),
    )
    P, N = F.col("P"), F.col("N")
    # negatives strictly below a score = N - cum_neg; a tie counts half.
    auc = (P * N - F.col("pos_x_cumneg") + 0.5 * F.col("pos_x_neg")) / (P * N)
    return sums.select(
        F.when((P > 0) & (N > 0), auc).alias("roc_auc"),
        F.when(P > 0, F.col("ap_num") / P).alias("average_precision"),
        F.when(P + N > 0, F.col("sq") / (P + N)).alias("brier"),
    )


def classification_report(scored: DataFrame, label: str = "label", score: str = "p", threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    pred = F.when(F.col(score) >= threshold, 1).otherwise(0)
    y = F.col(label)
    c = scored.agg(
        F.count_if((y == 1) & (pred == 1)).alias("tp"),
        F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"),
        F.count_if((y == 0) & (pred == 0)).alias("tn"),
    )

    def div(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))

    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = (tp + fn), (tn + fp)
    n = s0 + s1
    acc = div(tp + tn, n)
    def row(name, prec, rec, f, sup):
        return F.struct(
            F.lit(name).alias("row_label"), prec.alias("precision"), rec.alias("recall"),
            f.alias("f1"), sup.alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        row(
            "weighted avg",
            div(p0 * s0 + p1 * s1, n), div(r0 * s0 + r1 * s1, n), div(f1(p0, r0) * s0 + f1(p1, r1) * s1, n), n,
        ),
    )
    return c.select(F.inline(rows)).withColumn("support", F.col("support").cast("bigint"))


def recall_at_k(scored: DataFrame, label: str = "label", score: str = "p", share: float = 0.1,
                order: list[str] | None = None) -> DataFrame:
    """Share of positives among the top ``max(1, floor(share * n))`` scores."""
    totals = scored.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.col(label)), F.lit(0)).alias("pos")).first()
    n, pos_all = int(totals["n"]), int(totals["pos"])
    k = max(1, int(n * share))
    ties = [F.col(c).asc() for c in (order or [])]
    hits = top_rows(scored, score, k, ties).agg(F.coalesce(F.sum(F.col(label)), F.lit(0)).alias("hits"))
    return hits.select(
        F.lit(k).cast("bigint").alias("k"),
        F.lit(pos_all).cast("bigint").alias("positives"),
        (F.col("hits") / pos_all if pos_all > 0 else F.lit(0.0)).cast("double").alias("recall_at_k"),
    )


def top_rows(df: DataFrame, score: str, k: int, ties: list) -> DataFrame:
    """The ``k`` rows with the highest ``score`` (ties by ``ties``) without a
    global sort: rows scoring above the k-th score are taken whole, and only
    the rows that share the k-th score are ordered among themselves."""
    counts = df.groupBy(F.col(score).alias("s")).agg(F.count(F.lit(1)).cast("double").alias("c"))
    cum = descending_prefix(counts, "s", ["c"])
    edge = cum.where(F.col("cum_c") >= k).agg(F.max("s").alias("s")).first()["s"]
    if edge is None:
        return df
    above = cum.where(F.col("s") > edge).agg(F.coalesce(F.sum("c"), F.lit(0.0))).first()[0]
    strict = df.where(F.col(score) > edge)
    tied = df.where(F.col(score) == edge)
    w = Window.partitionBy(F.col(score)).orderBy(*(ties or [F.lit(1)]))
    tied = tied.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k - int(above)).drop("__r")
    return strict.unionByName(tied)
