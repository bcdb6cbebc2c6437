"""Cross-domain dashboard tables built from every pipeline's published output.

All inputs here are per-district summaries (one row per district), so every
join is between frames bounded by the number of districts. Global figures
are scalar aggregates on a one-row frame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicgrid.functions.columns import clip, dashboard_band, num, table_stat

CROSS_FEATURES = [
    "backlog_cr", "avg_impact", "critical_roads_count", "safety_risk", "efficiency", "resolution",
    "hotspots", "volume_7d", "avg_eta_days", "avg_satisfaction",
]
RIDGE_LAMBDA = 10.0
MIN_KNOWN_RISKS = 5


def cross_domain_features(records: DataFrame, safety: DataFrame, services: DataFrame) -> DataFrame:
    """Ten features per district from the road record, safety summary and services summary."""
    keys = (
        records.select("district").unionByName(safety.select("district")).unionByName(services.select("district"))
        .where(F.col("district").isNotNull()).distinct()
    )
    r = records.select("district", "backlog_cr", "avg_impact", "critical_roads_count")
    s = safety.select(
        "district", F.col("risk").alias("safety_risk"), "efficiency", "resolution", "hotspots"
    )
    v = services.select("district", "volume_7d", "avg_eta_days", "avg_satisfaction")
    out = keys.join(r, "district", "left").join(s, "district", "left").join(v, "district", "left")
    return out.select(
        "district", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CROSS_FEATURES]
    )


def ridge_fill(features: DataFrame, records: DataFrame) -> DataFrame:
    """Fill missing district risks with a closed-form ridge fit, then band all risks.

    ``X'X`` (10 x 10) and ``X'y`` are one distributed aggregate; only those
    110 numbers reach the driver, where the 10 x 10 system is solved.
    """
    known = records.select("district", F.col("risk").cast("double").alias("known_risk"))
    rows = features.join(known, "district", "left")
    lab = rows.where(F.col("known_risk").isNotNull())
    k = len(CROSS_FEATURES)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        aggs.append(F.sum(F.col(CROSS_FEATURES[i]) * F.col("known_risk")).alias(f"xy_{i}"))
        for j in range(i, k):
            aggs.append(F.sum(F.col(CROSS_FEATURES[i]) * F.col(CROSS_FEATURES[j])).alias(f"xx_{i}_{j}"))
    sums = lab.agg(*aggs).first()
    pred = F.lit(None).cast("double")
    if sums["n"] >= MIN_KNOWN_RISKS:
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        for i in range(k):
            xty[i] = sums[f"xy_{i}"] or 0.0
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"] or 0.0
        beta = np.linalg.solve(xtx + RIDGE_LAMBDA * np.eye(k), xty)
        dot = F.lit(0.0)
        for i in range(k):
            dot = dot + F.col(CROSS_FEATURES[i]) * float(beta[i])
        pred = clip(dot, 0.0, 100.0)
    filled = F.col("known_risk").isNull() & pred.isNotNull()
    risk = F.when(F.col("known_risk").isNotNull(), F.col("known_risk")).otherwise(pred)
    return rows.select(
        "district", risk.alias("risk"), filled.alias("filled"), dashboard_band(risk).alias("level")
    )


def headline_kpis(spark: SparkSession, latest: DataFrame, records: DataFrame, services: DataFrame, budgets: DataFrame) -> DataFrame:
    """The four headline figures as one row of scalar aggregates."""
    alloc = num("total_budget_allocated_cr")
    amount = F.when(alloc.isNull() | (alloc == 0), num("budget_utilized_cr")).otherwise(alloc)
    high = table_stat(records, F.count_if(F.col("level") == "high"))
    total = table_stat(records, F.count(F.lit(1)))
    return spark.range(1).select(
        table_stat(latest, F.count_if(F.col("level") == "critical")).alias("critical_alerts"),
        (high / F.greatest(total, F.lit(1))).cast("double").alias("high_risk_share"),
        table_stat(services, F.coalesce(F.sum("pending"), F.lit(0))).cast("bigint").alias("pending_total"),
        table_stat(budgets, F.sum(amount)).alias("budget_total_cr"),
    )


def kpi_backfill(spark: SparkSession, feed: DataFrame, records: DataFrame) -> DataFrame:
    """Fallback KPI counts: every critical alert and districts at or above risk 50."""
    return spark.range(1).select(
        table_stat(feed, F.count_if(F.col("level") == "critical")).alias("critical_alerts"),
        table_stat(records, F.count_if(F.col("risk") >= 50)).alias("high_risk_districts"),
        F.lit(True).alias("supplied"),
    )


def fallback_alerts(feed: DataFrame, ridge: DataFrame, records: DataFrame, n: int = 5) -> DataFrame:
    """Risk alerts for the riskiest districts, only when no alert exists at all."""
    no_alerts = table_stat(feed, F.count(F.lit(1))) == 0
    risk0 = F.coalesce(F.col("risk"), F.lit(0.0))
    top = ridge.where(no_alerts).orderBy(risk0.desc(), F.col("district").asc()).limit(n)
    # ``top`` holds at most n rows, so numbering it needs no partitioning.
    w = Window.orderBy(risk0.desc(), F.col("district").asc())
    top = top.withColumn("__i", F.row_number().over(w) - 1)
    top = top.join(records.select("district", "top_factor"), "district", "left")
    return top.select(
        F.concat(F.lit("syn-"), F.col("__i").cast("string")).alias("id"),
        "district",
        dashboard_band(risk0).alias("level"),
        F.concat(F.lit("Risk Alert: "), F.floor(risk0 + 0.5).cast("bigint").cast("string"), F.lit("%")).alias("title"),
        F.coalesce("top_factor", F.lit("")).alias("trigger"),
        F.array(F.lit("Monitor")).alias("actions"),
    )


def district_details(
    ridge: DataFrame, records: DataFrame, safety_summary: DataFrame, forecasts: DataFrame,
    matched: DataFrame, alert_times: DataFrame, max_insights: int = 3,
) -> DataFrame:
    """Risk, level, trigger lines and up to three matching alert titles per district."""
    sla = forecasts.groupBy("district").agg(F.count_if(F.col("expected_sla_breach_rate") > 0).alias("n_sla"))
    m = matched.join(alert_times, "path", "left")
    w = Window.partitionBy("district").orderBy(F.col("time").desc_nulls_last(), F.col("path").asc())
    insights = (
        m.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= max_insights)
        .groupBy("district")
        .agg(F.sort_array(F.collect_list(F.struct("__r", "title"))).alias("__ins"))
        .select("district", F.transform("__ins", lambda x: x["title"]).alias("insights"))
    )
    out = (
        ridge.join(records.select("district", "top_factor"), "district", "left")
        .join(safety_summary.select("district", "top_factor_line"), "district", "left")
        .join(sla, "district", "left")
        .join(insights, "district", "left")
    )
    sla_line = F.when(F.col("n_sla") > 0, F.concat(F.col("n_sla").cast("string"), F.lit(" CSF SLA risks")))
    return out.select(
        "district", "risk", "level",
        F.array_compact(F.array("top_factor", "top_factor_line", sla_line)).alias("triggers"),
        F.coalesce("insights", F.array().cast("array<string>")).alias("insights"),
    )


def department_cards(
    health: DataFrame, records: DataFrame, safety_stations: DataFrame, services_summary: DataFrame,
    latest_triggers: DataFrame,
) -> DataFrame:
    """Health, roads, safety and services cards per district and for all districts.

    Long form: one row per (district, department, metric). ``district`` is
    'all' on the all-district rows, computed with ``rollup`` so each card's
    overall value comes from the same grouped pass.
    """
    def cards(df, dept, metrics, status):
        g = df.rollup("district").agg(*metrics)
        g = g.withColumn("district", F.coalesce(F.col("district"), F.lit("all")))
        cols = [c for c in g.columns if c != "district"]
        long = g.select(
            "district", F.lit(dept).alias("department"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])).alias("m"),
        ).select("district", "department", "m.metric", "m.value")
        return long.join(status, ["district", "department"], "left")

    def status_of(df, dept, expr):
        return df.rollup("district").agg(expr.alias("status")).select(
            F.coalesce("district", F.lit("all")).alias("district"), F.lit(dept).alias("department"), "status"
        )

    h = health.where(F.col("district").isNotNull())
    health_cards = cards(
        h, "health",
        [(100.0 * F.avg("risk_score")).alias("avg_risk_pct"), F.avg("patient_inflow_mean").alias("avg_inflow")],
        status_of(h, "health", F.when(F.max("risk_score") >= 0.7, "critical").when(F.max("risk_score") >= 0.5, "warning").otherwise("normal")),
    )
    roads_cards = cards(
        records.where(F.col("district").isNotNull()), "roads",
        [F.sum("backlog_cr").alias("backlog_cr"), F.avg("avg_impact").alias("avg_impact"),
         F.avg("critical_roads_count").alias("critical_roads")],
        status_of(records, "roads", F.when(F.sum("critical_roads_count") > 0, "warning").otherwise("normal")),
    )
    st = safety_stations.where(F.col("district").isNotNull())
    safety_cards = cards(
        st, "public_safety",
        [F.avg("crime_risk_0_100").alias("avg_risk"), F.avg("response_efficiency_pct").alias("avg_efficiency"),
         F.avg("resolution_rate_pct").alias("avg_resolution"), F.count_if("is_hotspot").alias("hotspots")],
        status_of(st, "public_safety", F.when(F.count_if("is_hotspot") > 0, "warning").otherwise("normal")),
    )
    sv = services_summary.where(F.col("district").isNotNull())
    services_cards = cards(
        sv, "citizen_services",
        [F.sum("volume_per_day").alias("volume_per_day"), F.sum("pending").alias("pending"),
         F.avg("backlog_eta_days").alias("avg_eta_days"), F.avg("satisfaction").alias("avg_satisfaction")],
        status_of(sv, "citizen_services", F.when(F.avg("breach_pct") > 0, "warning").otherwise("normal")),
    )
    out = health_cards.unionByName(roads_cards).unionByName(safety_cards).unionByName(services_cards)
    return out.join(latest_triggers, ["district", "department"], "left")
