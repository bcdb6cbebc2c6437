"""Road repair scoring: features, labels, rule scores and district cards.

Roads are one row per road; every district-level input (vehicle density,
rainfall, budget, recent demand) is first reduced to one row per district, so
the enrichment joins are many-to-one and adaptive execution can broadcast the
district side once its measured size is known to be small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.columns import (
    clip, district_key, fiscal_year_key, minmax_scaled, num, parse_count, round_half_even, table_stat,
)
from civicgrid.operators.running import with_running_total
from civicgrid.session import materialize

# Repair cost in crore per km by surface; any other surface uses the default.
SURFACE_COST_PER_KM = {"asphalt": 0.8, "concrete": 1.2, "gravel": 0.3, "dirt": 0.2}
DEFAULT_COST_PER_KM = 0.7


def _date(as_of) -> F.Column:
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(str(as_of)[:10]))


def distinct_roads(roads: DataFrame) -> DataFrame:
    """Rows sharing a road_id are copies, so one per road_id is the road."""
    return roads.dropDuplicates(["road_id"])


def vehicle_density(vehicles: DataFrame, roads: DataFrame) -> DataFrame:
    """Latest-year registered vehicles per road km in each district (text as stored)."""
    v = vehicles.where(F.col("district").isNotNull()).withColumn(
        "n", parse_count("registered_vehicles")
    )
    latest = v.groupBy("district").agg(F.max("year").alias("year"))
    totals = (
        v.join(latest, ["district", "year"], "inner")
        .groupBy("district", "year")
        .agg(F.sum("n").alias("vehicles"))
    )
    km = distinct_roads(roads).groupBy("district").agg(F.sum(num("road_length_km")).alias("road_km"))
    return totals.join(km, "district", "left").select(
        "district",
        "year",
        "vehicles",
        "road_km",
        F.when(F.col("road_km") != 0, F.col("vehicles") / F.col("road_km")).alias("vehicle_density_per_km"),
    )


def month_rainfall(agri: DataFrame, as_of) -> DataFrame:
    """District mean farm rainfall in the calendar month containing ``as_of - 1 day``."""
    month = F.trunc(F.date_sub(_date(as_of), 1), "month")
    return (
        agri.where(
            (F.trunc("last_updated", "month") == month)
            & num("rainfall_mm_last_month").isNotNull()
            & F.col("district").isNotNull()
        )
        .groupBy("district")
        .agg(F.avg(num("rainfall_mm_last_month")).alias("rainfall_mm_last_month"))
    )


def with_fiscal_year(budgets: DataFrame) -> DataFrame:
    return budgets.withColumn("fiscal_year_key", fiscal_year_key("financial_year"))


def _latest_first() -> list[F.Column]:
    return [F.col(c).desc_nulls_last() for c in ("fiscal_year_key", "last_updated", "dept_id")]


def latest_budget(budgets: DataFrame) -> DataFrame:
    """Each district's latest budget line and its utilisation ratio."""
    b = with_fiscal_year(budgets).where(F.col("district").isNotNull())
    w = Window.partitionBy("district").orderBy(*_latest_first())
    alloc = num("total_budget_allocated_cr")
    return (
        b.withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select(
            "district",
            "dept_id",
            "fiscal_year_key",
            alloc.alias("total_budget_allocated_cr"),
            F.when(alloc != 0, num("budget_utilized_cr") / alloc).alias("budget_utilization_ratio"),
        )
    )


def road_features(
    roads: DataFrame,
    demand: DataFrame,
    density: DataFrame,
    rainfall: DataFrame,
    budget: DataFrame,
    as_of,
) -> DataFrame:
    """Per-road feature snapshot at ``as_of`` with the rule traffic impact."""
    r = distinct_roads(roads)
    cmax = table_stat(r, F.max(num("condition_score")))
    k = F.when(cmax <= 1, 100.0).when(cmax <= 10, 10.0).otherwise(1.0)
    base = (
        r.join(demand.select("district", F.col("recent_demand").alias("__demand")), "district", "left")
        .join(density.select("district", "vehicle_density_per_km"), "district", "left")
        .join(rainfall, "district", "left")
        .join(budget.select("district", "budget_utilization_ratio", "total_budget_allocated_cr"), "district", "left")
        .select(
            "road_id",
            "district",
            num("road_length_km").alias("road_length_km"),
            "surface_type",
            num("condition_score").alias("condition_score"),
            num("traffic_volume_daily").alias("traffic_volume_daily"),
            F.datediff(_date(as_of), F.col("last_maintenance_date")).alias("days_since_maintenance"),
            num("vehicle_density_per_km").alias("vehicle_density_per_km"),
            num("rainfall_mm_last_month").alias("rainfall_mm_last_month"),
            F.coalesce(F.col("__demand"), F.lit(0)).cast("double").alias("svc_reports_last_qtr"),
            num("budget_utilization_ratio").alias("budget_utilization_ratio"),
            num("total_budget_allocated_cr").alias("total_budget_allocated_cr"),
            clip(100.0 - k * num("condition_score"), 0.0, 100.0).alias("cond_severity"),
        )
    )
    # One row per road: written once so the scaling statistics and every
    # later score read it instead of re-running the district enrichments.
    base = materialize(base)
    mm = scaled(base, ["traffic_volume_daily", "vehicle_density_per_km", "road_length_km", "rainfall_mm_last_month"])
    impact = 100.0 * (
        0.85 * (0.6 * mm["traffic_volume_daily"] + 0.3 * mm["vehicle_density_per_km"] + 0.1 * mm["road_length_km"])
        + 0.15 * mm["rainfall_mm_last_month"]
    )
    out = base.withColumn("traffic_impact_0_100", F.coalesce(clip(impact, 0.0, 100.0), F.lit(0.0))).select(
        "road_id", "district", "road_length_km", "surface_type", "condition_score", "traffic_volume_daily",
        "days_since_maintenance", "vehicle_density_per_km", "rainfall_mm_last_month", "svc_reports_last_qtr",
        "budget_utilization_ratio", "total_budget_allocated_cr", "traffic_impact_0_100", "cond_severity",
    )
    # Written again: the rule scores scale these columns with scalar
    # subqueries of their own, and nesting them over the unwritten impact
    # expression re-plans the statistics (about 9x slower at small scale).
    return materialize(out)


def scaled(df: DataFrame, cols: list[str]) -> dict[str, F.Column]:
    """Min-max scaled expressions of ``cols`` over the whole of ``df``."""
    return {
        c: minmax_scaled(
            num(c), table_stat(df, F.min(num(c))), table_stat(df, F.max(num(c)))
        )
        for c in cols
    }


def repair_labels(roads: DataFrame, orders: DataFrame, as_of, horizon_days: int = 90) -> DataFrame:
    """Whether each road gets a work order starting in ``(as_of, as_of + horizon]``,
    and the cost of the earliest such order."""
    d = _date(as_of)
    cand = orders.dropDuplicates(["work_order_id"]).where(
        (F.col("start_date") > d) & (F.col("start_date") <= F.date_add(d, horizon_days))
    )
    w = Window.partitionBy("road_id").orderBy(F.col("start_date").asc(), F.col("work_order_id").asc())
    first = (
        cand.withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select("road_id", F.lit(1).alias("__hit"), num("actual_cost_cr").alias("repair_cost_cr"))
    )
    return (
        roads.select("road_id").distinct()
        .join(first, "road_id", "left")
        .select(
            "road_id",
            F.coalesce("__hit", F.lit(0)).cast("int").alias("repair_in_90d"),
            "repair_cost_cr",
        )
    )


def rule_cost(length: F.Column, surface: F.Column) -> F.Column:
    """Length times the per-km rate of the surface."""
    s = F.lower(F.trim(surface))
    rate = F.lit(DEFAULT_COST_PER_KM)
    for name, r in reversed(list(SURFACE_COST_PER_KM.items())):
        rate = F.when(s == name, F.lit(r)).otherwise(rate)
    return length * rate


def rule_scores(features: DataFrame) -> DataFrame:
    """Rule repair probability, cost and priority for every road."""
    mm = scaled(features, ["cond_severity", "traffic_volume_daily", "days_since_maintenance", "svc_reports_last_qtr"])
    z = (
        0.4 * mm["cond_severity"] + 0.25 * mm["traffic_volume_daily"]
        + 0.2 * mm["days_since_maintenance"] + 0.15 * mm["svc_reports_last_qtr"]
    )
    p = clip(0.15 + 0.85 * z, 0.0, 1.0)
    out = features.withColumns(
        {
            "repair_probability_90d": p,
            "repair_cost_estimate_cr": rule_cost(F.col("road_length_km"), F.col("surface_type")),
            "__mm_sev": mm["cond_severity"],
            "__mm_svc": mm["svc_reports_last_qtr"],
        }
    )
    return with_priority(out).select(
        "road_id", "district", "repair_probability_90d", "repair_cost_estimate_cr",
        "traffic_impact_0_100", "priority_rank_0_100",
    )


def with_priority(df: DataFrame) -> DataFrame:
    """Priority from the probability, impact and the scaled severity and demand
    (``__mm_sev`` and ``__mm_svc`` must be present)."""
    p = F.col("repair_probability_90d")
    raw = 100.0 * (
        0.5 * p + 0.3 * F.col("traffic_impact_0_100") / 100.0
        + 0.18 * F.col("__mm_sev") + 0.02 * F.coalesce(F.col("__mm_svc"), F.lit(0.0))
    )
    return df.withColumn(
        "priority_rank_0_100",
        F.when(p.isNull() | F.col("__mm_sev").isNull(), F.lit(None).cast("double")).otherwise(clip(raw, 0.0, 100.0)),
    )


def district_summary(scores: DataFrame) -> DataFrame:
    """Roads card per district: critical roads, mean probability, expected
    backlog, mean impact and the top-priority road."""
    s = scores.withColumn("district", F.coalesce("district", F.lit("Unknown")))
    p = F.col("repair_probability_90d")
    cost = F.col("repair_cost_estimate_cr")
    agg = s.groupBy("district").agg(
        F.count_if((p >= 0.8) | (F.col("priority_rank_0_100") >= 80)).alias("critical_roads"),
        round_half_even(100.0 * F.avg(p), 2).alias("avg_prob_pct"),
        round_half_even(F.sum(p * F.when(cost < 0, 0.0).otherwise(cost)), 2).alias("backlog_cr"),
        round_half_even(F.avg("traffic_impact_0_100"), 1).alias("avg_impact"),
    )
    w = Window.partitionBy("district").orderBy(F.col("priority_rank_0_100").desc_nulls_last(), F.col("road_id").asc())
    top = (
        s.withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select(
            "district",
            F.format_string(
                "%s (Urgency: %d%%)",
                F.col("road_id"),
                F.coalesce(round_half_even(F.col("priority_rank_0_100")), F.lit(0.0)).cast("bigint"),
            ).alias("top_factor_line"),
        )
    )
    return agg.join(top, "district", "left").select(
        "district", "critical_roads", "avg_prob_pct", "backlog_cr", "avg_impact", "top_factor_line",
        F.concat(F.lit("Critical Roads: "), F.col("critical_roads").cast("string")).alias("alert_title"),
    )


RECORD_COLUMNS = [
    "district", "risk", "level", "backlog_cr", "avg_impact", "critical_roads_count", "top_factor",
]


def district_records(summary: DataFrame) -> DataFrame:
    """The district risk record published for each scored district."""
    return summary.select(
        "district",
        F.col("avg_prob_pct").alias("risk"),
        F.when(F.col("critical_roads") > 0, "high").otherwise("medium").alias("level"),
        "backlog_cr",
        "avg_impact",
        F.col("critical_roads").alias("critical_roads_count"),
        F.col("top_factor_line").alias("top_factor"),
    )


def roads_money_left(budgets: DataFrame) -> DataFrame:
    """What each district has left of its latest roads budget; of equally late lines the lowest, and never below 0."""
    left = num("total_budget_allocated_cr") - num("budget_utilized_cr")
    lines = with_fiscal_year(budgets.where(F.lower("department_name").contains("roads"))).withColumns(
        {"district_norm": district_key("district"), "budget_left_cr": F.greatest(F.coalesce(left, F.lit(0.0)), F.lit(0.0))}
    )
    latest = Window.partitionBy("district_norm").orderBy(*_latest_first(), "budget_left_cr")
    known = lines.where("district_norm IS NOT NULL").withColumn("__rn", F.row_number().over(latest))
    return known.where("__rn = 1").select("district_norm", "budget_left_cr")


def repair_plan(scores: DataFrame, budgets: DataFrame) -> DataFrame:
    """Which roads each district can repair with the money left, the most urgent first.

    The running cost goes on past roads that don't fit, so no cheaper road
    overtakes a more urgent one. Roads without a cost keep their rank, cost
    nothing and are not planned. Roads without a district have no budget.
    """
    roads = scores.select("road_id", district_key("district").alias("district_norm"), "priority_rank_0_100", "repair_cost_estimate_cr")
    urgency = [F.col("priority_rank_0_100").desc_nulls_last(), F.col("road_id").asc()]
    ranked = with_running_total(roads, "district_norm", urgency, "repair_cost_estimate_cr", "plan_rank", "cost_to_here_cr")
    money = F.coalesce("budget_left_cr", F.lit(0.0))
    fits = F.col("repair_cost_estimate_cr").isNotNull() & (F.round("cost_to_here_cr", 4) <= F.round(money, 4))
    return ranked.join(roads_money_left(budgets), "district_norm", "left").select(
        "road_id", "district_norm", "plan_rank", "cost_to_here_cr", money.alias("budget_left_cr"), fits.alias("planned")
    )
