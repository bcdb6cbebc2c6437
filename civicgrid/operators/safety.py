"""Public-safety hotspot scoring and district cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.functions.columns import clip, minmax_scaled, num, round_half_even, table_stat
from civicgrid.functions.crime import crime_total
from civicgrid.operators.roads import _date, scaled
from civicgrid.session import materialize


def env_stress(env: DataFrame, as_of) -> DataFrame:
    """District mean of 0.8 * scaled AQI + 0.2 * scaled noise over readings up to ``as_of``."""
    r = env.where(F.col("last_inspection_date") <= _date(as_of))
    mm = scaled(r, ["air_quality_index", "noise_level_db"])
    stress = 0.8 * F.coalesce(mm["air_quality_index"], F.lit(0.0)) + 0.2 * F.coalesce(mm["noise_level_db"], F.lit(0.0))
    return (
        r.where(F.col("district").isNotNull())
        .withColumn("__s", stress)
        .groupBy("district")
        .agg(F.avg("__s").alias("env_stress"))
    )


def population_by_district_text(population: DataFrame) -> DataFrame:
    """One population row per district text as stored: the latest revision."""
    w = Window.partitionBy("district").orderBy(F.col("last_updated").desc_nulls_last(), F.col("district_id").asc())
    return (
        population.where(F.col("district").isNotNull())
        .withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select("district", "total_population")
    )


STATION_COLUMNS = [
    "station_id", "district", "complaints_logged", "crime_count_total", "per_capita_crime",
    "priority_cases_count", "crime_risk_0_100", "response_efficiency_pct", "resolution_rate_pct", "is_hotspot",
]


def station_scores(
    safety: DataFrame, population: DataFrame, stress: DataFrame, demand: DataFrame, as_of
) -> DataFrame:
    """Crime risk, response efficiency and hotspot flag of every report up to ``as_of``."""
    reports = safety.where(F.col("last_updated") <= _date(as_of))
    pop = population_by_district_text(population)
    base = (
        reports.join(pop, "district", "left")
        .join(stress, "district", "left")
        .join(demand.select("district", F.col("recent_demand").alias("demand")), "district", "left")
        .select(
            "station_id",
            "district",
            F.col("complaints_logged").cast("double").alias("complaints_logged"),
            crime_total().cast("double").alias("crime_count_total"),
            F.when(F.col("total_population") > 0, F.col("complaints_logged") / F.col("total_population")).alias(
                "per_capita_crime"
            ),
            num("priority_cases_count").alias("priority_cases_count"),
            F.coalesce(num("priority_cases_count"), F.lit(0.0)).alias("priority_filled"),
            num("env_stress").alias("env_stress"),
            F.col("demand").cast("double").alias("demand"),
            num("avg_response_time_minutes").alias("avg_response_time_minutes"),
            num("resolved_cases_percentage").alias("resolution_rate_pct"),
        )
    )
    # One row per report: written once so the scaling statistics, the median
    # and the scores read it instead of re-running the enrichment joins.
    base = materialize(base)
    mm = scaled(base, ["per_capita_crime", "priority_filled", "env_stress", "demand", "avg_response_time_minutes"])
    risk = 100.0 * (
        0.5 * F.coalesce(mm["per_capita_crime"], F.lit(0.0))
        + 0.25 * F.coalesce(mm["priority_filled"], F.lit(0.0))
        + 0.15 * F.coalesce(mm["env_stress"], F.lit(0.0))
        + 0.1 * F.coalesce(mm["demand"], F.lit(0.0))
    )
    median_priority = table_stat(base, F.median("priority_filled"))
    scored = base.withColumns(
        {
            "crime_risk_0_100": clip(risk, 0.0, 100.0),
            "response_efficiency_pct": clip(100.0 * (1.0 - mm["avg_response_time_minutes"]), 0.0, 100.0),
        }
    )
    hotspot = (F.col("crime_risk_0_100") >= 70) | (F.col("priority_filled") >= median_priority + 1.0)
    return scored.withColumn("is_hotspot", F.coalesce(hotspot, F.lit(False))).select(*STATION_COLUMNS)


def district_summary(stations: DataFrame) -> DataFrame:
    """Safety card per district: mean risk, efficiency and resolution, hotspots
    and the riskiest station."""
    s = stations.where(F.col("district").isNotNull())
    agg = s.groupBy("district").agg(
        round_half_even(F.avg("crime_risk_0_100"), 1).alias("avg_risk"),
        round_half_even(F.avg("response_efficiency_pct"), 1).alias("avg_efficiency"),
        round_half_even(F.avg("resolution_rate_pct"), 1).alias("avg_resolution"),
        F.count_if(F.col("is_hotspot")).alias("hotspots"),
    )
    w = Window.partitionBy("district").orderBy(
        F.col("crime_risk_0_100").desc_nulls_last(),
        F.col("priority_cases_count").desc_nulls_last(),
        F.col("station_id").asc(),
    )
    top = (
        s.withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select(
            "district",
            F.format_string(
                "%s (Risk: %d%%)", F.col("station_id"), round_half_even(F.col("crime_risk_0_100")).cast("bigint")
            ).alias("top_factor_line"),
        )
    )
    return agg.join(top, "district", "left").select(
        "district", "avg_risk", "avg_efficiency", "avg_resolution", "hotspots", "top_factor_line",
        F.concat(F.lit("Safety Hotspots: "), F.col("hotspots").cast("string")).alias("alert_title"),
    )


def summary_backfill(stations: DataFrame, summary: DataFrame) -> DataFrame:
    """Summary fields derived straight from station rows, used only where the
    published safety summary lacks a value."""
    s = stations.where(F.col("district").isNotNull())
    derived = s.groupBy("district").agg(
        F.avg("crime_risk_0_100").alias("d_risk"),
        F.avg("response_efficiency_pct").alias("d_eff"),
        F.avg("resolution_rate_pct").alias("d_res"),
        F.count_if(F.col("is_hotspot")).alias("d_hot"),
        F.max("crime_risk_0_100").alias("d_max"),
    )
    derived = derived.withColumn(
        "d_line",
        F.format_string(
            "PS-%s (Risk: %d%%)", F.upper(F.substring("district", 1, 3)), F.floor(F.col("d_max") + 0.5)
        ),
    )
    both = derived.join(summary, "district", "full")
    return both.select(
        "district",
        F.coalesce("avg_risk", "d_risk").alias("risk"),
        F.coalesce("avg_efficiency", "d_eff").alias("efficiency"),
        F.coalesce("avg_resolution", "d_res").alias("resolution"),
        F.coalesce("hotspots", "d_hot").alias("hotspots"),
        F.coalesce("top_factor_line", "d_line").alias("line"),
    )
