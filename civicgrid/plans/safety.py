"""Public-safety reports and the nightly hotspot job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicgrid.operators import safety as Y
from civicgrid.operators import services as S
from civicgrid.sources.tables import Tables

DEFAULT_AS_OF = "2024-09-30"

# Service types counted as public-safety demand, and the look-back in days.
SAFETY_DEMAND_TYPES = ["public safety"]
SAFETY_DEMAND_DAYS = 60


def env_stress(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """District environmental stress index from readings up to the reporting date."""
    return Y.env_stress(Tables(spark, root).env, as_of)


def _stations(t: Tables, as_of: str) -> DataFrame:
    return Y.station_scores(
        t.safety,
        t.population,
        Y.env_stress(t.env, as_of),
        S.recent_demand(t.requests, as_of, SAFETY_DEMAND_DAYS, SAFETY_DEMAND_TYPES),
        as_of,
    )


def safety_hotspot_batch(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Crime risk, response efficiency and hotspot status of every station report."""
    return _stations(Tables(spark, root), as_of)


def safety_district_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Safety card per district."""
    return Y.district_summary(_stations(Tables(spark, root), as_of))


def safety_summary_backfill(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Safety summary with fields the safety job did not publish derived from station rows."""
    st = _stations(Tables(spark, root), as_of)
    return Y.summary_backfill(st, Y.district_summary(st))


def run_safety_batch(spark: SparkSession, root: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Nightly safety job: publish station rows as JSON lines and the district
    cards as one object keyed by district."""
    from civicgrid.session import materialize
    from civicgrid.sources.sinks import write_json_lines, write_keyed_object

    st = materialize(_stations(Tables(spark, root), as_of))
    n = write_json_lines(st, f"{out_dir}/station_scores")
    k = write_keyed_object(Y.district_summary(st), "district", f"{out_dir}/safety_summary")
    return {"stations": n, "districts": k}


ENV_STRESS_SQL = """
WITH r AS (
  SELECT district,
         CASE WHEN isnan(air_quality_index) THEN NULL ELSE air_quality_index END AS aqi,
         CASE WHEN isnan(noise_level_db) THEN NULL ELSE noise_level_db END AS noise
  FROM environment_monitoring WHERE last_inspection_date <= DATE '2024-09-30'
),
s AS (SELECT min(aqi) AS a0, max(aqi) AS a1, min(noise) AS n0, max(noise) AS n1 FROM r)
SELECT district, avg(
  0.8 * coalesce(CASE WHEN a0 IS NULL OR a1 = a0 OR isinf(a0) OR isinf(a1) THEN 0.0 ELSE (aqi - a0) / (a1 - a0) END, 0.0)
  + 0.2 * coalesce(CASE WHEN n0 IS NULL OR n1 = n0 OR isinf(n0) OR isinf(n1) THEN 0.0 ELSE (noise - n0) / (n1 - n0) END, 0.0)
) AS env_stress
FROM r, s
WHERE district IS NOT NULL
GROUP BY district
"""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _clamp(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({x}) < {lo} THEN {lo} WHEN ({x}) > {hi} THEN {hi} ELSE ({x}) END"


def _mm(c: str) -> str:
    lo, hi = f"st.lo_{c}", f"st.hi_{c}"
    return (
        f"CASE WHEN {lo} IS NULL OR {hi} = {lo} OR isinf({lo}) OR isinf({hi}) THEN 0.0 "
        f"ELSE ({c} - {lo}) / ({hi} - {lo}) END"
    )


# Per-report total of the crime JSON: list elements that are objects with a
# non-empty type; an absent count is 1, a null or non-numeric one is 0,
# numbers truncate toward zero; per-type sums must be positive.
CRIME_TOTAL_SQL = """(
  SELECT CASE WHEN count(*) = 0 THEN NULL ELSE sum(n) END FROM (
    SELECT t, sum(c) AS n FROM (
      SELECT json_extract_string(e, '$.type') AS t,
             CASE WHEN NOT json_exists(e, '$.count') THEN 1
                  WHEN TRY_CAST(json_extract_string(e, '$.count') AS DOUBLE) IS NULL
                    OR isnan(TRY_CAST(json_extract_string(e, '$.count') AS DOUBLE))
                    OR abs(TRY_CAST(json_extract_string(e, '$.count') AS DOUBLE)) >= 9.0e18 THEN 0
                  ELSE trunc(TRY_CAST(json_extract_string(e, '$.count') AS DOUBLE))::BIGINT END AS c
      FROM unnest(CASE WHEN json_valid(s.crime_reports) AND ltrim(s.crime_reports) LIKE '[%'
                       THEN json_extract(s.crime_reports, '$[*]') ELSE [] END) AS u(e)
      WHERE json_type(e) = 'OBJECT'
    ) WHERE t IS NOT NULL AND t <> '' AND c <> 0
    GROUP BY t HAVING sum(c) > 0
  )
)"""

_STATIONS = f"""
pop AS (
  SELECT district, total_population FROM (
    SELECT *, row_number() OVER (PARTITION BY district ORDER BY last_updated DESC NULLS LAST, district_id) AS rn
    FROM population_demographics WHERE district IS NOT NULL) WHERE rn = 1
),
stress AS ({ENV_STRESS_SQL}),
demand AS (
  SELECT district, count(*) AS demand FROM citizen_services_requests
  WHERE lower(trim(service_type)) = 'public safety'
    AND request_date BETWEEN DATE '2024-09-30' - INTERVAL 60 DAY AND DATE '2024-09-30' AND district IS NOT NULL
  GROUP BY district
),
base AS (
  SELECT s.station_id, s.district, s.complaints_logged::DOUBLE AS complaints_logged,
         {CRIME_TOTAL_SQL}::DOUBLE AS crime_count_total,
         CASE WHEN p.total_population > 0 THEN s.complaints_logged::DOUBLE / p.total_population END AS per_capita_crime,
         {_nn('s.priority_cases_count')} AS priority_cases_count,
         coalesce({_nn('s.priority_cases_count')}, 0.0) AS priority_filled,
         stress.env_stress, d.demand::DOUBLE AS demand,
         {_nn('s.avg_response_time_minutes')} AS avg_response_time_minutes,
         {_nn('s.resolved_cases_percentage')} AS resolution_rate_pct
  FROM public_safety_reports s
  LEFT JOIN pop p ON p.district = s.district
  LEFT JOIN stress ON stress.district = s.district
  LEFT JOIN demand d ON d.district = s.district
  WHERE s.last_updated <= DATE '2024-09-30'
),
st AS (
  SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in
                    ["per_capita_crime", "priority_filled", "env_stress", "demand", "avg_response_time_minutes"])},
         median(priority_filled) AS med_priority
  FROM base
),
scored AS (
  SELECT base.*,
    {_clamp("100 * (0.5 * coalesce(" + _mm("per_capita_crime") + ", 0) + 0.25 * coalesce(" + _mm("priority_filled")
            + ", 0) + 0.15 * coalesce(" + _mm("env_stress") + ", 0) + 0.1 * coalesce(" + _mm("demand") + ", 0))", 0.0, 100.0)}
      AS crime_risk_0_100,
    {_clamp("100 * (1 - " + _mm("avg_response_time_minutes") + ")", 0.0, 100.0)} AS response_efficiency_pct,
    st.med_priority
  FROM base, st
),
stations AS (
  SELECT station_id, district, complaints_logged, crime_count_total, per_capita_crime, priority_cases_count,
         crime_risk_0_100, response_efficiency_pct, resolution_rate_pct,
         coalesce(crime_risk_0_100 >= 70 OR priority_filled >= med_priority + 1, false) AS is_hotspot
  FROM scored
)"""

SAFETY_HOTSPOT_BATCH_SQL = "WITH " + _STATIONS + "\nSELECT * FROM stations\n"

_SUMMARY = _STATIONS + """,
top AS (
  SELECT district, station_id || ' (Risk: ' || round_even(crime_risk_0_100, 0)::BIGINT || '%)' AS line,
         row_number() OVER (PARTITION BY district
                            ORDER BY crime_risk_0_100 DESC NULLS LAST, priority_cases_count DESC NULLS LAST, station_id) AS rn
  FROM stations WHERE district IS NOT NULL
),
summary AS (
  SELECT s.district, round_even(avg(crime_risk_0_100), 1) AS avg_risk,
         round_even(avg(response_efficiency_pct), 1) AS avg_efficiency,
         round_even(avg(resolution_rate_pct), 1) AS avg_resolution,
         count(*) FILTER (WHERE is_hotspot)::BIGINT AS hotspots,
         any_value(top.line) AS top_factor_line
  FROM stations s JOIN top ON top.district = s.district AND top.rn = 1
  GROUP BY s.district
)"""

SAFETY_DISTRICT_SUMMARY_SQL = "WITH " + _SUMMARY + """
SELECT district, avg_risk, avg_efficiency, avg_resolution, hotspots, top_factor_line,
       'Safety Hotspots: ' || hotspots AS alert_title
FROM summary
"""

SAFETY_SUMMARY_BACKFILL_SQL = "WITH " + _SUMMARY + """,
derived AS (
  SELECT district, avg(crime_risk_0_100) AS risk, avg(response_efficiency_pct) AS efficiency,
         avg(resolution_rate_pct) AS resolution, count(*) FILTER (WHERE is_hotspot)::BIGINT AS hotspots,
         'PS-' || upper(substr(district, 1, 3)) || ' (Risk: ' || floor(max(crime_risk_0_100) + 0.5)::BIGINT || '%)' AS line
  FROM stations WHERE district IS NOT NULL GROUP BY district
)
SELECT d.district, coalesce(s.avg_risk, d.risk) AS risk, coalesce(s.avg_efficiency, d.efficiency) AS efficiency,
       coalesce(s.avg_resolution, d.resolution) AS resolution, coalesce(s.hotspots, d.hotspots) AS hotspots,
       coalesce(s.top_factor_line, d.line) AS line
FROM derived d FULL JOIN summary s ON s.district = d.district
"""
