"""Weekly district signals, the outbreak panel and its data-quality reports.

Functions take ``(spark, root)`` and return lazy DataFrames. The ``*_SQL``
constants state several of the same results in plain SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.columns import district_key, table_stat
from civicgrid.functions.crime import crime_total, explode_crimes
from civicgrid.operators import outbreak_panel as O
from civicgrid.operators import outbreaks
from civicgrid.sources.tables import Tables, read_table

DEFAULT_AS_OF = "2024-09-30"


def _signals(t: Tables) -> O.WeeklySignals:
    return O.WeeklySignals(t.health, t.env, t.requests, t.safety)


def health_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Hospital reports, mean inflow and outbreak reports per district-week."""
    return O.health_weekly(Tables(spark, root).health)


def env_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Mean environmental readings per district-week."""
    return O.env_weekly(Tables(spark, root).env)


def services_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Requests and typed complaints per district-week."""
    return O.services_weekly(Tables(spark, root).requests)


def crime_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Crime counts per district-week and crime type."""
    return O.crime_weekly(Tables(spark, root).safety)


def crime_district_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time crime counts per district and crime type."""
    return O.crime_district_totals(Tables(spark, root).safety)


def crime_explode(spark: SparkSession, root: str) -> DataFrame:
    """One row per station report and crime type, keyed by the report's row position."""
    rows = read_table(spark, root, "public_safety_reports", with_row_index=True)
    return explode_crimes(rows, keep=["row_index", "station_id"])


def crime_station_totals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Total parsed crime count of each report up to ``as_of``; NULL when nothing parses."""
    rows = read_table(spark, root, "public_safety_reports", with_row_index=True)
    return rows.where(F.col("last_updated") <= F.to_date(F.lit(as_of))).select(
        "row_index", "station_id", "last_updated", crime_total().alias("crime_count_total")
    )


def population_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One population record per district key: the latest revision."""
    return O.population_dedupe(Tables(spark, root).population)


def district_key_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every raw district spelling across the domain tables with its key and row count."""
    t = Tables(spark, root)
    parts = [t.health, t.env, t.requests, t.safety, t.population, t.roads]
    raw = None
    for df in parts:
        d = df.select(F.col("district").alias("raw_district")).where(F.col("raw_district").isNotNull())
        # Count per table first so each table contributes one row per spelling.
        d = d.groupBy("raw_district").agg(F.count(F.lit(1)).alias("rows"))
        raw = d if raw is None else raw.unionByName(d)
    return raw.groupBy("raw_district").agg(F.sum("rows").alias("rows")).select(
        "raw_district", district_key("raw_district").alias("district_norm"), "rows"
    )


def outbreak_weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    """Dense district-by-week panel of health, environment and service signals."""
    t = Tables(spark, root)
    panel = O.weekly_panel(_signals(t), t.population)
    require_overlap(panel)
    return panel.select(*O.PANEL_COLUMNS)


def require_overlap(panel: DataFrame) -> None:
    """Refuse to go on when no signal district has a population record."""
    if panel.select("district_norm").limit(1).isEmpty():
        raise ValueError("no district of the weekly signals appears in the population table")


def outbreak_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Panel rows with lagged pollution and inflow means and the 14-day label."""
    t = Tables(spark, root)
    panel = O.weekly_panel(_signals(t), t.population)
    return O.training_features(panel).select(*O.FEATURE_COLUMNS)


def outbreak_future_labels(spark: SparkSession, root: str) -> DataFrame:
    """Whether each panel district has an outbreak report in the next 14 calendar days."""
    t = Tables(spark, root)
    panel = O.weekly_panel(_signals(t), t.population)
    return O.future_outbreak_labels(panel, t.health)


def outbreak_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Outbreak reports joined into episodes per district and disease."""
    return outbreaks.outbreak_episodes(Tables(spark, root).health)


def outbreak_crime_rates(spark: SparkSession, root: str) -> DataFrame:
    """Weekly crimes per 100,000 people for every panel cell and crime type."""
    t = Tables(spark, root)
    return O.crime_rates(_signals(t), t.population)


def week_aligned_env(spark: SparkSession, root: str) -> DataFrame:
    """Each hospital report day with its week's mean PM2.5, PM10 and AQI."""
    t = Tables(spark, root)
    return O.week_aligned_env(t.health, O.env_weekly(t.env))


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, districts and first and last week of each weekly source."""
    sig = _signals(Tables(spark, root))
    out = None
    for name, df in sig.sources().items():
        p = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("district_norm").alias("districts"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
        ).select(F.lit(name).alias("source"), "*")
        out = p if out is None else out.unionByName(p)
    return out


def signal_district_keys(spark: SparkSession, root: str) -> DataFrame:
    """Districts seen in any weekly source and which sources carry them."""
    return O.signal_district_keys(_signals(Tables(spark, root)))


def district_key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Signal districts that have a population record."""
    t = Tables(spark, root)
    keys = O.signal_district_keys(_signals(t)).select("district_norm")
    return keys.join(O.population_dedupe(t.population).select("district_norm"), "district_norm", "left_semi")


def district_key_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Signal districts without population, and population districts without signals."""
    t = Tables(spark, root)
    keys = O.signal_district_keys(_signals(t)).select("district_norm", F.lit(1).alias("s"))
    pop = O.population_dedupe(t.population).select("district_norm", F.lit(1).alias("p"))
    both = keys.join(pop, "district_norm", "full")
    return both.where(F.col("s").isNull() | F.col("p").isNull()).select(
        "district_norm",
        F.when(F.col("p").isNull(), "missing_population").otherwise("missing_signal").alias("gap"),
    )


def outbreak_top_values(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most frequent raw disease_outbreak values, missing included."""
    counts = Tables(spark, root).health.groupBy("disease_outbreak").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("disease_outbreak").asc_nulls_first()).limit(n)
    # ``top`` holds at most n rows, so numbering it needs no partitioning.
    from pyspark.sql import Window

    w = Window.orderBy(F.col("rows").desc(), F.col("disease_outbreak").asc_nulls_first())
    return top.select(F.row_number().over(w).alias("rank"), "disease_outbreak", "rows")


def _features(t: Tables) -> DataFrame:
    panel = O.weekly_panel(_signals(t), t.population)
    return O.training_features(panel)


def outbreak_time_split(spark: SparkSession, root: str) -> DataFrame:
    """Complete training rows split into train and test at the 80th-percentile week."""
    return O.time_split(_features(Tables(spark, root))).select("district_norm", "week_start", "split")


def null_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL share of each model feature, overall and per district."""
    feats = _features(Tables(spark, root))
    long = feats.select(
        "district_norm",
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).isNotNull().cast("double").alias("present"))
                for c in O.MODEL_FEATURES
            ])
        ).alias("v"),
    ).select("district_norm", "v.column_name", "v.present")
    per_district = long.groupBy("district_norm", "column_name").agg(F.avg("present").alias("coverage"))
    overall = long.groupBy("column_name").agg(F.avg("present").alias("coverage")).select(
        F.lit(None).cast("string").alias("district_norm"), "column_name", "coverage"
    )
    return overall.unionByName(per_district)


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows, outbreak cells and forward-label positive rate overall and per split."""
    feats = _features(Tables(spark, root))
    split = O.time_split(feats)

    def summary(df: DataFrame, scope) -> DataFrame:
        return df.groupBy(scope.alias("scope")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("outbreak_count") > 0).alias("outbreak_cells"),
            F.avg(O.LABEL).alias("positive_rate"),
        )

    return summary(feats, F.lit("all")).unionByName(summary(split, F.col("split")))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many panel cells each weekly source matches."""
    t = Tables(spark, root)
    sig = _signals(t)
    cells = O.weekly_panel(sig, t.population).select(*O.KEY)
    n = table_stat(cells, F.count(F.lit(1)))
    out = None
    for name, df in sig.sources().items():
        hits = cells.join(df.distinct(), O.KEY, "left_semi").agg(F.count(F.lit(1)).alias("hits"))
        p = hits.select(
            F.lit(name).alias("source"), "hits", n.alias("cells"),
            (F.col("hits") / F.when(n > 0, n)).alias("share"),
        )
        out = p if out is None else out.unionByName(p)
    return out


_KEY_SQL = """lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"""


def district_key_sql(c: str) -> str:
    k = _KEY_SQL.format(c=c)
    return f"CASE WHEN {k} IN ('', 'none', 'nan') THEN NULL ELSE {k} END"


def _week_sql(d: str) -> str:
    return f"({d} - CAST((dayofweek({d}) + 5) % 7 AS INTEGER))"


HEALTH_WEEKLY_SQL = f"""
SELECT district_norm, week_start, count(*)::BIGINT AS health_events,
       avg(patient_inflow_daily) AS patient_inflow_mean,
       sum(CASE WHEN lower(trim(disease_outbreak)) IS NOT NULL
                 AND lower(trim(disease_outbreak)) NOT IN ('', 'none', 'null', 'nan') THEN 1 ELSE 0 END)::BIGINT
         AS outbreak_count
FROM (SELECT *, {district_key_sql('district')} AS district_norm, {_week_sql('report_date')} AS week_start
      FROM health_facilities)
WHERE district_norm IS NOT NULL AND report_date IS NOT NULL
GROUP BY district_norm, week_start
"""

ENV_MEANS_SQL = ", ".join(
    f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}" for c in O.ENV_MEANS
)

ENV_WEEKLY_SQL = f"""
SELECT district_norm, week_start, {ENV_MEANS_SQL}
FROM (SELECT *, {district_key_sql('district')} AS district_norm, {_week_sql('last_inspection_date')} AS week_start
      FROM environment_monitoring)
WHERE district_norm IS NOT NULL AND last_inspection_date IS NOT NULL
GROUP BY district_norm, week_start
"""

SERVICES_WEEKLY_SQL = f"""
SELECT district_norm, week_start, count(*)::BIGINT AS services_events,
       count(service_type)::BIGINT AS complaint_count
FROM (SELECT *, {district_key_sql('district')} AS district_norm, {_week_sql('request_date')} AS week_start
      FROM citizen_services_requests)
WHERE district_norm IS NOT NULL AND request_date IS NOT NULL
GROUP BY district_norm, week_start
"""

POPULATION_DEDUPE_SQL = f"""
SELECT district_norm, district_id, total_population, population_density_per_sqkm, avg_household_size,
       last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY district_norm
                                   ORDER BY last_updated DESC NULLS LAST, district_id) AS rn
      FROM (SELECT *, {district_key_sql('district')} AS district_norm FROM population_demographics)
      WHERE district_norm IS NOT NULL)
WHERE rn = 1
"""

DISTRICT_KEY_NORMALIZE_SQL = f"""
SELECT raw_district, {district_key_sql('raw_district')} AS district_norm, count(*)::BIGINT AS rows
FROM (SELECT district AS raw_district FROM health_facilities
      UNION ALL SELECT district FROM environment_monitoring
      UNION ALL SELECT district FROM citizen_services_requests
      UNION ALL SELECT district FROM public_safety_reports
      UNION ALL SELECT district FROM population_demographics
      UNION ALL SELECT district FROM infrastructure_roads)
WHERE raw_district IS NOT NULL
GROUP BY raw_district
"""

OUTBREAK_TOP_VALUES_SQL = """
SELECT row_number() OVER (ORDER BY rows DESC, disease_outbreak ASC NULLS FIRST)::INTEGER AS rank,
       disease_outbreak, rows
FROM (SELECT disease_outbreak, count(*)::BIGINT AS rows FROM health_facilities GROUP BY disease_outbreak)
ORDER BY rows DESC, disease_outbreak ASC NULLS FIRST
LIMIT 10
"""

WEEK_ALIGNED_ENV_SQL = f"""
WITH env AS ({ENV_WEEKLY_SQL}),
days AS (
  SELECT DISTINCT district_norm, report_date, {_week_sql('report_date')} AS week_start
  FROM (SELECT {district_key_sql('district')} AS district_norm, report_date FROM health_facilities)
  WHERE district_norm IS NOT NULL AND report_date IS NOT NULL
)
SELECT d.district_norm, d.report_date, d.week_start, e.pm25_level, e.pm10_level, e.air_quality_index
FROM days d LEFT JOIN env e USING (district_norm, week_start)
"""


# Per-report list of {t: crime type, n: positive per-type total} from the
# crime JSON (same rules as the report total of the safety job).
REPORT_CRIMES_SQL = """(
  SELECT list({'t': t, 'n': n}) FROM (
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

_CRIME_ROWS = f"""
crime_rows AS (
  SELECT district_norm, week_start, last_updated, x.t AS crime_type, x.n AS n
  FROM (
    SELECT {district_key_sql('s.district')} AS district_norm, {_week_sql('s.last_updated')} AS week_start,
           s.last_updated, unnest({REPORT_CRIMES_SQL}) AS x
    FROM public_safety_reports s
  )
  WHERE district_norm IS NOT NULL
)"""

CRIME_WEEKLY_SQL = "WITH " + _CRIME_ROWS + """
SELECT district_norm, week_start, crime_type, sum(n)::BIGINT AS count
FROM crime_rows WHERE last_updated IS NOT NULL
GROUP BY district_norm, week_start, crime_type HAVING sum(n) > 0
"""

CRIME_DISTRICT_TOTALS_SQL = "WITH " + _CRIME_ROWS + """
SELECT district_norm, crime_type, sum(n)::BIGINT AS count
FROM crime_rows GROUP BY district_norm, crime_type HAVING sum(n) > 0
"""

_SOURCES = f"""
hw AS ({HEALTH_WEEKLY_SQL}),
ew AS ({ENV_WEEKLY_SQL}),
sw AS ({SERVICES_WEEKLY_SQL}),
cw AS ({CRIME_WEEKLY_SQL}),
tagged AS (
  SELECT DISTINCT district_norm, week_start, 'health' AS source FROM hw
  UNION ALL SELECT DISTINCT district_norm, week_start, 'env' FROM ew
  UNION ALL SELECT DISTINCT district_norm, week_start, 'services' FROM sw
  UNION ALL SELECT DISTINCT district_norm, week_start, 'safety' FROM cw
),
keys AS (SELECT district_norm, list_sort(list(DISTINCT source)) AS sources FROM tagged GROUP BY district_norm),
pop AS ({POPULATION_DEDUPE_SQL})"""

SIGNAL_DISTRICT_KEYS_SQL = "WITH " + _SOURCES + "\nSELECT district_norm, sources FROM keys\n"

DISTRICT_KEY_OVERLAP_SQL = "WITH " + _SOURCES + """
SELECT district_norm FROM keys WHERE district_norm IN (SELECT district_norm FROM pop)
"""

DISTRICT_KEY_GAPS_SQL = "WITH " + _SOURCES + """
SELECT district_norm, 'missing_population' AS gap FROM keys
WHERE district_norm NOT IN (SELECT district_norm FROM pop)
UNION ALL
SELECT district_norm, 'missing_signal' FROM pop
WHERE district_norm NOT IN (SELECT district_norm FROM keys)
"""

SOURCE_PROFILE_SQL = "WITH " + _SOURCES + """
SELECT source, count(*)::BIGINT AS rows, count(DISTINCT district_norm)::BIGINT AS districts,
       min(week_start) AS first_week, max(week_start) AS last_week
FROM tagged GROUP BY source
"""

_FILL = ["patient_inflow_mean", *O.ENV_MEANS]


def _fill_sql(c: str) -> str:
    return (
        f"coalesce(last_value({c} IGNORE NULLS) OVER (PARTITION BY district_norm ORDER BY week_start "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first_value({c} IGNORE NULLS) OVER (PARTITION BY district_norm ORDER BY week_start "
        f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {c}"
    )


_PANEL = _SOURCES + f""",
grid AS (
  SELECT k.district_norm, w.week_start
  FROM (SELECT district_norm FROM keys WHERE district_norm IN (SELECT district_norm FROM pop)) k,
       (SELECT DISTINCT week_start FROM tagged) w
),
joined AS (
  SELECT g.district_norm, g.week_start,
         coalesce(hw.health_events, 0)::BIGINT AS health_events, coalesce(hw.outbreak_count, 0)::BIGINT AS outbreak_count,
         coalesce(sw.services_events, 0)::BIGINT AS services_events, coalesce(sw.complaint_count, 0)::BIGINT AS complaint_count,
         hw.patient_inflow_mean, {", ".join("ew." + c for c in O.ENV_MEANS)},
         pop.total_population, pop.population_density_per_sqkm, pop.avg_household_size
  FROM grid g
  LEFT JOIN hw USING (district_norm, week_start)
  LEFT JOIN ew USING (district_norm, week_start)
  LEFT JOIN sw USING (district_norm, week_start)
  LEFT JOIN pop USING (district_norm)
),
filled AS (
  SELECT district_norm, week_start, health_events, outbreak_count, services_events, complaint_count,
         {", ".join(_fill_sql(c) for c in _FILL)},
         total_population, population_density_per_sqkm, avg_household_size
  FROM joined
),
med AS (SELECT {", ".join(f"median({c}) AS m_{c}" for c in _FILL)} FROM filled),
panel AS (
  SELECT district_norm, week_start, health_events, outbreak_count, services_events, complaint_count,
         {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in _FILL)},
         total_population, population_density_per_sqkm, avg_household_size
  FROM filled, med
),
features AS (
  SELECT *,
    {", ".join(
        f"avg({src}) OVER (PARTITION BY district_norm ORDER BY week_start ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS {dst}_roll_{n}w"
        for src, dst in (("pm25_level", "pm25"), ("patient_inflow_mean", "patient_inflow")) for n in (1, 2, 4))},
    CASE WHEN coalesce(sum(outbreak_count) OVER (PARTITION BY district_norm ORDER BY week_start
                       ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING), 0) > 0 THEN 1 ELSE 0 END::INTEGER AS outbreak_next_14d
  FROM panel
),
complete AS (
  SELECT * FROM features WHERE {" AND ".join(f"{c} IS NOT NULL" for c in O.MODEL_FEATURES)}
),
cut AS (SELECT quantile_cont(date_diff('day', DATE '1970-01-01', week_start), 0.8) AS c FROM complete),
split AS (
  SELECT complete.*, CASE WHEN date_diff('day', DATE '1970-01-01', week_start) <= cut.c THEN 'train' ELSE 'test' END AS split
  FROM complete, cut
)"""

OUTBREAK_WEEKLY_PANEL_SQL = "WITH " + _PANEL + f"\nSELECT {', '.join(O.PANEL_COLUMNS)} FROM panel\n"

OUTBREAK_TRAINING_FEATURES_SQL = "WITH " + _PANEL + f"\nSELECT {', '.join(O.FEATURE_COLUMNS)} FROM features\n"

OUTBREAK_TIME_SPLIT_SQL = "WITH " + _PANEL + "\nSELECT district_norm, week_start, split FROM split\n"

LABEL_BALANCE_SQL = "WITH " + _PANEL + """
SELECT 'all' AS scope, count(*)::BIGINT AS rows, count(*) FILTER (WHERE outbreak_count > 0)::BIGINT AS outbreak_cells,
       avg(outbreak_next_14d) AS positive_rate FROM features
UNION ALL
SELECT split, count(*)::BIGINT, count(*) FILTER (WHERE outbreak_count > 0)::BIGINT, avg(outbreak_next_14d)
FROM split GROUP BY split
"""

JOIN_COVERAGE_SQL = "WITH " + _PANEL + """,
cells AS (SELECT count(*) AS n FROM panel)
SELECT t.source, count(*)::BIGINT AS hits, any_value(cells.n)::BIGINT AS cells, count(*) / any_value(cells.n) AS share
FROM panel p JOIN tagged t USING (district_norm, week_start), cells
GROUP BY t.source
"""

NULL_COVERAGE_SQL = "WITH " + _PANEL + ",\nlong AS (\n" + "\n  UNION ALL ".join(
    f"SELECT district_norm, '{c}' AS column_name, CASE WHEN {c} IS NULL THEN 0.0 ELSE 1.0 END AS present FROM features"
    for c in O.MODEL_FEATURES
) + """
)
SELECT NULL::VARCHAR AS district_norm, column_name, avg(present) AS coverage FROM long GROUP BY column_name
UNION ALL
SELECT district_norm, column_name, avg(present) FROM long GROUP BY district_norm, column_name
"""

OUTBREAK_FUTURE_LABELS_SQL = "WITH " + _PANEL + f""",
outbreaks AS (
  SELECT DISTINCT {district_key_sql('district')} AS district_norm, report_date AS d
  FROM health_facilities
  WHERE report_date IS NOT NULL AND lower(trim(disease_outbreak)) IS NOT NULL
    AND lower(trim(disease_outbreak)) NOT IN ('', 'none', 'null', 'nan')
)
SELECT p.district_norm, p.week_start,
       CASE WHEN EXISTS (SELECT 1 FROM outbreaks o WHERE o.district_norm = p.district_norm
                         AND o.d > p.week_start AND o.d <= p.week_start + INTERVAL 14 DAY) THEN 1 ELSE 0 END::INTEGER
         AS has_future_outbreak
FROM panel p
"""

# Reports numbered by their position in the table as read.
_NUMBERED = "numbered AS (SELECT row_number() OVER () - 1 AS row_index, * FROM public_safety_reports)"

CRIME_EXPLODE_SQL = "WITH " + _NUMBERED + f"""
SELECT row_index, station_id, x.t AS crime_type, x.n::BIGINT AS count
FROM (SELECT s.row_index, s.station_id, unnest({REPORT_CRIMES_SQL}) AS x FROM numbered s)
"""

CRIME_STATION_TOTALS_SQL = "WITH " + _NUMBERED + f"""
SELECT s.row_index, s.station_id, s.last_updated,
       list_sum(list_transform({REPORT_CRIMES_SQL}, lambda x: x.n))::BIGINT AS crime_count_total
FROM numbered s WHERE s.last_updated <= DATE '2024-09-30'
"""

# Balanced class weights and the boosting positive weight of the train split.
OUTBREAK_CLASS_WEIGHTS_SQL = "WITH " + _PANEL + """,
tr AS (SELECT outbreak_next_14d AS label FROM split WHERE split = 'train'),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM tr)
SELECT label::INTEGER AS label, count(*)::BIGINT AS rows,
       any_value(tot.n) / (2.0 * count(*)) AS balanced_weight,
       CASE WHEN any_value(tot.pos) = 0 THEN 1.0 ELSE any_value(tot.neg) / any_value(tot.pos) END AS pos_weight
FROM tr, tot GROUP BY label
"""

OUTBREAK_EPISODES_SQL = f"""
WITH reports AS (
  SELECT *, {district_key_sql('district')} AS district_norm, lower(trim(disease_outbreak)) AS disease FROM health_facilities
  WHERE report_date IS NOT NULL AND lower(trim(disease_outbreak)) NOT IN ('', 'none', 'null', 'nan')
),
starts AS (
  SELECT *, CASE WHEN report_date - lag(report_date) OVER w <= 14 THEN 0 ELSE 1 END AS starts
  FROM reports WHERE district_norm IS NOT NULL WINDOW w AS (PARTITION BY district_norm, disease ORDER BY report_date)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY district_norm, disease ORDER BY report_date ROWS UNBOUNDED PRECEDING) AS episode FROM starts
)
SELECT district_norm, disease, min(report_date) AS first_report, max(report_date) AS last_report, count(*) AS report_count,
       count(DISTINCT hospital_name) AS hospital_count, max(patient_inflow_daily) AS peak_inflow
FROM numbered GROUP BY district_norm, disease, episode
"""

OUTBREAK_CRIME_RATES_SQL = "WITH " + _PANEL + f""",
crimes AS ({CRIME_WEEKLY_SQL})
SELECT p.district_norm, p.week_start, t.crime_type, coalesce(c.count, 0)::BIGINT AS crime_count,
       CASE WHEN total_population > 0 THEN coalesce(c.count, 0) / (total_population / 100000.0) ELSE 0 END AS crimes_per_100k
FROM panel p CROSS JOIN (SELECT DISTINCT crime_type FROM crimes) t
LEFT JOIN crimes c ON c.district_norm = p.district_norm AND c.week_start = p.week_start AND c.crime_type = t.crime_type
"""
