"""Citizen-services reports over a warehouse folder.

Each function takes ``(spark, root)`` plus an optional reporting date and
returns a lazy DataFrame. ``run_services_batch`` is the nightly job that also
publishes the forecast rows and the district cards.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.operators import services as S
from civicgrid.sources.tables import Tables, read_table

DEFAULT_AS_OF = "2024-09-30"


def _requests(spark: SparkSession, root: str) -> DataFrame:
    """The requests; without a service column all are of the type ``All``."""
    return read_table(spark, root, "citizen_services_requests", required=("request_date", "district"), absent={"service_type": "All"})


def services_sla_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every request with its SLA limit in hours and a breach flag."""
    req = Tables(spark, root).requests
    return S.sla_labels(req).select(
        "request_id", "district", "service_type", "request_date", "response_time_hours",
        "sla_hours", "sla_breach",
    )


def services_daily_arrivals(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily arrivals per district and service with quality measures."""
    return S.daily_arrivals(_requests(spark, root), as_of)


def services_daily_resolved(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily resolutions per district and service among requests made by ``as_of``."""
    return S.daily_resolved(_requests(spark, root), as_of)


def services_daily_panel(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dense daily panel; resolutions count only on days with arrivals."""
    return S.daily_panel(_requests(spark, root), as_of)


def services_daily_panel_all_resolutions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dense daily panel counting every resolution inside the panel's days."""
    return S.daily_panel(_requests(spark, root), as_of, count_all_resolutions=True).select(
        "district", "service_type", "req_day", "req_count", "resolved_count", "open_eod"
    )


def services_forecast_batch(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per district and service: demand, breach, satisfaction and backlog forecasts."""
    return S.forecasts(_requests(spark, root), as_of)


def services_district_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Services card per district."""
    return S.district_summary(services_forecast_batch(spark, root, as_of))


def services_weekly_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dashboard services roll-up per district."""
    return S.weekly_summary(services_forecast_batch(spark, root, as_of))


def services_long_eta(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The two longest backlogs of at least 100 days per district."""
    return S.long_eta(services_forecast_batch(spark, root, as_of))


def road_recent_demand(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Road-related requests per district over the last 90 days."""
    return S.recent_demand(Tables(spark, root).requests, as_of, 90, ROAD_DEMAND_TYPES)


def services_forecast_accuracy(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """The next-7-day forecast of every past day against the week that followed, per district and service."""
    return S.forecast_accuracy(_requests(spark, root), as_of)


def services_overdue_requests(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Worklist of open requests that are past their time limit."""
    return S.overdue_requests(_requests(spark, root), as_of)


# Service types the roads score counts as demand for road work.
ROAD_DEMAND_TYPES = ["road repair", "pothole", "drainage", "streetlight outage"]


def run_services_batch(spark: SparkSession, root: str, out_dir: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Nightly services job: publish forecast rows as JSON lines and the
    district cards as one JSON object keyed by district.

    Fails when the requests table has no ``request_date`` or ``district``.
    """
    from civicgrid.sources.sinks import write_json_lines, write_keyed_object

    fc = services_forecast_batch(spark, root, as_of).persist()
    try:
        rows = write_json_lines(fc, f"{out_dir}/service_forecasts")
        summary = S.district_summary(fc)
        keyed = write_keyed_object(summary, "district", f"{out_dir}/service_summary")
    finally:
        fc.unpersist()
    return {"forecast_rows": rows, "districts": keyed}


_LABELS = """
labelled AS (
  SELECT *,
    CASE WHEN contains(lower(trim(service_type)), 'drainage')
           OR contains(lower(trim(service_type)), 'road repair') THEN 120.0 ELSE 72.0 END AS sla_hours
  FROM citizen_services_requests
),
labels AS (
  SELECT *, CASE WHEN NOT isnan(response_time_hours) AND response_time_hours > sla_hours
                 THEN 1.0 ELSE 0.0 END AS sla_breach
  FROM labelled
)"""

SERVICES_SLA_LABELS_SQL = f"""
WITH {_LABELS}
SELECT request_id, district, service_type, request_date, response_time_hours, sla_hours, sla_breach
FROM labels
"""

_ARRIVALS = _LABELS + """,
arrivals AS (
  SELECT district, service_type, request_date AS req_day,
         count(request_id)::BIGINT AS req_count,
         avg(CASE WHEN isnan(satisfaction_score) THEN NULL ELSE satisfaction_score END) AS avg_sat,
         median(CASE WHEN isnan(response_time_hours) THEN NULL ELSE response_time_hours END) AS med_resp_h,
         avg(sla_breach) AS sla_breach_rate
  FROM labels
  WHERE request_date <= DATE '{as_of}' AND district IS NOT NULL AND service_type IS NOT NULL
  GROUP BY district, service_type, request_date
),
resolved AS (
  SELECT district, service_type, resolution_date AS req_day, count(*)::BIGINT AS resolved_count
  FROM citizen_services_requests
  WHERE request_date <= DATE '{as_of}' AND district IS NOT NULL AND service_type IS NOT NULL
    AND resolution_date IS NOT NULL
  GROUP BY district, service_type, resolution_date
),
grid AS (
  SELECT district, service_type,
         CAST(unnest(generate_series(first_day, DATE '{as_of}', INTERVAL 1 DAY)) AS DATE) AS req_day
  FROM (SELECT district, service_type, min(req_day) AS first_day FROM arrivals GROUP BY 1, 2)
)"""

_PANEL = _ARRIVALS + """,
base AS (
  SELECT g.district, g.service_type, g.req_day,
         coalesce(a.req_count, 0)::BIGINT AS req_count,
         {resolved_expr}::BIGINT AS resolved_count,
         a.avg_sat, a.med_resp_h, a.sla_breach_rate
  FROM grid g
  LEFT JOIN arrivals a USING (district, service_type, req_day)
  LEFT JOIN resolved r USING (district, service_type, req_day)
),
panel AS (
  SELECT *,
    greatest(sum(req_count) OVER run - sum(resolved_count) OVER run, 0)::DOUBLE AS open_eod,
    avg(req_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS req_count_7d_ma,
    avg(req_count) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS req_count_14d_ma,
    avg(req_count) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS req_count_28d_ma,
    sum(req_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS last7,
    sum(req_count) OVER (w ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) AS prev7,
    avg(avg_sat) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_sat_7d,
    median(med_resp_h) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS med_resp_h_7d,
    avg(sla_breach_rate) OVER (w ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS sla_breach_rate_28d
  FROM base
  WINDOW w AS (PARTITION BY district, service_type ORDER BY req_day),
         run AS (PARTITION BY district, service_type ORDER BY req_day
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
panel2 AS (
  SELECT *, CASE WHEN coalesce(prev7, 0) = 0 THEN 0.0 ELSE (last7 - prev7) / prev7 END AS wow_change_pct
  FROM panel
)"""

_ARRIVALS_ONLY_RESOLVED = "CASE WHEN a.req_count IS NULL THEN 0 ELSE coalesce(r.resolved_count, 0) END"

SERVICES_DAILY_ARRIVALS_SQL = "WITH " + _ARRIVALS.format(as_of=DEFAULT_AS_OF) + """
SELECT * FROM arrivals
"""

SERVICES_DAILY_RESOLVED_SQL = "WITH " + _ARRIVALS.format(as_of=DEFAULT_AS_OF) + """
SELECT * FROM resolved
"""

SERVICES_DAILY_PANEL_SQL = "WITH " + _PANEL.format(
    as_of=DEFAULT_AS_OF, resolved_expr=_ARRIVALS_ONLY_RESOLVED
) + """
SELECT district, service_type, req_day, req_count, resolved_count, avg_sat, med_resp_h,
       sla_breach_rate, open_eod, req_count_7d_ma, req_count_14d_ma, req_count_28d_ma,
       wow_change_pct, avg_sat_7d, med_resp_h_7d, sla_breach_rate_28d
FROM panel2
"""

SERVICES_DAILY_PANEL_ALL_RESOLUTIONS_SQL = "WITH " + _PANEL.format(
    as_of=DEFAULT_AS_OF, resolved_expr="coalesce(r.resolved_count, 0)"
) + """
SELECT district, service_type, req_day, req_count, resolved_count, open_eod FROM panel2
"""

_FORECAST = _PANEL.format(as_of=DEFAULT_AS_OF, resolved_expr=_ARRIVALS_ONLY_RESOLVED) + """,
fc0 AS (
  SELECT district, service_type, req_day, req_count_7d_ma, wow_change_pct, open_eod,
    7 * req_count_7d_ma * CASE WHEN 1 + 0.5 * wow_change_pct < 0.5 THEN 0.5
                               WHEN 1 + 0.5 * wow_change_pct > 1.5 THEN 1.5
                               ELSE 1 + 0.5 * wow_change_pct END AS forecast_next_7d,
    30 * req_count_28d_ma AS forecast_next_30d,
    coalesce(100 * CASE WHEN sla_breach_rate_28d < 0 THEN 0.0 WHEN sla_breach_rate_28d > 1 THEN 1.0
                        ELSE sla_breach_rate_28d END, 0.0) AS expected_sla_breach_rate,
    coalesce(CASE WHEN avg_sat_7d < 0 THEN 0.0 WHEN avg_sat_7d > 10 THEN 10.0 ELSE avg_sat_7d END, 0.0)
      AS expected_satisfaction_next_7d,
    open_eod / greatest(req_count_7d_ma * (1 - coalesce(sla_breach_rate_28d, 0.0)), 0.01) AS backlog_eta_days
  FROM panel2 WHERE req_day = DATE '""" + DEFAULT_AS_OF + """'
),
fc AS (
  SELECT district, service_type, req_day, req_count_7d_ma, wow_change_pct, open_eod,
         round_even(forecast_next_7d / 7, 2) AS forecast_per_day_next_7, forecast_next_7d,
         forecast_next_30d, expected_sla_breach_rate, expected_satisfaction_next_7d, backlog_eta_days
  FROM fc0
)"""

SERVICES_FORECAST_BATCH_SQL = "WITH " + _FORECAST + """
SELECT * FROM fc
"""

SERVICES_DISTRICT_SUMMARY_SQL = "WITH " + _FORECAST + """,
top AS (
  SELECT district, service_type AS top_service,
         round_even(100 * wow_change_pct, 0)::BIGINT AS n,
         row_number() OVER (PARTITION BY district ORDER BY wow_change_pct DESC, service_type) AS rn
  FROM fc
),
agg AS (
  SELECT district, sum(forecast_per_day_next_7::DECIMAL(20,2))::DOUBLE AS vol,
         sum(backlog_eta_days * open_eod) AS eta_x_open, sum(open_eod) AS open_total,
         avg(backlog_eta_days) AS eta_mean, avg(expected_satisfaction_next_7d) AS sat,
         avg(expected_sla_breach_rate) AS breach
  FROM fc GROUP BY district
)
SELECT a.district,
       round_even(vol, 1) AS volume_per_day,
       round_even(CASE WHEN open_total > 0 THEN eta_x_open / open_total ELSE eta_mean END, 1) AS backlog_eta_days,
       round_even(sat, 1) AS satisfaction,
       round_even(breach, 1) AS breach_pct,
       round_even(open_total, 0)::BIGINT AS pending,
       'Citizen Services' AS alert_title,
       CASE WHEN t.n >= 15
            THEN 'Spike likely in ' || a.district || ' (' || t.top_service || '): +' || t.n || '% volume'
            ELSE 'Stable demand in ' || a.district || ' (' || t.top_service || ')' END AS alert
FROM agg a JOIN top t ON t.district = a.district AND t.rn = 1
"""

SERVICES_WEEKLY_SUMMARY_SQL = "WITH " + _FORECAST + """,
worst AS (
  SELECT district,
         'CSF-' || service_type || ' (ETA: ' || floor(backlog_eta_days + 0.5)::BIGINT || 'd)' AS worst_line,
         row_number() OVER (PARTITION BY district ORDER BY backlog_eta_days DESC, service_type) AS rn
  FROM fc
)
SELECT f.district, sum(forecast_next_7d) AS volume_7d, avg(backlog_eta_days) AS avg_eta_days,
       avg(expected_satisfaction_next_7d) AS avg_satisfaction,
       count(*) FILTER (WHERE expected_sla_breach_rate > 0)::BIGINT AS services_at_risk,
       any_value(w.worst_line) AS worst_line
FROM fc f JOIN worst w ON w.district = f.district AND w.rn = 1
GROUP BY f.district
"""

SERVICES_LONG_ETA_SQL = "WITH " + _FORECAST + """,
ranked AS (
  SELECT district, service_type, backlog_eta_days,
         row_number() OVER (PARTITION BY district ORDER BY backlog_eta_days DESC, service_type) AS rank
  FROM fc WHERE backlog_eta_days >= 100
)
SELECT district, rank::INTEGER AS rank, service_type, backlog_eta_days FROM ranked WHERE rank <= 2
"""

ROAD_RECENT_DEMAND_SQL = """
SELECT district, count(*)::BIGINT AS recent_demand
FROM citizen_services_requests
WHERE lower(trim(service_type)) IN ('road repair', 'pothole', 'drainage', 'streetlight outage')
  AND request_date BETWEEN DATE '2024-09-30' - INTERVAL 90 DAY AND DATE '2024-09-30'
  AND district IS NOT NULL
GROUP BY district
"""

SERVICES_FORECAST_ACCURACY_SQL = """
WITH arrivals AS (
  SELECT district, service_type, request_date AS day, count(request_id) AS n FROM citizen_services_requests
  WHERE request_date <= DATE '2024-12-31' AND district IS NOT NULL AND service_type IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT district, service_type, unnest(generate_series(min(day), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
  FROM arrivals GROUP BY district, service_type
),
sums AS (
  SELECT district, service_type, day, avg(coalesce(n, 0)) OVER (w ROWS 6 PRECEDING) AS mean7,
         sum(coalesce(n, 0)) OVER (w ROWS 6 PRECEDING) AS last7,
         coalesce(sum(coalesce(n, 0)) OVER (w ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING), 0) AS prev7,
         sum(coalesce(n, 0)) OVER (w ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING) AS actual
  FROM days LEFT JOIN arrivals USING (district, service_type, day) WINDOW w AS (PARTITION BY district, service_type ORDER BY day)
),
runs AS (
  SELECT *, 7 * mean7 * least(greatest(1 + 0.5 * CASE WHEN prev7 = 0 THEN 0 ELSE (last7 - prev7) / prev7 END, 0.5), 1.5) AS forecast
  FROM sums WHERE day + 7 <= DATE '2024-12-31'
)
SELECT district, service_type, count(*) AS forecasts, sum(forecast) AS forecast_total, sum(actual)::BIGINT AS actual_total,
       CASE WHEN sum(actual) <> 0 THEN 100 * sum(abs(forecast - actual)) / sum(actual) END AS error_pct
FROM runs GROUP BY ALL
"""

SERVICES_OVERDUE_REQUESTS_SQL = "WITH " + _LABELS + """,
merged AS (
  SELECT request_id, min(district) AS district, min(service_type) AS service_type, min(request_date) AS request_date,
         max(sla_hours)::DOUBLE AS sla_hours,
         bool_or(CASE WHEN resolution_date IS NULL THEN coalesce(lower(trim(status)) IN ('resolved', 'closed'), false)
                      ELSE resolution_date <= DATE '2024-09-30' END) AS closed
  FROM labels WHERE request_id IS NOT NULL GROUP BY request_id
)
SELECT request_id, district, service_type, request_date, sla_hours, (DATE '2024-09-30' - request_date)::INTEGER AS days_open,
       24 * (DATE '2024-09-30' - request_date) - sla_hours AS hours_overdue
FROM merged
WHERE NOT closed AND request_date <= DATE '2024-09-30' AND 24 * (DATE '2024-09-30' - request_date) > sla_hours
"""
