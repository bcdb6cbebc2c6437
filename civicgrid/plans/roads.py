"""Road repair reports and the nightly roads job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.operators import roads as R
from civicgrid.operators import road_models as M
from civicgrid.operators import services as S
from civicgrid.operators import store
from civicgrid.operators.metrics import ranking_metrics
from civicgrid.plans.services import ROAD_DEMAND_TYPES, ROAD_RECENT_DEMAND_SQL
from civicgrid.plans.signals import district_key_sql
from civicgrid.sources.tables import Tables

DEFAULT_AS_OF = "2024-09-30"


def fiscal_year_parse(spark: SparkSession, root: str) -> DataFrame:
    """Each budget row with its fiscal year as a sortable number."""
    return R.with_fiscal_year(Tables(spark, root).budgets).select(
        "dept_id", "district", "financial_year", "fiscal_year_key"
    )


def latest_district_budget(spark: SparkSession, root: str) -> DataFrame:
    """Each district's latest budget line with its utilisation ratio."""
    return R.latest_budget(Tables(spark, root).budgets)


def road_vehicle_density(spark: SparkSession, root: str) -> DataFrame:
    """Latest-year registered vehicles per road km in each district."""
    t = Tables(spark, root)
    return R.vehicle_density(t.vehicles, t.roads)


def road_month_rainfall(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """District mean farm rainfall in the month before the reporting date."""
    return R.month_rainfall(Tables(spark, root).agri, as_of)


def _features(t: Tables, as_of: str) -> DataFrame:
    return R.road_features(
        t.roads,
        S.recent_demand(t.requests, as_of, 90, ROAD_DEMAND_TYPES),
        R.vehicle_density(t.vehicles, t.roads),
        R.month_rainfall(t.agri, as_of),
        R.latest_budget(t.budgets),
        as_of,
    )


def road_features(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-road feature snapshot at the reporting date."""
    return _features(Tables(spark, root), as_of)


def road_repair_labels(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each road gets a work order in the 90 days after the reporting date."""
    t = Tables(spark, root)
    return R.repair_labels(t.roads, t.work_orders, as_of)


def road_rule_scores(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rule-based repair probability, cost and priority of every road."""
    return R.rule_scores(_features(Tables(spark, root), as_of))


def road_repair_plan(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Road repairs that fit each district's remaining roads budget, most urgent roads first."""
    return R.repair_plan(road_rule_scores(spark, root, as_of), Tables(spark, root).budgets)


def road_repair_backtest(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, horizon_days: int = 90) -> DataFrame:
    """Repair probabilities by a model trained ``horizon_days`` earlier, beside the repairs that followed.

    All labels that the model learns from were known by ``as_of``. With too
    few of them nothing is trained, and the probabilities are the rule's.
    """
    t = Tables(spark, root)
    earlier = (dt.date.fromisoformat(as_of) - dt.timedelta(days=horizon_days)).isoformat()
    labelled = _features(t, earlier).join(R.repair_labels(t.roads, t.work_orders, earlier, horizon_days), "road_id")
    train = M.median_fill(labelled, labelled, M.ROAD_FEATURES)
    model, _ = M.fit_repair_classifier(train)
    now = _features(t, as_of)
    if model is None:
        scored = R.rule_scores(now)
    else:
        scored = M.class1_probability(model, M.median_fill(train, now, M.ROAD_FEATURES), "repair_probability_90d")
    followed = R.repair_labels(t.roads, t.work_orders, as_of, horizon_days).select("road_id", "repair_in_90d")
    return scored.join(followed, "road_id").select("road_id", F.lit(model is not None).alias("fitted"), "repair_probability_90d", "repair_in_90d")


def backtest_metrics(backtest: DataFrame) -> DataFrame:
    """ROC AUC, average precision and Brier score over the scored roads of a back-test."""
    return ranking_metrics(backtest.where("repair_probability_90d IS NOT NULL"), "repair_in_90d", "repair_probability_90d")


def road_district_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Roads card per district from the rule scores."""
    return R.district_summary(road_rule_scores(spark, root, as_of))


def road_district_record_upsert(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, store_dir: str | None = None
) -> DataFrame:
    """District road risk records merged into the keyed store (empty when none exists)."""
    records = R.district_records(road_district_summary(spark, root, as_of))
    return store.upsert(store.read_store(spark, store_dir), records, "district")


class RoadScoring:
    """Features, labels, the gated models and the final per-road scores."""

    def __init__(self, t: Tables, as_of: str):
        self.as_of = as_of
        self.features = _features(t, as_of)
        self.labels = R.repair_labels(t.roads, t.work_orders, as_of)
        self.rules = R.rule_scores(self.features)
        labelled = self.features.join(self.labels, "road_id", "inner")
        self.train = M.median_fill(labelled, labelled, M.ROAD_FEATURES)
        self.classifier, self.class_info = M.fit_repair_classifier(self.train)
        self.regressor, self.cost_info = (None, {"n": 0})
        if self.classifier is not None:
            self.regressor, self.cost_info = M.fit_cost_regressor(self.train)

    def probabilities(self) -> DataFrame:
        if self.classifier is None:
            return self.rules.select(
                "road_id", F.lit(False).alias("fitted"), "repair_probability_90d"
            )
        rows = M.median_fill(self.train, self.features, M.ROAD_FEATURES)
        scored = M.class1_probability(self.classifier, rows, "repair_probability_90d")
        return scored.select("road_id", F.lit(True).alias("fitted"), "repair_probability_90d")

    def costs(self) -> DataFrame:
        if self.regressor is None:
            return self.rules.select("road_id", F.lit(False).alias("fitted"), "repair_cost_estimate_cr")
        rows = M.median_fill(self.train, self.features, M.ROAD_FEATURES)
        pred = self.regressor.transform(rows)
        return pred.select(
            "road_id",
            F.lit(True).alias("fitted"),
            F.when(F.col("prediction") < 0, 0.0).otherwise(F.col("prediction")).alias("repair_cost_estimate_cr"),
        )

    def scores(self) -> DataFrame:
        """Per-road probability, cost, impact and priority."""
        mm = R.scaled(self.features, ["cond_severity", "svc_reports_last_qtr"])
        base = self.features.select(
            "road_id", "district", "traffic_impact_0_100",
            mm["cond_severity"].alias("__mm_sev"), mm["svc_reports_last_qtr"].alias("__mm_svc"),
        )
        p = self.probabilities().select("road_id", "repair_probability_90d")
        c = self.costs().select("road_id", "repair_cost_estimate_cr")
        out = R.with_priority(base.join(p, "road_id").join(c, "road_id"))
        return out.select(
            "road_id", "district", "repair_probability_90d", "repair_cost_estimate_cr",
            "traffic_impact_0_100", "priority_rank_0_100",
        )


def repair_classifier(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-road 90-day repair probability from the balanced logistic model (or the rule)."""
    return RoadScoring(Tables(spark, root), as_of).probabilities()


def repair_cost_regressor(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-road repair cost from the boosted regressor (or the surface-rate rule)."""
    return RoadScoring(Tables(spark, root), as_of).costs()


def road_repair_batch(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-road repair probability, cost, traffic impact and priority."""
    return RoadScoring(Tables(spark, root), as_of).scores()


def run_roads_batch(
    spark: SparkSession, root: str, out_dir: str, store_dir: str, as_of: str = DEFAULT_AS_OF
) -> dict:
    """Nightly roads job: score roads, publish per-road JSON lines and the
    district cards keyed by district, and upsert district records into the
    district risk store as a new snapshot."""
    from civicgrid.session import materialize
    from civicgrid.sources.sinks import write_json_lines, write_keyed_object

    scoring = RoadScoring(Tables(spark, root), as_of)
    scores = materialize(scoring.scores())
    n = write_json_lines(scores, f"{out_dir}/road_scores")
    summary = R.district_summary(scores)
    k = write_keyed_object(summary, "district", f"{out_dir}/road_summary")
    merged = store.upsert(store.read_store(spark, store_dir), R.district_records(summary), "district")
    snap = store.write_snapshot(merged, store_dir)
    return {
        "roads": n, "districts": k, "snapshot": snap,
        "classifier": scoring.classifier is not None, "regressor": scoring.regressor is not None,
        **{f"class_{k2}": v for k2, v in scoring.class_info.items()},
    }


def _fiscal_year_sql(c: str) -> str:
    return f"""coalesce(
    CASE WHEN regexp_matches(trim({c}), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
         THEN trunc(CAST(trim({c}) AS DOUBLE))::INTEGER END,
    (SELECT max(CAST(x AS INTEGER)) FROM unnest(string_split_regex({c}, '[^0-9]+')) t(x) WHERE length(x) = 4))"""


FISCAL_YEAR_PARSE_SQL = f"""
SELECT dept_id, district, financial_year, {_fiscal_year_sql('financial_year')} AS fiscal_year_key
FROM department_budgets
"""

LATEST_DISTRICT_BUDGET_SQL = f"""
WITH b AS (
  SELECT *, {_fiscal_year_sql('financial_year')} AS fiscal_year_key
  FROM department_budgets WHERE district IS NOT NULL
)
SELECT district, dept_id, fiscal_year_key,
       CASE WHEN isnan(total_budget_allocated_cr) THEN NULL ELSE total_budget_allocated_cr END
         AS total_budget_allocated_cr,
       CASE WHEN total_budget_allocated_cr <> 0 AND NOT isnan(total_budget_allocated_cr)
            THEN budget_utilized_cr / total_budget_allocated_cr END AS budget_utilization_ratio
FROM (SELECT *, row_number() OVER (PARTITION BY district
        ORDER BY fiscal_year_key DESC NULLS LAST, last_updated DESC NULLS LAST, dept_id DESC NULLS LAST) AS rn
      FROM b)
WHERE rn = 1
"""

ROAD_MONTH_RAINFALL_SQL = """
SELECT district, avg(rainfall_mm_last_month) AS rainfall_mm_last_month
FROM agriculture_insights
WHERE date_trunc('month', last_updated) = DATE '2024-09-01'
  AND rainfall_mm_last_month IS NOT NULL AND NOT isnan(rainfall_mm_last_month)
  AND district IS NOT NULL
GROUP BY district
"""

ROAD_REPAIR_LABELS_SQL = """
WITH orders AS (
  SELECT DISTINCT ON (work_order_id) * FROM maintenance_work_orders
),
cand AS (
  SELECT road_id, actual_cost_cr,
         row_number() OVER (PARTITION BY road_id ORDER BY start_date, work_order_id) AS rn
  FROM orders
  WHERE start_date > DATE '2024-09-30' AND start_date <= DATE '2024-09-30' + INTERVAL 90 DAY
)
SELECT r.road_id, CASE WHEN c.road_id IS NULL THEN 0 ELSE 1 END::INTEGER AS repair_in_90d,
       CASE WHEN isnan(c.actual_cost_cr) THEN NULL ELSE c.actual_cost_cr END AS repair_cost_cr
FROM (SELECT DISTINCT road_id FROM infrastructure_roads) r
LEFT JOIN cand c ON c.road_id = r.road_id AND c.rn = 1
"""

ROAD_VEHICLE_DENSITY_SQL = """
WITH v AS (
  SELECT district, year,
         CASE WHEN regexp_matches(replace(trim(registered_vehicles), ',', ''), '^[+-]?[0-9]+$')
              THEN CAST(replace(trim(registered_vehicles), ',', '') AS BIGINT) END AS n
  FROM transport_vehicles WHERE district IS NOT NULL
),
latest AS (SELECT district, max(year) AS year FROM v GROUP BY district),
totals AS (
  SELECT v.district, v.year, sum(n)::BIGINT AS vehicles
  FROM v JOIN latest l ON l.district = v.district AND l.year = v.year
  GROUP BY v.district, v.year
),
km AS (
  SELECT district, sum(CASE WHEN isnan(road_length_km) THEN NULL ELSE road_length_km END) AS road_km
  FROM (SELECT DISTINCT ON (road_id) * FROM infrastructure_roads)
  GROUP BY district
)
SELECT t.district, t.year, t.vehicles, k.road_km,
       CASE WHEN k.road_km <> 0 THEN t.vehicles / k.road_km END AS vehicle_density_per_km
FROM totals t LEFT JOIN km k USING (district)
"""


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _clamp(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN ({x}) < {lo} THEN {lo} WHEN ({x}) > {hi} THEN {hi} ELSE ({x}) END"


def _mm(c: str, st: str = "st") -> str:
    lo, hi = f"{st}.lo_{c}", f"{st}.hi_{c}"
    return (
        f"CASE WHEN {lo} IS NULL OR {hi} = {lo} OR isinf({lo}) OR isinf({hi}) THEN 0.0 "
        f"ELSE ({c} - {lo}) / ({hi} - {lo}) END"
    )


def _stats(cols: list[str], src: str) -> str:
    parts = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in cols)
    return f"SELECT {parts} FROM {src}"


_IMPACT_COLS = ["traffic_volume_daily", "vehicle_density_per_km", "road_length_km", "rainfall_mm_last_month"]

_FEATURES = f"""
r AS (SELECT DISTINCT ON (road_id) * FROM infrastructure_roads),
cmax AS (SELECT max({_nn('condition_score')}) AS m FROM r),
demand AS ({ROAD_RECENT_DEMAND_SQL}),
dens AS ({ROAD_VEHICLE_DENSITY_SQL}),
rain AS ({ROAD_MONTH_RAINFALL_SQL}),
bud AS ({LATEST_DISTRICT_BUDGET_SQL}),
base AS (
  SELECT r.road_id, r.district, {_nn('r.road_length_km')} AS road_length_km, r.surface_type,
         {_nn('r.condition_score')} AS condition_score, {_nn('r.traffic_volume_daily')} AS traffic_volume_daily,
         date_diff('day', r.last_maintenance_date, DATE '2024-09-30')::INTEGER AS days_since_maintenance,
         dens.vehicle_density_per_km, rain.rainfall_mm_last_month,
         coalesce(demand.recent_demand, 0)::DOUBLE AS svc_reports_last_qtr,
         bud.budget_utilization_ratio, bud.total_budget_allocated_cr,
         {_clamp("100 - (CASE WHEN cmax.m <= 1 THEN 100.0 WHEN cmax.m <= 10 THEN 10.0 ELSE 1.0 END) * " + _nn('r.condition_score'), 0.0, 100.0)} AS cond_severity
  FROM r
  LEFT JOIN demand ON demand.district = r.district
  LEFT JOIN dens ON dens.district = r.district
  LEFT JOIN rain ON rain.district = r.district
  LEFT JOIN bud ON bud.district = r.district
  CROSS JOIN cmax
),
st AS ({_stats(_IMPACT_COLS, 'base')}),
features AS (
  SELECT road_id, district, road_length_km, surface_type, condition_score, traffic_volume_daily,
         days_since_maintenance, vehicle_density_per_km, rainfall_mm_last_month, svc_reports_last_qtr,
         budget_utilization_ratio, total_budget_allocated_cr,
         coalesce({_clamp(
             "100 * (0.85 * (0.6 * " + _mm('traffic_volume_daily') + " + 0.3 * " + _mm('vehicle_density_per_km')
             + " + 0.1 * " + _mm('road_length_km') + ") + 0.15 * " + _mm('rainfall_mm_last_month') + ")", 0.0, 100.0)}, 0.0)
           AS traffic_impact_0_100,
         cond_severity
  FROM base, st
)"""

ROAD_FEATURES_SQL = "WITH " + _FEATURES + "\nSELECT * FROM features\n"

_RULE_COLS = ["cond_severity", "traffic_volume_daily", "days_since_maintenance", "svc_reports_last_qtr"]

_RULES = _FEATURES + f""",
st2 AS ({_stats(_RULE_COLS, 'features')}),
scaled AS (
  SELECT features.*,
         {_mm('cond_severity', 'st2')} AS mm_sev, {_mm('traffic_volume_daily', 'st2')} AS mm_traffic,
         {_mm('days_since_maintenance', 'st2')} AS mm_days, {_mm('svc_reports_last_qtr', 'st2')} AS mm_svc
  FROM features, st2
),
probs AS (
  SELECT *, {_clamp("0.15 + 0.85 * (0.4 * mm_sev + 0.25 * mm_traffic + 0.2 * mm_days + 0.15 * mm_svc)", 0.0, 1.0)} AS p
  FROM scaled
),
rules AS (
  SELECT road_id, district, p AS repair_probability_90d,
         road_length_km * CASE lower(trim(surface_type)) WHEN 'asphalt' THEN 0.8 WHEN 'concrete' THEN 1.2
                                WHEN 'gravel' THEN 0.3 WHEN 'dirt' THEN 0.2 ELSE 0.7 END AS repair_cost_estimate_cr,
         traffic_impact_0_100,
         CASE WHEN p IS NULL OR mm_sev IS NULL THEN NULL
              ELSE {_clamp("100 * (0.5 * p + 0.3 * traffic_impact_0_100 / 100 + 0.18 * mm_sev + 0.02 * coalesce(mm_svc, 0))", 0.0, 100.0)}
         END AS priority_rank_0_100
  FROM probs
)"""

ROAD_RULE_SCORES_SQL = "WITH " + _RULES + "\nSELECT * FROM rules\n"

ROAD_DISTRICT_SUMMARY_SQL = "WITH " + _RULES + """,
s AS (SELECT coalesce(district, 'Unknown') AS d, * FROM rules),
top AS (
  SELECT d, road_id || ' (Urgency: ' || coalesce(round_even(priority_rank_0_100, 0), 0)::BIGINT || '%)' AS line,
         row_number() OVER (PARTITION BY d ORDER BY priority_rank_0_100 DESC NULLS LAST, road_id) AS rn
  FROM s
)
SELECT s.d AS district,
       count(*) FILTER (WHERE repair_probability_90d >= 0.8 OR priority_rank_0_100 >= 80)::BIGINT AS critical_roads,
       round_even(100 * avg(repair_probability_90d), 2) AS avg_prob_pct,
       round_even(sum(repair_probability_90d * CASE WHEN repair_cost_estimate_cr < 0 THEN 0
                                                    ELSE repair_cost_estimate_cr END), 2) AS backlog_cr,
       round_even(avg(traffic_impact_0_100), 1) AS avg_impact,
       any_value(top.line) AS top_factor_line,
       'Critical Roads: ' || count(*) FILTER (WHERE repair_probability_90d >= 0.8 OR priority_rank_0_100 >= 80) AS alert_title
FROM s JOIN top ON top.d = s.d AND top.rn = 1
GROUP BY s.d
"""

ROAD_REPAIR_PLAN_SQL = "WITH " + _RULES + f""",
money AS (
  SELECT *, CASE WHEN isnan(a) OR isnan(u) OR a IS NULL OR u IS NULL OR a < u THEN 0 ELSE a - u END AS budget_left_cr
  FROM (SELECT *, {district_key_sql('district')} AS district_norm, {_fiscal_year_sql('financial_year')} AS fiscal_year,
               total_budget_allocated_cr AS a, budget_utilized_cr AS u
        FROM department_budgets WHERE contains(lower(department_name), 'roads'))
  WHERE district_norm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY district_norm ORDER BY fiscal_year DESC NULLS LAST, last_updated DESC NULLS LAST,
                             dept_id DESC NULLS LAST, budget_left_cr) = 1
),
ranked AS (
  SELECT road_id, district_norm, cost, row_number() OVER w AS plan_rank, sum(coalesce(cost, 0)) OVER w AS cost_to_here_cr
  FROM (SELECT *, {district_key_sql('district')} AS district_norm, repair_cost_estimate_cr AS cost FROM rules)
  WINDOW w AS (PARTITION BY district_norm ORDER BY priority_rank_0_100 DESC NULLS LAST, road_id ROWS UNBOUNDED PRECEDING)
)
SELECT road_id, district_norm, plan_rank::INTEGER AS plan_rank, cost_to_here_cr, coalesce(budget_left_cr, 0) AS budget_left_cr,
       cost IS NOT NULL AND round(cost_to_here_cr, 4) <= round(coalesce(budget_left_cr, 0), 4) AS planned
FROM ranked LEFT JOIN money USING (district_norm)
"""
