"""Dashboard tables over every pipeline's output, and the nightly publish job."""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.columns import district_key
from civicgrid.operators import reporting as RP
from civicgrid.operators import roads as R
from civicgrid.operators import safety as Y
from civicgrid.operators import services as S
from civicgrid.operators.store import upsert
from civicgrid.plans import landing as PL
from civicgrid.plans import roads as PR
from civicgrid.plans import safety as PS
from civicgrid.plans import services as PSV
from civicgrid.session import materialize
from civicgrid.sources import landing as L
from civicgrid.sources.tables import Tables

DEFAULT_AS_OF = "2024-09-30"


def _by_key(df: DataFrame) -> DataFrame:
    """Rows that name a district, which becomes its comparable key."""
    return df.withColumn("district", district_key("district")).where(F.col("district").isNotNull())


class Dashboard:
    """Each pipeline's district-level output, built once and reused by every table."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, now: str = PL.DEFAULT_NOW):
        self.spark = spark
        self.t = Tables(spark, root)
        self.as_of, self.now = as_of, now
        self.alerts = L.alert_documents(self.t.landing)
        self.feed = L.alert_feed(self.alerts, now)
        self.latest = L.latest_alerts(self.alerts, PL.ALERT_LIMIT)

    # Each pipeline output is built (and checkpointed) only when a table
    # needs it, and at most once per dashboard run.

    @cached_property
    def road_summary(self) -> DataFrame:
        return materialize(R.district_summary(R.rule_scores(PR._features(self.t, self.as_of))))

    @property
    def records(self) -> DataFrame:
        return R.district_records(self.road_summary)

    @cached_property
    def stations(self) -> DataFrame:
        return materialize(PS._stations(self.t, self.as_of))

    @cached_property
    def safety_summary(self) -> DataFrame:
        return materialize(Y.district_summary(self.stations))

    @property
    def safety_backfill(self) -> DataFrame:
        return Y.summary_backfill(self.stations, self.safety_summary)

    @cached_property
    def forecasts(self) -> DataFrame:
        return materialize(S.forecasts(self.t.requests, self.as_of))

    @property
    def services_summary(self) -> DataFrame:
        return S.district_summary(self.forecasts)

    @property
    def services_weekly(self) -> DataFrame:
        return S.weekly_summary(self.forecasts)

    def cross_features(self) -> DataFrame:
        return RP.cross_domain_features(self.records, self.safety_backfill, self.services_weekly)

    def ridge(self) -> DataFrame:
        return RP.ridge_fill(self.cross_features(), self.records)

    def matched_alerts(self) -> DataFrame:
        stored = self.alerts.where(F.col("district").isNotNull()).select(
            "path", F.col("district").alias("alert_district"),
            F.coalesce("title", F.lit("Alert")).alias("title"),
            F.coalesce(F.col("level"), F.lit(None).cast("string")).alias("level"),
        )
        feed_level = self.feed.select("path", F.col("level").alias("feed_level"))
        stored = stored.join(feed_level, "path").select(
            "path", "alert_district", "title", F.col("feed_level").alias("level")
        )
        districts = self.cross_features().select("district")
        return L.alerts_by_district(stored, districts)

    def details(self) -> DataFrame:
        return RP.district_details(
            self.ridge(), self.records, self.safety_summary, self.forecasts,
            self.matched_alerts(), self.alerts.select("path", "time"),
        )

    def kpis(self) -> DataFrame:
        return RP.headline_kpis(self.spark, self.latest, self.records, self.services_summary, self.t.budgets)

    def cards(self) -> DataFrame:
        """Card values of all departments, by the comparable district key that they share."""
        triggers = [
            ("health", self.alerts, "trigger", "time"),
            ("roads", self.records, "top_factor", "risk"),
            ("public_safety", self.safety_summary, "top_factor_line", "district"),
            ("citizen_services", self.services_summary, "alert", "volume_per_day"),
        ]
        # Spellings of a district share a card; it shows the trigger of the latest or largest.
        shown = [
            _by_key(df).groupBy("district").agg(F.max_by(text, F.struct(F.col(text).isNotNull(), order, text)).alias("latest_trigger")).withColumn("department", F.lit(name))
            for name, df, text, order in triggers
        ]
        return RP.department_cards(
            self.health_scores(), _by_key(self.records), _by_key(self.stations), _by_key(self.services_summary),
            reduce(DataFrame.unionByName, shown),
        )

    def health_scores(self) -> DataFrame:
        """Health card inputs: a row for each outbreak alert's score and one for each district's mean inflow."""
        from civicgrid.operators.outbreak_panel import health_weekly

        inflow = health_weekly(self.t.health).groupBy(F.col("district_norm").alias("district")).agg(
            F.avg("patient_inflow_mean").alias("patient_inflow_mean")
        )
        scores = _by_key(self.alerts).select("district", F.col("raw_score").alias("risk_score"))
        return inflow.unionByName(scores, allowMissingColumns=True)

    def snapshot(self) -> DataFrame:
        """Pipeline status rows with the nested dashboard document."""
        spark = self.spark
        kpis = self.kpis().select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("k"))

        def keyed(df: DataFrame, key: str) -> DataFrame:
            rest = [c for c in df.columns if c != key]
            return df.where(F.col(key).isNotNull()).agg(
                F.to_json(
                    F.map_from_entries(F.collect_list(F.struct(F.col(key), F.struct(*rest)))),
                    {"ignoreNullFields": "false"},
                ).alias("j")
            )

        alerts_json = self.latest.agg(
            F.to_json(
                F.sort_array(F.collect_list(F.struct("rank", "path", "district", "level", "title", "time"))),
                {"ignoreNullFields": "false"},
            ).alias("j")
        )
        risks = keyed(upsert(None, self.records, "district", dt.datetime.fromisoformat(self.now)), "district")
        pipes = {
            "infrastructure": keyed(self.road_summary, "district"),
            "public_safety": keyed(self.safety_summary, "district"),
            "citizen_services": keyed(self.services_summary, "district"),
        }
        doc = F.concat(
            F.lit('{"kpis":'), F.coalesce(kpis.scalar(), F.lit("null")),
            F.lit(',"district_risks":'), F.coalesce(risks.scalar(), F.lit("{}")),
            F.lit(',"alerts":'), F.coalesce(alerts_json.scalar(), F.lit("[]")),
            F.lit(',"pipelines":{"infrastructure":'), F.coalesce(pipes["infrastructure"].scalar(), F.lit("{}")),
            F.lit(',"public_safety":'), F.coalesce(pipes["public_safety"].scalar(), F.lit("{}")),
            F.lit(',"citizen_services":'), F.coalesce(pipes["citizen_services"].scalar(), F.lit("{}")),
            F.lit("}}"),
        )
        counts = [
            ("health", self.latest), ("infrastructure", self.road_summary),
            ("public_safety", self.safety_summary), ("citizen_services", self.services_summary),
        ]
        rows = None
        for name, df in counts:
            r = df.agg(F.count(F.lit(1)).alias("items")).select(
                F.lit(name).alias("pipeline"),
                F.when(F.col("items") > 0, "ok").otherwise("empty").alias("status"),
                "items",
            )
            rows = r if rows is None else rows.unionByName(r)
        return rows.withColumn("document", doc)

    def advice_context(self) -> DataFrame:
        """Per district, one JSON text bundling risk, details and card values for a text model."""
        det = self.details()
        cards = self.cards().where(F.col("district") != "all").groupBy("district").agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.concat_ws(".", "department", "metric"), F.col("value")))
            ).alias("card_values")
        )
        joined = det.join(cards.withColumnRenamed("district", "__key"), district_key(det["district"]) == F.col("__key"), "left")
        has_any = (
            F.col("risk").isNotNull() | (F.size("triggers") > 0) | (F.size("insights") > 0)
            | F.coalesce(F.size("card_values") > 0, F.lit(False))
        )
        return joined.where(has_any).select(
            "district",
            F.to_json(
                F.struct("district", "risk", "level", "triggers", F.col("insights").alias("alerts"), "card_values"),
                {"ignoreNullFields": "false"},
            ).alias("context"),
        )


def _dash(spark: SparkSession, root: str) -> Dashboard:
    return Dashboard(spark, root)


def cross_domain_features(spark: SparkSession, root: str) -> DataFrame:
    """Ten dashboard features per district, missing as zero."""
    return _dash(spark, root).cross_features()


def ridge_risk_fill(spark: SparkSession, root: str) -> DataFrame:
    """District risks with missing ones filled by a closed-form ridge fit, all banded."""
    return _dash(spark, root).ridge()


def alerts_by_district(spark: SparkSession, root: str) -> DataFrame:
    """Stored alerts matched to the dashboard districts their district text contains."""
    return _dash(spark, root).matched_alerts()


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Critical alerts, high-risk share, pending requests and total budget."""
    return _dash(spark, root).kpis()


def kpi_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Fallback KPI counts used when the headline figures are missing."""
    d = _dash(spark, root)
    return RP.kpi_backfill(spark, d.feed, d.records)


def fallback_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Synthesised alerts for the riskiest districts when no alert is stored."""
    d = _dash(spark, root)
    return RP.fallback_alerts(d.feed, d.ridge(), d.records)


def district_details(spark: SparkSession, root: str) -> DataFrame:
    """Per-district detail panel: risk, level, triggers and matching alerts."""
    return _dash(spark, root).details()


def department_cards(spark: SparkSession, root: str) -> DataFrame:
    """Health, roads, safety and services card metrics per district and overall."""
    return _dash(spark, root).cards()


def dashboard_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Pipeline status with the nested dashboard document."""
    return _dash(spark, root).snapshot()


def advice_context(spark: SparkSession, root: str) -> DataFrame:
    """Per-district JSON context bundle for an outside text model."""
    return _dash(spark, root).advice_context()


def run_dashboard_build(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Nightly publish of every dashboard table to ``out_dir``; returns what was written."""
    from civicgrid.sources.sinks import write_parquet

    d = _dash(spark, root)
    tables = {
        "kpis": d.kpis(),
        "district_risks": d.ridge(),
        "alerts": d.feed,
        "latest_alerts": d.latest,
        "department_cards": d.cards(),
        "district_details": d.details(),
        "snapshot": d.snapshot(),
    }
    written = [(name, write_parquet(df, f"{out_dir}/{name}")) for name, df in tables.items()]
    return spark.createDataFrame(written, "table string, rows bigint")


def dashboard_build(spark: SparkSession, root: str) -> DataFrame:
    """Publish every dashboard table to a fresh folder and list the tables written."""
    from civicgrid.session import work_dir

    return run_dashboard_build(spark, root, work_dir(spark, "dashboard"))


def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


HEADLINE_KPIS_SQL = f"""
WITH la AS ({PL.LATEST_ALERTS_SQL}),
rs AS ({PR.ROAD_DISTRICT_SUMMARY_SQL}),
ss AS ({PSV.SERVICES_DISTRICT_SUMMARY_SQL})
SELECT (SELECT count(*) FILTER (WHERE level = 'critical') FROM la)::BIGINT AS critical_alerts,
       (SELECT count(*) FILTER (WHERE critical_roads > 0) / greatest(count(*), 1) FROM rs)::DOUBLE AS high_risk_share,
       (SELECT coalesce(sum(pending), 0) FROM ss)::BIGINT AS pending_total,
       (SELECT sum(CASE WHEN {_nn('total_budget_allocated_cr')} IS NULL OR total_budget_allocated_cr = 0
                        THEN {_nn('budget_utilized_cr')} ELSE total_budget_allocated_cr END)
        FROM department_budgets) AS budget_total_cr
"""

KPI_BACKFILL_SQL = f"""
WITH af AS ({PL.ALERT_FEED_SQL}),
rs AS ({PR.ROAD_DISTRICT_SUMMARY_SQL})
SELECT (SELECT count(*) FILTER (WHERE level = 'critical') FROM af)::BIGINT AS critical_alerts,
       (SELECT count(*) FILTER (WHERE avg_prob_pct >= 50) FROM rs)::BIGINT AS high_risk_districts,
       true AS supplied
"""

CROSS_DOMAIN_FEATURES_SQL = f"""
WITH rs AS ({PR.ROAD_DISTRICT_SUMMARY_SQL}),
sb AS ({PS.SAFETY_SUMMARY_BACKFILL_SQL}),
sw AS ({PSV.SERVICES_WEEKLY_SUMMARY_SQL}),
keys AS (
  SELECT district FROM rs UNION SELECT district FROM sb UNION SELECT district FROM sw
)
SELECT k.district,
       coalesce(rs.backlog_cr, 0)::DOUBLE AS backlog_cr, coalesce(rs.avg_impact, 0)::DOUBLE AS avg_impact,
       coalesce(rs.critical_roads, 0)::DOUBLE AS critical_roads_count,
       coalesce(sb.risk, 0)::DOUBLE AS safety_risk, coalesce(sb.efficiency, 0)::DOUBLE AS efficiency,
       coalesce(sb.resolution, 0)::DOUBLE AS resolution, coalesce(sb.hotspots, 0)::DOUBLE AS hotspots,
       coalesce(sw.volume_7d, 0)::DOUBLE AS volume_7d, coalesce(sw.avg_eta_days, 0)::DOUBLE AS avg_eta_days,
       coalesce(sw.avg_satisfaction, 0)::DOUBLE AS avg_satisfaction
FROM keys k
LEFT JOIN rs ON rs.district = k.district
LEFT JOIN sb ON sb.district = k.district
LEFT JOIN sw ON sw.district = k.district
WHERE k.district IS NOT NULL
"""

ALERTS_BY_DISTRICT_SQL = f"""
WITH {PL.ALERT_ROWS_CTE.strip()},
af AS ({PL.ALERT_FEED_SQL}),
cd AS ({CROSS_DOMAIN_FEATURES_SQL})
SELECT d.district, a.path, af.title, af.level
FROM alerts a
JOIN af ON af.path = a.path
JOIN (SELECT DISTINCT district FROM cd) d ON contains(a.district, d.district)
WHERE a.district IS NOT NULL
"""
