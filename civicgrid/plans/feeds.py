"""Dashboard feed reads over the published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.operators import roads as R
from civicgrid.plans import roads as PR
from civicgrid.sources import feeds as FD
from civicgrid.sources import landing as L
from civicgrid.sources.tables import Tables

# Prefixes tried in order for the dashboard's alert feed.
ALERT_FEED_PREFIXES = ["feeds/alerts/", "alerts/"]

ROAD_SUMMARY_RECORD = (
    "district string, critical_roads bigint, avg_prob_pct double, backlog_cr double, avg_impact double, "
    "top_factor_line string, alert_title string"
)


def keyed_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The roads card published as objects keyed by district, one a line, read back as rows."""
    t = Tables(spark, root)
    summary = R.district_summary(R.rule_scores(PR._features(t, PR.DEFAULT_AS_OF)))
    return FD.keyed_to_rows(FD.keyed_object_text(summary, "district"), ROAD_SUMMARY_RECORD)


def json_feed_read(spark: SparkSession, root: str) -> DataFrame:
    """Alert documents from the first landing prefix that holds any, else empty."""
    landing = Tables(spark, root).landing
    cands = []
    for prefix in ALERT_FEED_PREFIXES:
        objs = landing.where(F.col("path").startswith(prefix))
        cands.append(L.alert_documents(objs.withColumn("path", F.regexp_replace("path", f"^{prefix}", "alerts/"))))
    schema = (
        "path string, district string, level string, title string, description string, trigger string, "
        "actions_json string, time_text string, raw_score double, time timestamp"
    )
    return FD.first_available(spark, cands, schema)
