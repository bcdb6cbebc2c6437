"""Streaming scoring jobs and their results.

Each function runs its streaming query over the events table to completion
(``availableNow``) into a fresh sink under the session's checkpoint folder and
returns the sink's contents: the final result of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.columns import round_half_even
from civicgrid.operators.outbreaks import alert_followup
from civicgrid.plans.outbreak import load_model
from civicgrid.session import work_dir
from civicgrid.sources.tables import Tables, table_path
from civicgrid.streaming import score_events as E


def _run(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    base = work_dir(spark, name)
    E.run_to_sink(df, f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return E.read_events(spark, table_path(root, "outbreak_score_events"))


def score_event_decode(spark: SparkSession, root: str) -> DataFrame:
    """Valid scoring events decoded into a district and the 14 model features."""
    return _run(spark, E.decode(_events(spark, root)).select(*E.DECODED_COLUMNS), "decode")


def score_event_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Scoring events quarantined with the reason they were rejected."""
    return _run(spark, E.rejects(_events(spark, root)), "rejects")


def outbreak_stream_scores(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Each valid event's class-1 probability and rounded percentage."""
    model = load_model(spark, root, model_path)
    scored = E.score(E.decode(_events(spark, root)), model)
    return _run(spark, scored.select("event_id", "district", "raw_score", "risk_pct"), "scores")


def outbreak_alert_stream(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """One outbreak alert per valid event, appended by the streaming job."""
    model = load_model(spark, root, model_path)
    return _run(spark, E.alerts(E.score(E.decode(_events(spark, root)), model)), "alerts")


def outbreak_alert_followup(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every past outbreak alert, and whether its district reported an outbreak within 14 days."""
    sent = outbreak_alert_stream(spark, root, model_path).withColumn("risk_pct", round_half_even(100.0 * F.col("raw_score"), 2))
    return alert_followup(sent, Tables(spark, root).health)


def run_alert_stream(
    spark: SparkSession, events_path: str, alerts_dir: str, rejects_dir: str, checkpoint_dir: str, model_path: str
) -> None:
    """Production entry: score new events into ``alerts_dir`` and quarantine
    bad ones into ``rejects_dir``; both sinks resume from their checkpoints."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(f"{model_path}/model")
    events = E.read_events(spark, events_path)
    E.run_to_sink(E.rejects(events), rejects_dir, f"{checkpoint_dir}/rejects")
    E.run_to_sink(E.alerts(E.score(E.decode(events), model)), alerts_dir, f"{checkpoint_dir}/alerts")
