"""Real-time outbreak scoring over delivered scoring requests.

Each delivered request is one row ``(event_id, received_at, source, body)``.
The stream decodes the JSON body with native VARIANT expressions, routes
malformed bodies to a reject table, drops repeated deliveries by event id,
however late they come, scores with a
``PipelineModel`` loaded once per query, and appends one alert per event to a
file sink whose checkpoint makes a restart neither repeat nor skip events.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.functions.columns import is_whole_json, outbreak_band, round_half_even
from civicgrid.operators.outbreak_models import class1
from civicgrid.operators.outbreak_panel import MODEL_FEATURES
from civicgrid.sources.tables import schema_of

HIGH_RISK_ACTIONS = ["Deploy Health Teams", "Sanitation Drive"]
LOW_RISK_ACTIONS = ["Monitor"]
ALERT_DESCRIPTION = "ETA: 14 Days (model T+14)"


def read_events(spark: SparkSession, path: str, streaming: bool = True) -> DataFrame:
    """The scoring events at ``path`` (a folder, or one Parquet file) as a stream."""
    schema = schema_of("outbreak_score_events")
    if not streaming:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if "://" not in path and os.path.isfile(path):
        # The file source lists a folder; a single file is read through a
        # one-file glob with its folder as the base path.
        folder, name = os.path.split(path)
        pattern = f"{folder}/{name[:-1]}[{name[-1]}]"
        return reader.option("basePath", folder).parquet(pattern)
    return reader.parquet(path)


def _number(v: Column) -> Column:
    """The number that a body's field holds, as a number or as text, and whether the field is ``valid``.

    A missing field counts as 0, and null stays NULL.
    """
    number = F.try_variant_get(v, "$", "double")
    valid = v.isNull() | F.is_variant_null(v) | (number.isNotNull() & (F.schema_of_variant(v) != "BOOLEAN"))
    return F.struct(valid.alias("valid"), F.when(v.isNull(), F.lit(0.0)).otherwise(number).alias("value"))


def _read_bodies(events: DataFrame) -> DataFrame:
    """``events`` with ``sent``: what each body holds, ``features`` in the order of ``MODEL_FEATURES``.

    Columns made by ``explode`` are computed once, however many later columns
    and filters use them.
    """
    parsed = events.select("*", F.explode(F.array(F.try_parse_json("body"))).alias("parsed"))
    sent = F.struct(
        F.col("parsed").isNotNull().alias("is_json"),
        is_whole_json("body").alias("is_whole"),
        F.array_size(F.map_keys(F.try_variant_get("parsed", "$", "map<string,variant>"))).alias("fields"),
        F.try_variant_get("parsed", "$.district", "variant").alias("district"),
        F.transform(F.array(*[F.try_variant_get("parsed", f"$.{f}", "variant") for f in MODEL_FEATURES]), _number).alias("features"),
    )
    return parsed.select(*events.columns, F.explode(F.array(sent)).alias("sent"))


def _reason() -> Column:
    """Why an event body is rejected, or NULL when it is valid.

    Text after the JSON value, or a name that an object has twice, makes a
    body no JSON.
    """
    body = F.trim(F.coalesce(F.col("body"), F.lit("")))
    return (
        F.when(body.isin("", "{}", "[]"), F.lit("empty"))
        .when(~F.col("sent.is_json") | ~F.col("sent.is_whole"), F.lit("not_json"))
        .when(F.col("sent.fields").isNull(), F.lit("not_object"))
        .when(F.col("sent.fields") == 0, F.lit("empty"))
        .when(F.exists("sent.features", lambda f: ~f["valid"]), F.lit("bad_feature"))
    )


def with_reason(events: DataFrame) -> DataFrame:
    """``events`` with the ``reason`` why each is rejected, NULL for valid ones."""
    return _read_bodies(events).select(*events.columns, _reason().alias("reason"))


def dedupe(events: DataFrame) -> DataFrame:
    """One row per event id; repeated deliveries are identical rows.

    A stream keeps every id it has seen, since an event may be late by any
    time and must not get lost. For a long-lived stream, use the RocksDB state
    store, which keeps them on disk.
    """
    return events.dropDuplicates(["event_id"])


def _district() -> Column:
    v = F.col("sent.district")
    return (
        F.when(v.isNull(), F.lit("Unknown"))
        .when(F.is_variant_null(v), F.lit(None).cast("string"))
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def decode(events: DataFrame) -> DataFrame:
    """Valid events as a district and the 14 model features."""
    return _read_bodies(dedupe(events)).where(_reason().isNull()).select(
        "event_id",
        "received_at",
        _district().alias("district"),
        *[F.col("sent.features")[i]["value"].alias(f) for i, f in enumerate(MODEL_FEATURES)],
        _sent_text("water_quality_index").alias("__sent_wq"),
        _sent_text("pm25_level").alias("__sent_pm25"),
    )


def _sent_text(f: str) -> Column:
    # A variant drops a number's trailing zeros; the body still has them.
    return F.coalesce(F.get_json_object("body", f"$.{f}"), F.lit("None"))


DECODED_COLUMNS = ["event_id", "received_at", "district", *MODEL_FEATURES]


def rejects(events: DataFrame) -> DataFrame:
    """Events whose body is empty, not JSON, not an object, or has a non-numeric feature."""
    return with_reason(dedupe(events)).where(F.col("reason").isNotNull()).select(
        "event_id", "received_at", "reason", "body"
    )


def score(decoded: DataFrame, model: PipelineModel) -> DataFrame:
    """Class-1 probability and rounded percentage of each decoded event."""
    scored = model.transform(decoded)
    raw = class1(F.col("probability"))
    return scored.select(*decoded.columns, raw.alias("raw_score")).withColumn(
        "risk_pct", round_half_even(100.0 * F.col("raw_score"), 2)
    )


def alerts(scored: DataFrame) -> DataFrame:
    """One outbreak alert per scored event."""
    pct = F.col("risk_pct")
    level = outbreak_band(pct)
    actions = F.when(level.isin("high", "critical"), F.array(*[F.lit(a) for a in HIGH_RISK_ACTIONS])).otherwise(
        F.array(*[F.lit(a) for a in LOW_RISK_ACTIONS])
    )
    return scored.select(
        "event_id",
        "district",
        level.alias("level"),
        F.concat(F.lit("Outbreak Risk: "), pct.cast("string"), F.lit("%")).alias("title"),
        F.lit(ALERT_DESCRIPTION).alias("description"),
        F.concat(F.lit("Water Quality: "), F.col("__sent_wq"), F.lit(", PM2.5: "), F.col("__sent_pm25")).alias("trigger"),
        actions.alias("actions"),
        F.col("received_at").alias("time"),
        "raw_score",
    )


def run_to_sink(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now into a Parquet sink, then stop.

    The checkpoint records which input files and batches were committed, so
    running again (after a stop or a failure) resumes without repeating or
    skipping events.
    """
    q = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()
