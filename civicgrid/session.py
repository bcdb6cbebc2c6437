"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe expressions are used throughout, but
# the time zone decides how alert timestamps print, and adaptive execution
# picks broadcast joins from measured sizes and splits skewed partitions.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "civicgrid") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the one named by ``spark.checkpoint.dir``, else the one the Spark
    context already has. Only a single-process ``local`` session may go
    without either; it then takes a fresh local folder. On a cluster a local
    folder would not be seen by the other machines, so that is an error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="civicgrid-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(configured)
    return configured


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder for a job's intermediate tables under the checkpoint root."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_table(df, name: str):
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Like a checkpoint it cuts lineage and survives lost executors, but the
    rows are computed once, stored by column and read only as far as needed.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reload_model(spark: SparkSession, model):
    """The fitted ``model`` saved under the checkpoint root and loaded again.

    A classifier fresh from training holds its training summary and with it
    the session, which can't be sent to tasks once an ``Observation`` was used.
    """
    path = work_dir(spark, "model")
    model.write().save(path)
    return type(model).load(path)


def materialize(df):
    """Write ``df`` to the session's checkpoint folder and read it back.

    Used for small intermediate tables that several later steps read, so the
    fact scans under them run once and the lineage is cut (a lost executor
    then re-reads the checkpoint instead of recomputing from the facts).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
