"""Keyed record store: whole-record upserts written as new snapshots.

Plain Parquet has no in-place merge, so an upsert reads the current snapshot,
keeps the records whose key was not re-scored (an anti-join on the key, a
single shuffle on the key), adds the new records, and writes the result to a
new snapshot folder. The folder being read is never overwritten.

Two jobs that run at once start from the same snapshot, so neither's result
holds what the other wrote. Readers therefore take each key's newest record
over all snapshots: no job waits for another, and no record is lost. All but
the newest snapshot can be deleted while no job is running.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert(existing: DataFrame | None, new: DataFrame, key: str, written_at: dt.datetime | None = None) -> DataFrame:
    """New records (stamped ``last_updated``) replace old ones with the same key."""
    stamp = written_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    fresh = new.withColumn("last_updated", F.lit(stamp).cast("timestamp"))
    if existing is None:
        return fresh
    kept = existing.join(new.select(key), key, "left_anti")
    # Jobs that share a store may fill different columns; none of them is lost.
    return kept.unionByName(fresh, allowMissingColumns=True)


def read_store(spark: SparkSession, store_dir: str | None, key: str = "district") -> DataFrame | None:
    """Each key's newest record under ``store_dir``, on any storage Spark reads; None if there is no store yet."""
    if not store_dir:
        return None
    try:
        snapshots = spark.read.option("mergeSchema", "true").parquet(store_dir)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    # Snapshot names sort by time; they decide between records of the same instant.
    age = F.struct("last_updated", F.col("snapshot").cast("string"))
    columns = [c for c in snapshots.columns if c != "snapshot"]
    newest = snapshots.groupBy(F.col(key).alias("__key")).agg(F.max_by(F.struct(*columns), age).alias("record"))
    return newest.select("record.*")


def write_snapshot(df: DataFrame, store_dir: str, written_at: dt.datetime | None = None) -> str:
    """Write ``df`` as a new snapshot folder and return its path."""
    stamp = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%f")
    stamp = f"{stamp}-{uuid.uuid4().hex[:8]}"
    path = f"{store_dir.rstrip('/')}/snapshot={stamp}"
    df.write.mode("errorifexists").parquet(path)
    return path
