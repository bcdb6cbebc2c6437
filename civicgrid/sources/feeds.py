"""Dashboard JSON feeds: keyed district objects and first-available reads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keyed_object_text(df: DataFrame, key: str) -> DataFrame:
    """Every record as a line of JSON text, ``{key: record}``, so that a feed is written and parsed in parallel."""
    record = F.struct(*[c for c in df.columns if c != key])
    line = F.to_json(F.create_map(F.col(key), record), {"ignoreNullFields": "false"})
    return df.where(F.col(key).isNotNull()).select(line.alias("value"))


def keyed_to_rows(feed: DataFrame, record_schema: str, text_col: str = "value", key_name: str = "district") -> DataFrame:
    """Rows of a keyed JSON feed ``{key: record}``: the key supplies ``key_name``
    (and ``id``) unless the record carries its own; scalar records go in ``value``."""
    entries = feed.select(F.explode(F.from_json(F.col(text_col), "map<string,string>")).alias("k", "v"))
    is_obj = F.json_object_keys("v").isNotNull()
    rec = F.from_json(F.when(is_obj, F.col("v")), record_schema)
    fields = StructType.fromDDL(record_schema).fieldNames()
    cols: list[Column] = []
    for f in fields:
        c = rec[f]
        if f in (key_name, "id"):
            c = F.coalesce(c, F.col("k"))
        cols.append(c.alias(f))
    if key_name not in fields:
        cols.insert(0, F.col("k").alias(key_name))
    cols.append(F.when(~is_obj, F.col("v")).alias("value"))
    return entries.select(*cols)


def first_available(spark: SparkSession, candidates: list[DataFrame], schema: str) -> DataFrame:
    """The first candidate feed with any row, else an empty frame of ``schema``.

    Candidates are tried in order; each check reads one row. A feed that
    cannot be read raises its error: an outage must not look like an empty or
    an older feed.
    """
    for df in candidates:
        if not df.isEmpty():
            return df
    return spark.createDataFrame([], schema)


def read_first_json(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """The first of ``paths`` that holds a JSON document or JSON Lines file with
    at least one record, read with ``schema``; empty when none does.

    A path that does not exist, or whose text is no JSON, counts as missing.
    """
    found = []
    for path in paths:
        try:
            feed = spark.read.schema(schema).option("multiLine", "true").option("mode", "DROPMALFORMED").json(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            found.append(feed)
    return first_available(spark, found, schema)
