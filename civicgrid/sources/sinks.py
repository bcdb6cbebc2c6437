"""Writers for published outputs.

Every writer is a plain distributed DataFrame write: no rows pass through the
driver. Row counts come from an ``Observation`` attached to the write, so the
count costs no second pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _observed(df: DataFrame, name: str):
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """JSON Lines, one record per row, NULL fields written as ``null``."""
    observed, obs = _observed(df, "json_lines")
    observed.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return int(obs.get["rows"])


def write_keyed_object(df: DataFrame, key: str, path: str) -> int:
    """One JSON object ``{key value: record}`` for a per-district summary.

    The summary has one row per district, so the object is assembled by a
    single global aggregate whose size is bounded by the number of districts.
    """
    rec = F.to_json(F.struct(*[F.col(c) for c in df.columns if c != key]), {"ignoreNullFields": "false"})
    pairs = df.select(
        F.concat(
            F.regexp_replace(F.to_json(F.array(F.col(key).cast("string"))), r"^\[|\]$", ""),
            F.lit(":"),
            rec,
        ).alias("pair")
    )
    observed, obs = _observed(pairs, "keyed")
    obj = observed.agg(
        F.concat(
            F.lit("{"),
            F.coalesce(F.array_join(F.array_sort(F.collect_list("pair")), ","), F.lit("")),
            F.lit("}"),
        ).alias("value")
    )
    obj.write.mode("overwrite").text(path)
    return int(obs.get["rows"])


def write_csv(df: DataFrame, path: str) -> int:
    observed, obs = _observed(df, "csv")
    observed.write.mode("overwrite").option("header", "true").csv(path)
    return int(obs.get["rows"])


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    observed, obs = _observed(df, "parquet")
    observed.write.mode(mode).parquet(path)
    return int(obs.get["rows"])
