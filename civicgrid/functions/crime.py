"""Parsing of the station reports' crime JSON.

``crime_reports`` holds text such as ``[{"type": "Theft", "count": 12}, ...]``
from many upstream systems: counts may be absent, null or text, elements may
not be objects, and the text may be cut off. Everything here is a native
expression on the JVM; one report row expands to its crime types with
``explode`` and is never re-shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.functions.columns import col_, is_whole_json


def crime_elements(c: str | Column) -> Column:
    """The list elements as JSON texts; NULL unless the text is a JSON list."""
    text = col_(c)
    is_list = F.ltrim(text).startswith("[") & is_whole_json(text)
    return F.when(is_list, F.from_json(text, "array<string>"))


def element_count(e: Column) -> Column:
    """Count of one element: absent gives 1, null or unparsable gives 0,
    numbers and numeric text are truncated toward zero."""
    keys = F.json_object_keys(e)
    raw = F.get_json_object(e, "$.count")
    value = raw.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < 9.0e18)
    parsed = F.when(finite, value.cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    return F.when(F.array_contains(keys, "count"), parsed).otherwise(F.lit(1).cast("bigint"))


def crime_counts(text_col: str | Column = "crime_reports") -> Column:
    """``array<struct<crime_type, count>>`` of one report: counts of a type
    repeated inside the report are summed; empty or absent types, non-object
    elements and non-positive totals are dropped. NULL when the text is not
    a JSON list."""
    elems = F.filter(crime_elements(text_col), lambda e: F.json_object_keys(e).isNotNull())
    pairs = F.transform(
        elems,
        lambda e: F.struct(F.get_json_object(e, "$.type").alias("t"), element_count(e).alias("n")),
    )
    pairs = F.filter(pairs, lambda p: p["t"].isNotNull() & (p["t"] != ""))

    def totals(pairs: Column) -> Column:
        per_type = F.transform(
            F.array_distinct(F.transform(pairs, lambda p: p["t"])),
            lambda t: F.struct(
                t.alias("crime_type"),
                F.aggregate(
                    F.filter(pairs, lambda p: p["t"] == t), F.lit(0).cast("bigint"), lambda acc, p: acc + p["n"]
                ).alias("count"),
            ),
        )
        return F.filter(per_type, lambda x: x["count"] > 0)

    # Inside a lambda the parsed pairs are a value; elsewhere each type would parse the report again.
    return F.transform(F.array(pairs), totals)[0]


def explode_crimes(df: DataFrame, text_col: str = "crime_reports", keep: list[str] | None = None) -> DataFrame:
    """One row per (input row, crime type) with the summed positive count.

    The per-type sums are computed inside each row's array, so the expansion
    is a narrow ``explode`` with no shuffle. It is an outer one, as Spark
    would put a filter before an inner one and so parse each report again.
    """
    keep = keep or []
    return df.select(*keep, F.inline_outer(crime_counts(text_col))).where("crime_type is not null")


def crime_total(text_col: str = "crime_reports") -> Column:
    """Per-row total of the positive per-type counts; NULL when nothing parses."""
    counts = crime_counts(text_col)
    return F.when(
        F.size(counts) > 0,
        F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x["count"]),
    )
