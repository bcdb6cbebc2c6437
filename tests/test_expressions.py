"""Hand-built cases for the column expressions and parsers."""

import datetime as dt

from pyspark.sql import functions as F

from civicgrid.functions.columns import district_key, fiscal_year_key, minmax_scaled, parse_count, week_start
from civicgrid.functions.crime import crime_total, explode_crimes
from civicgrid.sources import landing as L


def test_district_key_laws(spark):
    rows = [("  Pune\tEast ",), ("PUNE  east",), ("none",), ("",), ("nan",), (None,), ("\tNan ",)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(district_key("d")).collect()]
    assert got == ["pune east", "pune east", None, None, None, None, None]


def test_week_start_is_tuesday_on_or_before(spark):
    days = [dt.date(2024, 3, d) for d in range(1, 15)]
    df = spark.createDataFrame([(d,) for d in days], "d date").select("d", week_start("d").alias("w"))
    for d, w in df.collect():
        assert w.weekday() == 1 and 0 <= (d - w).days < 7


def test_fiscal_year_examples(spark):
    cases = {"2024-2025": 2025, "FY 2024-25": 2024, "2025": 2025, "2024/25": 2024, "n/a": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "fy string").select("fy", fiscal_year_key("fy").alias("k"))
    assert {r["fy"]: r["k"] for r in df.collect()} == cases


def test_parse_count(spark):
    cases = {"5,333,122": 5333122, "48210": 48210, " 12,004 ": 12004, "N/A": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_count("t").alias("n"))
    assert {r["t"]: r["n"] for r in df.collect()} == cases


def test_minmax_degenerate_column_is_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "i int, x double")
    lo = df.agg(F.min("x")).first()[0]
    out = df.select(minmax_scaled(F.col("x"), F.lit(lo), F.lit(lo)).alias("m")).collect()
    assert [r["m"] for r in out] == [0.0, 0.0, 0.0]


def test_crime_json_rules(spark):
    # Made-up report texts covering every malformed shape the feed can carry.
    rows = [
        (0, '[{"type":"Theft","count":12},{"type":"Theft","count":"3.9"},{"type":"","count":1},5,"x",'
            '{"type":"Fraud"},{"type":"Riot","count":null},{"type":"Arson","count":"abc"}]'),
        (1, '{"type":"Theft","count":1}'),
        (2, '[{"type":"Theft","count":1}'),
        (3, "null"), (4, "None"), (5, ""), (6, None), (7, "[]"),
    ]
    df = spark.createDataFrame(rows, "i long, crime_reports string")
    got = {(r["i"], r["crime_type"]): r["count"] for r in explode_crimes(df, keep=["i"]).collect()}
    assert got == {(0, "Theft"): 15, (0, "Fraud"): 1}
    totals = {r["i"]: r["t"] for r in df.select("i", crime_total().alias("t")).collect()}
    assert totals == {0: 16, 1: None, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}


def test_header_names_unique_in_order(spark):
    df = spark.createDataFrame([(["a", "A", "a_1", "2024 Total", "%", " Notes "],)], "h array<string>")
    got = df.select(L.unique_names(F.transform("h", L.clean_name)).alias("n")).first()["n"]
    assert got == ["a", "a_1", "a_1_1", "c_2024_total", "col", "notes"]


def test_time_ago_units(spark):
    now = "2025-01-01T00:00:00Z"
    cases = [
        ("2024-12-30T00:00:00Z", "2 days ago"), ("2024-12-31T00:00:00Z", "1 day ago"),
        ("2024-12-31T23:00:00Z", "1 hour ago"), ("2024-12-31T23:59:00Z", "1 minute ago"),
        ("2024-12-31T23:59:59Z", "1 second ago"), ("2025-01-01T00:00:00Z", "0 seconds ago"),
        ("2025-02-01T00:00:00Z", "0 seconds ago"), ("yesterday", "yesterday"), (None, "just now"),
    ]
    df = spark.createDataFrame(cases, "t string, want string")
    out = df.select("want", L.time_ago(F.col("t"), F.try_to_timestamp("t"), now).alias("got")).collect()
    assert [r["got"] for r in out] == [r["want"] for r in out]
