"""Queries without a SQL statement, checked against plain-Python versions of their rules."""

import datetime as dt
import json
import re

import pyarrow.parquet as pq

from civicgrid.plans import signals


def _crimes(text):
    try:
        v = json.loads(text)
    except (TypeError, ValueError):
        return {}
    if not isinstance(v, list):
        return {}
    out = {}
    for e in v:
        if not isinstance(e, dict):
            continue
        t = e.get("type")
        if t is None or t == "":
            continue
        if "count" not in e:
            c = 1
        else:
            x = e["count"]
            try:
                c = int(float(x)) if x is not None and not isinstance(x, bool) else 0
            except (TypeError, ValueError, OverflowError):
                c = 0
        if c == 0:
            continue
        out[str(t)] = out.get(str(t), 0) + c
    return {k: n for k, n in out.items() if n > 0}


def test_crime_explode_matches_python(spark, sf001):
    rows = pq.read_table(f"{sf001}/public_safety_reports.parquet").to_pylist()
    want = {(i, t): n for i, r in enumerate(rows) for t, n in _crimes(r["crime_reports"]).items()}
    got = {(r["row_index"], r["crime_type"]): r["count"] for r in signals.crime_explode(spark, sf001).collect()}
    assert got == want


def test_crime_station_totals_matches_python(spark, sf001):
    rows = pq.read_table(f"{sf001}/public_safety_reports.parquet").to_pylist()
    as_of = dt.date(2024, 9, 30)
    want = {}
    for i, r in enumerate(rows):
        if r["last_updated"] is not None and r["last_updated"] <= as_of:
            c = _crimes(r["crime_reports"])
            want[i] = sum(c.values()) if c else None
    got = {r["row_index"]: r["crime_count_total"] for r in signals.crime_station_totals(spark, sf001).collect()}
    assert got == want


def _key(d):
    if d is None:
        return None
    k = re.sub(r"\s+", " ", d).strip().lower()
    return None if k in ("", "none", "nan") else k


def test_future_labels_match_python(spark, sf001):
    health = pq.read_table(f"{sf001}/health_facilities.parquet").to_pylist()
    days = {}
    for r in health:
        k, d, o = _key(r["district"]), r["report_date"], r["disease_outbreak"]
        flag = o is not None and o.strip().lower() not in ("", "none", "null", "nan")
        if k and d and flag:
            days.setdefault(k, set()).add(d)
    got = signals.outbreak_future_labels(spark, sf001).collect()
    assert got
    for r in got:
        w = r["week_start"]
        hit = any(w < d <= w + dt.timedelta(days=14) for d in days.get(r["district_norm"], ()))
        assert r["has_future_outbreak"] == int(hit), r
