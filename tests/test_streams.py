"""Scoring-event decoding, rejects and a restart of the streaming sink."""

import os
import tempfile

from civicgrid.streaming import score_events as E

# Made-up scoring requests, including malformed bodies.
EVENTS = [
    (1, "2024-07-01 00:00:00", "gateway", '{"district": "Pune", "pm25_level": 90.0, "pm10_level": "120"}'),
    (1, "2024-07-01 00:00:00", "replay", '{"district": "Pune", "pm25_level": 90.0, "pm10_level": "120"}'),
    (2, "2024-07-01 01:00:00", "gateway", '{"pm25_level": null}'),
    (3, "2024-07-01 02:00:00", "gateway", ""),
    (4, "2024-07-01 03:00:00", "gateway", "{}"),
    (5, "2024-07-01 04:00:00", "gateway", '{"district": "X", "pm25_level": 1'),
    (6, "2024-07-01 05:00:00", "gateway", "[1, 2]"),
    (7, "2024-07-01 06:00:00", "gateway", '{"pm25_level": "high"}'),
    (8, "2024-07-01 07:00:00", "gateway", '{"pm25_level": [1]}'),
]


def _events(spark):
    df = spark.createDataFrame(EVENTS, "event_id bigint, received_at string, source string, body string")
    return df.selectExpr("event_id", "cast(received_at as timestamp) received_at", "source", "body")


def test_decode_and_rejects(spark):
    ev = _events(spark)
    dec = {r["event_id"]: r for r in E.decode(ev).select(*E.DECODED_COLUMNS).collect()}
    assert sorted(dec) == [1, 2]
    assert dec[1]["district"] == "Pune" and dec[1]["pm10_level"] == 120.0 and dec[1]["air_quality_index"] == 0.0
    assert dec[2]["district"] == "Unknown" and dec[2]["pm25_level"] is None
    rej = {r["event_id"]: r["reason"] for r in E.rejects(ev).collect()}
    assert rej == {3: "empty", 4: "empty", 5: "not_json", 6: "not_object", 7: "bad_feature", 8: "bad_feature"}


def test_stream_restart_adds_no_duplicates(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(base, "in")
    _events(spark).write.parquet(os.path.join(src, "batch1"))
    stream = E.read_events(spark, os.path.join(src, "*"))
    for _ in range(2):
        E.run_to_sink(E.decode(stream).select(*E.DECODED_COLUMNS), f"{base}/out", f"{base}/ck")
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == 2 and out.select("event_id").distinct().count() == 2
