"""Feed readers: exact round trips through keyed JSON objects and first-available reads."""

import os
import tempfile

import pytest

from civicgrid.sources.feeds import first_available, keyed_object_text, keyed_to_rows, read_first_json

RECORD = "district string, risk double, level string"


def test_keyed_round_trip(spark):
    rows = [("Pune", 71.5, "critical"), ("Nagpur", None, "low"), ("Thane East", 12.0, None)]
    df = spark.createDataFrame(rows, RECORD)
    back = keyed_to_rows(keyed_object_text(df, "district"), RECORD)
    assert sorted(tuple(r)[:3] for r in back.collect()) == sorted(rows)


def test_key_supplies_missing_district(spark):
    feed = spark.createDataFrame([('{"Pune": {"risk": 40}, "Thane": {"district": "Thane City", "risk": 5}, "X": 3}',)], "value string")
    got = {r["district"]: (r["risk"], r["value"]) for r in keyed_to_rows(feed, RECORD).collect()}
    assert got == {"Pune": (40.0, None), "Thane City": (5.0, None), "X": (None, "3")}


def test_first_available_json(spark):
    base = tempfile.mkdtemp(prefix="feed-test-")
    empty = os.path.join(base, "empty.json")
    with open(empty, "w") as fh:
        fh.write("")
    good = os.path.join(base, "good.json")
    with open(good, "w") as fh:
        fh.write('[{"district": "Pune", "risk": 1.5, "level": "low"}]')
    torn = os.path.join(base, "torn.json")
    with open(torn, "w") as fh:
        fh.write('[{"district": "Pu')
    missing = os.path.join(base, "missing.json")
    got = read_first_json(spark, [missing, empty, torn, good], RECORD).collect()
    assert [tuple(r) for r in got] == [("Pune", 1.5, "low")]
    assert read_first_json(spark, [missing, empty], RECORD).count() == 0


def test_unreadable_feed_is_an_error(spark):
    """An outage, made up here by a feed that fails as soon as it is read."""
    broken = spark.range(1).selectExpr("cast(raise_error('storage is down') as string) district")
    whole = spark.createDataFrame([("Pune",)], "district string")
    with pytest.raises(Exception, match="storage is down"):
        first_available(spark, [broken.where("district != ''"), whole], "district string")
