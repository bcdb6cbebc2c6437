"""Stored replies and JSON texts in every shape they come in. All texts here are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicgrid.functions.columns import is_whole_json
from civicgrid.functions.crime import explode_crimes
from civicgrid.sources import landing

DEFAULTS = [("all", i + 1, name, status, "default") for i, (name, status) in enumerate(landing.DEFAULT_FACTORS)]


def objects(spark, prefix, texts):
    rows = [(f"{prefix}{i}.json", dt.datetime(2024, 1, 1), len(t), bytearray(t.encode())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


FACTORS = {
    '{"factors": [{"name": " Staff ", "status": "low"}, {"name": "", "status": "x"}]}': [("all", 1, "Staff", "low", "valid")],
    # The list of factors decides the shape, though none of them is usable.
    '{"factors": ["Staff"], "roads": ["Potholes"]}': DEFAULTS,
    '```json\n{"factorsByDepartment": [{"id": "roads", "factors": [{"name": "a", "status": "1"}]},'
    ' {"id": " ", "factors": [{"name": "b", "status": "2"}]}, {"id": "roads", "factors": [{"name": "c", "status": "3"}]}]}\n```': [
        ("roads", 1, "a", "1", "valid"),
        ("roads", 2, "c", "3", "valid"),
    ],
    '{"health": ["Beds", {"factor": "Staff", "level": "low"}], "note": "x"}': [
        ("health", 1, "Beds", "⚠️", "normalised"),
        ("health", 2, "Staff", "low", "normalised"),
    ],
    '{"data": {"factorsByDepartment": [{"department": "roads", "factors": ["a", "b", "c", "d"]}]}}': [
        ("roads", i, name, "⚠️", "normalised") for i, name in ((1, "a"), (2, "b"), (3, "c"))
    ],
    "{}": DEFAULTS,
    '{"factors": []} and {more}': [("all", 0, None, None, "error")],
    "no reply": [("all", 0, None, None, "error")],
}


def test_factor_reply_shapes(spark):
    found = landing.factor_replies(objects(spark, "replies/department/", FACTORS)).orderBy("department", "ordinal").collect()
    for i, (text, expected) in enumerate(FACTORS.items()):
        assert [tuple(r)[1:] for r in found if r.path == f"replies/department/{i}.json"] == expected, text


def test_advice_from_written_lists(spark):
    texts = ["Do this:\r\n1. Fix roads\r\n\t- Add staff\n• Check water\n2.No marker", '{"actions": ["Go"], "confidence": 0.5, "explanation": "why"}']
    lists, valid = landing.advice_replies(objects(spark, "replies/district/", texts)).orderBy("path").collect()
    assert (lists.valid, lists.actions, lists.confidence) == (False, ["Fix roads", "Add staff", "Check water"], 0.5)
    assert (valid.valid, valid.actions, valid.explanation) == (True, ["Go"], "why")


@pytest.mark.parametrize(
    ("text", "whole"),
    [(' {"a": 1}\n', True), ("[1, 2]", True), ("null", True), ("", False), (None, False), ('{"a": 1} x', False), ("[1] [2]", False)]
    + [(f'{{"a": 1}}{more}', False) for more in (",", "]", "}", ', {"b": 2}', ', "b": 2', "], [", '}, {"b": 2')],
)
def test_whole_json(spark, text, whole):
    assert spark.createDataFrame([(text,)], "t string").select(is_whole_json("t")).first()[0] is whole


def test_text_behind_json_is_refused(spark):
    reports = spark.createDataFrame([('[{"type": "Theft", "count": 2}]',), ('[{"type": "Theft", "count": 2}] cut',)], "crime_reports string")
    assert explode_crimes(reports).count() == 1
    alerts = landing.alert_documents(objects(spark, "alerts/", ['{"title": "a"}', '{"title": "b"} cut']))
    assert [r.title for r in alerts.select(F.col("title")).collect()] == ["a"]
