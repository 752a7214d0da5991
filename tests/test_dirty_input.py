"""Inputs as they really come: tables of several files, damaged JSON, odd headers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pingpaths.functions.columns import is_json_object, rfc1123_time
from pingpaths.operators.feed import classify_responses, explode_items
from pingpaths.schemas import TABLES


def test_only_whole_json_objects_are_accepted(spark):
    texts = {"{}": True, ' {"a": [1, 2]} ': True, "{} x": False, "{}}": False, "{}]": False, "{}, {}": False,
             '{}, "y": 1': False, "[1]": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r["t"]: bool(r["ok"]) for r in rows} == texts


def test_damaged_items_are_rejected_without_stopping_the_job(spark):
    """Made-up feed items: a good one, one with an impossible age, one whose longitude is no number."""
    item = '{"id": "1", "route_id": "2", "longitude": %s, "latitude": 2.0, "seconds_since_report": %s}'
    body = '{"items": [' + ", ".join(item % x for x in [("1.0", "5"), ("1.0", "1e300"), ('"NaN"', "5")]) + "]}"
    responses = spark.createDataFrame([(1, "cvt-bus", 0, dt.datetime(2026, 3, 9), None, 200, body)], TABLES["feed_responses"])
    items = explode_items(classify_responses(responses, ["cvt-bus"])).orderBy("item_pos").collect()
    assert [r["item_ok"] for r in items] == [True, False, False]


def test_headers_with_one_digit_days_are_read(spark):
    row = spark.createDataFrame([("Mon, 9 Mar 2026 10:00:12 GMT",)], "h string").select(
        F.unix_seconds(rfc1123_time("h"))).first()
    assert row[0] == 1773050412
