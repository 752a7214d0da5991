import datetime as dt
import json

from pingpaths.operators import catalog as cat
from pingpaths.schemas import ROUTE_RESPONSES

T0 = dt.datetime(2026, 3, 6, 11, 0, tzinfo=dt.timezone.utc)


def refresh(i, agency, items, status=200, body=None):
    text = body if body is not None else json.dumps({"items": [{"id": k, "display_name": v} for k, v in items]})
    return (i, agency, T0 + dt.timedelta(days=i), None, status, text)


def test_last_occurrence_names_a_route(spark):
    df = spark.createDataFrame([refresh(1, "a", [("801", "X"), ("802", " Two\t"), ("801", "Y")])], ROUTE_RESPONSES)
    got = sorted((r.route_id, r.name) for r in cat.current_catalog(df).collect())
    assert got == [("801", "Y"), ("802", " Two\t")]


def test_newest_valid_refresh_replaces_whole_catalog(spark):
    df = spark.createDataFrame([
        refresh(1, "a", [("801", "X")]), refresh(2, "a", [], body='{"items": []}'),
        refresh(3, "a", [], status=502, body="<html></html>"),
        refresh(1, "b", [("9", "Nine")]), refresh(2, "b", [], body="{}"),
        refresh(1, "c", [("7", "Seven")]), refresh(2, "c", [], body="<html>"),
    ], ROUTE_RESPONSES)
    got = sorted((r.agency_id, r.route_id) for r in cat.current_catalog(df).collect())
    assert got == [("c", "7")]
    older = cat.current_catalog(df, as_of=T0 + dt.timedelta(days=1, hours=1)).collect()
    assert sorted((r.agency_id, r.route_id) for r in older) == [("a", "801"), ("b", "9"), ("c", "7")]


def test_history_islands(spark):
    df = spark.createDataFrame([
        refresh(1, "a", [("801", "X"), ("802", "B")]), refresh(2, "a", [("801", "Y"), ("802", "B")]),
        refresh(3, "a", [("801", "X"), ("802", "B")]), refresh(4, "a", [("802", "B")]),
        refresh(5, "a", [], status=502, body="<html>"),
    ], ROUTE_RESPONSES)
    day = lambda i: T0 + dt.timedelta(days=i)
    got = sorted((r.route_id, r.name, r.valid_from, r.valid_to) for r in cat.catalog_history(df).collect())
    norm = lambda t: t.replace(tzinfo=dt.timezone.utc) if t is not None and t.tzinfo is None else t
    got = [(a, b, norm(c), norm(d)) for a, b, c, d in got]
    assert got == [("801", "X", day(1), day(2)), ("801", "X", day(3), day(4)), ("801", "Y", day(2), day(3)),
                   ("802", "B", day(1), None)]
