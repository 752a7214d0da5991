"""Each job with a DuckDB statement returns what DuckDB computes from the same tables."""

import datetime as dt
import math

import duckdb
import pandas as pd
import pytest

from pingpaths.plans import duckdb_sql, lake

TABLES = ["feed_responses", "route_responses", "landed_pings", "stored_paths", "open_paths", "ping_messages"]


def cell(v):
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return "NULL"
    if isinstance(v, float):
        return repr(round(v, 6))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        return (t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(cell(x) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(k + ":" + cell(x) for k, x in v.items()) + "}"
    if hasattr(v, "asDict"):
        return cell(v.asDict())
    return str(v)


def rows(records, columns):
    return sorted(tuple(cell(r[c]) for c in columns) for r in records)


@pytest.fixture(scope="module")
def duck():
    cache = {}

    def connect(folder):
        if folder not in cache:
            con = duckdb.connect()
            con.sql("SET TimeZone='UTC'")
            for t in TABLES:
                con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
            cache[folder] = con
        return cache[folder]
    return connect


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_speeds_match_duckdb_sql(spark, data_dir, duck, scale):
    """Distances may differ in the last digits, so they are compared by value."""
    folder = f"{data_dir}/{scale}"
    key = ["agency_id", "vehicle_id", "route_id", "run_id", "to_ts"]
    ref = duck(folder).sql(duckdb_sql.PATH_SPEEDS_SQL).df()
    got = lake.path_speed_profile(spark, folder).toPandas()
    assert list(got.columns) == list(ref.columns) and len(got) == len(ref)
    tables = [t.fillna({"run_id": ""}).sort_values(key, ignore_index=True) for t in (got, ref)]
    pd.testing.assert_frame_equal(*tables, check_dtype=False, rtol=1e-6, atol=1e-6)
