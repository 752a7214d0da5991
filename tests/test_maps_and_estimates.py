"""GeoJSON jobs against a plain-Python renderer, and approximate jobs against exact answers."""

import json
import os
import math

import duckdb
import pytest

from pingpaths.plans import lake, stored


def _stored_rows(folder):
    rows = duckdb.sql(f"SELECT DISTINCT * FROM '{folder}/stored_paths.parquet'").fetchall()
    return [dict(agency_id=a, local_date=d, vehicle_id=v, route_id=r, run_id=u, latest_ts=lt, coordinates=c)
            for a, d, v, r, u, lt, c in rows]


def _feature(p, local_date, run):
    clean = [c for c in p["coordinates"] if c["lng"] != 0 and c["lat"] != 0]
    if len(clean) < 3:
        return None
    return {"type": "Feature",
            "geometry": {"type": "LineString",
                         "coordinates": [[c["lng"], c["lat"], 0.0, int(math.floor(c["ts"]))] for c in clean]},
            "properties": {"vehicle_id": p["vehicle_id"], "agency_id": p["agency_id"], "local_date": local_date,
                           "route_id": p["route_id"], "run_id": run}}, clean[0]["ts"]


def _collection(items):
    return {"type": "FeatureCollection", "features": [f for _, f in sorted(items, key=lambda x: x[0])]}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exports_match_plain_rendering(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    paths = _stored_rows(folder)
    groups = {}
    for p in paths:
        f = _feature(p, p["local_date"], p["run_id"] or "NONE")
        for route in (p["route_id"], "ALL"):
            key = f"{p['agency_id']}_{p['local_date']}_ALL_{route}"
            groups.setdefault(key, [])
            if f:
                groups[key].append(((p["vehicle_id"], f[1], p["route_id"], p["run_id"] or ""), f[0]))
    got = {r.export_name: r for r in stored.geojson_export(spark, folder).collect()}
    assert set(got) == set(groups)
    for name, items in groups.items():
        assert json.loads(got[name].geojson) == _collection(items)
        assert got[name].feature_count == len(items)

    by_vehicle = {}
    for p in paths:
        f = _feature(p, p["local_date"], p["run_id"] or "NONE")
        key = f"{p['agency_id']}_{p['local_date']}_{p['vehicle_id']}_ALL"
        by_vehicle.setdefault(key, [])
        if f:
            by_vehicle[key].append(((f[1], p["route_id"], p["run_id"] or ""), f[0]))
    got = {r.export_name: r for r in stored.vehicle_day_geojson(spark, folder).collect()}
    assert set(got) == set(by_vehicle)
    for name, items in by_vehicle.items():
        assert json.loads(got[name].geojson) == _collection(items)

    features = stored.renderable_features(spark, folder).collect()
    expect = sorted(json.dumps(f[0], sort_keys=True) for p in paths
                    if (f := _feature(p, p["local_date"], p["run_id"] or "NONE")))
    assert sorted(json.dumps(json.loads(r.feature), sort_keys=True) for r in features) == expect


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_vehicle_estimates(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {(a, r, str(d)): n for a, r, d, n in duckdb.sql(f"""
        SELECT agency_id, route_id, CAST(timezone('America/Los_Angeles', event_ts) AS DATE), count(DISTINCT id)
        FROM '{folder}/landed_pings.parquet'
        WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0
        GROUP BY ALL""").fetchall()}
    got = {(r.agency_id, r.route_id, str(r.service_date)): r.vehicles_est
           for r in lake.approx_distinct_vehicles_route_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == n) if n < 100 else abs(got[k] - n) <= 0.05 * n


def _within_ranks(values, q, estimate):
    values = sorted(values)
    lo = values[max(0, math.ceil((q - 0.01) * len(values)) - 1)]
    hi = values[min(len(values) - 1, math.ceil((q + 0.01) * len(values)) - 1)]
    return lo <= estimate <= hi


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_estimates(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ages = {}
    for a, h, s in duckdb.sql(f"""SELECT agency_id, date_trunc('hour', to_timestamp(file_epoch)),
                                         seconds_since_report FROM '{folder}/landed_pings.parquet'""").fetchall():
        ages.setdefault((a, h.timestamp()), []).append(s)
    got = lake.report_age_quantiles(spark, folder).collect()
    assert len(got) == len(ages)
    for r in got:
        values = ages[(r.agency_id, r.hour.timestamp())]
        assert r.rows == len(values) and r.p50 <= r.p90 <= r.p99
        for q, e in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_ranks(values, q, e)
    durations = {}
    for r in lake.path_stats(spark, folder).collect():
        durations.setdefault((r.agency_id, r.route_id, r.local_date), []).append(r.duration_s)
    for r in lake.path_duration_quantiles(spark, folder).collect():
        values = durations[(r.agency_id, r.route_id, r.local_date)]
        assert r.paths == len(values)
        assert _within_ranks(values, 0.5, r.p50_s) and _within_ranks(values, 0.9, r.p90_s)


def test_export_files_hold_the_collections(spark, data_dir, scratch):
    import glob
    folder = f"{data_dir}/odd"
    collections = {r.export_name: json.loads(r.geojson)
                   for r in stored.geojson_export(spark, folder, output_dir=f"{scratch}/exports").collect()}
    stored.geojson_export(spark, folder, output_dir=f"{scratch}/exports")
    files = {}
    for path in glob.glob(f"{scratch}/exports/*"):
        name, extension = os.path.splitext(os.path.basename(path))
        assert extension == ".geojson"
        files[name] = json.loads(open(path).read())
    assert files == collections


def test_corridor_medians_lie_near_the_exact_ones(spark, data_dir):
    import datetime as dt
    import math
    from zoneinfo import ZoneInfo
    folder = f"{data_dir}/sf0.01"
    speeds = {}
    for r in lake.path_speed_profile(spark, folder).collect():
        hour = dt.datetime.fromtimestamp(r.from_ts, ZoneInfo("America/Los_Angeles")).hour
        speeds.setdefault((r.agency_id, hour, math.floor(r.from_lng * 100), math.floor(r.from_lat * 100)), []).append(r.speed_mps)
    got = {tuple(r[:4]): r for r in lake.corridor_speeds(spark, folder).collect()}
    assert got.keys() == speeds.keys()
    for key, values in speeds.items():
        values.sort()
        low, high = math.floor(0.49 * (len(values) - 1)), math.ceil(0.51 * (len(values) - 1))
        assert got[key].steps == len(values) and values[low] <= got[key].median_mps <= values[high]
