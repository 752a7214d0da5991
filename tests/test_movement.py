"""Movement between places and map files by selection, compared with plain Python over small rows."""

import json
import math
import os
import random
from statistics import median

from helpers import BASE, landed

from pingpaths.operators import movement as M
from pingpaths.operators.pings import lake_pings
from pingpaths.plans import maps
from pingpaths.sources.tables import stored_paths


def walks(spark, seed, vehicles=4, points=150):
    """Vehicles that wander over a few cells, with silences of up to 12 minutes."""
    draw = random.Random(seed)
    rows = []
    for v in range(vehicles):
        t = BASE + 3600 * 2 - 300 + v
        for _ in range(points):
            t += draw.choice([30, 60, 60, 60, 60, 600, 601, 720]) if draw.random() < 0.2 else 60
            rows.append(("a", f"v{v}", "r", None, t, 0.005 + 0.01 * draw.randrange(1, 4),
                         0.005 + 0.01 * draw.randrange(1, 3)))
    return rows


def paths_of(rows):
    found = []
    for key in sorted({r[1] for r in rows}):
        points = sorted((r[4], math.floor(r[5] * 100), math.floor(r[6] * 100)) for r in rows if r[1] == key)
        path = [points[0]]
        for p in points[1:]:
            if p[0] - path[-1][0] > 600:
                found.append((key, path))
                path = []
            path.append(p)
        found.append((key, path))
    return found


def test_rides_equal_all_pairs_without_a_point_between(spark):
    rows = walks(spark, 5)
    expect = []
    for vehicle, path in paths_of(rows):
        for i, (left, *a) in enumerate(path):
            for j in range(i + 1, len(path)):
                came, *b = path[j]
                if a != b and not any(p[1:] in (tuple(a), tuple(b)) for p in path[i + 1:j]):
                    expect.append((vehicle, *a, *b, left, came))
    pings = lake_pings(landed(spark, rows))
    for bucket_seconds in (900, 3600):
        got = M.rides(pings, bucket_seconds=bucket_seconds).select(
            "vehicle_id", "from_x", "from_y", "to_x", "to_y", "left_ts", "came_ts").collect()
        assert sorted(map(tuple, got)) == sorted(expect) and expect
    times = {}
    for _, *cells, left, came in expect:
        times.setdefault((int((left - 8 * 3600) % 86400 // 3600), *cells), []).append(came - left)
    got = {tuple(r)[2:7]: (r.rides, r.median_s) for r in M.travel_times(pings).collect()}
    assert got == {k: (len(v), median(v)) for k, v in times.items()}


def test_headways_count_a_vehicle_once_in_a_row(spark):
    steps = {}
    rows = walks(spark, 6) + [(*r[:4], r[4] + 3 * 86400, *r[5:]) for r in walks(spark, 7)]  # a pause of some days
    for vehicle, path in paths_of(rows):
        for (_, *a), (t, *b) in zip(path, path[1:]):
            if a != b:
                steps.setdefault((*a, *b), []).append((t, vehicle))
    expect = []
    for place, passed in steps.items():
        counted = []
        last = None
        for t, vehicle in sorted(passed):
            if vehicle != last:
                counted.append((t, vehicle))
            last = vehicle
        expect += [(*place, t, v, u, t - s) for (s, u), (t, v) in zip(counted, counted[1:])]
    got = M.headways(lake_pings(landed(spark, rows))).drop("agency_id", "route_id").collect()
    assert sorted(map(tuple, got)) == sorted(expect) and expect


def test_vehicles_are_placed_at_full_minutes_only_in_service(spark):
    rows = [("a", "v", "r", None, BASE + 30, 1.0, 1.0), ("a", "v", "s", "x", BASE + 150, 3.0, 2.0),
            ("a", "v", "s", "x", BASE + 180, 9.0, 9.0), ("a", "v", "s", "x", BASE + 781, 5.0, 5.0),
            ("a", "w", "r", None, BASE + 1, 5.0, 5.0)]
    got = [(r.vehicle_id, int(r.frame_ts.timestamp()) - BASE, r.route_id, r.run_id, r.longitude, r.latitude)
           for r in M.minute_positions(lake_pings(landed(spark, rows))).orderBy("frame_ts").collect()]
    assert got == [("v", 60, "r", None, 1.5, 1.25), ("v", 120, "r", None, 2.5, 1.75), ("v", 180, "s", "x", 9.0, 9.0)]


def test_every_selection_has_its_map_file(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    expect = {}
    for p in stored_paths(spark, folder).distinct().collect():
        line = [[c.lng, c.lat, 0.0, c.ts] for c in p.coordinates if c.lng and c.lat and c.ts is not None]
        for vehicle in (p.id, None):
            for route in (p.route_id, None):
                drawn = expect.setdefault((p.agency_id, p.local_date, vehicle, route), [])
                if len(line) >= 3:
                    drawn.append((p.id, line[0][3], p.route_id, p.run_id or "NONE", json.dumps(line)))
    for _ in range(2):
        rows = maps.selection_map_files(spark, folder, output_dir=scratch).collect()
    got = {}
    for r in rows:
        features = json.loads(r.geojson)["features"]
        assert r.file_name == f"{r.agency_id}_{r.local_date}_{r.vehicle_id or 'ALL'}_{r.route_id or 'ALL'}.geojson"
        assert r.feature_count == len(features)
        drawn = [(f["properties"]["vehicle_id"], f["geometry"]["coordinates"][0][3], f["properties"]["route_id"],
                  f["properties"]["run_id"], json.dumps(f["geometry"]["coordinates"])) for f in features]
        assert [d[:3] for d in drawn] == sorted(d[:3] for d in drawn)
        got[r.agency_id, r.local_date, r.vehicle_id, r.route_id] = sorted(drawn)
    assert got == {k: sorted(v) for k, v in expect.items()} and len(got) == len(rows)
    assert {n for n in os.listdir(scratch) if n.endswith(".geojson")} == {r.file_name for r in rows}
    one = max(rows, key=lambda r: r.feature_count)
    assert open(f"{scratch}/{one.file_name}", encoding="utf-8").read().rstrip("\n") == one.geojson
