"""JSON lakes and map files, compared with plain Python over the same rows."""

import glob
import json
import math
import os
import time

from helpers import BASE, keyed_paths, landed
from pyspark.sql import functions as F

from pingpaths.operators import feed as FD
from pingpaths.operators.paths import collect_paths, completed, keyed_points
from pingpaths.operators.pings import lake_pings
from pingpaths.plans import feed, lake, maps, stored
from pingpaths.schemas import BUILT_PATHS, FEED_RESPONSES
from pingpaths.sources import store
from pingpaths.sources.tables import feed_responses, stored_paths


def response(spark, *bodies, agency="cvt-bus", header="Mon, 09 Mar 2026 10:00:12 GMT"):
    from helpers import ts
    return spark.createDataFrame([(i, agency, 1, ts(BASE), header, 200, b) for i, b in enumerate(bodies)], FEED_RESPONSES)


def test_json_lines_keep_all_fields(spark):
    # Items made up for the test, with fields that the feed does not have.
    items = ['{"id": "020", "seconds_since_report": 12.9, "event_ts": 1, "new": {"a": [1, null]}, "none": null}',
             '{"seconds_since_report": -0.5}', '{"seconds_since_report": "5"}', '{"seconds_since_report": 1e300}',
             '{"id": 7}', '5', 'null']
    body = '{"items": [' + ",".join(items) + "]}"
    classified = FD.classify_responses(response(spark, body, "{}"), ["cvt-bus"])
    lines = {r.item_pos: r for r in FD.json_lines(classified).collect()}
    poll = 1773050412
    assert [i for i in sorted(lines) if lines[i].line] == [0, 1]
    assert json.loads(lines[0].line) == {"id": "020", "seconds_since_report": 12.9, "new": {"a": [1, None]}, "none": None,
                                         "event_ts": poll - 12}
    assert json.loads(lines[1].line) == {"seconds_since_report": -0.5, "event_ts": poll}
    assert lines[0].file == f"agency_id=cvt-bus/local_date=2026-03-09/{poll}.json"


def test_json_lake_holds_the_lines_once(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    for _ in range(2):
        rows = feed.feed_to_json_lake(spark, folder, output_dir=scratch).collect()
    expect, got = {}, {}
    for r in rows:
        expect.setdefault(r.file, []).append(r.line)
    for path in glob.glob(f"{scratch}/lake/*/*/*.json"):
        got[os.path.relpath(path, f"{scratch}/lake")] = open(path, encoding="utf-8").read().splitlines()
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expect.items()} and rows
    read = feed.read_json_lake(spark, f"{scratch}/lake")
    assert read.count() == len(rows) and read.filter("event_ts IS NULL OR file_epoch IS NULL").isEmpty()
    accepted = FD.explode_items(FD.classify_responses(feed_responses(spark, folder), feed.KNOWN_AGENCIES))
    assert {(r.response_id, r.item_pos) for r in accepted.filter("item_ok").collect()} <= {(r[0], r[1]) for r in rows}


def _lines(lake):
    """The lines of each file of a lake."""
    return {os.path.relpath(path, lake): sorted(open(path, encoding="utf-8").read().splitlines())
            for path in glob.glob(f"{lake}/*/*/*.json")}


def test_responses_of_one_poll_may_land_in_several_runs(spark, data_dir, scratch):
    """The feed's responses are dealt to two tables, so that many polls are split between them."""
    responses = feed_responses(spark, f"{data_dir}/sf0.001")
    for part in range(2):
        responses.filter(F.col("response_id") % 2 == part).write.parquet(f"{scratch}/{part}/feed_responses.parquet")
    feed.feed_to_json_lake(spark, f"{data_dir}/sf0.001", output_dir=f"{scratch}/whole")
    for part in (0, 1, 0):
        feed.feed_to_json_lake(spark, f"{scratch}/{part}", output_dir=f"{scratch}/parts")
    assert _lines(f"{scratch}/parts/lake") == _lines(f"{scratch}/whole/lake") != {}
    quarantine = [spark.read.schema(feed.REJECTS).parquet(f"{scratch}/{run}/quarantine") for run in ("parts", "whole")]
    assert sorted(map(str, quarantine[0].collect())) == sorted(map(str, quarantine[1].collect()))


def test_stored_paths_survive_json(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    expect = []
    for r in stored_paths(spark, folder).collect():
        row = r.asDict(recursive=True)
        place = f"agency_id={row.pop('agency_id')}/local_date={row.pop('local_date')}"
        row = {k: v for k, v in row.items() if v is not None}
        row["coordinates"] = [{k: v for k, v in c.items() if v is not None} for c in row["coordinates"]]
        expect.append((place, json.dumps(row, sort_keys=True)))
    got = [(r.directory, json.dumps(json.loads(r.line), sort_keys=True))
           for r in stored.stored_paths_json(spark, folder, output_dir=scratch).collect()]
    assert sorted(got) == sorted(expect)


def drawn_files(spark, rows):
    """Features (vehicle, run, times) of each map file, from plain Python."""
    import datetime as dt
    from zoneinfo import ZoneInfo
    pings = {((r.agency_id, r.id, r.route_id, r.run_id), int(r.event_ts.timestamp())) for r in rows
             if r.longitude and r.latitude}
    files = {}
    for (agency, vehicle, route, run), times in keyed_paths(pings):
        if len(times) >= 3:
            day = dt.datetime.fromtimestamp(times[0], ZoneInfo("America/Los_Angeles")).date()
            files.setdefault(f"{agency}_{day}_ALL_{route}.geojson", []).append((vehicle, times[0], run or "NONE", times))
    return {name: sorted(features) for name, features in files.items()}


def test_only_changed_map_files_are_published(spark, data_dir, scratch):
    from pingpaths.sources.tables import landed_pings
    folder, since = f"{data_dir}/sf0.001", 1773000000
    rows = landed_pings(spark, folder).collect()
    now, before = drawn_files(spark, rows), drawn_files(spark, [r for r in rows if r.file_epoch < since])
    changed = {name for name in now.keys() | before.keys() if now.get(name) != before.get(name)}
    os.makedirs(f"{scratch}/maps")
    untouched = next(iter(now.keys() - changed))
    for name in (untouched, next(iter(changed))):
        with open(f"{scratch}/maps/{name}", "w") as f:
            f.write("old")
    got = {r.file_name: r for r in maps.map_files_refresh(spark, folder, since, output_dir=f"{scratch}/maps").collect()}
    assert got.keys() == changed and changed
    for name, r in got.items():
        features = [(f["properties"]["vehicle_id"], f["geometry"]["coordinates"][0][3], f["properties"]["run_id"],
                     [p[3] for p in f["geometry"]["coordinates"]]) for f in json.loads(r.geojson)["features"]]
        assert features == now.get(name, []) and r.feature_count == len(features)
        assert json.loads(open(f"{scratch}/maps/{name}").read()) == json.loads(r.geojson)
    assert open(f"{scratch}/maps/{untouched}").read() == "old"


def test_a_late_ping_can_empty_a_map_file(spark, scratch):
    """A path of the 8th joins one that began on the 7th, so the file of the 8th has nothing left."""
    midnight = BASE + 86400
    times = [midnight - 900, midnight - 850, midnight - 800, midnight + 100, midnight + 150, midnight + 200]
    rows = [("a", "v", "r", None, t, -117.0, 33.0, t) for t in times]
    late = [("a", "v", "r", None, midnight - 400, -117.0, 33.0, midnight + 5000)]
    landed(spark, rows + late).write.parquet(f"{scratch}/landed_pings.parquet")
    got = {r.file_name: r.feature_count
           for r in maps.map_files_refresh(spark, scratch, midnight + 1000, output_dir=f"{scratch}/maps").collect()}
    assert got == {"a_2026-03-07_ALL_r.geojson": 1, "a_2026-03-08_ALL_r.geojson": 0}


def test_backfill_clears_agencies_without_paths(spark, scratch):
    out, rows = f"{scratch}/store", [(a, "v", "r", None, BASE + 60 * i, 1.0, 2.0) for a in "ab" for i in range(3)]
    later = [("b", "v", "r", None, BASE + 2 * 86400, 1.0, 2.0)]
    for i, kept in enumerate([rows + later, rows[:3] + later]):
        landed(spark, kept).write.parquet(f"{scratch}/{i}/landed_pings.parquet")
    lake.batch_paths_rebuild(spark, f"{scratch}/0", output_dir=out)
    got = lake.service_date_backfill(spark, f"{scratch}/1", "2026-03-07", output_dir=out).collect()
    assert [r.agency_id for r in got] == ["a"]
    days = sorted((r.agency_id, str(r.local_date)) for r in store.read_store(spark, out, BUILT_PATHS).collect())
    assert days == [("a", "2026-03-07"), ("b", "2026-03-09")]


def test_distances(spark):
    from pingpaths.functions.columns import great_circle_m
    quarter = spark.range(1).select(great_circle_m(F.lit(0.0), F.lit(0.0), F.lit(90.0), F.lit(0.0)),
                                    great_circle_m(F.lit(5.0), F.lit(60.0), F.lit(5.0), F.lit(60.0))).first()
    assert math.isclose(quarter[0], 6371000 * math.pi / 2) and quarter[1] == 0


def test_many_small_files_are_published_in_a_short_time(spark, scratch):
    lines = spark.range(3000).selectExpr("concat('d', id % 3, '/', id DIV 2, '.txt') AS file", "id", "concat('line ', id) AS line")
    begin = time.monotonic()
    store.publish_files(lines, scratch, "file", "id", "line")
    assert time.monotonic() - begin < 12
    text = {os.path.relpath(p, scratch): open(p, encoding="utf-8").read() for p in glob.glob(f"{scratch}/**/*.txt", recursive=True)}
    expect = {}
    for i in range(3000):
        expect[f"d{i % 3}/{i // 2}.txt"] = expect.get(f"d{i % 3}/{i // 2}.txt", "") + f"line {i}\n"
    assert text == expect and not glob.glob(f"{scratch}/_staged*")


def test_a_replaced_file_has_no_old_checksum(spark, scratch):
    spark.range(1).selectExpr("'old'").coalesce(1).write.mode("overwrite").text(f"{scratch}/files")
    name = os.path.basename(glob.glob(f"{scratch}/files/part-*")[0])
    new = spark.range(1).selectExpr(f"'{name}' AS file", "id", "'new' AS line")
    store.publish_files(new, f"{scratch}/files", "file", "id", "line")
    assert [r.value for r in spark.read.text(f"{scratch}/files/{name}").collect()] == ["new"]
