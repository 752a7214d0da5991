from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from helpers import BASE, keyed_paths, landed, sort_key, vehicle_paths
from pingpaths.operators import paths as P
from pingpaths.operators import pings as G
from pingpaths.operators import segments as SG


def _keyed(spark, rows, bucket_seconds=3600, gap=600):
    pings = G.lake_pings(landed(spark, rows))
    fast = P.collect_paths(P.keyed_points(pings, gap)).select("agency_id", "vehicle_id", "route_id", "run_id",
                                                               "coordinates").collect()
    pts = P.keyed_points_detailed(pings, gap, bucket_seconds=bucket_seconds)
    # Every point's place equals its rank in its path.
    ranked = pts.select("agency_id", "vehicle_id", "route_id", "run_id", "path_start", "ts", "pos").collect()
    by_path = {}
    for r in ranked:
        by_path.setdefault((r.agency_id, r.vehicle_id, r.route_id, r.run_id, r.path_start), []).append((r.ts, r.pos))
    for points in by_path.values():
        assert [p for _, p in sorted(points)] == list(range(len(points)))
    got = (P.collect_paths(pts).select("agency_id", "vehicle_id", "route_id", "run_id", "coordinates")
           .collect())
    shape = lambda rs: sorted((((r.agency_id, r.vehicle_id, r.route_id, r.run_id), [c.ts for c in r.coordinates])
                               for r in rs), key=sort_key)
    # The cell-based and the bucketed segmentations agree.
    assert shape(fast) == shape(got)
    return shape(got)


def test_gap_boundary_keyed(spark):
    rows = [("a", "1", "r", "x", BASE + t, -117.0, 33.0) for t in (0, 600, 1201)]
    assert _keyed(spark, rows) == [(("a", "1", "r", "x"), [BASE, BASE + 600]), (("a", "1", "r", "x"), [BASE + 1201])]


def test_gap_boundary_by_vehicle(spark):
    rows = [("a", "1", "r", "x", BASE + t, -117.0, 33.0) for t in (0, 600, 1201)]
    got = P.collect_paths(P.vehicle_points(G.lake_pings(landed(spark, rows)))).select("n_points").collect()
    assert sorted(r.n_points for r in got) == [1, 1, 1]


def test_run_flicker(spark):
    rows = [("a", "1", "r", run, BASE + t, -117.0, 33.0) for run, t in (("A", 0), ("B", 60), ("A", 120))]
    assert _keyed(spark, rows) == [(("a", "1", "r", "A"), [BASE, BASE + 120]), (("a", "1", "r", "B"), [BASE + 60])]
    by_vehicle = P.collect_paths(P.vehicle_points(G.lake_pings(landed(spark, rows)))).count()
    assert by_vehicle == 3


def test_null_run_with_repeat_and_shared_vehicle_id(spark):
    rows = [("a", "1", "r", None, BASE, -117.0, 33.0), ("a", "1", "r", None, BASE + 60, -117.0, 33.0),
            ("a", "1", "r", None, BASE + 60, -117.0, 33.0), ("b", "1", "r", None, BASE, -117.0, 33.0)]
    assert _keyed(spark, rows) == [(("a", "1", "r", None), [BASE, BASE + 60]), (("b", "1", "r", None), [BASE])]


def test_bad_fix_inside_gap_splits(spark):
    rows = [("a", "1", "r", "x", BASE, -117.0, 33.0), ("a", "1", "r", "x", BASE + 400, 0.0, 33.0),
            ("a", "1", "r", "x", BASE + 800, -117.0, 33.0)]
    assert len(_keyed(spark, rows)) == 2


def test_bad_fix_twin_keeps_valid(spark):
    rows = [("a", "1", "r", "x", BASE, 0.0, 0.0, BASE + 1), ("a", "1", "r", "x", BASE, -117.0, 33.0, BASE + 2)]
    got = G.dedup_pings(G.lake_pings(landed(spark, rows))).collect()
    assert [(r.longitude, r.latitude) for r in got] == [(-117.0, 33.0)]


def test_path_spanning_many_buckets_and_midnight(spark):
    # One vehicle reporting every 5 minutes for 30 hours crosses many buckets and a local midnight.
    rows = [("a", "1", "r", "x", BASE + 300 * i, -117.0, 33.0) for i in range(360)]
    got = _keyed(spark, rows, bucket_seconds=900)
    assert len(got) == 1 and len(got[0][1]) == 360
    paths = P.collect_paths(P.keyed_points(G.lake_pings(landed(spark, rows))))
    assert str(paths.first().local_date) == "2026-03-07"


times = st.lists(st.integers(min_value=0, max_value=20000), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(a=times, b=times, runs=st.lists(st.sampled_from(["x", "y", None]), min_size=60, max_size=60),
       bucket=st.sampled_from([60, 450, 3600]), gap=st.sampled_from([100, 600]))
def test_keyed_rule_matches_plain_python(spark, a, b, runs, bucket, gap):
    rows = [("a", "1", "r", runs[i], BASE + t, -117.0, 33.0) for i, t in enumerate(a)]
    rows += [("b", "2", "q", runs[i], BASE + t, -117.0, 33.0) for i, t in enumerate(b)]
    expect = keyed_paths((((r[0], r[1], r[2], r[3]), r[4]) for r in rows), gap)
    assert _keyed(spark, rows, bucket, gap) == expect


@settings(max_examples=15, deadline=None)
@given(a=times, routes=st.lists(st.sampled_from(["r", "s"]), min_size=60, max_size=60),
       runs=st.lists(st.sampled_from(["x", None]), min_size=60, max_size=60),
       bucket=st.sampled_from([60, 450, 3600]))
def test_vehicle_rule_matches_plain_python(spark, a, routes, runs, bucket):
    rows = [("a", "1", routes[i], runs[i], BASE + t, -117.0, 33.0) for i, t in enumerate(a)]
    expect = vehicle_paths((("a", "1"), r[2], r[3], r[4]) for r in rows)
    pts = P.vehicle_points(G.lake_pings(landed(spark, rows)), bucket_seconds=bucket)
    got = P.collect_paths(pts).collect()
    got = sorted(((("a", r.vehicle_id), r.route_id, r.run_id, [c.ts for c in r.coordinates]) for r in got),
                 key=lambda p: (p[0], p[3][0], p[1], p[2] or ""))
    assert got == expect


def test_layovers_follow_vehicle_paths(spark):
    rows = [("a", "1", "r", "x", BASE, -117.0, 33.0), ("a", "1", "r", "x", BASE + 60, -117.0, 33.0),
            ("a", "1", "s", "x", BASE + 90, -117.0, 33.0), ("a", "1", "s", "x", BASE + 2000, -117.0, 33.0)]
    got = P.layovers(P.vehicle_points(G.lake_pings(landed(spark, rows)))).orderBy("end_ts").collect()
    assert [(r.end_ts - BASE, r.next_start_ts - BASE, r.from_route, r.to_route) for r in got] == [
        (60, 90, "r", "s"), (90, 2000, "s", "s")]
    assert all(r.layover_s >= 0 for r in got)


def test_path_stats_max_gap_across_buckets(spark):
    rows = [("a", "1", "r", "x", BASE + t, -117.0, 33.0) for t in (0, 100, 650, 1100)]
    pings = G.lake_pings(landed(spark, rows))
    s = P.summarize_paths(pings).collect()
    assert [(r.n_points, r.max_gap_s, r.duration_s) for r in s] == [(4, 550, 1100)]
    assert P.summarize_paths(pings).filter(F.col("max_gap_s") > 600).count() == 0


def test_live_paths_at_an_instant_inside_the_lake(spark, data_dir):
    import duckdb
    from pingpaths.plans import lake
    folder = f"{data_dir}/sf0.01"
    as_of = 1772960400  # 2026-03-08 09:00 UTC, inside the landed lake
    rows = duckdb.sql(f"""
        SELECT DISTINCT agency_id, id, route_id, run_id, CAST(epoch(event_ts) AS BIGINT)
        FROM '{folder}/landed_pings.parquet'
        WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND longitude <> 0 AND latitude <> 0
          AND epoch(event_ts) <= {as_of}""").fetchall()
    paths = vehicle_paths(((a, v), r, u, t) for a, v, r, u, t in rows)
    last = {}
    for vkey, route, run, times in paths:
        cur = last.get(vkey)
        if cur is None or (times[0], route, run is not None, run or "") > (cur[2][0], cur[0], cur[1] is not None,
                                                                            cur[1] or ""):
            last[vkey] = (route, run, times)
    expect = sorted((v[0], v[1], r, u, t[0], t[-1], len(t)) for v, (r, u, t) in last.items() if t[-1] + 600 > as_of)
    got = sorted((x.agency_id, x.vehicle_id, x.route_id, x.run_id, x.start_ts, x.latest_ts, x.n_points)
                 for x in lake.live_paths_at(spark, folder, as_of=as_of).collect())
    assert got and got == expect


@settings(max_examples=12, deadline=None)
@given(a=times, runs=st.lists(st.sampled_from(["x", None]), min_size=60, max_size=60),
       gap=st.sampled_from([1, 100, 600, 1800]))
def test_cell_extents_match_plain_python(spark, a, runs, gap):
    rows = [("a", "1", "r", runs[i], BASE + t, -117.0, 33.0) for i, t in enumerate(a)]
    rows += rows[:5]  # repeated rows change nothing
    expect = sorted((k[3] or "", t[0], t[-1], len(t))
                    for k, t in keyed_paths((((r[0], r[1], r[2], r[3]), r[4]) for r in rows), gap))
    got = P.keyed_extents(G.lake_pings(landed(spark, rows)), gap).collect()
    assert sorted((r.run_id or "", r.start_ts, r.latest_ts, r.n_points) for r in got) == expect


@settings(max_examples=8, deadline=None)
@given(a=times, b=times)
def test_gap_sweep_cells_match_single_gaps(spark, a, b):
    rows = [("a", "1", "r", "x", BASE + t, -117.0, 33.0) for t in a] + [("a", "2", "r", None, BASE + t, -117.0, 33.0)
                                                                         for t in b]
    pings = G.lake_pings(landed(spark, rows))
    cols = ["vehicle_id", "run_id", "start_ts", "latest_ts", "n_points"]
    swept = P.keyed_extents_for_gaps(pings, [300, 600, 900, 1800]).collect()
    for g in (300, 600, 900, 1800):
        one = sorted(tuple(r[c] for c in cols) for r in P.keyed_extents(pings, g).collect())
        assert sorted(tuple(r[c] for c in cols) for r in swept if r.gap_s == g) == one


def test_local_dates_and_daylight_time(spark):
    import datetime as dt
    from pingpaths.functions.columns import local_date, local_hour
    utc = dt.timezone.utc
    rows = [(dt.datetime(2020, 8, 18, 6, 59, 30, tzinfo=utc),), (dt.datetime(2020, 8, 18, 7, 0, 30, tzinfo=utc),),
            (dt.datetime(2026, 3, 8, 9, 59, 59, tzinfo=utc),), (dt.datetime(2026, 3, 8, 10, 0, 0, tzinfo=utc),),
            (dt.datetime(2020, 11, 1, 8, 59, 59, tzinfo=utc),), (dt.datetime(2020, 11, 1, 9, 0, 0, tzinfo=utc),)]
    got = spark.createDataFrame(rows, "t timestamp").select(
        local_date("t").cast("string").alias("d"), local_hour("t").alias("h")).collect()
    assert [(r.d, r.h) for r in got] == [("2020-08-17", 23), ("2020-08-18", 0), ("2026-03-08", 1),
                                         ("2026-03-08", 3), ("2020-11-01", 1), ("2020-11-01", 1)]
    # A path across local midnight keeps the date of its first point.
    start = int(rows[0][0].timestamp())
    pings = [("a", "1", "r", "x", start, -117.0, 33.0), ("a", "1", "r", "x", start + 60, -117.0, 33.0)]
    path = P.collect_paths(P.keyed_points(G.lake_pings(landed(spark, pings)))).first()
    assert str(path.local_date) == "2020-08-17" and path.n_points == 2


def test_dates_do_not_depend_on_the_session_zone(spark):
    import datetime as dt
    from pingpaths.functions.columns import hour_start, local_date, local_hour, minute_start
    utc = dt.timezone.utc
    rows = [(dt.datetime(2026, 3, 8, 9, 59, 59, tzinfo=utc),), (dt.datetime(2026, 3, 8, 10, 0, 0, tzinfo=utc),),
            (dt.datetime(2026, 3, 7, 7, 59, 0, tzinfo=utc),)]
    df = spark.createDataFrame(rows, "t timestamp")
    cols = [local_date("t").cast("string"), local_hour("t"), F.unix_seconds(hour_start("t")),
            F.unix_seconds(minute_start("t"))]
    before = [tuple(r) for r in df.select(*cols).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = [tuple(r) for r in df.select(*cols).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [b[:2] for b in before] == [("2026-03-08", 1), ("2026-03-08", 3), ("2026-03-06", 23)]


def test_hot_vehicle_is_spread_over_many_tasks(spark):
    from pingpaths.operators.pings import PATH_KEY, prepared_pings
    # A made-up vehicle reporting every 10 s for two days, next to a quiet one.
    rows = [("a", "hot", "r", "x", BASE + 10 * i, -117.0, 33.0) for i in range(17280)]
    rows += [("a", "quiet", "r", "x", BASE + 600 * i, -117.0, 33.0) for i in range(10)]
    pings = G.lake_pings(landed(spark, rows))
    prepared = prepared_pings(pings, PATH_KEY, bucket_seconds=600)
    # Adaptive execution would merge these small partitions; look at the hash spread itself.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = (prepared.filter(F.col("vehicle_id") == "hot")
                    .groupBy(F.spark_partition_id().alias("task")).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_task) >= 6
    assert max(r["count"] for r in per_task) < 0.5 * 17280
    # The path is still one path of every point.
    paths = P.collect_paths(P.keyed_points(pings)).filter(F.col("vehicle_id") == "hot").collect()
    assert [p.n_points for p in paths] == [17280]


def test_input_order_and_repeats_do_not_change_paths(spark, data_dir):
    from pingpaths.sources.tables import landed_pings
    lake = landed_pings(spark, f"{data_dir}/odd")
    shuffled = lake.unionAll(lake.sample(fraction=0.3, seed=7)).orderBy(F.rand(11)).repartition(5)
    cols = ["agency_id", "vehicle_id", "route_id", "run_id", "start_ts", "latest_ts", "n_points", "coordinates"]
    a = P.collect_paths(P.keyed_points(G.lake_pings(lake))).select(*cols)
    b = P.collect_paths(P.keyed_points(G.lake_pings(shuffled))).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # Every clean ping second is in exactly one path, and times strictly increase.
    for row in a.collect():
        times = [c.ts for c in row.coordinates]
        assert times == sorted(set(times))
    assert a.agg(F.sum("n_points")).first()[0] == G.dedup_pings(G.lake_pings(lake)).count()


def test_large_inputs_are_split_into_bounded_tasks(spark, scratch, monkeypatch):
    landed(spark, [("a", f"v{i}", "r", None, BASE + i, 1.0, 1.0) for i in range(500)]).write.parquet(f"{scratch}/pings")
    pings = spark.read.parquet(f"{scratch}/pings")
    parts = lambda df: SG.partition_for_segments(df.withColumn("ts", F.unix_seconds("event_ts")), ["id"], "ts").rdd.getNumPartitions()
    monkeypatch.setattr(SG, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(SG, "TASK_INPUT_BYTES", 100)
    once = parts(pings)
    assert once > 50 and parts(pings.union(pings)) >= 2 * once - 1
    monkeypatch.setattr(SG, "SMALL_INPUT_BYTES", 1 << 40)
    assert SG.partitions_for_input(pings) is None


def test_reports_split_large_inputs_into_bounded_tasks(spark, scratch, monkeypatch):
    from pingpaths.operators import movement as M
    from pingpaths.plans import lake
    landed(spark, [("a", f"v{i}", "r", None, BASE + i, 1.0, 1.0) for i in range(500)]).write.parquet(f"{scratch}/landed_pings.parquet")
    pings = G.lake_pings(spark.read.parquet(f"{scratch}/landed_pings.parquet"))
    monkeypatch.setattr(SG, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(SG, "TASK_INPUT_BYTES", 100)
    on_one_route = pings.join(pings.select("agency_id", "route_id").distinct(), ["agency_id", "route_id"], "left_semi")
    assert P.keyed_extents(on_one_route).rdd.getNumPartitions() > 50
    monkeypatch.setattr(SG, "TASK_INPUT_BYTES", 1000)
    for report in (lake.feed_quality_report(spark, scratch), M.rides(pings)):
        assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().toString()


def test_a_task_gets_a_small_share_of_a_large_input(spark):
    """Pings compress to a few bytes each, so even some megabytes hold very many."""
    numbers = 10_000_000
    assert 8 * numbers / SG.partitions_for_input(spark.range(numbers)) <= 2 << 20
