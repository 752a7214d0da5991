from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from helpers import keyed_paths

from pingpaths.operators import stored as S
from pingpaths.operators.pings import PATH_KEY
from pingpaths.schemas import STORED_PATHS


def _stored(spark, paths):
    rows = [("a", "2026-03-06", "v", "r", None, max(t for t in ts), [(-117.0 - t / 1e6, 33.0, 0.0, t) for t in ts])
            for ts in paths]
    return S.distinct_paths(spark.createDataFrame(rows, STORED_PATHS))


def _late(spark, times, file_epoch=10):
    return spark.createDataFrame([("a", "v", "r", None, t, -117.5, 33.5, 1, file_epoch) for t in times],
                                 "agency_id string, vehicle_id string, route_id string, run_id string, ts long, "
                                 "longitude double, latitude double, _src int, file_epoch long")


def _repair(spark, stored, late, gap=600):
    pts = S.stored_points(stored).withColumns({"_src": F.lit(0), "file_epoch": F.lit(None).cast("long")})
    pool = pts.unionByName(late)
    built = S.rebuild(S.pooled_points(pool, ["_src", "file_epoch", "longitude", "latitude"], gap=gap), gap,
                      extra_aggs=[F.sum("_src").cast("long").alias("n_added")])
    return sorted(([c.ts for c in r.coordinates], r.n_added) for r in built.collect())


def test_out_of_order_pings_are_inserted(spark):
    got = _repair(spark, _stored(spark, [[100, 200]]), _late(spark, [300, 50, 150]))
    assert got == [([50, 100, 150, 200, 300], 3)]


def test_bridging_ping_joins_two_paths(spark):
    got = _repair(spark, _stored(spark, [[0], [1000]]), _late(spark, [500]))
    assert got == [([0, 500, 1000], 1)]


def test_other_gap(spark):
    got = _repair(spark, _stored(spark, [[0], [1000]]), _late(spark, [500]), gap=450)
    assert got == [([0], 0), ([500], 1), ([1000], 0)]


def test_stored_point_wins_its_second(spark):
    got = _repair(spark, _stored(spark, [[100, 200]]), _late(spark, [200]))
    assert got == [([100, 200], 0)]


def test_compaction_is_idempotent(spark):
    stored = _stored(spark, [[0, 300], [0, 300], [800], [2000, 2100]])
    once = S.rebuild(S.pooled_points(S.stored_points(stored), ["longitude", "latitude"]))
    again_in = once.select(*PATH_KEY, F.col("local_date").cast("string"), "latest_ts", "coordinates")
    twice = S.rebuild(S.pooled_points(S.stored_points(again_in), ["longitude", "latitude"]))
    cols = [*PATH_KEY, "start_ts", "latest_ts", "n_points", "coordinates"]
    assert sorted(map(tuple, once.select(*cols).collect())) == sorted(map(tuple, twice.select(*cols).collect()))
    assert sorted(r.n_points for r in once.collect()) == [2, 3]



@settings(max_examples=10, deadline=None)
@given(stored=st.lists(st.lists(st.integers(0, 6000), min_size=1, max_size=8), min_size=1, max_size=4),
       late=st.lists(st.integers(0, 6000), min_size=1, max_size=10))
def test_repair_equals_rebuild_of_all_points(spark, stored, late):
    got = [(times, added) for times, added in _repair(spark, _stored(spark, stored), _late(spark, late))]
    expect = [t for _, t in keyed_paths((("k",), t) for t in [x for path in stored for x in path] + late)]
    assert [times for times, _ in got] == sorted(expect)
    stored_times = {x for path in stored for x in path}
    assert sum(added for _, added in got) == len(set(late) - stored_times)
