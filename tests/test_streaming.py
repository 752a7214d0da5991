import glob
import os

from helpers import BASE, landed
from pyspark.sql import functions as F
from pingpaths.operators import paths as P
from pingpaths.operators import pings as G
from pingpaths.schemas import BUILT_PATHS, LANDED_PINGS, PATH_COLUMNS, PING_MESSAGES
from pingpaths.sources import store
from pingpaths.sources.tables import landed_pings
from pingpaths.streaming import builders as B


def _split(df, column, folder, parts):
    """Writes `df` as `parts` files ordered by `column`, each with a later modification time."""
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    lo, hi = float(lo), float(hi) + 1
    step = (hi - lo) / parts
    paths = []
    for i in range(parts):
        part = df.filter((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
        path = f"{folder}/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, folder, upto, ext="parquet"):
    """Moves the first `upto` parts into the stream's input folder, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet") and not os.path.exists(f"{folder}/p{i}.{ext}"):
                os.link(f"{p}/{name}", f"{folder}/p{i}.{ext}")
                os.utime(f"{folder}/p{i}.{ext}", (1_700_000_000 + i, 1_700_000_000 + i))


def _paths(df):
    return sorted((r.agency_id, r.vehicle_id, r.route_id, r.run_id or "", r.start_ts, r.latest_ts, r.n_points)
                  for r in df.collect())


def test_backfill_stream_equals_batch_across_restart(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    lake = landed_pings(spark, tables)
    parts = _split(lake.withColumn("_e", F.col("file_epoch")), "_e", f"{scratch}/parts", 4)
    source = f"{scratch}/source"
    out = f"{scratch}/backfill"
    stream = lambda: (spark.readStream.schema(LANDED_PINGS).option("maxFilesPerTrigger", 1).parquet(source))
    _stage(parts, source, 2)
    B.start_backfill(stream(), out)
    B.publish_backfill(spark, out)
    _stage(parts, source, 4)
    B.start_backfill(stream(), out)
    B.publish_backfill(spark, out)
    got = B.publish_backfill(spark, out)
    expect = P.collect_paths(P.keyed_points(G.lake_pings(lake)))
    assert _paths(got) == _paths(expect)


def test_backfill_takes_pings_that_are_days_late(spark, scratch):
    late = landed(spark, [("a", "v", "r", None, BASE + 60, 1.0, 2.0, BASE + 4 * 86400)])
    first = landed(spark, [("a", "v", "r", None, BASE + t, 1.0, 2.0) for t in (0, 120)]
                   + [("a", "w", "r", None, BASE + 4 * 86400, 1.0, 2.0)])
    source, out = f"{scratch}/source", f"{scratch}/backfill"
    counts = []
    for rows in (first, late):
        rows.coalesce(1).write.mode("append").parquet(source)
        B.start_backfill(spark.readStream.schema(LANDED_PINGS).parquet(source), out)
        counts.append(sorted(r.n_points for r in B.publish_backfill(spark, out).collect()))
    assert counts == [[1, 2], [1, 3]]


def test_backfill_rebuilds_only_paths_near_new_points(spark, scratch):
    """Late pings bridge two paths, move one to the day before and win seconds; other days keep their files."""
    day = 86400
    night = 3 * day - 3600  # midnight of 10 March, in daylight time
    at = lambda v, t, lng=1.0, poll=None: ("a", v, "r", None, BASE + t, lng, 2.0, poll or BASE + 9 * day)
    calls = [
        [at("v", 0), at("v", 60), at("v", 900), at("v", 5 * day), at("w", night), at("w", night + 600)],
        [at("v", 480), at("v", 0, 3.0, BASE), at("v", 60, 4.0, BASE + 10 * day), at("w", night - 30),
         at("x", 7 * day)],
        [at("w", night + 1201)],
        [],
    ]
    source, out = f"{scratch}/source", f"{scratch}/backfill"
    rows, files = [], []
    for new in calls:
        rows += new
        if new:
            landed(spark, new).coalesce(1).write.mode("append").parquet(source)
        B.start_backfill(spark.readStream.schema(LANDED_PINGS).parquet(source), out)
        got = B.publish_backfill(spark, out).select(*PATH_COLUMNS)
        expect = P.collect_paths(P.keyed_points(G.lake_pings(landed(spark, rows)))).select(*PATH_COLUMNS)
        assert sorted(map(str, got.collect())) == sorted(map(str, expect.collect()))
        files.append({day: store.partition_files(spark, f"{out}/paths_600", f"*/local_date={day}")
                      for day in ("2026-03-07", "2026-03-09", "2026-03-10", "2026-03-12")})
    assert files[0]["2026-03-12"] == files[3]["2026-03-12"] != set()
    assert files[0]["2026-03-07"] != files[1]["2026-03-07"] == files[3]["2026-03-07"]


def test_twins_lose_in_any_order_and_batch(spark, data_dir, scratch):
    """Arrival batches of the lake are streamed forwards and backwards within each batch."""
    arrivals = spark.read.parquet(f"{data_dir}/sf0.01/ping_arrivals.parquet")
    batches = [r[0] for r in arrivals.select("batch_ts").distinct().orderBy("batch_ts").collect()][:6]
    found = []
    for order in (F.asc, F.desc):
        name = order.__name__
        for i, batch in enumerate(batches):
            part = f"{scratch}/{name}{i}"
            (arrivals.filter(F.col("batch_ts") == batch).select(*LANDED_PINGS.names).coalesce(1)
             .sortWithinPartitions(order("file_epoch"), order("longitude"), order("id")).write.parquet(part))
        _stage([f"{scratch}/{name}{i}" for i in range(len(batches))], f"{scratch}/{name}", len(batches))
        stream = spark.readStream.schema(LANDED_PINGS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{name}")
        writer = B.single_pings(G.lake_pings(stream), "5 seconds").writeStream.format("parquet")
        B.start(writer.option("path", f"{scratch}/{name}-out").option("checkpointLocation", f"{scratch}/{name}-checkpoint"))
        found.append(sorted(map(str, spark.read.parquet(f"{scratch}/{name}-out").collect())))
    assert found[0] == found[1] and found[0]


def _counts(*paths):
    """How many paths there are, and how many points they have."""
    return tuple(map(sum, zip(*(p.agg(F.count("n_points"), F.coalesce(F.sum("n_points"), F.lit(0))).first() for p in paths))))


def test_watermarked_session_stream_scenario(spark, scratch):
    """Four micro-batches: a0 a0 a60 b0 | a660 a1261 | c1300 | a30 a1298 (seconds after a base)."""
    from helpers import BASE, landed
    batches = [[("a", 0), ("a", 0), ("a", 60), ("b", 0)], [("a", 660), ("a", 1261)], [("c", 1300)],
               [("a", 30), ("a", 1298)]]
    parts = []
    for i, batch in enumerate(batches):
        rows = [("bus", v, "r", None, BASE + t, -118.25, 34.05, BASE + 10 * i) for v, t in batch]
        landed(spark, rows).coalesce(1).write.parquet(f"{scratch}/parts/{i}")
        parts.append(f"{scratch}/parts/{i}")
    source = f"{scratch}/source"
    _stage(parts, source, len(parts))
    stream = lambda: spark.readStream.schema(LANDED_PINGS).option("maxFilesPerTrigger", 1).parquet(source)
    paths = B.session_paths(G.lake_pings(stream()), "5 seconds")
    q = (paths.writeStream.format("parquet").option("path", f"{scratch}/paths")
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.vehicle_id, [c.ts - BASE for c in r.coordinates])
                 for r in spark.read.parquet(f"{scratch}/paths").collect())
    assert got == [("a", [0, 60, 660]), ("b", [0])]
    B.start_late_report(G.lake_pings(stream()), f"{scratch}/report", f"{scratch}/mark", f"{scratch}/ck2")
    late = {r.batch_id: r.late for r in spark.read.schema(B.LATE_REPORT).parquet(f"{scratch}/report").collect()}
    assert late == {0: 0, 1: 0, 2: 0, 3: 1}


def test_late_report_counts_what_spark_drops(spark, scratch):
    batches = [[0, 100], [2000], [50, 1000], [1500, 3000], [2500, 1994, 1995, 2996]]  # seconds after a base
    parts = []
    for i, batch in enumerate(batches):
        rows = [("bus", "v", "r", None, BASE + t, 1.0, 2.0, BASE + 10 * i) for t in batch]
        landed(spark, rows).coalesce(1).write.parquet(f"{scratch}/parts/{i}")
        parts.append(f"{scratch}/parts/{i}")
    _stage(parts, f"{scratch}/source", len(parts))
    stream = lambda: G.lake_pings(spark.readStream.schema(LANDED_PINGS).option("maxFilesPerTrigger", 1)
                                  .parquet(f"{scratch}/source"))
    query = (stream().withWatermark("event_ts", "5 seconds").dropDuplicates([*G.PATH_KEY, "event_ts"]).writeStream
             .format("noop").option("checkpointLocation", f"{scratch}/a").trigger(availableNow=True).start())
    query.awaitTermination()
    dropped = {p.batchId: p.stateOperators[0].numRowsDroppedByWatermark for p in query.recentProgress if p.numInputRows}
    B.start_late_report(stream(), f"{scratch}/report", f"{scratch}/mark", f"{scratch}/b")
    late = {r.batch_id: r.late for r in spark.read.schema(B.LATE_REPORT).parquet(f"{scratch}/report").collect()}
    assert late == dropped and sum(late.values()) > 0


def test_updater_stream_ignores_redeliveries_days_later(spark, scratch):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 9, 8, 0, tzinfo=dt.timezone.utc)
    attributes = {"agency_id": "a", "vehicle_id": "v", "route_id": "r"}

    def message(name, seconds, at):
        received = t0 + dt.timedelta(seconds=seconds)
        return (name, received, "a", "d", f"[1.5, 2.5, {t0.timestamp() + at}]", attributes)

    batches = [[message("m1", 70, 5), message("m1", 5, 5), message("m2", 65, 60)],
               [message("m1", 2 * 86400, 5), message("m3", 2 * 86400, 2 * 86400)], [message("m4", 2 * 86400 + 60, 2 * 86400 + 60)]]
    initial = spark.createDataFrame([], "agency_id string, vehicle_id string, route_id string, run_id string, "
                                        "coordinates array<struct<lng:double,lat:double,ts:double>>")
    source, out = f"{scratch}/source", f"{scratch}/updater"
    for batch in batches:
        spark.createDataFrame(batch, PING_MESSAGES).coalesce(1).write.mode("append").parquet(source)
        B.start_updater(spark.readStream.schema(PING_MESSAGES).parquet(source), initial, out)
    B.flush_updater(spark, initial, out)
    opened, closed, _ = (table.collect() for table in B.read_updater(spark, out))
    assert [r.n_points for r in opened] == [2] and [r.n_points for r in closed] == [2]
