"""Jobs over the ping lake: cleaning, path building and the reports built on paths.

Every job here is a function of (spark, tables_dir, **parameters) that returns
a DataFrame. `tables_dir` is the folder that holds the input tables.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingpaths.config import GAP_SECONDS, MIN_POINTS, SERVICE_TZ, job_dir
from pingpaths.functions.columns import epoch_seconds, hour_start, local_date, local_hour, valid_fix
from pingpaths.operators import catalog as cat
from pingpaths.operators import paths as P
from pingpaths.operators import pings as G
from pingpaths.operators.segments import partition_by
from pingpaths.schemas import BUILT_PATHS, LANDED_PINGS, PATH_COLUMNS
from pingpaths.sources import store
from pingpaths.sources.tables import landed_pings, route_responses

DEFAULT_AS_OF = 1773043200  # 2026-03-09 08:00:00 UTC, the end of the landed lake.


def _pings(spark: SparkSession, tables_dir: str, mode: str = "any") -> DataFrame:
    return G.lake_pings(landed_pings(spark, tables_dir), mode)


def _keyed(spark, tables_dir, gap=GAP_SECONDS) -> DataFrame:
    return P.keyed_points(_pings(spark, tables_dir), gap)


def _keyed_paths(spark, tables_dir, gap=GAP_SECONDS) -> DataFrame:
    return P.collect_paths(_keyed(spark, tables_dir, gap))


def day_start_epoch(day: str, tz: str = SERVICE_TZ) -> int:
    """Epoch seconds of local midnight starting `day` (YYYY-MM-DD) in `tz`."""
    return int(dt.datetime.fromisoformat(day).replace(tzinfo=ZoneInfo(tz)).timestamp())


def _pings_for_day(spark, tables_dir, day: str, gap: int, tz: str = SERVICE_TZ) -> DataFrame:
    """The pings that can shape paths dated `day`.

    Such a path starts at or after local midnight, and whether a ping starts a
    path depends only on the `gap` seconds before it, so earlier pings cannot
    change it. The bound is a plain time filter that reaches the scan.
    """
    earliest = day_start_epoch(day, tz) - gap
    return _pings(spark, tables_dir).filter(F.col("event_ts") >= F.timestamp_seconds(F.lit(earliest)))


# ---------------------------------------------------------------- cleaning

def drop_zero_pings(spark: SparkSession, tables_dir: str, mode: str = "any") -> DataFrame:
    """Landed rows without bad fixes, all columns, repeats kept."""
    return G.drop_zero_pings(landed_pings(spark, tables_dir), mode)


def ping_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid ping per path key and report second."""
    return G.dedup_pings(_pings(spark, tables_dir)).select(
        *G.PATH_KEY, "event_ts", "longitude", "latitude", "file_epoch", "seconds_since_report")


def poll_dedup_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid ping per agency, vehicle and minute of report time."""
    return G.poll_dedup(_pings(spark, tables_dir))


def conflicting_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path key and second pairs with two or more distinct positions."""
    return G.conflicting_reports(_pings(spark, tables_dir))


def vehicle_last_seen(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """Each vehicle's last valid report at `as_of` and how long it has been silent."""
    return G.last_seen(_pings(spark, tables_dir), as_of)


def ping_lake_compaction(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rewrites the ping lake without rows that landed twice, in few files per agency and date.

    The compacted lake is a new version that readers see once it is complete.
    """
    out = output_dir or job_dir(spark, "ping_lake_compaction", tables_dir)
    store.replace_table(landed_pings(spark, tables_dir).distinct(), out, ["agency_id", "local_date"])
    return store.read_current(spark, out, LANDED_PINGS).select(*LANDED_PINGS.names)


# ---------------------------------------------------------------- path building

def path_store(spark: SparkSession, tables_dir: str) -> str:
    """Where rebuilt paths are stored, partitioned by agency and local date."""
    return job_dir(spark, "path_store", tables_dir)


def build_paths(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Every keyed path of the whole lake (live ones included), not stored."""
    return _keyed_paths(spark, tables_dir, gap).select(*PATH_COLUMNS)


def batch_paths_rebuild(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                        output_dir: str | None = None) -> DataFrame:
    """Rebuilds every keyed path from the whole lake and stores it by agency and date.

    A rerun replaces its own output and never adds it twice. A late ping can move
    a path to another day; days that lose their last path that way are emptied.
    Returns the stored paths, read back.
    """
    out = output_dir or path_store(spark, tables_dir)
    store.overwrite_all(build_paths(spark, tables_dir, gap), out, ["agency_id", "local_date"])
    return store.read_store(spark, out, BUILT_PATHS).select(*PATH_COLUMNS)


def service_date_backfill(spark: SparkSession, tables_dir: str, service_date: str = "2026-03-07",
                          gap: int = GAP_SECONDS, output_dir: str | None = None) -> DataFrame:
    """Rebuilds the keyed paths of one service date from the whole lake.

    Pings of other dates still shape the paths that cross into it. Only that
    date's partitions of the path store are overwritten, also those of agencies
    that no longer have a path on it.
    """
    out = output_dir or path_store(spark, tables_dir)
    day = (P.collect_paths(P.keyed_points(_pings_for_day(spark, tables_dir, service_date, gap), gap))
           .filter(F.col("local_date") == F.lit(service_date).cast("date")).select(*PATH_COLUMNS))
    store.overwrite_slice(day, out, ["agency_id", "local_date"], f"agency_id=*/local_date={service_date}")
    return (store.read_store(spark, out, BUILT_PATHS)
            .filter(F.col("local_date") == F.lit(service_date).cast("date"))
            .select(*PATH_COLUMNS))


def build_paths_by_vehicle(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Per-vehicle paths: cut on a route change, a run change or a gap of `gap` s or more."""
    return P.collect_paths(P.vehicle_points(_pings(spark, tables_dir), gap)).select(*PATH_COLUMNS)


def live_paths_at(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
                  gap: int = GAP_SECONDS) -> DataFrame:
    """Each vehicle's per-vehicle path still live at `as_of`, from pings up to then.

    Only a vehicle's last path can be live, and it is live exactly when the
    vehicle's last ping is; so the vehicle's last path start is found with one
    aggregate instead of a ranking window.
    """
    pings = _pings(spark, tables_dir).filter(F.col("event_ts") <= F.timestamp_seconds(F.lit(as_of)))
    points = P.vehicle_points(pings, gap)
    last = (points.groupBy("agency_id", "vehicle_id")
            .agg(F.max(F.struct("ts", "route_id", "run_id", "path_start")).alias("_l"))
            .filter(F.col("_l.ts") + gap > as_of)
            .select("agency_id", "vehicle_id", F.col("_l.route_id").alias("_r"),
                    F.col("_l.run_id").alias("_u"), F.col("_l.path_start").alias("_s")))
    cond = [points.agency_id == last.agency_id, points.vehicle_id == last.vehicle_id,
            points.route_id == last._r, points.run_id.eqNullSafe(last._u), points.path_start == last._s]
    mine = points.join(last, cond, "left_semi")
    return P.collect_paths(mine).select(*PATH_COLUMNS)


def vehicle_layovers(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Layovers between consecutive per-vehicle paths, with routes and runs on both sides."""
    return P.layovers(P.vehicle_points(_pings(spark, tables_dir), gap))


def rebuilt_path_points(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per point of every keyed path, with its place in the path."""
    return P.path_points(P.keyed_points_detailed(_pings(spark, tables_dir), gap))


def path_stats(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Duration, points, longest inner silence and bounding box of every keyed path."""
    return P.summarize_paths(_pings(spark, tables_dir), gap)


def path_speed_profile(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Distance and speed between consecutive points of every keyed path, to find fixes that jump."""
    return P.path_steps(_pings(spark, tables_dir), gap)


def corridor_speeds(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS, cell_degrees: float = 0.01,
                    tz: str = SERVICE_TZ, accuracy: int = 10000) -> DataFrame:
    """Median speed of vehicles per local hour of day and grid cell, to find slow corridors.

    A step between two points counts for the place and hour of its first point. The median comes from a
    sketch of bounded size, which partial aggregation merges, so a busy cell is no burden to one task.
    """
    per = round(1 / cell_degrees)
    steps = P.path_steps(_pings(spark, tables_dir), gap)
    return (steps.groupBy("agency_id", local_hour(F.timestamp_seconds("from_ts"), tz).alias("local_hour"),
                          F.floor(F.col("from_lng") * per).cast("int").alias("cell_x"),
                          F.floor(F.col("from_lat") * per).cast("int").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.percentile_approx("speed_mps", 0.5, accuracy).alias("median_mps")))


def midnight_spanning_paths(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                            tz: str = SERVICE_TZ) -> DataFrame:
    """Keyed paths whose first and last points fall on different local dates."""
    s = P.keyed_extents(_pings(spark, tables_dir), gap, tz=tz)
    return (s.filter(F.col("end_date") != F.col("local_date"))
            .select(*G.PATH_KEY, "local_date", "end_date", "start_ts", "latest_ts", "n_points"))


def path_length_distribution(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Keyed paths per agency counted by size bucket: 1, 2, 3-9, 10-29, 30-99, 100+ points."""
    s = P.keyed_extents(_pings(spark, tables_dir), gap)
    n = F.col("n_points")
    bucket = (F.when(n == 1, "1").when(n == 2, "2").when(n < 10, "3-9")
              .when(n < 30, "10-29").when(n < 100, "30-99").otherwise("100+"))
    return (s.groupBy("agency_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("paths"), F.sum("n_points").alias("points")))


def path_duration_quantiles(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of keyed path duration per route and date.

    `percentile_approx` keeps a bounded sketch per group that merges map-side;
    with accuracy 10000 the rank error is at most 1/10000.
    """
    s = P.keyed_extents(_pings(spark, tables_dir), gap)
    q = F.percentile_approx(F.col("duration_s").cast("double"), [0.5, 0.9], accuracy)
    return (s.groupBy("agency_id", "route_id", "local_date")
            .agg(F.count(F.lit(1)).alias("paths"), q.alias("_q"))
            .select("agency_id", "route_id", "local_date", "paths",
                    F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s")))


def gap_threshold_sweep(spark: SparkSession, tables_dir: str, gaps=(300, 600, 900, 1800)) -> DataFrame:
    """Path counts per agency under several inactivity gaps, all in one pass.

    The pings are reduced once to small time cells; each gap's paths come
    from those cells (`keyed_extents_for_gaps`), the gap being a key column.
    """
    paths = P.keyed_extents_for_gaps(_pings(spark, tables_dir), gaps)
    return (paths.groupBy("agency_id", "gap_s")
            .agg(F.count(F.lit(1)).alias("paths"),
                 F.sum(F.when(F.col("n_points") == 1, 1).otherwise(0)).cast("long").alias("single_point_paths"),
                 (F.sum("n_points") / F.count(F.lit(1))).alias("mean_points"))
            .select("agency_id", F.col("gap_s").cast("int").alias("gap_s"), "paths",
                    "single_point_paths", "mean_points"))


def overlapping_paths(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                      bucket_seconds: int = 3600) -> DataFrame:
    """Pairs of one vehicle's keyed paths with different route or run that overlap in time.

    An interval join without comparing all pairs of a vehicle: each path is
    listed under every time bucket it spans, pairs are formed within
    (agency, vehicle, bucket), and a pair is kept only in the bucket where its
    overlap begins, so it appears once.
    """
    s = P.keyed_extents(_pings(spark, tables_dir), gap).select(*G.PATH_KEY, "start_ts", "latest_ts")
    spans = s.withColumn("_b", F.explode(F.sequence(
        F.floor(F.col("start_ts") / bucket_seconds), F.floor(F.col("latest_ts") / bucket_seconds))))
    a = spans.alias("a")
    b = spans.alias("b")
    a_first = (F.col("a.start_ts") < F.col("b.start_ts")) | (
        (F.col("a.start_ts") == F.col("b.start_ts")) & (
            (F.col("a.route_id") < F.col("b.route_id")) | (
                (F.col("a.route_id") == F.col("b.route_id")) & (
                    (F.col("a.run_id").isNull() & F.col("b.run_id").isNotNull())
                    | (F.col("a.run_id") < F.col("b.run_id"))))))
    differs = (F.col("a.route_id") != F.col("b.route_id")) | ~F.col("a.run_id").eqNullSafe(F.col("b.run_id"))
    overlap_start = F.greatest("a.start_ts", "b.start_ts")
    pairs = a.join(b, [F.col("a.agency_id") == F.col("b.agency_id"),
                       F.col("a.vehicle_id") == F.col("b.vehicle_id"),
                       F.col("a._b") == F.col("b._b")], "inner").filter(
        a_first & differs
        & (F.col("a.start_ts") <= F.col("b.latest_ts")) & (F.col("b.start_ts") <= F.col("a.latest_ts"))
        & (F.col("a._b") == F.floor(overlap_start / bucket_seconds)))
    return pairs.select(
        F.col("a.agency_id").alias("agency_id"), F.col("a.vehicle_id").alias("vehicle_id"),
        F.col("a.route_id").alias("a_route"), F.col("a.run_id").alias("a_run"),
        F.col("a.start_ts").alias("a_start"),
        F.col("b.route_id").alias("b_route"), F.col("b.run_id").alias("b_run"),
        F.col("b.start_ts").alias("b_start"),
        (F.least("a.latest_ts", "b.latest_ts") - overlap_start).alias("overlap_s"))


# ---------------------------------------------------------------- daily activity

def fleet_daily_summary(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                        tz: str = SERVICE_TZ) -> DataFrame:
    """Per agency and service day: raw and valid reports, vehicles, routes, paths, path time."""
    raw = (landed_pings(spark, tables_dir)
           .groupBy("agency_id", local_date("event_ts", tz).alias("service_date"))
           .agg(F.count(F.lit(1)).alias("raw_rows")))
    days = P.daily_rollup(P.path_days(_keyed(spark, tables_dir, gap), tz), ["agency_id"],
                          ["vehicle_id", "route_id"])
    return (raw.join(days, ["agency_id", "service_date"], "left")
            .select("agency_id", "service_date", "raw_rows",
                    F.coalesce("pings", F.lit(0)).cast("long").alias("valid_pings"),
                    F.coalesce("n_vehicle_id", F.lit(0)).cast("long").alias("vehicles"),
                    F.coalesce("n_route_id", F.lit(0)).cast("long").alias("routes"),
                    F.coalesce("paths", F.lit(0)).cast("long").alias("paths"),
                    F.coalesce("path_seconds", F.lit(0)).cast("long").alias("path_seconds")))


def route_daily_activity(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                         tz: str = SERVICE_TZ) -> DataFrame:
    """Per route and service day: vehicles, pings, paths, first and last report, catalog listing."""
    days = P.daily_rollup(P.path_days(_keyed(spark, tables_dir, gap), tz), ["agency_id", "route_id"],
                          ["vehicle_id"])
    listed = cat.current_catalog(route_responses(spark, tables_dir)).select(
        "agency_id", "route_id", F.lit(True).alias("_listed"))
    return (days.join(listed, ["agency_id", "route_id"], "left")
            .select("agency_id", "route_id", "service_date", F.col("n_vehicle_id").alias("vehicles"),
                    F.col("pings").cast("long").alias("pings"), F.col("paths").cast("long").alias("paths"),
                    "first_ts", "last_ts", F.coalesce("_listed", F.lit(False)).alias("on_catalog")))


def vehicle_daily_activity(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                           tz: str = SERVICE_TZ) -> DataFrame:
    """Per vehicle and service day: pings, routes, paths, seconds in service, first and last report."""
    days = P.daily_rollup(P.path_days(_keyed(spark, tables_dir, gap), tz), ["agency_id", "vehicle_id"],
                          ["route_id"])
    return days.select("agency_id", "vehicle_id", "service_date", F.col("pings").cast("long").alias("pings"),
                       F.col("n_route_id").alias("routes"), F.col("paths").cast("long").alias("paths"),
                       F.col("path_seconds").alias("service_seconds"), "first_ts", "last_ts")


def day_paths_on_catalog_routes(spark: SparkSession, tables_dir: str, agency_id: str = "cvt-bus",
                                service_date: str = "2026-03-08", as_of: int = DEFAULT_AS_OF,
                                gap: int = GAP_SECONDS, min_points: int = MIN_POINTS) -> DataFrame:
    """Where an agency's vehicles went on one service day.

    Completed keyed paths dated that day, on routes of the agency's current
    catalog, with at least `min_points` points. The agency filter and a lower
    time bound (local midnight minus the gap) reach the Parquet scan; the date
    itself is only known once paths are built.
    """
    pings = _pings_for_day(spark, tables_dir, service_date, gap).filter(F.col("agency_id") == agency_id)
    paths = P.collect_paths(P.keyed_points(pings, gap))
    listed = cat.current_catalog(route_responses(spark, tables_dir)).filter(
        F.col("agency_id") == agency_id).select("agency_id", "route_id")
    return (P.completed(paths, as_of, gap)
            .filter((F.col("local_date") == F.lit(service_date).cast("date"))
                    & (F.col("n_points") >= min_points))
            .join(listed, ["agency_id", "route_id"], "left_semi")
            .select(*PATH_COLUMNS))


# ---------------------------------------------------------------- counts and monitoring

def ping_grid_density(spark: SparkSession, tables_dir: str, cell_degrees: float = 0.01) -> DataFrame:
    """Valid pings and vehicles per agency, UTC hour and grid cell."""
    per = round(1 / cell_degrees)
    pings = G.dedup_pings(_pings(spark, tables_dir))
    return (pings.groupBy("agency_id", hour_start("event_ts").alias("hour"),
                          F.floor(F.col("longitude") * per).cast("int").alias("cell_x"),
                          F.floor(F.col("latitude") * per).cast("int").alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("vehicle_id").alias("vehicles")))


def route_hourly_load(spark: SparkSession, tables_dir: str, tz: str = SERVICE_TZ) -> DataFrame:
    """Vehicles and valid pings per route and UTC hour, with the local hour."""
    pings = G.dedup_pings(_pings(spark, tables_dir))
    return (pings.groupBy("agency_id", "route_id", hour_start("event_ts").alias("hour_start"))
            .agg(F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("pings"))
            .select("agency_id", "route_id", "hour_start", local_hour("hour_start", tz).alias("local_hour"),
                    "vehicles", "pings"))


def report_age_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate report-age percentiles per agency and poll hour, over all landed rows."""
    q = F.percentile_approx("seconds_since_report", [0.5, 0.9, 0.99], accuracy)
    return (landed_pings(spark, tables_dir)
            .groupBy("agency_id", hour_start(F.timestamp_seconds("file_epoch")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("agency_id", "hour", "rows", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_vehicles_route_day(spark: SparkSession, tables_dir: str, lg_k: int = 14,
                                       tz: str = SERVICE_TZ) -> DataFrame:
    """Estimated distinct vehicles per route and service day, from mergeable HLL sketches.

    Sketches combine map-side and their size is fixed by `lg_k`, whatever the
    number of vehicles; small counts are kept exactly by the sketch's list mode.
    """
    valid = landed_pings(spark, tables_dir).filter(valid_fix())
    return (valid.groupBy("agency_id", "route_id", local_date("event_ts", tz).alias("service_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("double").alias("vehicles_est")))


def top_routes_by_vehicles(spark: SparkSession, tables_dir: str, k: int = 5, tz: str = SERVICE_TZ) -> DataFrame:
    """Each agency's `k` busiest routes per service day by distinct vehicles, then pings."""
    valid = landed_pings(spark, tables_dir).filter(valid_fix())
    counts = (valid.groupBy("agency_id", "route_id", local_date("event_ts", tz).alias("service_date"))
              .agg(F.count_distinct("id").alias("vehicles"), F.count(F.lit(1)).alias("pings")))
    ranked = G.rank_top(counts, ["agency_id", "service_date"],
                        [F.col("vehicles").desc(), F.col("pings").desc(), F.col("route_id").asc()], k)
    return ranked.select("agency_id", "service_date", F.col("rank").cast("int").alias("rank"),
                         "route_id", "vehicles", "pings")


def service_date_crosscheck(spark: SparkSession, tables_dir: str, tz: str = SERVICE_TZ) -> DataFrame:
    """Rows per poll-date directory and Pacific service date, to find misfiled days."""
    return (landed_pings(spark, tables_dir)
            .groupBy("agency_id", F.to_date("local_date").alias("local_date"),
                     local_date("event_ts", tz).alias("service_date"))
            .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("id").alias("vehicles")))


def feed_quality_report(spark: SparkSession, tables_dir: str, stale_seconds: int = 600) -> DataFrame:
    """Lake dirt per agency and poll hour: repeats, bad fixes, missing runs, twins, stale reports.

    Three aggregation levels (distinct rows, distinct positions per report,
    reports) run on one shuffle: the rows are partitioned once by report and
    every later grouping contains that partitioning.
    """
    landed = landed_pings(spark, tables_dir).withColumn(
        "hour", hour_start(F.timestamp_seconds("file_epoch")))
    report = ["agency_id", "hour", "id", "route_id", "run_id", "event_ts"]
    parted = partition_by(landed, ["agency_id", "hour", "id", "route_id", "event_ts"])
    cols = [c for c in landed.columns]
    distinct_rows = parted.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    good = valid_fix()
    positions = (distinct_rows.groupBy(*report, "longitude", "latitude")
                 .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct"),
                      F.sum(F.when(F.col("seconds_since_report") > stale_seconds, F.col("_n"))
                            .otherwise(0)).alias("_stale"))
                 .withColumn("_good", good))
    reports = (positions.groupBy(*report)
               .agg(F.sum("_n").alias("_n"), F.sum("_distinct").alias("_distinct"),
                    F.sum(F.when(~F.col("_good"), F.col("_n")).otherwise(0)).alias("_bad"),
                    F.sum(F.when(F.col("_good"), 1).otherwise(0)).alias("_good_positions"),
                    F.sum("_stale").alias("_stale")))
    return (reports.groupBy("agency_id", "hour")
            .agg(F.sum("_n").alias("rows"),
                 F.sum(F.col("_n") - F.col("_distinct")).alias("exact_repeats"),
                 (F.sum("_n") - F.count(F.lit(1))).alias("repeated_reports"),
                 F.sum("_bad").alias("bad_fixes"),
                 F.sum(F.when(F.col("run_id").isNull(), F.col("_n")).otherwise(0)).alias("null_runs"),
                 F.sum(F.when(F.col("_good_positions") >= 2, 1).otherwise(0)).alias("conflicts"),
                 F.sum("_stale").alias("stale"))
            .select("agency_id", "hour", *[F.col(c).cast("long").alias(c) for c in (
                "rows", "exact_repeats", "repeated_reports", "bad_fixes", "null_runs", "conflicts", "stale")]))


def catalog_coverage(spark: SparkSession, tables_dir: str, agencies=("cvt-bus", "cvt-rail")) -> DataFrame:
    """Current catalog routes against routes served in the lake, both ways."""
    listed = cat.current_catalog(route_responses(spark, tables_dir)).filter(
        F.col("agency_id").isin(*agencies)).select("agency_id", "route_id", "name", F.lit(True).alias("_listed"))
    valid = landed_pings(spark, tables_dir).filter(valid_fix() & F.col("agency_id").isin(*agencies))
    served = (valid.groupBy("agency_id", "route_id")
              .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("id").alias("vehicles")))
    return (served.join(listed, ["agency_id", "route_id"], "full_outer")
            .select("agency_id", "route_id", F.coalesce("_listed", F.lit(False)).alias("in_catalog"), "name",
                    F.coalesce("pings", F.lit(0)).cast("long").alias("pings"),
                    F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles")))
