"""Building paths from pings.

Two rules exist:

* **Keyed rule** (the default). Per path key, in time order, a ping more than
  `gap` seconds after the previous one starts a new path; exactly `gap`
  seconds joins. Overlapping paths of one vehicle are possible when its run or
  route flickers.
* **Per-vehicle rule.** One timeline per vehicle, ordered by time, route and
  run; a route change, a run change or a gap of `gap` seconds or more starts a
  new path.

Both assign each deduplicated ping the start time of its path with
`mark_segments`, then aggregate per path. A path keeps the Pacific date of its
first point and is never cut at midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingpaths.config import BUCKET_SECONDS, GAP_SECONDS, SERVICE_TZ
from pingpaths.functions.columns import epoch_seconds, great_circle_m, local_date, local_date_of_epoch
from pingpaths.operators.pings import PATH_KEY, VEHICLE_KEY, prepared_pings
from pingpaths.operators.segments import cell_starts, mark_keyed, mark_segments, partition_by, partition_columns


def keyed_points(pings: DataFrame, gap: int = GAP_SECONDS, prefer: str = "file_epoch") -> DataFrame:
    """Deduplicated pings with `path_start` under the keyed rule.

    Path starts come from per-cell aggregates of the raw pings
    (`segments.cell_starts`); the pings are partitioned and deduplicated by
    the same cells and joined to them, with no row-level sort.
    """
    prepared = prepared_pings(pings, PATH_KEY, prefer, bucket_seconds=gap)
    starts = cell_starts(pings.withColumn("ts", epoch_seconds("event_ts")), PATH_KEY, "ts", gap)
    return mark_keyed(prepared, starts, PATH_KEY)


def keyed_points_detailed(pings: DataFrame, gap: int = GAP_SECONDS, prefer: str = "file_epoch",
                          bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Like `keyed_points`, plus `pos`, `prev_ts` and `is_start` for each ping."""
    prepared = prepared_pings(pings, PATH_KEY, prefer, bucket_seconds)
    return mark_segments(prepared, PATH_KEY, "ts", gap)


def vehicle_points(pings: DataFrame, gap: int = GAP_SECONDS, prefer: str = "file_epoch",
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Deduplicated pings with `path_start` under the per-vehicle rule."""
    prepared = prepared_pings(pings, VEHICLE_KEY, prefer, bucket_seconds)
    return mark_segments(prepared, VEHICLE_KEY, "ts", gap, order_cols=["route_id", "run_id"],
                         break_on_change=True, inclusive=True)


def path_steps(pings: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """One row per pair of consecutive points of each keyed path, with distance and speed.

    Every second has one point, so carrying the position along with the time order does not change it.
    """
    marked = mark_segments(prepared_pings(pings, PATH_KEY), PATH_KEY, "ts", gap, order_cols=["longitude", "latitude"])
    metres = great_circle_m("from_lng", "from_lat", "to_lng", "to_lat")
    return (marked.filter(~F.col("is_start"))
            .select(*PATH_KEY, F.col("path_start").alias("start_ts"), F.col("prev_ts").alias("from_ts"),
                    F.col("ts").alias("to_ts"), F.col("prev_longitude").alias("from_lng"),
                    F.col("prev_latitude").alias("from_lat"), F.col("longitude").alias("to_lng"),
                    F.col("latitude").alias("to_lat"))
            .withColumn("distance_m", metres)
            .withColumn("speed_mps", F.col("distance_m") / (F.col("to_ts") - F.col("from_ts"))))


def path_points(points: DataFrame, tz: str = SERVICE_TZ) -> DataFrame:
    """One row per point of each path, with its 0-based place in time order.

    The place comes from `mark_segments`, so even an endless path is numbered
    across many tasks and never gathered in one.
    """
    return points.select(
        *PATH_KEY, local_date_of_epoch("path_start", tz).alias("local_date"),
        F.col("path_start").alias("start_ts"), "pos",
        "ts", F.col("longitude").alias("lng"), F.col("latitude").alias("lat"))


def collect_paths(points: DataFrame, tz: str = SERVICE_TZ) -> DataFrame:
    """One row per path with its coordinates in time order (`alt` is 0).

    `collect_list` is combined map-side per task, so each path's points are
    shuffled as partial lists; only one path's own points meet in one row.
    """
    paths = points.groupBy(*PATH_KEY, "path_start").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.max("ts").alias("latest_ts"),
        F.sort_array(F.collect_list(F.struct("ts", "longitude", "latitude"))).alias("_pts"),
    )
    coords = F.transform("_pts", lambda p: F.struct(
        p["longitude"].alias("lng"), p["latitude"].alias("lat"),
        F.lit(0.0).alias("alt"), p["ts"].alias("ts")))
    return paths.select(
        *PATH_KEY, local_date_of_epoch("path_start", tz).alias("local_date"),
        F.col("path_start").alias("start_ts"), "latest_ts", "n_points", coords.alias("coordinates"))


def second_cells(pings: DataFrame, width: int, keys=PATH_KEY) -> DataFrame:
    """Distinct ping seconds per key reduced to cells of `width` seconds: first, last, count.

    Rows are partitioned by key and cell, which serves both steps and splits a busy route or vehicle.
    """
    seconds = pings.select(*keys, epoch_seconds("event_ts").alias("ts")).withColumn("_cell", F.floor(F.col("ts") / width))
    return partition_by(seconds, [*keys, "_cell"]).distinct().groupBy(*keys, "_cell").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"))


def cells_to_extents(cells: DataFrame, gap, keys=PATH_KEY, tz: str = SERVICE_TZ) -> DataFrame:
    """Keyed paths from cells at most `gap` seconds wide (see `keyed_extents`)."""
    width = F.col(gap) if isinstance(gap, str) else F.lit(gap)
    cells = partition_by(cells, keys)
    w = Window.partitionBy(*keys).orderBy("_cell")
    prev_last = F.lag("_last").over(w)
    breaks = (prev_last.isNull() | (F.col("_first") - prev_last > width)).cast("int")
    cells = cells.withColumn("_path", F.sum(breaks).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    paths = cells.groupBy(*keys, "_path").agg(
        F.min("_first").alias("start_ts"), F.max("_last").alias("latest_ts"), F.sum("_n").alias("n_points"))
    return paths.select(
        *keys, local_date_of_epoch("start_ts", tz).alias("local_date"),
        local_date_of_epoch("latest_ts", tz).alias("end_date"), "start_ts", "latest_ts",
        (F.col("latest_ts") - F.col("start_ts")).alias("duration_s"), "n_points")


def keyed_extents(pings: DataFrame, gap: int = GAP_SECONDS, keys=PATH_KEY, tz: str = SERVICE_TZ) -> DataFrame:
    """Start, end and point count of every keyed path, from per-cell aggregates alone.

    Pings are reduced to distinct (key, second), then to cells of `gap`
    seconds (first, last, count). Within a cell no gap can exceed `gap`, so
    paths break only between cells; a running count of breaks over a key's
    cells numbers its paths, and a path's figures are sums over its cells.
    No ping row is sorted or joined back, and the window runs over cells.
    """
    return cells_to_extents(second_cells(pings, gap, keys), gap, keys, tz)


def keyed_extents_for_gaps(pings: DataFrame, gaps, keys=PATH_KEY, tz: str = SERVICE_TZ) -> DataFrame:
    """`keyed_extents` for several gaps at once, with a `gap_s` column.

    Pings are reduced once to cells of the gaps' greatest common divisor; each
    gap's cells are unions of those, so only cells, not pings, are repeated
    per gap.
    """
    import math
    gaps = [int(g) for g in gaps]
    base = math.gcd(*gaps)
    fine = second_cells(pings, base, keys)
    swept = fine.withColumn("gap_s", F.explode(F.array(*[F.lit(g) for g in gaps])))
    cells = swept.groupBy("gap_s", *keys, F.floor(F.col("_cell") * base / F.col("gap_s")).alias("_cell")).agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_n").alias("_n"))
    return cells_to_extents(cells, "gap_s", ["gap_s", *keys], tz)


def path_extents(points: DataFrame, tz: str = SERVICE_TZ) -> DataFrame:
    """One row per path: start, end, duration, points and dates of its ends."""
    return points.groupBy(*PATH_KEY, "path_start").agg(
        F.max("ts").alias("latest_ts"), F.count(F.lit(1)).alias("n_points"),
    ).select(
        *PATH_KEY, local_date_of_epoch("path_start", tz).alias("local_date"),
        local_date_of_epoch("latest_ts", tz).alias("end_date"),
        F.col("path_start").alias("start_ts"), "latest_ts",
        (F.col("latest_ts") - F.col("path_start")).alias("duration_s"), "n_points")


def summarize_paths(pings: DataFrame, gap: int = GAP_SECONDS, tz: str = SERVICE_TZ) -> DataFrame:
    """One row per keyed path with its extent and shape, without gathering its points.

    Points are reduced to cells of `gap` seconds where they were deduplicated. Paths break only between
    cells, so a path's figures come from its cells, and the pings are read and shuffled once.
    """
    cell = partition_columns(PATH_KEY)
    silence = F.col("ts") - F.lag("ts").over(Window.partitionBy(*cell).orderBy("ts"))
    box = {"min_lng": F.min("longitude"), "max_lng": F.max("longitude"),
           "min_lat": F.min("latitude"), "max_lat": F.max("latitude")}
    cells = (prepared_pings(pings, PATH_KEY, bucket_seconds=gap).withColumn("_silence", silence)
             .groupBy(*PATH_KEY, *cell)
             .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"),
                  F.max("_silence").alias("_silence"), *[c.alias(name) for name, c in box.items()]))
    along = Window.partitionBy(*PATH_KEY).orderBy(cell[-1])
    cells = cells.withColumn("_wait", F.col("_first") - F.lag("_last").over(along))
    joins = F.coalesce(F.col("_wait") <= gap, F.lit(False))
    cells = cells.withColumns({
        "_path": F.sum((~joins).cast("int")).over(along.rowsBetween(Window.unboundedPreceding, 0)),
        "_silence": F.greatest("_silence", F.when(joins, F.col("_wait")))})
    paths = cells.groupBy(*PATH_KEY, "_path").agg(
        F.min("_first").alias("start_ts"), F.max("_last").alias("latest_ts"), F.sum("_n").alias("n_points"),
        F.coalesce(F.max("_silence"), F.lit(0)).cast("long").alias("max_gap_s"),
        *[(F.min if name.startswith("min") else F.max)(name).alias(name) for name in box])
    return paths.select(
        *PATH_KEY, local_date_of_epoch("start_ts", tz).alias("local_date"), "start_ts", "latest_ts",
        (F.col("latest_ts") - F.col("start_ts")).alias("duration_s"), "n_points", "max_gap_s", *box)


def path_days(points: DataFrame, tz: str = SERVICE_TZ) -> DataFrame:
    """One row per path and service day it touches, knowing its whole path.

    Daily reports need both ping counts by day and path counts by the path's
    own date. Both come from this one small table: rows per path and day, with
    the path's last time (a window over the few days one path spans) and date.
    """
    day = local_date("event_ts", tz)
    rows = points.groupBy(*PATH_KEY, "path_start", day.alias("service_date")).agg(
        F.count(F.lit(1)).alias("pings"), F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"), F.max("ts").alias("_max_ts"))
    whole = Window.partitionBy(*PATH_KEY, "path_start")
    return (rows.withColumn("path_latest", F.max("_max_ts").over(whole))
            .withColumn("path_date", local_date_of_epoch("path_start", tz)).drop("_max_ts"))


def daily_rollup(days: DataFrame, by: list[str], distinct: list[str]) -> DataFrame:
    """Per `by` and service day: pings, first and last report, distinct counts, and the
    paths dated that day with their total duration."""
    first_day = F.col("service_date") == F.col("path_date")
    return days.groupBy(*by, "service_date").agg(
        F.sum("pings").alias("pings"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *[F.count_distinct(c).alias(f"n_{c}") for c in distinct],
        F.count(F.when(first_day, 1)).alias("paths"),
        F.sum(F.when(first_day, F.col("path_latest") - F.col("path_start")).otherwise(0)).cast("long")
        .alias("path_seconds"))


def completed(paths: DataFrame, as_of: int, gap: int = GAP_SECONDS) -> DataFrame:
    """Paths no longer live at `as_of`: their last point is `gap` or more seconds old."""
    return paths.filter(F.col("latest_ts") + gap <= as_of)


def live(paths: DataFrame, as_of: int, gap: int = GAP_SECONDS) -> DataFrame:
    """Paths still live at `as_of`: last point less than `gap` seconds old."""
    return paths.filter(F.col("latest_ts") + gap > as_of)


def layovers(points: DataFrame) -> DataFrame:
    """Pauses between a vehicle's consecutive paths under the per-vehicle rule.

    Every path start that has a previous ping marks one: the previous ping ends
    the earlier path. No second pass over the paths is needed.
    """
    return points.filter(F.col("is_start") & F.col("prev_ts").isNotNull()).select(
        "agency_id", "vehicle_id", F.col("prev_ts").alias("end_ts"), F.col("ts").alias("next_start_ts"),
        (F.col("ts") - F.col("prev_ts")).alias("layover_s"),
        F.col("prev_route_id").alias("from_route"), F.col("prev_run_id").alias("from_run"),
        F.col("route_id").alias("to_route"), F.col("run_id").alias("to_run"))
