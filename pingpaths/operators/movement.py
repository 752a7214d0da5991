"""How vehicles move between places: positions at full minutes, headways and travel times.

A place is a grid cell, `cell_degrees` wide on both axes. All rows are split by key and time, so neither a busy
route nor a vehicle that never pauses is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingpaths.config import BUCKET_SECONDS, GAP_SECONDS, SERVICE_TZ, checkpointed
from pingpaths.functions.columns import epoch_seconds, local_hour
from pingpaths.operators.pings import PATH_KEY, VEHICLE_KEY, prepared_pings
from pingpaths.operators.segments import (
    mark_segments, partition_by, partition_columns, partition_for_segments, partitions_for_input)

CELL_DEGREES = 0.01
DAY_SECONDS = 86400
# Seconds that no two rows are apart, for sequences that only end with their key.
NO_GAP = 2 ** 60
PASSAGE = ["agency_id", "route_id", "from_x", "from_y", "to_x", "to_y"]


def grid(degrees, cell_degrees: float = CELL_DEGREES) -> Column:
    """Number of the grid cell that holds a longitude or latitude."""
    return F.floor(F.col(degrees) * round(1 / cell_degrees)).cast("int")


def minute_positions(pings: DataFrame, gap: int = GAP_SECONDS, period: int = 60) -> DataFrame:
    """Where each vehicle is at every full minute between pings at most `gap` seconds apart.

    A vehicle has one ping a second: the earliest poll's, then the smallest position, route and run. Between two
    pings it moves on a straight line in degrees, still on the route and run of the first.
    """
    pings = partition_for_segments(pings.withColumn("ts", epoch_seconds("event_ts")), VEHICLE_KEY, "ts")
    fields = ["longitude", "latitude", "route_id", "run_id"]
    single = (pings.groupBy(*VEHICLE_KEY, *partition_columns(VEHICLE_KEY), "ts")
              .agg(F.min(F.struct("file_epoch", *fields)).alias("_w"))
              .select(*VEHICLE_KEY, *partition_columns(VEHICLE_KEY), "ts", *[f"_w.{c}" for c in fields]))
    steps = mark_segments(single, VEHICLE_KEY, "ts", gap, order_cols=fields)
    first = F.when(F.col("is_start"), F.ceil(F.col("ts") / period)).otherwise(F.floor(F.col("prev_ts") / period) + 1)
    last = F.floor(F.col("ts") / period)
    frames = steps.withColumn("_frame", F.explode(F.when(first <= last, F.sequence(first, last)))).withColumn(
        "_frame", F.col("_frame") * period)
    here = F.col("_frame") == F.col("ts")
    share = (F.col("_frame") - F.col("prev_ts")) / (F.col("ts") - F.col("prev_ts"))
    between = lambda c: F.when(here, F.col(c)).otherwise(F.col(f"prev_{c}") + share * (F.col(c) - F.col(f"prev_{c}")))
    before = lambda c: F.when(here, F.col(c)).otherwise(F.col(f"prev_{c}"))
    return frames.select(
        *VEHICLE_KEY, F.timestamp_seconds("_frame").alias("frame_ts"), before("route_id").alias("route_id"),
        before("run_id").alias("run_id"), between("longitude").alias("longitude"), between("latitude").alias("latitude"))


def passages(pings: DataFrame, gap: int = GAP_SECONDS, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Each step of a keyed path from one cell into another, at the time of its second point."""
    steps = mark_segments(prepared_pings(pings, PATH_KEY), PATH_KEY, "ts", gap, order_cols=["longitude", "latitude"])
    cells = {"from_x": grid("prev_longitude", cell_degrees), "from_y": grid("prev_latitude", cell_degrees),
             "to_x": grid("longitude", cell_degrees), "to_y": grid("latitude", cell_degrees)}
    return (steps.filter(~F.col("is_start")).withColumns(cells).filter("from_x <> to_x OR from_y <> to_y")
            .select(*PASSAGE, "ts", "vehicle_id"))


def headways(pings: DataFrame, gap: int = GAP_SECONDS, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Seconds from one vehicle of a route to the next one that takes the same step between two cells.

    Of several steps in a row by one vehicle only the first counts. A step counts exactly when it begins a
    segment that ends where the vehicle changes, so long-served places are split by day as paths are by hour.
    """
    def in_order(steps: DataFrame) -> DataFrame:
        parted = partition_for_segments(steps, PASSAGE, "ts", DAY_SECONDS)
        rows = parted.dropDuplicates([*PASSAGE, *partition_columns(PASSAGE), "ts", "vehicle_id"])
        return mark_segments(rows, PASSAGE, "ts", NO_GAP, order_cols=["vehicle_id"], break_on_change=True)

    counted = in_order(checkpointed(passages(pings, gap, cell_degrees))).filter("is_start")
    return (in_order(counted.select(*PASSAGE, "ts", "vehicle_id")).filter("prev_ts IS NOT NULL")
            .select(*PASSAGE, F.col("ts").alias("passed_ts"), "vehicle_id",
                    F.col("prev_vehicle_id").alias("previous_vehicle_id"),
                    (F.col("ts") - F.col("prev_ts")).alias("headway_s")))


def rides(pings: DataFrame, gap: int = GAP_SECONDS, cell_degrees: float = CELL_DEGREES,
          bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every ride: two points of a keyed path in different cells, with no point in either cell between them.

    A ride leaves a cell at its last point there and may end until the path is back in that cell. These spans are
    listed under the time buckets they cover and meet the arrivals of each bucket. The spans of one cell never
    overlap, so an arrival meets at most one for each cell of the path, and those that began in its bucket.
    """
    tasks = partitions_for_input(pings)
    marked = mark_segments(prepared_pings(pings, PATH_KEY), PATH_KEY, "ts", gap)
    points = checkpointed(marked.select(
        F.struct(*PATH_KEY, "path_start").alias("path"), "ts", F.when(~F.col("is_start"), F.col("prev_ts")).alias("prev_ts"),
        grid("longitude", cell_degrees).alias("x"), grid("latitude", cell_degrees).alias("y")))
    ends = points.groupBy("path").agg(F.max("ts").alias("end_ts"))
    in_cell = Window.partitionBy("path", "x", "y").orderBy("ts")
    points = partition_by(points, ["path", "x", "y"], tasks).withColumns({
        "back_ts": F.lead("ts").over(in_cell), "before_back_ts": F.lead("prev_ts").over(in_cell),
        "since_ts": F.lag("ts").over(in_cell)})
    bucket = lambda ts: F.floor(ts / bucket_seconds)
    leaving = (points.filter("back_ts IS NULL OR before_back_ts <> ts").join(ends, "path")
               .withColumn("until_ts", F.coalesce("back_ts", F.col("end_ts") + 1))
               .select("path", F.col("x").alias("from_x"), F.col("y").alias("from_y"), F.col("ts").alias("left_ts"), "until_ts",
                       F.explode(F.sequence(bucket(F.col("ts")), bucket(F.col("until_ts") - 1))).alias("bucket")))
    arriving = (points.filter("since_ts IS NULL OR prev_ts <> since_ts")
                .select("path", F.col("x").alias("to_x"), F.col("y").alias("to_y"), F.col("ts").alias("came_ts"), "since_ts",
                        bucket(F.col("ts")).alias("bucket")))
    place = ["path", "bucket"]
    met = partition_by(leaving, place, tasks).join(partition_by(arriving, place, tasks), place).filter(
        "came_ts > left_ts AND came_ts < until_ts AND (since_ts IS NULL OR since_ts < left_ts)")
    return met.select("path.*", *PASSAGE[2:], "left_ts", "came_ts")


def travel_times(pings: DataFrame, gap: int = GAP_SECONDS, cell_degrees: float = CELL_DEGREES,
                 tz: str = SERVICE_TZ) -> DataFrame:
    """Rides and their exact median duration per route, local hour of departure and pair of cells.

    Rides are first counted by duration, which combines before the shuffle; a median then weighs few values.
    """
    key = ["agency_id", "route_id", "local_hour", *PASSAGE[2:]]
    counts = (rides(pings, gap, cell_degrees)
              .withColumns({"local_hour": local_hour(F.timestamp_seconds("left_ts"), tz),
                            "seconds": F.col("came_ts") - F.col("left_ts")})
              .groupBy(*key, "seconds").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy(*key).agg(F.sum("n").alias("rides"), F.percentile("seconds", 0.5, F.col("n")).alias("median_s"))
