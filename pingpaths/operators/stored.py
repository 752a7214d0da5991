"""Operators over stored paths: cleaning, rendering, compaction and repair.

Stored rows can repeat (a path stored twice), carry points with a zero axis and
be one or two points long. Rendering drops zero points and keeps paths with
enough clean points. Compaction and repair pool points per path key and build
paths again with the keyed gap rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingpaths.config import GAP_SECONDS, MIN_POINTS, NO_RUN, SERVICE_TZ
from pingpaths.functions import geojson as J
from pingpaths.functions.columns import local_date_of_epoch
from pingpaths.operators.pings import PATH_KEY
from pingpaths.operators.segments import cell_starts, mark_keyed, partition_columns, partition_for_segments


def distinct_paths(stored: DataFrame) -> DataFrame:
    """Stored rows with identical copies removed, in the engine's naming."""
    return stored.dropDuplicates().withColumnRenamed("id", "vehicle_id")


def with_identity(paths: DataFrame) -> DataFrame:
    """Adds `start_ts` (first coordinate's time) and `n_points`."""
    return paths.withColumn("start_ts", F.try_element_at("coordinates", F.lit(1))["ts"]).withColumn(
        "n_points", F.size("coordinates").cast("long"))


def renderable(paths: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Paths with at least `min_points` clean points, each rendered as a Feature.

    Adds `clean` (the kept points), `first_ts`, `n_clean` and `feature`.
    """
    out = paths.withColumn("clean", J.clean_coordinates("coordinates"))
    out = out.filter(F.size("clean") >= min_points)
    return out.withColumn("first_ts", F.col("clean")[0]["ts"].cast("long")).withColumn(
        "n_clean", F.size("clean").cast("long")).withColumn(
        "feature", J.feature("clean", "vehicle_id", "agency_id", "local_date", "route_id",
                             F.coalesce(F.col("run_id"), F.lit(NO_RUN))))


def stored_points(paths: DataFrame, drop_zero: bool = True) -> DataFrame:
    """One row per stored point: path key, ts, lng, lat."""
    pts = paths.select(*PATH_KEY, F.explode("coordinates").alias("p")).select(
        *PATH_KEY, F.col("p.ts").alias("ts"), F.col("p.lng").alias("longitude"),
        F.col("p.lat").alias("latitude"))
    if drop_zero:
        pts = pts.filter((F.col("longitude") != 0) & (F.col("latitude") != 0))
    return pts


def pooled_points(points: DataFrame, winner: list[str], extra: list[str] = (), gap: int = GAP_SECONDS) -> DataFrame:
    """One point per path key and second, the smallest `winner` struct winning.

    `points` needs PATH_KEY, ts, longitude, latitude and the `winner` columns.
    The result is partitioned by key and `gap`-second cell for `rebuild`.
    """
    parted = partition_for_segments(points, PATH_KEY, "ts", gap)
    extra_cols = partition_columns(PATH_KEY)
    fields = list(winner) + [c for c in ("longitude", "latitude") if c not in winner] + list(extra)
    return (parted.groupBy(*PATH_KEY, *extra_cols, "ts")
            .agg(F.min(F.struct(*fields)).alias("_w"))
            .select(*PATH_KEY, *extra_cols, "ts", *[F.col(f"_w.{c}").alias(c) for c in fields]))


def rebuild(points: DataFrame, gap: int = GAP_SECONDS, extra_aggs=(), tz: str = SERVICE_TZ) -> DataFrame:
    """Keyed paths over pooled points (see `pooled_points`, built with the same `gap`)."""
    marked = mark_keyed(points, cell_starts(points, PATH_KEY, "ts", gap), PATH_KEY)
    paths = marked.groupBy(*PATH_KEY, "path_start").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("ts").alias("latest_ts"),
        F.sort_array(F.collect_list(F.struct("ts", "longitude", "latitude"))).alias("_pts"), *extra_aggs)
    coords = F.transform("_pts", lambda p: F.struct(
        p["longitude"].alias("lng"), p["latitude"].alias("lat"), F.lit(0.0).alias("alt"), p["ts"].alias("ts")))
    return paths.withColumn("coordinates", coords).withColumn(
        "local_date", local_date_of_epoch("path_start", tz)).withColumnRenamed(
        "path_start", "start_ts").drop("_pts")
