"""Map files: one for every selection of stored paths, and those per route kept up to date with the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingpaths.config import GAP_SECONDS, MIN_POINTS, checkpointed, job_dir
from pingpaths.functions import geojson as J
from pingpaths.functions.columns import run_label
from pingpaths.operators import paths as P
from pingpaths.operators import pings as G
from pingpaths.operators.stored import distinct_paths
from pingpaths.sources import store
from pingpaths.sources.tables import landed_pings, stored_paths

FILE = ["agency_id", "local_date", "route_id"]


def changed_files(pings: DataFrame, since: int, gap: int = GAP_SECONDS, min_points: int = MIN_POINTS) -> DataFrame:
    """The files whose paths differ with and without the pings that landed from `since` on.

    A ping that landed earlier wins its second over later ones, so new pings only add points. A path is
    therefore unchanged exactly when its key, first and last time and number of points are, and no
    coordinates need to be compared. Only routes with new pings are looked at.
    """
    fresh = pings.filter(F.col("file_epoch") >= since).select("agency_id", "route_id").distinct()
    pings = pings.join(fresh, ["agency_id", "route_id"], "left_semi")

    def drawn(rows: DataFrame, sign: int) -> DataFrame:
        return P.keyed_extents(rows, gap).filter(F.col("n_points") >= min_points).withColumn("sign", F.lit(sign))

    both = drawn(pings, 1).unionByName(drawn(pings.filter(F.col("file_epoch") < since), -1))
    return (both.groupBy(*FILE, "vehicle_id", run_label().alias("run"), "start_ts", "latest_ts", "n_points")
            .agg(F.sum("sign").alias("sign")).filter("sign <> 0").select(*FILE).distinct())


def map_files_refresh(spark: SparkSession, tables_dir: str, since: int = 1773000000, gap: int = GAP_SECONDS,
                      min_points: int = MIN_POINTS, output_dir: str | None = None) -> DataFrame:
    """Publishes anew the map files that change through pings landed from `since` (epoch seconds) on.

    A file that has lost all its paths is published without features. Returns one row per published file.
    """
    pings = G.lake_pings(landed_pings(spark, tables_dir))
    changed = checkpointed(changed_files(pings, since, gap, min_points))
    on_routes = pings.join(changed.select("agency_id", "route_id").distinct(), ["agency_id", "route_id"], "left_semi")
    paths = (P.collect_paths(P.keyed_points(on_routes, gap)).filter(F.col("n_points") >= min_points)
             .join(changed, FILE, "left_semi"))
    item = F.struct("vehicle_id", "start_ts", run_label().alias("run"),
                    J.feature("coordinates", "vehicle_id", "agency_id", "local_date", "route_id", run_label())
                    .alias("feature"))
    collections = paths.groupBy(*FILE).agg(F.sort_array(F.collect_list(item)).alias("items"))
    files = checkpointed(changed.join(collections, FILE, "left").select(
        F.concat(F.concat_ws("_", "agency_id", F.col("local_date").cast("string"), F.lit("ALL"), "route_id"),
                 F.lit(".geojson")).alias("file_name"), *FILE,
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("feature_count"),
        J.feature_collection(F.transform("items", lambda p: p["feature"])).alias("geojson")))
    out = output_dir or job_dir(spark, "map_files", tables_dir)
    store.publish_files(files.select("file_name", F.lit(0).alias("seq"), F.col("geojson").alias("line")),
                        out, "file_name", "seq", "line")
    return files


def selection_map_files(spark: SparkSession, tables_dir: str, min_points: int = MIN_POINTS,
                        output_dir: str | None = None) -> DataFrame:
    """Publishes the map file of every selection: one vehicle or all, on one route or all, per agency and date.

    Each path is rendered once and then grouped by all four kinds of selection. A selection whose paths are all
    too short to draw has a file without features. Returns one row per file; null means all vehicles or routes.
    """
    paths = distinct_paths(stored_paths(spark, tables_dir)).withColumn(
        "clean", F.filter(J.clean_coordinates("coordinates"), lambda p: p["ts"].isNotNull()))
    drawn = F.struct("vehicle_id", F.col("clean")[0]["ts"].alias("ts"), "route_id", "run_id",
                     J.feature("clean", "vehicle_id", "agency_id", "local_date", "route_id", run_label()).alias("feature"))
    rendered = paths.select("agency_id", "local_date", "vehicle_id", "route_id",
                            F.when(F.size("clean") >= min_points, drawn).alias("item"))
    day = ["agency_id", "local_date"]
    selections = [[*day, "vehicle_id", "route_id"], [*day, "vehicle_id"], [*day, "route_id"], day]
    files = checkpointed(
        rendered.groupingSets(selections, *selections[0]).agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select(F.concat(F.concat_ws("_", *day, F.coalesce("vehicle_id", F.lit("ALL")), F.coalesce("route_id", F.lit("ALL"))),
                         F.lit(".geojson")).alias("file_name"), *selections[0],
                F.size("items").cast("long").alias("feature_count"),
                J.feature_collection(F.transform("items", lambda p: p["feature"])).alias("geojson")))
    out = output_dir or job_dir(spark, "selection_map_files", tables_dir)
    store.publish_files(files.select("file_name", F.lit(0).alias("seq"), F.col("geojson").alias("line")),
                        out, "file_name", "seq", "line")
    return files
