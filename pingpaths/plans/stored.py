"""Jobs over the completed-path store: selections, flat exports, GeoJSON and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingpaths.config import GAP_SECONDS, MIN_POINTS, NO_RUN, job_dir
from pingpaths.functions import geojson as J
from pingpaths.functions.columns import epoch_seconds
from pingpaths.operators import catalog as cat
from pingpaths.operators import paths as P
from pingpaths.operators import pings as G
from pingpaths.operators import stored as S
from pingpaths.operators.pings import PATH_KEY
from pingpaths.schemas import BUILT_PATHS, PATH_COLUMNS, STORED_PATHS
from pingpaths.sources import store
from pingpaths.sources.tables import landed_pings, open_paths, route_responses, stored_paths

STORED_COLUMNS = ["agency_id", "local_date", "id", "route_id", "run_id", "latest_ts", "coordinates"]
DEFAULT_AS_OF = 1773043200  # 2026-03-09 08:00:00 UTC, the end of the landed lake.


def _distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.with_identity(S.distinct_paths(stored_paths(spark, tables_dir)))


# ---------------------------------------------------------------- selections

def paths_filter(spark: SparkSession, tables_dir: str, agency_id: str = "cvt-bus",
                 local_date: str = "2026-03-06", vehicle_id: str | None = None,
                 route_id: str | None = "020") -> DataFrame:
    """Stored paths of one agency and date, optionally one vehicle and/or one route.

    Each given argument adds one equality filter, which reaches the scan; ids
    compare as strings, so route 020 is not route 20.
    """
    df = stored_paths(spark, tables_dir).filter(
        (F.col("agency_id") == agency_id) & (F.col("local_date") == local_date))
    if vehicle_id is not None:
        df = df.filter(F.col("id") == vehicle_id)
    if route_id is not None:
        df = df.filter(F.col("route_id") == route_id)
    return df.select(*STORED_COLUMNS)


def paths_by_date_catalog(spark: SparkSession, tables_dir: str, agency_id: str = "cvt-bus",
                          local_date: str = "2026-03-06") -> DataFrame:
    """A day's stored paths of one agency, on routes of its current catalog only."""
    listed = cat.current_catalog(route_responses(spark, tables_dir)).filter(
        F.col("agency_id") == agency_id).select("agency_id", "route_id")
    df = stored_paths(spark, tables_dir).filter(
        (F.col("agency_id") == agency_id) & (F.col("local_date") == local_date))
    return df.join(listed, ["agency_id", "route_id"], "left_semi").select(*STORED_COLUMNS)


def stored_paths_with_route_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored paths with their current catalog route name (null when unlisted)."""
    names = cat.current_catalog(route_responses(spark, tables_dir)).select(
        "agency_id", "route_id", F.col("name").alias("route_name"))
    return (_distinct(spark, tables_dir).join(names, ["agency_id", "route_id"], "left")
            .select("agency_id", "local_date", "vehicle_id", "route_id", "run_id", "route_name",
                    "start_ts", "latest_ts", "n_points"))


def path_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored paths gathered per agency, route and date under the store's bucket keys."""
    item = F.struct(F.col("start_ts"), F.col("vehicle_id"), F.col("run_id").isNotNull().alias("_has_run"),
                    F.col("run_id"), F.col("latest_ts"), F.col("n_points"))
    grouped = (_distinct(spark, tables_dir)
               .groupBy("agency_id", "route_id", "local_date")
               .agg(F.sort_array(F.collect_list(item)).alias("_items")))
    listed = F.transform("_items", lambda p: F.struct(
        p["vehicle_id"].alias("vehicle_id"), p["run_id"].alias("run_id"), p["start_ts"].alias("start_ts"),
        p["latest_ts"].alias("latest_ts"), p["n_points"].alias("n_points")))
    return grouped.select(
        F.concat_ws("$", "agency_id", "route_id").alias("pk"), F.concat(F.lit("paths$"), "local_date").alias("sk"),
        "agency_id", "route_id", "local_date", F.size("_items").cast("long").alias("n_paths"),
        listed.alias("paths"))


def stored_path_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per point of each distinct stored path, with its place in the path."""
    return _distinct(spark, tables_dir).select(
        "agency_id", "vehicle_id", "route_id", "run_id", "local_date",
        F.col("start_ts").alias("path_start_ts"), F.posexplode("coordinates").alias("pos", "p")).select(
        "agency_id", "vehicle_id", "route_id", "run_id", "local_date", "path_start_ts",
        F.col("pos").cast("int").alias("pos"), F.col("p.lng").alias("lng"), F.col("p.lat").alias("lat"),
        F.col("p.ts").alias("ts"))


# ---------------------------------------------------------------- GeoJSON

def renderable_features(spark: SparkSession, tables_dir: str, min_points: int = MIN_POINTS) -> DataFrame:
    """Every stored path with enough clean points as one Feature per row, for bulk export."""
    r = S.renderable(S.distinct_paths(stored_paths(spark, tables_dir)), min_points)
    return r.select("agency_id", "vehicle_id", "route_id", "run_id", "local_date",
                    F.col("first_ts").alias("start_ts"), F.col("n_clean").alias("n_points"), "feature")


def _route_collections(paths: DataFrame, min_points: int) -> DataFrame:
    """Per agency, date and route: sorted renderable features (may be empty)."""
    r = paths.withColumn("clean", J.clean_coordinates("coordinates"))
    ok = F.size("clean") >= min_points
    feat = J.feature("clean", "vehicle_id", "agency_id", "local_date", "route_id",
                     F.coalesce(F.col("run_id"), F.lit(NO_RUN)))
    item = F.when(ok, F.struct(F.col("vehicle_id"), F.col("clean")[0]["ts"].alias("ts"),
                               F.col("route_id"), F.coalesce("run_id", F.lit("")).alias("run"),
                               feat.alias("feature")))
    return (r.groupBy("agency_id", "local_date", "route_id")
            .agg(F.sort_array(F.collect_list(item)).alias("items")))


def _collection_row(items: str = "items"):
    features = F.transform(items, lambda p: p["feature"])
    return [F.size(items).cast("long").alias("feature_count"), J.feature_collection(features).alias("geojson")]


def geojson_collections(spark: SparkSession, tables_dir: str, min_points: int = MIN_POINTS) -> DataFrame:
    """FeatureCollections per agency and date (route ALL) and per agency, date and route.

    Features are rendered and sorted once per route; each day's ALL collection
    merges its routes' sorted lists, so no path is rendered twice.
    """
    per_route = _route_collections(S.distinct_paths(stored_paths(spark, tables_dir)), min_points)
    all_routes = (per_route.groupBy("agency_id", "local_date")
                  .agg(F.sort_array(F.flatten(F.collect_list("items"))).alias("items"))
                  .withColumn("route_id", F.lit("ALL")))
    both = per_route.unionByName(all_routes)
    return both.select(
        F.concat_ws("_", "agency_id", "local_date", F.lit("ALL"), "route_id").alias("export_name"),
        "agency_id", "local_date", "route_id", *_collection_row())


def export_lines(spark: SparkSession, tables_dir: str, min_points: int = MIN_POINTS) -> DataFrame:
    """The export files as lines: a header, one feature per line in order, a footer.

    Each path feeds two files (its route's and its day's ALL export). Lines
    are numbered per file by a window, so no file is ever held as one string.
    """
    paths = S.distinct_paths(stored_paths(spark, tables_dir))
    r = paths.withColumn("clean", J.clean_coordinates("coordinates"))
    names = r.select(F.explode(F.array(
        F.concat_ws("_", "agency_id", "local_date", F.lit("ALL"), "route_id"),
        F.concat_ws("_", "agency_id", "local_date", F.lit("ALL"), F.lit("ALL")))).alias("export_name")).distinct()
    rendered = r.filter(F.size("clean") >= min_points).withColumn(
        "feature", J.feature("clean", "vehicle_id", "agency_id", "local_date", "route_id",
                             F.coalesce(F.col("run_id"), F.lit(NO_RUN))))
    feats = rendered.select(
        F.explode(F.array(F.concat_ws("_", "agency_id", "local_date", F.lit("ALL"), "route_id"),
                          F.concat_ws("_", "agency_id", "local_date", F.lit("ALL"), F.lit("ALL")))).alias("export_name"),
        "vehicle_id", F.col("clean")[0]["ts"].alias("_ts"), "route_id", F.coalesce("run_id", F.lit("")).alias("_run"),
        "feature")
    seq = F.row_number().over(Window.partitionBy("export_name").orderBy("vehicle_id", "_ts", "route_id", "_run"))
    body = feats.select("export_name", seq.cast("long").alias("seq"), "feature").select(
        "export_name", "seq", F.when(F.col("seq") == 1, F.col("feature"))
        .otherwise(F.concat(F.lit(","), F.col("feature"))).alias("line"))
    head = names.select("export_name", F.lit(0).cast("long").alias("seq"),
                        F.lit('{"type": "FeatureCollection", "features": [').alias("line"))
    tail = names.select("export_name", F.lit(2 ** 62).cast("long").alias("seq"), F.lit("]}").alias("line"))
    return head.unionByName(body).unionByName(tail)


def geojson_export(spark: SparkSession, tables_dir: str, min_points: int = MIN_POINTS,
                   output_dir: str | None = None) -> DataFrame:
    """Writes one GeoJSON file per export name, replacing an earlier export of that name.

    Files are named `<export name>.geojson` and written from ordered lines
    (`export_lines`), so even the largest day is streamed to its file rather
    than built as one value. Returns the
    collections, one row per export name.
    """
    out = output_dir or job_dir(spark, "geojson_export", tables_dir)
    lines = export_lines(spark, tables_dir, min_points).withColumn("file", F.concat("export_name", F.lit(".geojson")))
    store.publish_files(lines, out, "file", "seq", "line")
    return geojson_collections(spark, tables_dir, min_points)


def vehicle_day_geojson(spark: SparkSession, tables_dir: str, min_points: int = MIN_POINTS) -> DataFrame:
    """One FeatureCollection per agency, vehicle and stored date, features by first time and route."""
    paths = S.distinct_paths(stored_paths(spark, tables_dir))
    r = paths.withColumn("clean", J.clean_coordinates("coordinates"))
    ok = F.size("clean") >= min_points
    feat = J.feature("clean", "vehicle_id", "agency_id", "local_date", "route_id",
                     F.coalesce(F.col("run_id"), F.lit(NO_RUN)))
    item = F.when(ok, F.struct(F.col("clean")[0]["ts"].alias("ts"), F.col("route_id"),
                               F.coalesce("run_id", F.lit("")).alias("run"), feat.alias("feature")))
    grouped = (r.groupBy("agency_id", "vehicle_id", "local_date")
               .agg(F.sort_array(F.collect_list(item)).alias("items")))
    return grouped.select(
        F.concat_ws("_", "agency_id", "local_date", "vehicle_id", F.lit("ALL")).alias("export_name"),
        "agency_id", "vehicle_id", "local_date", *_collection_row())


def geojson_query(spark: SparkSession, tables_dir: str, agency_id: str = "cvt-bus",
                  iso_date: str | None = "2026-03-06", route_id: str | None = None,
                  min_points: int = MIN_POINTS) -> DataFrame:
    """Answers one map request with one FeatureCollection.

    No date: the agency's open paths of its newest save. A date: that day's
    stored paths on routes of the current catalog. A date and a route: that
    day's stored paths of the route, catalog ignored.
    """
    if iso_date is None:
        state = newest_open_paths(spark, tables_dir).filter(F.col("agency_id") == agency_id)
        paths = state.select("agency_id", "vehicle_id", "route_id", "run_id",
                             F.col("local_iso_date").alias("local_date"), "coordinates")
    else:
        paths = S.distinct_paths(stored_paths(spark, tables_dir).filter(
            (F.col("agency_id") == agency_id) & (F.col("local_date") == iso_date)))
        if route_id is not None:
            paths = paths.filter(F.col("route_id") == route_id)
        else:
            listed = cat.current_catalog(route_responses(spark, tables_dir)).filter(
                F.col("agency_id") == agency_id).select("agency_id", "route_id")
            paths = paths.join(listed, ["agency_id", "route_id"], "left_semi")
        paths = paths.withColumn("run_id", F.coalesce("run_id", F.lit(NO_RUN)))
    r = paths.withColumn("clean", J.clean_coordinates("coordinates")).filter(F.size("clean") >= min_points)
    item = F.struct(F.col("vehicle_id"), F.floor(F.col("clean")[0]["ts"]).alias("ts"), F.col("route_id"),
                    F.col("run_id"), J.feature("clean", "vehicle_id", "agency_id", "local_date",
                                               "route_id", "run_id").alias("feature"))
    return r.agg(F.sort_array(F.collect_list(item)).alias("items")).select(*_collection_row())


def newest_open_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's newest saved open-path state, one row per vehicle, as stored."""
    from pingpaths.operators.state import newest_state
    return newest_state(open_paths(spark, tables_dir))


# ---------------------------------------------------------------- JSON lines

def stored_paths_json(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes the path store as JSON lines in folders by agency and date, and returns its lines read back."""
    out = output_dir or job_dir(spark, "stored_paths_json", tables_dir)
    folders = ["agency_id", "local_date"]
    store.replace_table(stored_paths(spark, tables_dir), out, folders, file_format="json")
    rows = store.read_current(spark, out, STORED_PATHS, file_format="json")
    return rows.select(
        F.concat(F.lit("agency_id="), "agency_id", F.lit("/local_date="), "local_date").alias("directory"),
        F.to_json(F.struct(*[c for c in STORED_PATHS.names if c not in folders])).alias("line"))


# ---------------------------------------------------------------- upkeep

def stored_path_compaction(spark: SparkSession, tables_dir: str, gap: int = GAP_SECONDS,
                           output_dir: str | None = None) -> DataFrame:
    """Cleans the stored path table and replaces it with the result.

    Points of all stored rows are pooled per path key, zero fixes dropped,
    one point kept per second (smallest position), and paths rebuilt with the
    keyed gap rule, which merges paths of one key less than `gap` apart.
    Running it on its own output changes nothing.
    """
    points = S.stored_points(S.distinct_paths(stored_paths(spark, tables_dir)))
    paths = S.rebuild(S.pooled_points(points, ["longitude", "latitude"], gap=gap), gap).select(*PATH_COLUMNS)
    out = output_dir or job_dir(spark, "stored_path_compaction", tables_dir)
    store.replace_table(paths, out, ["agency_id", "local_date"])
    return store.read_current(spark, out, BUILT_PATHS).select(*PATH_COLUMNS)


def merge_late_pings(spark: SparkSession, tables_dir: str, until: str = "2026-03-07T08:00:00Z",
                     gap: int = GAP_SECONDS) -> DataFrame:
    """Repairs stored paths with late pings from the lake.

    Keys that have both stored points and late pings are rebuilt from the
    pooled points: late pings are inserted in time order, a stored point wins
    a second it shares with a late ping, and a ping that bridges two stored
    paths joins them. Returns the repaired paths with the count of pings added.
    """
    stored = S.stored_points(S.distinct_paths(stored_paths(spark, tables_dir))).withColumns(
        {"_src": F.lit(0), "file_epoch": F.lit(None).cast("long")})
    late = (G.lake_pings(landed_pings(spark, tables_dir))
            .filter(F.col("event_ts") < F.to_timestamp(F.lit(until)))
            .select(*PATH_KEY, epoch_seconds("event_ts").alias("ts"), "longitude", "latitude",
                    F.lit(1).alias("_src"), "file_epoch"))
    keys_stored = stored.select(*PATH_KEY).distinct()
    keys_late = late.select(*PATH_KEY).distinct()
    both = keys_stored.join(keys_late, [keys_stored[c].eqNullSafe(keys_late[c]) for c in PATH_KEY], "left_semi")
    pool = stored.unionByName(late)
    pool = pool.join(both, [pool[c].eqNullSafe(both[c]) for c in PATH_KEY], "left_semi")
    points = S.pooled_points(pool, ["_src", "file_epoch", "longitude", "latitude"], gap=gap)
    paths = S.rebuild(points, gap, extra_aggs=[F.sum("_src").cast("long").alias("n_added")])
    return paths.select(*PATH_COLUMNS, "n_added")


def completed_paths_merge(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF,
                          gap: int = GAP_SECONDS, output_dir: str | None = None) -> DataFrame:
    """Upserts newly completed paths from the lake into the completed-path store.

    New paths are the lake's keyed paths completed at `as_of`. A stored path
    is kept unless a new path has its identity (path key and start time). The
    merged store is written as a new version, so running it twice gives the
    same store.
    """
    pings = G.lake_pings(landed_pings(spark, tables_dir))
    new = P.completed(P.collect_paths(P.keyed_points(pings, gap)), as_of, gap).select(*PATH_COLUMNS)
    old = _distinct(spark, tables_dir).select(
        "agency_id", "vehicle_id", "route_id", "run_id", F.to_date("local_date").alias("local_date"),
        "start_ts", "latest_ts", "n_points", "coordinates")
    identity = [*PATH_KEY, "start_ts"]
    kept = old.join(new, [old[c].eqNullSafe(new[c]) for c in identity], "left_anti")
    merged = new.unionByName(kept)
    out = output_dir or job_dir(spark, "completed_paths_merge", tables_dir)
    store.replace_table(merged, out, ["agency_id", "local_date"])
    return store.read_current(spark, out, BUILT_PATHS).select(*PATH_COLUMNS)
