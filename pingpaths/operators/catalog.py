"""The route catalog, built from raw route responses.

A refresh is valid when its status is 200 and its body is a JSON object; a
missing `items` field is an empty catalog. Each valid refresh replaces its
agency's catalog as a whole. When a route id is listed twice, its last
occurrence names it. Names are kept exactly as sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingpaths.functions.columns import is_json_object

ROUTE_ITEMS = "items array<struct<id string, display_name string>>"


def valid_refreshes(route_responses: DataFrame, as_of=None) -> DataFrame:
    valid = route_responses.filter((F.col("http_status") == 200) & is_json_object("body"))
    if as_of is not None:
        if isinstance(as_of, (int, float)):
            as_of = F.timestamp_seconds(F.lit(as_of))
        elif isinstance(as_of, (str, dt.datetime)):
            as_of = F.lit(as_of).cast("timestamp")
        valid = valid.filter(F.col("received_ts") <= as_of)
    return valid


def refresh_routes(refreshes: DataFrame) -> DataFrame:
    """One row per refresh and listed route id, named by its last occurrence."""
    items = refreshes.select(
        "agency_id", "response_id", "received_ts",
        F.posexplode(F.coalesce(F.from_json("body", ROUTE_ITEMS)["items"],
                                F.array().cast("array<struct<id string, display_name string>>"))))
    return (items.filter(F.col("col.id").isNotNull())
            .groupBy("agency_id", "response_id", "received_ts", F.col("col.id").alias("route_id"))
            .agg(F.max_by("col.display_name", "pos").alias("name")))


def newest_refresh(refreshes: DataFrame) -> DataFrame:
    """Each agency's newest valid refresh: greatest receipt time, then response id."""
    return (refreshes.groupBy("agency_id")
            .agg(F.max(F.struct("received_ts", "response_id")).alias("_n"))
            .select("agency_id", F.col("_n.received_ts").alias("refreshed_ts"),
                    F.col("_n.response_id").alias("response_id")))


def current_catalog(route_responses: DataFrame, as_of=None) -> DataFrame:
    """agency_id, route_id, name, refreshed_ts of each agency's newest valid refresh.

    Only the newest response per agency is parsed: the choice is made on the
    metadata columns first and the bodies of older refreshes are never exploded.
    """
    refreshes = valid_refreshes(route_responses, as_of)
    newest = newest_refresh(refreshes)
    chosen = refreshes.join(newest.select("agency_id", "response_id"), ["agency_id", "response_id"], "left_semi")
    routes = refresh_routes(chosen)
    return routes.join(newest.select("agency_id", "refreshed_ts"), "agency_id").select(
        "agency_id", "route_id", "name", "refreshed_ts")


def catalog_history(route_responses: DataFrame) -> DataFrame:
    """Dated history of each route's catalog name.

    One row per maximal run of consecutive valid refreshes of an agency that
    list a route under the same name. `valid_to` is the receipt time of the
    next valid refresh that drops or renames it, null while it holds.

    The refresh sequence is numbered per agency; a run is an island of
    consecutive numbers per (agency, route, name).
    """
    refreshes = valid_refreshes(route_responses)
    seq = refreshes.select(
        "agency_id", "response_id", "received_ts",
        F.row_number().over(Window.partitionBy("agency_id").orderBy("received_ts", "response_id")).alias("seq"))
    listed = refresh_routes(refreshes).join(seq.select("response_id", "seq"), "response_id")
    island = F.col("seq") - F.row_number().over(
        Window.partitionBy("agency_id", "route_id", "name").orderBy("seq"))
    runs = (listed.withColumn("_island", island)
            .groupBy("agency_id", "route_id", "name", "_island")
            .agg(F.min("seq").alias("_first"), F.max("seq").alias("_last")))
    starts = seq.select("agency_id", F.col("seq").alias("_first"), F.col("received_ts").alias("valid_from"))
    ends = seq.select("agency_id", (F.col("seq") - 1).alias("_last"), F.col("received_ts").alias("valid_to"))
    return (runs.join(starts, ["agency_id", "_first"])
            .join(ends, ["agency_id", "_last"], "left")
            .select("agency_id", "route_id", "name", "valid_from", "valid_to"))
