"""Cleaning and deduplication of landed pings.

A ping's *path key* is (agency_id, vehicle_id, route_id, run_id), null runs
equal. The lake repeats reports (a vehicle resends its previous report, files
land twice) and has twins: one key and second with slightly different
positions. Deduplication keeps one ping per path key and second, choosing the
one from the earliest poll, then the smallest position, so the result does not
depend on input order.

Every grouping here is a plain aggregate, so Spark combines map-side before the
shuffle and a hot key never has its rows gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingpaths.config import BUCKET_SECONDS, POLL_SECONDS
from pingpaths.functions.columns import epoch_seconds, valid_fix
from pingpaths.operators.segments import partition_columns, partition_for_segments

PATH_KEY = ["agency_id", "vehicle_id", "route_id", "run_id"]
VEHICLE_KEY = ["agency_id", "vehicle_id"]


def drop_zero_pings(landed: DataFrame, mode: str = "any") -> DataFrame:
    """Drops bad fixes and keeps every other row unchanged, repeats included."""
    return landed.filter(valid_fix("longitude", "latitude", mode))


def lake_pings(landed: DataFrame, mode: str = "any") -> DataFrame:
    """Valid landed rows in the engine's ping shape, before deduplication."""
    return landed.filter(valid_fix("longitude", "latitude", mode)).select(
        "agency_id", F.col("id").alias("vehicle_id"), "route_id", "run_id", "event_ts",
        "longitude", "latitude", "file_epoch", "seconds_since_report")


def _winner(prefer: str = "file_epoch"):
    return F.min(F.struct(F.col(prefer).alias(prefer), "longitude", "latitude", "seconds_since_report"))


def dedup_pings(pings: DataFrame, prefer: str = "file_epoch") -> DataFrame:
    """One ping per path key and `event_ts`: smallest `prefer`, then position."""
    return (pings.groupBy(*PATH_KEY, "event_ts")
            .agg(_winner(prefer).alias("_w"))
            .select(*PATH_KEY, "event_ts", "_w.*"))


def prepared_pings(pings: DataFrame, keys=PATH_KEY, prefer: str = "file_epoch",
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Deduplicated pings, partitioned by (keys, time bucket) for `mark_segments`.

    The shuffle that partitions the rows for path building also serves the
    deduplication, since its grouping contains the partitioning columns.
    """
    pings = pings.withColumn("ts", epoch_seconds("event_ts"))
    parted = partition_for_segments(pings, keys, "ts", bucket_seconds)
    extra = partition_columns(keys)
    return (parted.groupBy(*PATH_KEY, *extra, "event_ts", "ts")
            .agg(_winner(prefer).alias("_w"))
            .select(*PATH_KEY, *extra, "event_ts", "ts", "_w.*"))


def poll_dedup(pings: DataFrame, period_seconds: int = POLL_SECONDS) -> DataFrame:
    """One ping per agency, vehicle and poll-period bucket of report time.

    Route and run are ignored; the earliest report wins, then the earliest
    poll, the smallest position, route and run (nulls first).
    """
    bucket = F.timestamp_seconds(F.floor(epoch_seconds("event_ts") / period_seconds) * period_seconds)
    best = F.min(F.struct("event_ts", "file_epoch", "longitude", "latitude", "route_id", "run_id"))
    return (pings.withColumn("bucket_start", bucket)
            .groupBy("agency_id", "vehicle_id", "bucket_start")
            .agg(best.alias("_w"))
            .select("agency_id", "vehicle_id", "bucket_start", "_w.route_id", "_w.run_id",
                    "_w.event_ts", "_w.longitude", "_w.latitude"))


def conflicting_reports(pings: DataFrame) -> DataFrame:
    """Path key and second pairs that carry two or more distinct positions.

    Two aggregation levels: distinct positions first, then per key and second,
    so no group's values are ever collected.
    """
    per_position = (pings.groupBy(*PATH_KEY, "event_ts", "longitude", "latitude")
                    .agg(F.count(F.lit(1)).alias("_rows"), F.min("file_epoch").alias("_fe")))
    return (per_position.groupBy(*PATH_KEY, "event_ts")
            .agg(F.count(F.lit(1)).alias("positions"), F.sum("_rows").alias("rows"),
                 F.min(F.struct("_fe", "longitude", "latitude")).alias("_k"))
            .filter(F.col("positions") >= 2)
            .select(*PATH_KEY, "event_ts", "positions", "rows",
                    F.col("_k.longitude").alias("kept_longitude"),
                    F.col("_k.latitude").alias("kept_latitude")))


def last_seen(pings: DataFrame, as_of: int) -> DataFrame:
    """Each vehicle's last valid report at or before `as_of` (epoch seconds).

    Latest report first, then the latest poll, then the smallest route, run
    (nulls first) and position: expressed as one `min` over a struct whose
    leading fields are negated, so it stays a map-side-combinable aggregate.
    """
    pick = F.min(F.struct(
        (-F.unix_micros("event_ts")).alias("_t"), (-F.col("file_epoch")).alias("_f"),
        "route_id", "run_id", "longitude", "latitude", "event_ts"))
    return (pings.filter(F.col("event_ts") <= F.timestamp_seconds(F.lit(as_of)))
            .groupBy("agency_id", "vehicle_id").agg(pick.alias("_w"))
            .select("agency_id", "vehicle_id", F.col("_w.event_ts").alias("last_ts"),
                    "_w.route_id", "_w.run_id", "_w.longitude", "_w.latitude",
                    (F.lit(as_of) - epoch_seconds("_w.event_ts")).alias("silent_s")))


def rank_top(df: DataFrame, partition: list[str], order: list, k: int, name: str = "rank") -> DataFrame:
    """Top `k` rows per partition by `order`, numbered from 1 without ties."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
