"""Jobs over raw feed and route responses: ingestion, quarantine, messages, catalogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingpaths.config import GAP_SECONDS, checkpointed, job_dir
from pingpaths.operators import catalog as cat
from pingpaths.operators import feed as FD
from pingpaths.operators import paths as P
from pingpaths.schemas import INGESTED_PINGS, PATH_COLUMNS
from pingpaths.sources import store
from pingpaths.sources.tables import feed_responses, route_responses

# The agencies whose feeds are ingested.
KNOWN_AGENCIES = ("cvt-bus", "cvt-rail")

INGESTED = ["response_id", "item_pos", "agency_id", "vehicle_id", "route_id", "run_id", "longitude",
            "latitude", "seconds_since_report", "event_ts", "local_date"]

REJECTS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def ingest(responses: DataFrame, agencies: Sequence[str] = KNOWN_AGENCIES, strict: bool = False):
    """(pings, rejects) of a set of feed responses."""
    classified = FD.classify_responses(responses, agencies, strict)
    items = FD.explode_items(classified)
    return FD.items_to_pings(items), FD.rejects(classified, items)


def ingest_and_land(responses: DataFrame, agencies: Sequence[str], lake_dir: str, quarantine_dir: str) -> None:
    """Lands a set of responses. Their items are parsed once and kept, as several outputs need them."""
    classified = FD.classify_responses(responses, agencies)
    items = checkpointed(FD.explode_items(classified))
    land(FD.items_to_pings(items), FD.rejects(classified, items), lake_dir, quarantine_dir)


def land(pings: DataFrame, rejects: DataFrame, lake_dir: str, quarantine_dir: str) -> None:
    """Appends pings to the lake and refusals to the quarantine, each row once.

    A row's identity is its response id and item position; rows already landed
    are skipped, so landing the same responses again adds nothing. The lake's
    partition columns are part of the identity, which lets Spark prune the lake
    to the partitions being written.
    """
    store.append_new(pings.select(*INGESTED), lake_dir, ["agency_id", "local_date", "response_id", "item_pos"],
                     INGESTED_PINGS, ["agency_id", "local_date"])
    store.append_new(rejects, quarantine_dir, ["response_id", "item_pos"], REJECTS)


def feed_ingest_to_lake(spark: SparkSession, tables_dir: str, agencies: Sequence[str] = KNOWN_AGENCIES,
                        output_dir: str | None = None) -> DataFrame:
    """Validates raw feed responses, lands their pings by agency and date, quarantines the rest."""
    out = output_dir or job_dir(spark, "feed_ingest", tables_dir)
    ingest_and_land(feed_responses(spark, tables_dir), agencies, f"{out}/lake", f"{out}/quarantine")
    return store.read_store(spark, f"{out}/lake", INGESTED_PINGS).select(*INGESTED)


# Pings as the poller's JSON lines hold them; the folders give agency and date.
JSON_PINGS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("route_id", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("seconds_since_report", T.DoubleType()),
    T.StructField("heading", T.DoubleType()), T.StructField("predictable", T.BooleanType()),
    T.StructField("event_ts", T.LongType()), T.StructField("agency_id", T.StringType()),
    T.StructField("local_date", T.StringType()),
])


# Lines of the JSON lake with the item each came from.
LANDED_LINES = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("item_pos", T.IntegerType()),
    T.StructField("file", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("agency_id", T.StringType()), T.StructField("local_date", T.StringType()),
])


def json_pings(rows: DataFrame) -> DataFrame:
    """Rows of a lake of JSON lines, read as a table or as a stream, as landed pings. A file's name is its poll time."""
    return rows.withColumns({
        "file_epoch": F.regexp_extract("_metadata.file_name", r"^(-?\d+)", 1).try_cast("long"),
        "event_ts": F.timestamp_seconds("event_ts")})


def read_json_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """A lake of JSON lines as landed pings; ids stay text."""
    return json_pings(spark.read.schema(JSON_PINGS).json(lake_dir))


def feed_to_json_lake(spark: SparkSession, tables_dir: str, agencies: Sequence[str] = KNOWN_AGENCIES,
                      output_dir: str | None = None) -> DataFrame:
    """Lands feed items as JSON lines with all their fields, one file per agency and poll.

    Responses of one poll may arrive in several runs. The lines are kept with their response and place, each once, and
    the files of this run's polls are written anew from all of their lines; other files aren't touched. Landing the same
    responses again adds nothing, also after a run that failed half-way. Refused responses and items go to a
    quarantine table. Read the lake with `read_json_lake`.
    """
    out = output_dir or job_dir(spark, "feed_to_json_lake", tables_dir)
    classified = FD.classify_responses(feed_responses(spark, tables_dir), agencies)
    items = checkpointed(FD.json_lines(classified))
    days = ["agency_id", "local_date"]
    landed = items.filter(F.col("line").isNotNull()).withColumn(
        "local_date", F.regexp_extract("file", "local_date=([^/]*)", 1))
    store.append_new(landed.select(*LANDED_LINES.names), f"{out}/lines", [*days, "response_id", "item_pos"], LANDED_LINES, days)
    if not landed.isEmpty():
        lines = store.partitions_around(store.read_store(spark, f"{out}/lines", LANDED_LINES), landed, days)
        polls = landed.select(*days, "file").distinct()
        store.publish_files(lines.join(polls, [*days, "file"], "left_semi")
                            .select("file", F.struct("response_id", "item_pos").alias("seq"), "line"),
                            f"{out}/lake", "file", "seq", "line")
    refused = classified.filter(F.col("reason").isNotNull()).select(
        "response_id", F.lit(None).cast("int").alias("item_pos"), "agency_id", "reason")
    store.append_new(refused.unionByName(items.filter(F.col("line").isNull()).select(
        "response_id", "item_pos", "agency_id", F.lit("bad_item").alias("reason"))), f"{out}/quarantine",
        ["response_id", "item_pos"], REJECTS)
    return landed.select("response_id", "item_pos", "file", "line")


def ingest_rejects(spark: SparkSession, tables_dir: str, agencies: Sequence[str] = KNOWN_AGENCIES) -> DataFrame:
    """Every refused response and item, with its reason."""
    return ingest(feed_responses(spark, tables_dir), agencies)[1]


def ping_message_encode(spark: SparkSession, tables_dir: str, agencies: Sequence[str] = KNOWN_AGENCIES) -> DataFrame:
    """Each ingested feed ping as a queue message."""
    return FD.encode_messages(ingest(feed_responses(spark, tables_dir), agencies)[0])


def feed_response_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed health per agency and hour: good, empty, failed, retried responses, bad headers, items."""
    return FD.response_health(feed_responses(spark, tables_dir))


def feed_to_paths(spark: SparkSession, tables_dir: str, agencies: Sequence[str] = KNOWN_AGENCIES,
                  gap: int = GAP_SECONDS) -> DataFrame:
    """From raw feed responses to keyed paths in one job.

    Twins at one key and second keep the earliest poll, then the smallest
    position; zero fixes are dropped before deduplication. The bodies are
    parsed once; path building reads the resulting pings twice.
    """
    pings = ingest(feed_responses(spark, tables_dir), agencies)[0]
    pings = checkpointed(pings.filter((F.col("longitude") != 0) & (F.col("latitude") != 0)))
    return P.collect_paths(P.keyed_points(pings, gap, prefer="poll_epoch")).select(*PATH_COLUMNS)


def route_catalog_refresh(spark: SparkSession, tables_dir: str, as_of=None,
                          output_dir: str | None = None) -> DataFrame:
    """Each agency's current catalog from its newest valid refresh, replacing the stored one.

    The catalog is written as a whole new version, so an agency whose newest
    refresh is empty is left with no routes.
    """
    catalog = cat.current_catalog(route_responses(spark, tables_dir), as_of)
    out = output_dir or job_dir(spark, "route_catalog", tables_dir)
    store.replace_table(catalog, out)
    schema = T.StructType([T.StructField("agency_id", T.StringType()), T.StructField("route_id", T.StringType()),
                           T.StructField("name", T.StringType()), T.StructField("refreshed_ts", T.TimestampType())])
    return store.read_current(spark, out, schema).select("agency_id", "route_id", "name", "refreshed_ts")


def vehicle_snapshot_scan(spark: SparkSession, tables_dir: str,
                          agencies: Sequence[str] = KNOWN_AGENCIES) -> DataFrame:
    """Every item of every accepted feed response, parsed, with whether it is usable."""
    items = FD.explode_items(FD.classify_responses(feed_responses(spark, tables_dir), agencies))
    return items.select("response_id", "item_pos", "agency_id", "poll_ts", F.col("p.id").alias("vehicle_id"),
                        F.col("p.route_id").alias("route_id"), F.col("p.run_id").alias("run_id"),
                        F.col("p.longitude").alias("longitude"), F.col("p.latitude").alias("latitude"),
                        F.col("p.seconds_since_report").alias("seconds_since_report"), "item_ok")


def route_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every valid route refresh, with its place in the response."""
    refreshes = cat.valid_refreshes(route_responses(spark, tables_dir))
    return refreshes.select(
        "response_id", "agency_id", "received_ts",
        F.posexplode(F.coalesce(F.from_json("body", cat.ROUTE_ITEMS)["items"],
                                F.array().cast("array<struct<id string, display_name string>>")))).select(
        "response_id", "agency_id", "received_ts", F.col("pos").cast("int").alias("item_pos"),
        F.col("col.id").alias("route_id"), F.col("col.display_name").alias("display_name"))


def route_catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated history of every route's catalog name across refreshes."""
    return cat.catalog_history(route_responses(spark, tables_dir))
