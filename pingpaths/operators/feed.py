"""Raw vehicle feed responses to pings, with every refusal kept and explained.

A response is accepted when its agency is known and its body is a JSON
object; a missing `items` field means no items. An item of an accepted
response becomes a ping when it has `id`, `route_id`, `longitude`, `latitude`
and `seconds_since_report`, the last three numbers. Its time is the poll time
(the RFC 1123 `Date` header, else the receipt time cut to the second) minus
the report age truncated toward zero.

Bodies are parsed once with a fixed schema into raw item texts, and each item
with a fixed schema of its own, so one malformed item never hides its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingpaths.config import NO_RUN, SERVICE_TZ
from pingpaths.functions.columns import (col, epoch_seconds, event_time, hour_start, is_json_object, local_date,
                                         poll_date, poll_time, rfc1123_time)

BODY = "items array<string>"
ITEM = ("id string, route_id string, run_id string, longitude double, latitude double, "
        "seconds_since_report double")
#: Texts such as "NaN" are not numbers.
JSON_NUMBERS = {"allowNonNumericNumbers": "false"}
#: First and last second of the years 1 to 9999, which timestamps can hold.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799
REQUIRED = ["id", "route_id", "longitude", "latitude", "seconds_since_report"]


def classify_responses(responses: DataFrame, agencies: Sequence[str], strict: bool = False) -> DataFrame:
    """Adds `reason` (null when accepted), `poll_ts` and `items` (raw item texts).

    With `strict=True` a refused response fails the job instead of being
    quarantined.
    """
    known = F.col("agency_id").isin(*agencies)
    obj = is_json_object("body")
    reason = F.when(~known, "unknown_agency").when(~obj, "bad_body")
    if strict:
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(
            F.lit("refused feed response "), F.col("response_id").cast("string"), F.lit(": "), reason)))
    items = F.when(known & obj, F.coalesce(F.from_json("body", BODY)["items"], F.array().cast("array<string>")))
    return responses.withColumns({
        "reason": reason,
        "poll_ts": poll_time("date_header", "received_ts"),
        "items": items,
    })


def fits_timestamp(poll_seconds, age) -> Column:
    """True when the report time, the poll's minus the age, lies in the years 1 to 9999."""
    at = col(poll_seconds) - F.signum(age) * F.floor(F.abs(age))
    return at.between(FIRST_SECOND, LAST_SECOND)


def explode_items(classified: DataFrame) -> DataFrame:
    """One row per item of an accepted response, parsed, with `item_ok`.

    `posexplode` keeps each item's place, so an item is identified by its
    response id and position.
    """
    accepted = classified.filter(F.col("reason").isNull())
    rows = accepted.select("response_id", "agency_id", "poll_ts", "received_ts",
                           F.posexplode("items").alias("item_pos", "item"))
    parsed = F.from_json("item", ITEM, JSON_NUMBERS)
    ok = fits_timestamp(epoch_seconds("poll_ts"), parsed["seconds_since_report"])
    for c in REQUIRED:
        ok = ok & parsed[c].isNotNull()
    return rows.select("response_id", F.col("item_pos").cast("int").alias("item_pos"), "agency_id", "poll_ts",
                       "received_ts", parsed.alias("p"), F.coalesce(ok, F.lit(False)).alias("item_ok"))


def items_to_pings(items: DataFrame, tz: str = SERVICE_TZ) -> DataFrame:
    """Kept items as pings: vehicle_id, event_ts, local (Pacific) date."""
    ev = event_time("poll_ts", "p.seconds_since_report")
    return items.filter("item_ok").select(
        "response_id", "item_pos", "agency_id",
        F.col("p.id").alias("vehicle_id"), F.col("p.route_id").alias("route_id"),
        F.col("p.run_id").alias("run_id"), F.col("p.longitude").alias("longitude"),
        F.col("p.latitude").alias("latitude"), F.col("p.seconds_since_report").alias("seconds_since_report"),
        ev.alias("event_ts"), local_date(ev, tz).alias("local_date"),
        epoch_seconds("poll_ts").alias("poll_epoch"))


def json_lines(classified: DataFrame) -> DataFrame:
    """Each item of the accepted responses as a JSON line with all its fields and its `event_ts`.

    An item that is no object, has no numeric age or falls outside the years 1 to 9999 has no line.
    `file` is where the poller keeps the item: a folder by agency and UTC poll date, a file per poll.
    """
    rows = classified.filter(F.col("reason").isNull()).select(
        "response_id", "agency_id", epoch_seconds("poll_ts").alias("poll"),
        F.date_format(poll_date("poll_ts"), "yyyy-MM-dd").alias("date"), F.posexplode("items").alias("item_pos", "item"))
    age = F.from_json("item", "seconds_since_report double", JSON_NUMBERS)["seconds_since_report"]
    fields = F.to_json(F.map_filter(F.from_json("item", "map<string,variant>"), lambda name, _: name != "event_ts"))
    event = F.when(fits_timestamp("poll", age), F.col("poll") - age.cast("long"))
    line = F.concat(F.substring("fields", F.lit(1), F.length("fields") - 1), F.when(F.col("fields") == "{}", "").otherwise(","),
                    F.lit('"event_ts":'), F.col("event").cast("string"), F.lit("}"))
    file = F.concat(F.lit("agency_id="), "agency_id", F.lit("/local_date="), "date", F.lit("/"),
                    F.col("poll").cast("string"), F.lit(".json"))
    return rows.withColumns({"fields": fields, "event": event}).select(
        "response_id", F.col("item_pos").cast("int").alias("item_pos"), "agency_id", file.alias("file"),
        line.alias("line"))


def rejects(classified: DataFrame, items: DataFrame) -> DataFrame:
    """Refused responses (`unknown_agency`, `bad_body`) and items (`bad_item`)."""
    bad_responses = classified.filter(F.col("reason").isNotNull()).select(
        "response_id", F.lit(None).cast("int").alias("item_pos"), "agency_id", "reason")
    bad_items = items.filter(~F.col("item_ok")).select(
        "response_id", "item_pos", "agency_id", F.lit("bad_item").alias("reason"))
    return bad_responses.unionByName(bad_items)


def encode_messages(pings: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Pings as queue messages: body `[lng, lat, ts]`, attributes, agency group, per-minute dedup id."""
    ts = epoch_seconds("event_ts")
    body = F.to_json(F.array(F.col("longitude").cast("variant"), F.col("latitude").cast("variant"),
                             ts.cast("variant")))
    attributes = F.create_map(
        F.lit("agency_id"), F.col("agency_id"), F.lit("route_id"), F.col("route_id"),
        F.lit("vehicle_id"), F.col("vehicle_id"), F.lit("run_id"), F.coalesce("run_id", F.lit(NO_RUN)),
        F.lit("local_iso_date"), F.date_format("local_date", "yyyy-MM-dd"))
    dedup = F.concat_ws(":", "agency_id", "vehicle_id", F.floor(ts / period_seconds).cast("string"))
    return pings.select("response_id", "item_pos", F.col("agency_id").alias("group_id"),
                        dedup.alias("dedup_id"), body.alias("body"), attributes.alias("attributes"))


def response_health(responses: DataFrame) -> DataFrame:
    """Per agency and receipt hour: good, empty, failed and retried responses.

    A retry repeats the agency, division, date header and body of an earlier
    response. Bodies are compared by SHA-256 digest. Copies of one response can
    be very many, so retries are counted with aggregates only, never a window
    over the copies: rows per exact receipt time, then per hour, then the first
    receipt of each group of copies; every copy but those received first is a
    retry, counted in its own hour.
    """
    obj = is_json_object("body")
    n_items = F.size(F.coalesce(F.from_json("body", BODY)["items"], F.array().cast("array<string>")))
    same = ["agency_id", "division", "_hdr", "_digest"]
    rows = responses.select(
        "agency_id", "division", "received_ts", hour_start("received_ts").alias("hour"),
        F.coalesce(F.concat(F.lit("="), "date_header"), F.lit("-")).alias("_hdr"),
        F.sha2("body", 256).alias("_digest"), obj.alias("_obj"), F.when(obj, n_items).alias("_n"),
        rfc1123_time("date_header").isNull().alias("_bad_header"))
    empty = F.col("_obj") & (F.col("_n") == 0)
    good = F.col("_obj") & (F.col("_n") > 0)
    hourly = rows.groupBy("agency_id", "hour").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(good, 1)).alias("ok"),
        F.count(F.when(empty, 1)).alias("empty"),
        F.count(F.when(~F.col("_obj"), 1)).alias("bad_body"),
        F.sum(F.when(good, F.col("_n")).otherwise(0)).cast("long").alias("items"),
        F.count(F.when(F.col("_bad_header"), 1)).alias("bad_header"))
    per_instant = rows.groupBy(*same, "hour", "received_ts").agg(F.count(F.lit(1)).alias("_c"))
    per_hour = per_instant.groupBy(*same, "hour").agg(
        F.sum("_c").alias("_copies"), F.min_by("_c", "received_ts").alias("_first_c"),
        F.min("received_ts").alias("_hour_first"))
    first = per_hour.groupBy(*same).agg(F.min("_hour_first").alias("_first"))
    retries = (per_hour.join(first, same)
               .select("agency_id", "hour", (F.col("_copies") - F.when(F.col("_hour_first") == F.col("_first"),
                                                                         F.col("_first_c")).otherwise(0))
                       .alias("_retries"))
               .groupBy("agency_id", "hour").agg(F.sum("_retries").cast("long").alias("retries")))
    return hourly.join(retries, ["agency_id", "hour"], "left").select(
        "agency_id", "hour", "responses", "ok", "empty", "bad_body", "items", "bad_header",
        F.coalesce("retries", F.lit(0)).cast("long").alias("retries"))
