"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pingpaths.config import NO_RUN, SERVICE_TZ


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_fix(lng="longitude", lat="latitude", mode: str = "any") -> Column:
    """True for a usable position.

    Both axes must be present. With `mode="any"` a zero on either axis is a bad
    fix; with `mode="both"` only a fix at (0, 0) is.
    """
    lng, lat = col(lng), col(lat)
    present = lng.isNotNull() & lat.isNotNull()
    if mode == "any":
        return present & (lng != 0) & (lat != 0)
    if mode == "both":
        return present & ~((lng == 0) & (lat == 0))
    raise ValueError(f"mode must be 'any' or 'both', not {mode!r}")


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, as a long."""
    return F.unix_seconds(col(ts))


def _local_epoch(ts, tz: str) -> Column:
    """Epoch seconds shifted by the zone's offset at that instant (local wall-clock seconds)."""
    return F.unix_seconds(F.from_utc_timestamp(col(ts), tz))


def local_date(ts, tz: str = SERVICE_TZ) -> Column:
    """Calendar date of an instant in a time zone, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(_local_epoch(ts, tz) / 86400).cast("int"))


def local_date_of_epoch(seconds, tz: str = SERVICE_TZ) -> Column:
    return local_date(F.timestamp_seconds(col(seconds)), tz)


def local_hour(ts, tz: str = SERVICE_TZ) -> Column:
    """Hour of day (0-23) of an instant in a time zone, whatever the session's zone."""
    return F.floor(F.pmod(_local_epoch(ts, tz), F.lit(86400)) / 3600).cast("int")


def hour_start(ts) -> Column:
    """The instant rounded down to the whole UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / 3600) * 3600)


def minute_start(ts) -> Column:
    """The instant rounded down to the whole minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col(ts)) / 60) * 60)


# An RFC 1123 date header as the feed sends it, e.g. "Mon, 09 Mar 2026 10:00:12 GMT".
RFC1123_PATTERN = r"^[A-Z][a-z]{2}, \d{1,2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2} GMT$"


def rfc1123_time(header) -> Column:
    """Instant of an RFC 1123 header, or null when the header is not one."""
    header = col(header)
    parsed = F.try_to_timestamp(F.substring(header, 6, 64), F.lit("d MMM yyyy HH:mm:ss z"))
    return F.when(header.rlike(RFC1123_PATTERN), parsed)


def poll_time(header, received) -> Column:
    """When the feed answered: its Date header, else the receipt time cut to the second."""
    return F.coalesce(rfc1123_time(header), F.date_trunc("second", col(received)))


def poll_date(poll) -> Column:
    """UTC calendar date of the poll, the date the ping lake files a poll under."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(poll)) / 86400).cast("int"))


def event_time(poll, age_seconds) -> Column:
    """Poll time minus the report age, the age truncated toward zero."""
    return F.timestamp_seconds(F.unix_seconds(col(poll)) - col(age_seconds).cast("long"))


def is_single_json(text) -> Column:
    """True when the text is one JSON value with nothing after it.

    Spark's JSON functions stop reading at the end of the first value. Wrapped into a list and into an
    object, text behind it breaks the one or the other, or adds elements.
    """
    text = col(text)
    in_list = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"x":'), text, F.lit("}"))))
    return F.coalesce((in_list == 1) & (in_object == 1), F.lit(False))


def is_json_object(text) -> Column:
    """True when the whole text parses as a JSON object."""
    return F.json_object_keys(col(text)).isNotNull() & is_single_json(text)


EARTH_RADIUS_M = 6371000


def great_circle_m(lng_a, lat_a, lng_b, lat_b) -> Column:
    """Metres between two positions on a sphere, by the haversine formula; 0 for equal positions."""
    north_a, north_b = F.radians(col(lat_a)), F.radians(col(lat_b))
    east = F.radians(col(lng_b)) - F.radians(col(lng_a))
    h = F.pow(F.sin((north_b - north_a) / 2), 2) + F.cos(north_a) * F.cos(north_b) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def run_key(run="run_id") -> Column:
    """A non-null, one-to-one encoding of a nullable run id, for joins and
    partitioning where null runs must compare equal."""
    return F.coalesce(F.concat(F.lit("="), col(run)), F.lit("-"))


def run_label(run="run_id") -> Column:
    """A missing run shown as NONE, as messages and GeoJSON carry it."""
    return F.coalesce(col(run), F.lit(NO_RUN))


def run_from_label(label) -> Column:
    """Inverse of `run_label`: NONE or missing becomes null."""
    label = col(label)
    return F.when(label != F.lit(NO_RUN), label)
