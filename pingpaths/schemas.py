"""Fixed schemas of the input tables and of the engine's own outputs.

Reading with fixed schemas skips inference and keeps ids that look numeric,
such as route `020`, as strings.
"""

from pyspark.sql import types as T

COORD = T.StructType([
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("alt", T.DoubleType()),
    T.StructField("ts", T.LongType()),
])

OPEN_COORD = T.StructType([
    T.StructField("lng", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("ts", T.DoubleType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("division", T.IntegerType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("date_header", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

ROUTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("date_header", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LANDED_PINGS = T.StructType([
    T.StructField("agency_id", T.StringType()),
    T.StructField("local_date", T.StringType()),
    T.StructField("file_epoch", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("seconds_since_report", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("predictable", T.BooleanType()),
    T.StructField("event_ts", T.TimestampType()),
])

STORED_PATHS = T.StructType([
    T.StructField("agency_id", T.StringType()),
    T.StructField("local_date", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("latest_ts", T.LongType()),
    T.StructField("coordinates", T.ArrayType(COORD)),
])

OPEN_PATHS = T.StructType([
    T.StructField("agency_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("local_iso_date", T.StringType()),
    T.StructField("coordinates", T.ArrayType(OPEN_COORD)),
    T.StructField("saved_ts", T.TimestampType()),
])

PING_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("dedup_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

TABLES = {
    "feed_responses": FEED_RESPONSES,
    "route_responses": ROUTE_RESPONSES,
    "landed_pings": LANDED_PINGS,
    "stored_paths": STORED_PATHS,
    "open_paths": OPEN_PATHS,
    "ping_messages": PING_MESSAGES,
}

# A built path: the columns every path-building job returns.
PATH_COLUMNS = [
    "agency_id", "vehicle_id", "route_id", "run_id", "local_date",
    "start_ts", "latest_ts", "n_points", "coordinates",
]

# Landed pings as written by ingestion (partition columns last).
INGESTED_PINGS = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("seconds_since_report", T.DoubleType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("agency_id", T.StringType()),
    T.StructField("local_date", T.DateType()),
])

# Built paths as stored (partition columns last).
BUILT_PATHS = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("start_ts", T.LongType()),
    T.StructField("latest_ts", T.LongType()),
    T.StructField("n_points", T.LongType()),
    T.StructField("coordinates", T.ArrayType(COORD)),
    T.StructField("agency_id", T.StringType()),
    T.StructField("local_date", T.DateType()),
])
