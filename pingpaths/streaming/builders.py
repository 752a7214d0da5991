"""Stateful stream builders behind the streaming jobs.

Built-in stateful operators (deduplication, session windows, streaming
aggregation) are used where their semantics fit. Where a job needs state that
must stay readable by other jobs (held paths, the open-path state), it runs in
`foreachBatch` over versioned tables: batch `n` reads the versions written by
batch `n - 1` and writes its own, so a batch replayed after a failure reads
the same input state and writes the same output.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingpaths.config import GAP_SECONDS, POLL_SECONDS, SERVICE_TZ, shared_dir
from pingpaths.functions.columns import epoch_seconds, local_date, minute_start, run_key
from pingpaths.operators import pings as G
from pingpaths.operators import state as U
from pingpaths.operators import stored as S
from pingpaths.operators.pings import PATH_KEY
from pingpaths.plans.state import COMPLETED_STATE, SAVED_STATE, STATE_CHANGES, append_closed, with_day
from pingpaths.schemas import BUILT_PATHS, OPEN_COORD, PATH_COLUMNS
from pingpaths.sources import store


def _version(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/v=batch={batch_id}"


def _read_version(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame | None:
    target = _version(path, batch_id)
    if batch_id < 0 or not store.store_exists(spark, target):
        return None
    return spark.read.schema(schema).parquet(target)


def _write_version(df: DataFrame, path: str, batch_id: int) -> None:
    store.replace_table(df, path, version=f"batch={batch_id}")


def start(writer, available_now: bool = True, every: str | None = None):
    """Starts a stream: over the input available now (and waits for it), or every `every`
    (e.g. "1 minute") until stopped, or as fast as data arrives."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if every:
        return writer.trigger(processingTime=every).start()
    return writer.start()


# ---------------------------------------------------------------- session paths

def single_pings(valid: DataFrame, lateness: str) -> DataFrame:
    """One ping per path key and second of a stream: the earliest poll's, then the smallest position, as in batch jobs.

    The choice is made when the watermark passes the second, so it depends neither on the order of rows nor on how
    they fall into micro-batches. Pings behind the watermark are dropped; the newest seconds wait for later pings.
    """
    return (valid.withWatermark("event_ts", lateness).groupBy(*PATH_KEY, "event_ts")
            .agg(F.min(F.struct("file_epoch", "longitude", "latitude")).alias("_w"))
            .select(*PATH_KEY, "event_ts", "_w.longitude", "_w.latitude", "_w.file_epoch"))


def waiting_pings(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The winners so far of the seconds that a stream of `single_pings` still holds open, read from its state."""
    state = spark.read.format("statestore").load(checkpoint)
    best = F.col("value")[state.schema["value"].dataType.names[0]]
    return state.select(*[F.col("key")[c].alias(c) for c in [*PATH_KEY, "event_ts"]],
                        *[best[c].alias(c) for c in ("longitude", "latitude", "file_epoch")])


def session_paths(valid: DataFrame, lateness: str, gap: int = GAP_SECONDS, tz: str = SERVICE_TZ) -> DataFrame:
    """Keyed paths of a ping stream as session windows, emitted once closed.

    A gap of exactly `gap` seconds continues a session and one second more
    splits it, as the batch rule does.
    """
    sessions = single_pings(valid, lateness).groupBy(*PATH_KEY, F.session_window("event_ts", f"{gap} seconds")).agg(
        F.min("event_ts").alias("_start"), F.max("event_ts").alias("_end"), F.count(F.lit(1)).alias("n_points"),
        F.sort_array(F.collect_list(F.struct(epoch_seconds("event_ts").alias("ts"), "longitude",
                                             "latitude"))).alias("_pts"))
    coords = F.transform("_pts", lambda p: F.struct(
        p["longitude"].alias("lng"), p["latitude"].alias("lat"), F.lit(0.0).alias("alt"), p["ts"].alias("ts")))
    return sessions.select(
        *PATH_KEY, local_date("_start", tz).alias("local_date"), epoch_seconds("_start").alias("start_ts"),
        epoch_seconds("_end").alias("latest_ts"), "n_points", coords.alias("coordinates"))


# ---------------------------------------------------------------- late report

LATE_REPORT = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("agency_id", T.StringType()),
    T.StructField("watermark", T.TimestampType()), T.StructField("pings", T.LongType()),
    T.StructField("late", T.LongType()),
])

_MARK = T.StructType([T.StructField("max_event_ts", T.TimestampType())])


def start_late_report(valid: DataFrame, report_dir: str, mark_dir: str, checkpoint: str,
                      lateness_seconds: int = 5, available_now: bool = True, every: str | None = None):
    """Counts, per micro-batch and agency, the pings that Spark drops as late.

    Spark drops a batch's late rows by the watermark of the batch before, which knows the events up to
    the one before that.
    """
    def report(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = _read_version(spark, mark_dir, batch_id - 1, _MARK)
        prev_max = prev.first()[0] if prev is not None else None
        before = _read_version(spark, mark_dir, batch_id - 2, _MARK)
        known = before.first()[0] if before is not None else None
        wm = (F.lit(known).cast("timestamp") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
              if known is not None else F.lit(None).cast("timestamp"))
        counts = batch.groupBy("agency_id").agg(
            F.count(F.lit(1)).alias("pings"),
            F.count(F.when(F.col("event_ts") <= wm, 1)).alias("late"))
        counts = counts.select(F.lit(batch_id).cast("long").alias("batch_id"), "agency_id",
                               wm.alias("watermark"), "pings", "late")
        counts.write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/batch_id={batch_id}")
        batch_max = batch.agg(F.max("event_ts")).first()[0]
        new_max = max([t for t in (prev_max, batch_max) if t is not None], default=None)
        _write_version(spark.createDataFrame([(new_max,)], _MARK), mark_dir, batch_id)
    writer = valid.writeStream.foreachBatch(report).option("checkpointLocation", checkpoint)
    return start(writer, available_now, every)


# ---------------------------------------------------------------- minute counts

MINUTE_COUNTS = T.StructType([
    T.StructField("agency_id", T.StringType()), T.StructField("minute_start", T.TimestampType()),
    T.StructField("vehicles", T.LongType()), T.StructField("reports", T.LongType()),
])


REPORTS = T.StructType([
    T.StructField("agency_id", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("route_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()), T.StructField("batch_id", T.LongType()),
    T.StructField("day", T.IntegerType()),
])


def minute_counts(reports: DataFrame, keep=()) -> DataFrame:
    """Exact distinct vehicles and reports per agency and minute; `keep` names columns that a minute determines.

    Rows are dealt by vehicle and minute once, which serves both counts.
    """
    minute = ["agency_id", "minute_start", *keep]
    distinct = (reports.select("agency_id", minute_start("event_ts").alias("minute_start"), *keep, "id", "route_id",
                               "run_id", "event_ts")
                .repartition("agency_id", "minute_start", "id").distinct())
    vehicles = distinct.groupBy(*minute, "id").agg(F.count(F.lit(1)).alias("_n"))
    return vehicles.groupBy(*minute).agg(F.count(F.lit(1)).alias("vehicles"), F.sum("_n").alias("reports"))


def start_reports(valid_landed: DataFrame, out: str, available_now: bool = True, every: str | None = None):
    """Keeps the reports of a lake stream by day, however late they are; a repeated batch replaces what it kept."""
    def step(batch: DataFrame, batch_id: int) -> None:
        (batch.select("agency_id", "id", "route_id", "run_id", "event_ts",
                      F.floor(epoch_seconds("event_ts") / 86400).cast("int").alias("day"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{out}/reports/batch_id={batch_id}"))
    writer = valid_landed.writeStream.foreachBatch(step).option("checkpointLocation", f"{out}/reports_checkpoint")
    return start(writer, available_now, every)


def publish_minute_counts(spark: SparkSession, out: str) -> DataFrame:
    """Revises the counts of the days that have new reports since the last call, and returns all counts.

    After a failure, the next call takes the same days again, which changes nothing more.
    """
    counts_dir, mark = f"{out}/counts_by_day", f"{out}/counted"
    schema = T.StructType([*MINUTE_COUNTS.fields, T.StructField("day", T.IntegerType())])
    if store.store_exists(spark, f"{out}/reports"):
        reports = store.read_store(spark, f"{out}/reports", REPORTS)
        fresh = reports.filter(F.col("batch_id") > store.read_mark(spark, mark, -1))
        newest = fresh.agg(F.max("batch_id")).first()[0]
        if newest is not None:
            touched = fresh.select("day").distinct()
            days = [row["day"] for row in touched.collect()]
            store.overwrite_touched(minute_counts(reports.filter(F.col("day").isin(days)), ["day"]), counts_dir, ["day"], touched)
            store.write_mark(spark, mark, newest)
    if not store.store_exists(spark, counts_dir):
        return spark.createDataFrame([], MINUTE_COUNTS)
    return store.read_store(spark, counts_dir, schema).select(*MINUTE_COUNTS.names)


# ---------------------------------------------------------------- backfill

HELD = T.StructType([
    T.StructField("agency_id", T.StringType()), T.StructField("vehicle_id", T.StringType()),
    T.StructField("route_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("file_epoch", T.LongType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
])

# Paths with the poll that each of their points came from.
KEPT_PATHS = T.StructType([*BUILT_PATHS.fields, T.StructField("polls", T.ArrayType(T.LongType()))])


def start_backfill(landed: DataFrame, out: str, available_now: bool = True, every: str | None = None):
    """Keeps the points of a lake stream, however late they are; a repeated batch replaces what it kept."""
    def step(batch: DataFrame, batch_id: int) -> None:
        (G.lake_pings(batch).select(*PATH_KEY, epoch_seconds("event_ts").alias("ts"), "file_epoch", "longitude", "latitude")
         .write.mode("overwrite").parquet(f"{out}/points/batch_id={batch_id}"))
    writer = landed.writeStream.foreachBatch(step).option("checkpointLocation", f"{out}/checkpoint")
    return start(writer, available_now, every)


def paths_near(paths: DataFrame, points: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """The keyed paths that have a point of their key at most `gap` seconds before, after or within them.

    Only these can change through `points`: any other path stays more than `gap` seconds away from its neighbours.
    Paths and points meet by key and day, so a vehicle's whole history is never gathered.
    """
    day = lambda ts: F.floor(ts / 86400)
    key = F.struct("agency_id", "vehicle_id", "route_id", run_key().alias("run")).alias("_key")
    seconds = points.select(key, "ts", day(F.col("ts")).alias("_day")).distinct()
    first, last = F.col("start_ts") - gap, F.col("latest_ts") + gap
    spans = paths.select(key, *PATH_KEY, "start_ts", first.alias("_first"), last.alias("_last"),
                         F.explode(F.sequence(day(first), day(last))).alias("_day"))
    near = (spans["_key"] == seconds["_key"]) & (spans["_day"] == seconds["_day"]) & seconds["ts"].between(
        spans["_first"], spans["_last"])
    return spans.join(seconds, near, "left_semi").select(*PATH_KEY, "start_ts").distinct()


def publish_backfill(spark: SparkSession, out: str, gap: int = GAP_SECONDS) -> DataFrame:
    """Works the points that came since the last call into the stored paths, and returns all paths.

    Stored paths near new points are taken apart and built anew together with them; of the others, only those that
    share a day with a changed path are written again. Each point keeps the poll it came from, so that the same point
    wins a second as if all paths were built at once. After a failure, the next call takes the same points again,
    which changes nothing more.
    """
    shared_dir(spark)
    stored_dir, mark, folders = f"{out}/paths_{gap}", f"{out}/absorbed_{gap}", ["agency_id", "local_date"]
    is_stored = store.store_exists(spark, stored_dir)
    stored = store.read_store(spark, stored_dir, KEPT_PATHS) if is_stored else spark.createDataFrame([], KEPT_PATHS)
    if not store.store_exists(spark, f"{out}/points"):
        return stored
    points = (spark.read.schema(T.StructType([*HELD.fields, T.StructField("batch_id", T.LongType())]))
              .option("basePath", f"{out}/points").parquet(f"{out}/points")
              .filter(F.col("batch_id") > store.read_mark(spark, mark, -1)))
    newest, first, last = points.agg(F.max("batch_id"), F.min("ts"), F.max("ts")).first()
    if newest is None:
        return stored
    points = points.select(*HELD.names)
    reachable = stored.filter((F.col("latest_ts") >= first - gap) & (F.col("start_ts") <= last + gap))
    near = paths_near(reachable, points, gap)
    same = lambda a, b: [a[c].eqNullSafe(b[c]) for c in [*PATH_KEY, "start_ts"]]
    opened = reachable.join(near, same(reachable, near), "left_semi").checkpoint()
    known = opened.select(*PATH_KEY, F.explode(F.arrays_zip("coordinates", "polls")).alias("p")).select(
        *PATH_KEY, F.col("p.coordinates.ts").alias("ts"), F.col("p.polls").alias("file_epoch"),
        F.col("p.coordinates.lng").alias("longitude"), F.col("p.coordinates.lat").alias("latitude"))
    pooled = S.pooled_points(known.unionByName(points), ["file_epoch", "longitude", "latitude"], gap=gap)
    polls = F.transform(F.sort_array(F.collect_list(F.struct("ts", "file_epoch"))), lambda p: p["file_epoch"])
    built = S.rebuild(pooled, gap, extra_aggs=[polls.alias("polls")]).select(*KEPT_PATHS.names).checkpoint()
    touched = built.select(*folders).union(opened.select(*folders)).distinct()
    beside = store.partitions_around(stored, touched, folders).join(touched, folders, "left_semi")
    beside = beside.join(opened, same(beside, opened), "left_anti")
    store.overwrite_touched(built.unionByName(beside).checkpoint(), stored_dir, folders, touched)
    store.write_mark(spark, mark, newest)
    return store.read_store(spark, stored_dir, KEPT_PATHS)


# ---------------------------------------------------------------- path updater

UPDATER_STATE = SAVED_STATE
# Commits of a run of the updater that stay on disk.
KEPT_COMMITS = 8
PENDING = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("agency_id", T.StringType()),
    T.StructField("vehicle_id", T.StringType()), T.StructField("route_id", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("ts", T.DoubleType()),
    T.StructField("received_ts", T.TimestampType()), T.StructField("body_ok", T.BooleanType()),
])


def _as_state(paths: DataFrame) -> DataFrame:
    return paths.select(*[f.name for f in SAVED_STATE.fields])


def _initial_state(initial: DataFrame) -> DataFrame:
    first = F.try_element_at("coordinates", F.lit(1))["ts"]
    last = F.try_element_at("coordinates", F.lit(-1))["ts"]
    return initial.select("agency_id", "vehicle_id", "route_id", "run_id", first.alias("start_ts"),
                          last.alias("last_ts"), F.size("coordinates").cast("long").alias("n_points"),
                          F.col("coordinates").cast(T.ArrayType(OPEN_COORD)).alias("coordinates"))


class UpdaterTables(NamedTuple):
    """The tables of the updater stream: open and closed paths, and the changes of every minute."""
    open: DataFrame
    closed: DataFrame
    changes: DataFrame


def _after_minutes(state: DataFrame, ready: DataFrame, gap: int, period: int) -> UpdaterTables:
    """What the minutes of `ready` make of the open paths in `state`."""
    pings, steps = U.minute_pings(ready, period)
    changes = U.state_changes(state, pings, U.processed_steps(ready, period), gap, period)
    result = U.advance(state, pings, steps, gap).checkpoint(eager=True)
    by_status = lambda status: _as_state(result.filter(F.col("status") == status))
    return UpdaterTables(by_status("open"), by_status("closed"), with_day(changes, period))


def start_updater(messages: DataFrame, initial: DataFrame, out: str, gap: int = GAP_SECONDS,
                  period: int = POLL_SECONDS, available_now: bool = True, every: str | None = "1 minute"):
    """Advances the open paths with each micro-batch of queued messages.

    A message counts in the batch that first delivers it, by its earliest
    delivery there. A redelivery may come at any time, so the stream's state
    keeps every message id. The newest minute of a batch may still be incomplete, so it is
    held as pending until a later minute arrives; minutes before it are
    replayed in order. `read_updater` reads the results.

    The state after a micro-batch is its commit. Only the last few commits of a run are kept, as a
    repeated batch starts from the one before it.
    """
    commits: list[int] = []
    # Within a micro-batch, current_timestamp() is one fixed instant, the same if the batch is repeated.
    fields = [c for c in messages.columns if c != "message_id"]
    first_deliveries = (
        messages.withColumn("_batch", F.current_timestamp()).groupBy("message_id")
        .agg(F.min("_batch").alias("_first"), F.min_by(F.struct(*fields), F.struct("received_ts", "body")).alias("_m"))
        .filter(F.col("_first") == F.current_timestamp()).select("message_id", "_m.*"))

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        state = _read_version(spark, f"{out}/state", batch_id - 1, UPDATER_STATE)
        state = _initial_state(initial) if state is None else state
        pending = _read_version(spark, f"{out}/pending", batch_id - 1, PENDING)
        decoded = U.decode_messages(batch).select(*[f.name for f in PENDING.fields])
        pool = decoded.filter("body_ok")
        pool = pool if pending is None else pending.unionByName(pool)
        pool = pool.checkpoint(eager=True)
        minute = F.floor(epoch_seconds("received_ts") / period)
        newest = pool.agg(F.max(minute)).first()[0]
        if newest is None:
            new_state, held = state, pool
        else:
            done = _after_minutes(state, pool.filter(minute < newest), gap, period)
            store.append_new(done.changes, f"{out}/state_changes",
                             ["agency_id", "day", "vehicle_id", "step", "kind"], STATE_CHANGES, ["agency_id", "day"])
            append_closed(done.closed, f"{out}/completed")
            new_state, held = done.open, pool.filter(minute == newest)
        _write_version(held, f"{out}/pending", batch_id)
        _write_version(new_state, f"{out}/state", batch_id)
        commits.append(batch_id)
        if len(commits) > KEPT_COMMITS:
            old = commits.pop(0)
            for table in ("state", "pending"):
                store.remove_version(spark, f"{out}/{table}", f"batch={old}")
    writer = (first_deliveries.writeStream.outputMode("update").foreachBatch(step)
              .option("checkpointLocation", f"{out}/checkpoint"))
    return start(writer, available_now, every)


def flush_updater(spark: SparkSession, initial: DataFrame, out: str, gap: int = GAP_SECONDS,
                  period: int = POLL_SECONDS) -> None:
    """Replays the held last minute, for readers who want it before the next one has begun.

    The minute may be incomplete, so its results are provisional. They are stored under the name of the commit they
    follow, apart from the final ones. Once the stream goes on, there is a newer commit, and they no longer count.
    """
    shared_dir(spark)
    pending = store.read_current(spark, f"{out}/pending", PENDING)
    if store.current_version(spark, f"{out}/state") is None:
        store.replace_table(_initial_state(initial), f"{out}/state", version="initial")
    if pending is None or pending.isEmpty():
        return
    commit = store.current_version(spark, f"{out}/state")
    state = store.read_current(spark, f"{out}/state", UPDATER_STATE)
    for name, table in _after_minutes(state, pending, gap, period)._asdict().items():
        store.replace_table(table, f"{out}/provisional/{name}", version=commit)
    store.replace_table(pending.limit(0), f"{out}/provisional/complete", version=commit)


def read_updater(spark: SparkSession, out: str) -> UpdaterTables:
    """The updater's results up to its newest commit, with the provisional ones that follow it, if any."""
    commit = store.current_version(spark, f"{out}/state")

    def stored(path: str, schema: T.StructType) -> DataFrame:
        exists = store.store_exists(spark, path)
        return store.read_store(spark, path, schema) if exists else spark.createDataFrame([], schema)

    opened = store.read_current(spark, f"{out}/state", UPDATER_STATE)
    closed = stored(f"{out}/completed", COMPLETED_STATE).select(*UPDATER_STATE.names)
    changes = stored(f"{out}/state_changes", STATE_CHANGES)
    if not store.store_exists(spark, f"{out}/provisional/complete/v={commit}/_SUCCESS"):
        return UpdaterTables(opened, closed, changes)
    ahead = lambda name, schema: stored(f"{out}/provisional/{name}/v={commit}", schema)
    return UpdaterTables(ahead("open", UPDATER_STATE), closed.unionByName(ahead("closed", UPDATER_STATE)),
                         changes.unionByName(ahead("changes", STATE_CHANGES)))
