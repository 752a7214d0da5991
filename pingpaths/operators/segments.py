"""Splits each key's time-ordered rows into segments at gaps: the engine's path rule.

A row starts a new segment when it is its key's first row, when it comes more
than `gap` seconds after the previous row (or `gap` seconds or more, with
`inclusive=True`), or, with `break_on_change=True`, when one of `order_cols`
differs from the previous row's value (null equal to null).

A plain window partitioned by key puts all rows of one key into one task, and a
single vehicle that reports without pause can hold a large share of a table.
Here rows are partitioned by key *and* a time bucket instead:

1. `partition_for_segments` hash-partitions rows on (key, bucket). Jobs
   deduplicate on a finer grouping right after it, without another shuffle.
2. Inside each (key, bucket) a window finds the local breaks.
3. A summary with one row per (key, bucket) carries the open segment across
   bucket boundaries: its window runs over buckets, not rows, so it stays small
   however many rows a key has.
4. The summary is joined back on (key, bucket), which the rows are already
   partitioned by, so only the summary moves (adaptive execution broadcasts it
   when its measured size is small).

The summary branch reads the input a second time, but only the key and time
columns, instead of caching all rows for the lifetime of a lazy plan.

Each row receives `path_start`, the time of its segment's first row; together
with the key (and `order_cols`) it identifies the segment. `pos` is the row's
0-based place in its segment, `prev_ts` and `prev_<col>` give the previous row
of the key, and `is_start` marks breaks. None of them needs the whole key or
segment in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingpaths.config import BUCKET_SECONDS

_BUCKET = "_bucket"
# Bytes of input files for each task, and up to which Spark chooses the number of tasks.
TASK_INPUT_BYTES = 2 << 20
SMALL_INPUT_BYTES = 64 << 20
# Spark gives inputs of unknown size about this many bytes or more.
UNKNOWN_SIZE = 1 << 60


def _key_col(i: int) -> str:
    return f"_sk{i}"


def partitions_for_input(df: DataFrame) -> int | None:
    """How many partitions keep a task's share of a large input bounded, or None where Spark may choose.

    Left to itself, Spark joins partitions by their compressed size. Pings compress well, so a task would get millions.
    """
    sizes = []
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    for i in range(leaves.size()):
        sizes.append(int(str(leaves.apply(i).stats().sizeInBytes())))
    known = sum(size for size in sizes if size < UNKNOWN_SIZE)
    if known <= SMALL_INPUT_BYTES:
        return None
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-known // TASK_INPUT_BYTES))


def partition_by(df: DataFrame, cols: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Hash-partitions rows on `cols`, a large input into so many partitions that a task's share stays bounded."""
    num_partitions = num_partitions or partitions_for_input(df)
    return df.repartition(num_partitions, *cols) if num_partitions else df.repartition(*cols)


def partition_for_segments(df: DataFrame, keys: Sequence[str], ts: str,
                           bucket_seconds: int = BUCKET_SECONDS,
                           num_partitions: int | None = None) -> DataFrame:
    """Adds non-null key encodings and the time bucket, and hash-partitions on them.

    Null key values are encoded so that they compare equal in the joins below.
    """
    for i, k in enumerate(keys):
        df = df.withColumn(_key_col(i), F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("-")))
    df = df.withColumn(_BUCKET, F.floor(F.col(ts) / F.lit(bucket_seconds)))
    parts = [_key_col(i) for i in range(len(keys))] + [_BUCKET]
    return partition_by(df, parts, num_partitions)


def partition_columns(keys: Sequence[str]) -> list[str]:
    """Columns added by `partition_for_segments`, to keep through a deduplication."""
    return [_key_col(i) for i in range(len(keys))] + [_BUCKET]


def _breaks(cur_ts: Column, prev_ts: Column, cur_vals: list[Column], prev_vals: list[Column],
            gap: int, inclusive: bool, break_on_change: bool) -> Column:
    cond = (cur_ts - prev_ts >= gap) if inclusive else (cur_ts - prev_ts > gap)
    if break_on_change:
        for cur, prev in zip(cur_vals, prev_vals):
            cond = cond | ~cur.eqNullSafe(prev)
    return cond


def mark_segments(df: DataFrame, keys: Sequence[str], ts: str, gap: int, *,
                  order_cols: Sequence[str] = (), break_on_change: bool = False,
                  inclusive: bool = False) -> DataFrame:
    """Marks segments on rows prepared by `partition_for_segments`.

    Rows must be unique per key, `ts` and `order_cols`; `ts` is epoch seconds.
    Ordering is by `ts`, then `order_cols` ascending with nulls first.
    """
    sk = [_key_col(i) for i in range(len(keys))]
    parts = sk + [_BUCKET]
    order = [F.col(ts).asc()] + [F.col(c).asc_nulls_first() for c in order_cols]
    w = Window.partitionBy(*parts).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    rows = df.withColumn("_prev_ts", F.lag(ts).over(w))
    for c in order_cols:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(w))
    local_break = F.col("_prev_ts").isNotNull() & _breaks(
        F.col(ts), F.col("_prev_ts"), [F.col(c) for c in order_cols],
        [F.col(f"_lag_{c}") for c in order_cols], gap, inclusive, break_on_change)
    rows = rows.withColumn("_brk", local_break)
    rows = rows.withColumn("_local_start", F.max(F.when(F.col("_brk"), F.col(ts))).over(running))
    rows = rows.withColumn("_i", F.row_number().over(w) - 1)
    rows = rows.withColumn("_local_break_i", F.max(F.when(F.col("_brk"), F.col("_i"))).over(running))

    # One row per (key, bucket): its first and last row in order and its last local break.
    edge = F.struct(F.col(ts).alias("ts"), *[F.col(c).alias(c) for c in order_cols])
    summary = rows.groupBy(*parts).agg(
        F.min(edge).alias("_first"),
        F.max(edge).alias("_last"),
        F.max(F.when(F.col("_brk"), F.col(ts))).alias("_last_break"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_brk"), F.col("_i"))).alias("_last_break_i"),
    )
    wb = Window.partitionBy(*sk).orderBy(_BUCKET)
    summary = summary.withColumn("_pl", F.lag("_last").over(wb))
    first_break = F.col("_pl").isNull() | _breaks(
        F.col("_first.ts"), F.col("_pl.ts"), [F.col(f"_first.{c}") for c in order_cols],
        [F.col(f"_pl.{c}") for c in order_cols], gap, inclusive, break_on_change)
    summary = summary.withColumn("_fb", first_break)
    # Start of the segment still open at the end of each bucket, when the bucket decides it.
    summary = summary.withColumn("_known", F.coalesce(F.col("_last_break"), F.when(F.col("_fb"), F.col("_first.ts"))))
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.last("_known", ignorenulls=True).over(before))
    # Points of the open segment carried into each bucket: rows since the last break of earlier buckets.
    summary = summary.withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    last_break_i = F.coalesce(F.col("_last_break_i"), F.when(F.col("_fb"), F.lit(0)))
    summary = summary.withColumn("_mark", F.when(last_break_i.isNotNull(), F.col("_rows_before") + last_break_i))
    summary = summary.withColumn(
        "_carry_n", F.col("_rows_before") - F.last("_mark", ignorenulls=True).over(before))
    summary = summary.select(
        *parts, "_fb", "_pl", "_carry_n",
        F.when(F.col("_fb"), F.col("_first.ts")).otherwise(F.col("_carry")).alias("_bucket_start"))

    out = rows.join(summary, on=parts, how="inner")
    first_in_bucket = F.col("_prev_ts").isNull()
    out = out.withColumn("path_start", F.coalesce(F.col("_local_start"), F.col("_bucket_start")))
    out = out.withColumn("is_start", F.col("_brk") | (first_in_bucket & F.col("_fb")))
    out = out.withColumn("prev_ts", F.when(first_in_bucket, F.col("_pl.ts")).otherwise(F.col("_prev_ts")))
    local_i = F.coalesce(F.col("_local_break_i"), F.when(F.col("_fb"), F.lit(0)))
    out = out.withColumn("pos", F.when(local_i.isNotNull(), F.col("_i") - local_i)
                         .otherwise(F.col("_carry_n") + F.col("_i")).cast("int"))
    for c in order_cols:
        out = out.withColumn(f"prev_{c}", F.when(first_in_bucket, F.col(f"_pl.{c}")).otherwise(F.col(f"_lag_{c}")))
    drop = parts + ["_prev_ts", "_brk", "_local_start", "_fb", "_pl", "_bucket_start", "_i", "_local_break_i",
                    "_carry_n"]
    drop += [f"_lag_{c}" for c in order_cols]
    return out.drop(*drop)


def cell_starts(rows: DataFrame, keys: Sequence[str], ts: str, gap: int) -> DataFrame:
    """Path starts of the keyed rule per (key, cell), from any rows with `keys` and `ts`.

    With cells `gap` seconds wide and whole-second times, two rows in one cell
    are less than `gap` apart, so a segment can only start at a cell's first
    row: exactly when the key's previous non-empty cell ended more than `gap`
    seconds before. Only per-cell minima and maxima are needed, which combine
    map-side, and the window runs over cells, bounded by a key's time span
    rather than its volume. Repeated rows do not change the result.

    Returns the encoded key columns, `_bucket` (the cell) and `path_start`,
    to join with rows prepared by `partition_for_segments(..., gap)`.
    """
    enc = [F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("-")).alias(_key_col(i))
           for i, k in enumerate(keys)]
    sk = [_key_col(i) for i in range(len(keys))]
    cells = (rows.select(*enc, F.floor(F.col(ts) / F.lit(gap)).alias(_BUCKET), F.col(ts).alias("_t"))
             .groupBy(*sk, _BUCKET).agg(F.min("_t").alias("_first"), F.max("_t").alias("_last")))
    w = Window.partitionBy(*sk).orderBy(_BUCKET)
    prev_last = F.lag("_last").over(w)
    starts = prev_last.isNull() | (F.col("_first") - prev_last > gap)
    cells = cells.withColumn("_starts", starts)
    start = F.max(F.when(F.col("_starts"), F.col("_first"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return cells.select(*sk, _BUCKET, start.alias("path_start"))


def mark_keyed(prepared: DataFrame, starts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Joins rows prepared with cells of `gap` seconds to their cell's path start."""
    parts = partition_columns(keys)
    return prepared.join(starts, on=parts, how="inner").drop(*parts)
