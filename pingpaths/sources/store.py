"""Writers for the engine's stores: partitioned Parquet tables and exported text.

All writes are idempotent. Re-running a job replaces what it wrote before
instead of adding it again:

* `overwrite_partitions` replaces only the partitions present in the data
  (dynamic partition overwrite) and leaves the others untouched.
* `overwrite_all` does the same and also empties partitions that the store's
  jobs filled before and no longer fill; a manifest in the store lists them.
* `overwrite_touched` replaces listed partitions, also by nothing.
* `replace_table` writes a complete new version of a small table, including an
  empty one, and then points readers at it; dynamic overwrite cannot empty a
  partition, so whole-state tables use this instead.
* `append_new` appends only the rows whose identity is not stored yet.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from urllib.parse import unquote

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lists the partitions that the jobs of a store have filled.
MANIFEST = "_FILLED"


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replaces the partitions present in `df` and keeps all others.

    Spark rebalances the rows: a large output partition is written by as many tasks as its size
    asks for, and small ones share a task.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def partition_files(spark: SparkSession, path: str, pattern: str) -> set[str]:
    """Paths of the stored files in the partitions whose folders match `pattern`."""
    fs, hpath = _fs(spark, f"{path.rstrip('/')}/{pattern}/part-*")
    return {str(f.getPath()) for f in fs.globStatus(hpath) or []}


def _filled(spark: SparkSession, path: str) -> set[str]:
    """The partitions that the manifest of a store lists: those that its jobs have filled."""
    text = _read_text_file(spark, f"{path.rstrip('/')}/{MANIFEST}")
    return set(json.loads(text)) if text else set()


def _overwrite_and_clear(df: DataFrame, path: str, partition_cols: Sequence[str], pattern: str, clear) -> None:
    """Replaces the partitions in `df`, empties those of `clear(folder, filled)` that it left, and notes what is filled.

    The manifest is written last. After a failure, it still lists all that a new attempt may have to empty.
    """
    spark = df.sparkSession
    folders = lambda files: {"/".join(f.split("/")[-1 - len(partition_cols):-1]) for f in files}
    filled = _filled(spark, path)
    before = partition_files(spark, path, pattern)
    overwrite_partitions(df, path, partition_cols)
    after = partition_files(spark, path, pattern)
    stale = {folder for folder in folders(before & after) if clear(folder, filled)}
    nothing = df.drop(*partition_cols).limit(0)
    for folder in sorted(stale):
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    _write_text_file(spark, f"{path.rstrip('/')}/{MANIFEST}", json.dumps(sorted((filled | folders(after - before)) - stale)))


def overwrite_slice(df: DataFrame, path: str, partition_cols: Sequence[str], pattern: str) -> None:
    """Replaces all partitions whose folders match `pattern`, also those for which `df` has no rows.

    Dynamic overwrite leaves a partition without new rows as it was. Such partitions still hold files
    from before; they are overwritten with no rows.
    """
    _overwrite_and_clear(df, path, partition_cols, pattern, lambda folder, filled: True)


def overwrite_all(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replaces all that the store's jobs have filled: partitions that `df` no longer fills become empty.

    Partitions that came from elsewhere are not in the manifest. They stay, unless `df` has rows for them.
    """
    _overwrite_and_clear(df, path, partition_cols, "/".join(["*"] * len(partition_cols)),
                         lambda folder, filled: folder in filled)


def overwrite_touched(df: DataFrame, path: str, partition_cols: Sequence[str], touched: DataFrame) -> None:
    """Replaces the partitions that `touched` lists by the rows of `df`; those without rows become empty.

    `touched` has the partition columns. Its rows are collected: they name folders, such as the days of a batch.
    """
    names = {"/".join(f"{c}={row[c]}" for c in partition_cols) for row in touched.select(*partition_cols).distinct().collect()}
    _overwrite_and_clear(df, path, partition_cols, "/".join(["*"] * len(partition_cols)),
                         lambda folder, filled: unquote(folder) in names)


def write_mark(spark: SparkSession, path: str, value: int) -> None:
    """Notes how far a job has come."""
    _write_text_file(spark, path, json.dumps(value))


def read_mark(spark: SparkSession, path: str, default: int) -> int:
    text = _read_text_file(spark, path)
    return json.loads(text) if text else default


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a partitioned store with a fixed schema; partition values keep their types."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def store_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def replace_table(df: DataFrame, path: str, partition_cols: Sequence[str] = (),
                  version: str | None = None, file_format: str = "parquet") -> str:
    """Writes `df` as a new version below `path` and commits it last.

    Readers follow the `_CURRENT` pointer, so they see either the previous
    version or the complete new one, never a mix. Without a `version` each write
    gets a folder of its own. A stream's step names its version instead, so that a
    replayed step rewrites what it wrote.
    """
    spark = df.sparkSession
    version = version or uuid.uuid4().hex
    target = f"{path.rstrip('/')}/v={version}"
    if partition_cols:
        writer = df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    else:
        writer = df.write
    writer.mode("overwrite").format(file_format).save(target)
    _write_text_file(spark, f"{path.rstrip('/')}/_CURRENT", json.dumps({"version": version}))
    return target


def remove_version(spark: SparkSession, path: str, version: str) -> None:
    """Removes a version that the calling job wrote itself and that no reader needs any more."""
    fs, target = _fs(spark, f"{path.rstrip('/')}/v={version}")
    fs.delete(target, True)


def current_version(spark: SparkSession, path: str) -> str | None:
    text = _read_text_file(spark, f"{path.rstrip('/')}/_CURRENT")
    return json.loads(text)["version"] if text else None


def read_current(spark: SparkSession, path: str, schema: T.StructType,
                 file_format: str = "parquet") -> DataFrame | None:
    """The committed version of a table written by `replace_table`, or None."""
    version = current_version(spark, path)
    if version is None:
        return None
    target = f"{path.rstrip('/')}/v={version}"
    return spark.read.schema(schema).option("basePath", target).format(file_format).load(target)


def partitions_around(stored: DataFrame, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """The partitions of `stored` between the least and the greatest value that `df` has in each column.

    One row of bounds prunes the partitions, however many of them `df` touches.
    """
    if not partition_cols:
        return stored
    bounds = df.agg(*[f(c).alias(f"{name}_{c}") for c in partition_cols for name, f in (("min", F.min), ("max", F.max))]).first()
    for c in partition_cols:
        stored = stored.filter(F.col(c).isNull() | F.col(c).between(F.lit(bounds[f"min_{c}"]), F.lit(bounds[f"max_{c}"])))
    return stored


def append_new(df: DataFrame, path: str, identity: Sequence[str], schema: T.StructType,
               partition_cols: Sequence[str] = ()) -> None:
    """Appends the rows of `df` whose identity is not in the store yet.

    Identity columns may hold nulls; they compare equal. Re-running with the
    same rows appends nothing. With `partition_cols`, which must be part of the
    identity, only partitions between the least and the greatest new value of each are read.
    """
    spark = df.sparkSession
    if store_exists(spark, path):
        stored = read_store(spark, path, schema)
        stored = partitions_around(stored, df, partition_cols)
        stored = stored.select(*identity)
        cond = [df[c].eqNullSafe(stored[c]) for c in identity]
        df = df.join(stored, on=cond, how="left_anti")
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def _local_writer(folder: str, staged: str) -> Callable[[Iterator[Row]], Iterator[tuple[str]]]:
    """A function that writes files below a mounted folder from rows of name and line, ordered by name.

    Each file is written aside and then takes its name in one step. Files that have a checksum of Hadoop's beside
    them stay as they are, as it would no longer match; their names are returned.
    """
    def write(rows: Iterator[Row]) -> Iterator[tuple[str]]:
        for name, lines in groupby(rows, lambda row: row[0]):
            target, aside = f"{folder}/{name}", f"{staged}/{TaskContext.get().taskAttemptId()}"
            parent, own = os.path.split(target)
            if os.path.exists(f"{parent}/.{own}.crc"):
                yield (name,)
                continue
            os.makedirs(parent, exist_ok=True)
            os.makedirs(staged, exist_ok=True)
            with open(aside, "wb") as file:
                file.writelines((line or "").encode("utf-8", "surrogatepass") + b"\n" for _, line in lines)
            os.replace(aside, target)

    return write


def publish_files(df: DataFrame, path: str, name_col: str, order_col: str, line_col: str) -> None:
    """Writes one text file per name from ordered lines, under that very name below `path`.

    A name may hold folders. An earlier file of the same name is replaced in one step; other files stay
    as they are. Each file is written by one task to a folder of its own first and then moved to its place,
    which only touches names, not contents.

    In mounted folders, the tasks do both: Hadoop starts a process for each file that it creates there. In other
    stores, and where files with checksums are replaced, Spark writes the files, and they are moved from here.
    """
    spark = df.sparkSession
    staged = f"{path.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    lines = df.repartition(name_col).sortWithinPartitions(name_col, order_col).select(name_col, line_col)
    fs, root = _fs(spark, staged)
    if fs.getUri().getScheme() == "file":
        aside = root.toUri().getPath()
        try:
            left = lines.rdd.mapPartitions(_local_writer(os.path.dirname(aside), aside)).collect()
        finally:
            fs.delete(root, True)
        if not left:
            return
        names = spark.createDataFrame(left, T.StructType([T.StructField(name_col, T.StringType())]))
        lines = (df.join(F.broadcast(names), name_col, "left_semi").repartition(name_col)
                 .sortWithinPartitions(name_col, order_col).select(name_col, line_col))
    lines.write.option("lineSep", "\n").partitionBy(name_col).text(staged)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(root.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename = getattr(hadoop, "Options$Rename")
    replace = spark.sparkContext._gateway.new_array(rename, 1)
    replace[0] = rename.OVERWRITE

    def move(file) -> None:
        name = unquote(file.getParent().getName().partition("=")[2])
        target = hadoop.Path(f"{path.rstrip('/')}/{name}")
        fs.mkdirs(target.getParent())
        context.rename(file, target, replace)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(move, [f.getPath() for f in fs.globStatus(hadoop.Path(f"{staged}/*/part-*")) or []]))
    fs.delete(root, True)
