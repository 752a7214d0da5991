"""Defaults shared by every job, and the few session settings the jobs rely on.

Numeric defaults follow the path rules the engine implements: a path ends after
600 seconds without a report, polls come once a minute, the streaming builder
tolerates 5 seconds of lateness, and a path needs three points to be drawn.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

# Seconds of silence after which a vehicle's path ends.
GAP_SECONDS = 600
# Seconds between two polls of the vehicle feed.
POLL_SECONDS = 60
# Event-time lateness the streaming path builder tolerates.
STREAM_LATENESS = "5 seconds"
# Service days are counted in US Pacific time.
SERVICE_TZ = "America/Los_Angeles"
# Paths with fewer clean points are not drawn on a map.
MIN_POINTS = 3
# Width of the time buckets that split one key's rows across tasks.
BUCKET_SECONDS = 3600
# Label used for a missing run in messages and GeoJSON.
NO_RUN = "NONE"
# Bytes of rows that a Python worker gets at once.
PYTHON_BATCH_BYTES = 4 << 20
# Version of the on-disk layout of stores and stream checkpoints. Raising it
# starts new folders instead of resuming state written in an older layout.
STORE_LAYOUT = 6


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in `spark.checkpoint.dir`.

    Outputs, stream checkpoints and lineage cuts live below it so that any
    executor can read them after another one is lost. Where the session names
    none, `pingpaths.shared.dir` is taken; in local mode, as in tests, that
    falls back to a folder below the working directory.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("pingpaths.shared.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = os.path.join(os.getcwd(), "spark-checkpoints")
        spark.conf.set("pingpaths.shared.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of `df` written once to the shared checkpoint folder; later uses read them from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def bound_python_batches(spark: SparkSession) -> None:
    """Has rows sent to Python workers in batches of bounded size, unless the session already sets one.

    Otherwise a batch has 10,000 rows, and its memory grows with the length of their texts.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, PYTHON_BATCH_BYTES)


def output_root(spark: SparkSession) -> str:
    """Root of the jobs' stores: `pingpaths.output.dir` if set, else below the shared checkpoint folder."""
    root = spark.conf.get("pingpaths.output.dir", None)
    shared = shared_dir(spark)
    return root.rstrip("/") if root else f"{shared}/pingpaths"


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable output folder for one job over one set of input tables."""
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/layout{STORE_LAYOUT}/{job}/{tag}"


