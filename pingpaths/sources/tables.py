"""Reads the input tables with their fixed schemas.

Each table is one Parquet dataset below a tables folder. Only the columns a job
selects are read (column pruning), and filters on them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingpaths.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def landed_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_pings")


def stored_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_paths")


def open_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "open_paths")


def feed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_responses")


def route_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_responses")


def ping_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ping_messages")
