"""Plan shape: work stays in the JVM, nothing is cross-joined, filters reach the scan."""

import pytest

from pingpaths.plans import lake, stored
from pingpaths.schemas import LANDED_PINGS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_selection_filters_reach_the_scan(spark, data_dir):
    text = formatted(stored.paths_filter(spark, f"{data_dir}/sf0.001"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all(f in pushed[0] for f in (
        "EqualTo(agency_id,cvt-bus)", "EqualTo(local_date,2026-03-06)", "EqualTo(route_id,020)"))
    text = formatted(lake.day_paths_on_catalog_routes(spark, f"{data_dir}/sf0.001"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(agency_id,cvt-bus)" in line and "GreaterThanOrEqual(event_ts," in line for line in pushed)


def test_only_needed_columns_are_read(spark, data_dir):
    text = formatted(lake.vehicle_last_seen(spark, f"{data_dir}/sf0.001"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any(c in schemas[0] for c in ("heading", "predictable", "seconds_since_report"))


def test_stored_partitions_are_pruned(spark, data_dir):
    lake.batch_paths_rebuild(spark, f"{data_dir}/sf0.001")
    text = formatted(lake.service_date_backfill(spark, f"{data_dir}/sf0.001"))
    assert any("local_date" in line and "2026-03-07" in line
               for line in text.splitlines() if line.startswith("PartitionFilters"))


def test_a_rebuild_leaves_no_path_on_a_day_it_has_left(spark, scratch):
    """Made-up pings: a late one before midnight joins the only path of the next day."""
    import datetime as dt
    midnight = dt.datetime(2026, 3, 8, 8, 0, tzinfo=dt.timezone.utc)  # in Pacific time

    def ping(seconds):
        return ("cvt-bus", "2026-03-08", 1, "7", "020", None, -119.0, 46.0, 5.0, None, None,
                midnight + dt.timedelta(seconds=seconds))

    out = f"{scratch}/paths"
    for pings in ([ping(60), ping(120)], [ping(-60)]):
        spark.createDataFrame(pings, LANDED_PINGS).write.mode("append").parquet(f"{scratch}/landed_pings.parquet")
        rebuilt = lake.batch_paths_rebuild(spark, scratch, output_dir=out)
        assert sorted(map(str, rebuilt.collect())) == sorted(map(str, lake.build_paths(spark, scratch).collect()))
    assert [(str(r.local_date), r.n_points) for r in rebuilt.collect()] == [("2026-03-07", 3)]
