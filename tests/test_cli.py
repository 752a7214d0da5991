import pytest

from pingpaths.__main__ import find_job, main, parse_value


def test_parse_and_find():
    assert parse_value("600") == 600 and parse_value("none") is None and parse_value("020") == "020"
    assert parse_value("-5") == -5 and parse_value("cvt-bus") == "cvt-bus"
    assert find_job("geojson_query").__name__ == "geojson_query"
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_runs_a_job(spark, data_dir, scratch):
    main(["paths_filter", f"{data_dir}/sf0.001", f"{scratch}/out", "route_id=none"])
    assert spark.read.parquet(f"{scratch}/out").count() >= 0
