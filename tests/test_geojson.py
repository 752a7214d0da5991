import json
from pingpaths.operators import stored as S
from pingpaths.schemas import STORED_PATHS

COORDS = [(-118.25, 34.05, 0.0, 1597680000), (-118.26, 34.06, 0.0, 1597680060), (-118.27, 34.07, 0.0, 1597680120)]


def paths(spark):
    rows = [
        ("bus", "2020-08-17", "1001", "801", None, 1597680120, COORDS),
        ("bus", "2020-08-17", "1001", "801", None, 1597680120, COORDS),
        ("bus", "2020-08-17", "1002", "801", "r", 1597680060, COORDS[:2]),
        ("bus", "2020-08-17", "1003", "801", "r", 1597680120, [COORDS[0], (0.0, 34.0, 0.0, 1597680030)] + COORDS[1:]),
        ("bus", "2020-08-17", "1004", "801", "r", 1597680120, [COORDS[0], (-118.0, 0.0, 0.0, 1597680030), COORDS[1]]),
    ]
    return S.distinct_paths(spark.createDataFrame(rows, STORED_PATHS))


def test_feature_shape(spark):
    r = S.renderable(paths(spark)).orderBy("vehicle_id").collect()
    assert [x.vehicle_id for x in r] == ["1001", "1003"]
    f = json.loads(r[0].feature)
    assert f["type"] == "Feature" and f["geometry"]["type"] == "LineString"
    assert f["geometry"]["coordinates"] == [[-118.25, 34.05, 0.0, 1597680000], [-118.26, 34.06, 0.0, 1597680060],
                                            [-118.27, 34.07, 0.0, 1597680120]]
    assert isinstance(f["geometry"]["coordinates"][0][3], int)
    assert f["properties"] == {"vehicle_id": "1001", "agency_id": "bus", "local_date": "2020-08-17",
                               "route_id": "801", "run_id": "NONE"}
    assert r[1].n_clean == 3
