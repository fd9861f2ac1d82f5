"""Point-in-polygon lookups and the city dimension.

Polygons, points and city rows here are made up for the tests.
"""

from __future__ import annotations

from tests.datasets import box
from wxlake.operators.cities import build_city_dimension, validate_cities
from wxlake.operators.geo import locate_points

CONCAVE = [[0.0, 0.0], [4.0, 0.0], [4.0, 2.0], [2.0, 2.0], [2.0, 4.0], [0.0, 4.0], [0.0, 0.0]]
RING_SCHEMA = "polygon_id long, label string, rings array<array<array<double>>>"


def located(spark, polygons, points):
    pts = spark.createDataFrame(points, "city string, longitude double, latitude double")
    layer = spark.createDataFrame(polygons, RING_SCHEMA)
    out = locate_points(pts, {"zone": layer}, ["city", "latitude", "longitude"]).collect()
    return {r["city"]: (r["zone_polygon_id"], r["zone"]) for r in out}


def test_concave_ring_left_edge_in_right_edge_out(spark):
    got = located(
        spark,
        [(1, "z", [CONCAVE])],
        [("a", 1.0, 1.0), ("b", 1.0, 3.0), ("c", 0.0, 1.0), ("d", 3.0, 3.0), ("e", 5.0, 1.0), ("f", 4.0, 1.0)],
    )
    assert {k for k, v in got.items() if v[0] == 1} == {"a", "b", "c"}
    assert {k for k, v in got.items() if v[0] is None} == {"d", "e", "f"}


def test_hole_overlap_and_unmatched(spark):
    polygons = [
        (7, "outer-with-hole", [box(0.0, 0.0, 10.0, 10.0), box(4.0, 4.0, 6.0, 6.0)]),
        (3, "overlapping-low-id", [box(8.0, 8.0, 12.0, 12.0)]),
        (9, "inside-hole", [box(4.5, 4.5, 5.5, 5.5)]),
    ]
    got = located(
        spark,
        polygons,
        [("ring", 2.0, 2.0), ("hole", 4.2, 4.2), ("deep", 5.0, 5.0), ("both", 9.0, 9.0), ("sea", 50.0, 50.0)],
    )
    assert got["ring"] == (7, "outer-with-hole")
    assert got["hole"] == (None, None)
    assert got["deep"] == (9, "inside-hole")
    assert got["both"] == (3, "overlapping-low-id")
    assert got["sea"] == (None, None)


def test_validation_reasons_in_order(spark):
    rows = [
        ("City", "Latitude", "Longitude"),
        ("", "1", "1"),
        (None, "1", "1"),
        ("A", "91", "1"),
        ("B", " 45.5 ", "-181"),
        ("C", "", "1"),
        ("D", "NaN", "1"),
        ("E", " 45.5", "100 "),
    ]
    df = spark.createDataFrame(rows, "city string, latitude string, longitude string")
    reasons = [r["reason"] for r in validate_cities(df).collect()]
    assert reasons == ["header", "empty_name", "empty_name", "bad_latitude", "bad_longitude", "bad_latitude", "bad_latitude", None]


def test_city_dimension_keeps_repeats_and_names_nations(spark):
    cities = spark.createDataFrame(
        [("A", "5", "5"), ("A", "5", "5"), ("B", "15", "15"), ("C", "50", "50")],
        "city string, latitude string, longitude string",
    )
    zones = spark.createDataFrame(
        [(1, "UTC", [box(0.0, 0.0, 20.0, 20.0)])], "polygon_id long, timezone string, rings array<array<array<double>>>"
    )
    countries = spark.createDataFrame(
        [(1, "xx", [box(0.0, 0.0, 10.0, 10.0)]), (2, "yy", [box(10.0, 10.0, 20.0, 20.0)])],
        "polygon_id long, country_code string, rings array<array<array<double>>>",
    )
    names = spark.createDataFrame([("XX", "Exland")], "country_code string, nation string")
    got = sorted(tuple(r) for r in build_city_dimension(cities, zones, countries, names).collect())
    assert got == [
        ("A", 5.0, 5.0, "UTC", "XX", "Exland"),
        ("A", 5.0, 5.0, "UTC", "XX", "Exland"),
        ("B", 15.0, 15.0, "UTC", "YY", "YY"),
        ("C", 50.0, 50.0, None, None, None),
    ]
