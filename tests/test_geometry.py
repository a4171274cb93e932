import json
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from areascope.operators import geometry
from areascope.sources import geojson

SQUARE = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]
HOLED = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
          [[1.0, 1.0], [3.0, 1.0], [3.0, 3.0], [1.0, 3.0], [1.0, 1.0]]]]
TWO = [SQUARE[0], [[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 6.0]]]]


def feature(props, gtype, coords):
    geom = None if gtype is None else {"type": gtype, "coordinates": coords}
    return json.dumps({"type": "Feature", "properties": props, "geometry": geom})


@pytest.fixture(scope="module")
def boundary_rows(spark):
    rows = [
        ("b/la.geojson", 0, feature({"LAD21CD": "E06000001", "LAD21NM": "One"}, "Polygon", SQUARE[0])),
        ("b/la.geojson", 1, feature({"LAD21CD": "E06000002", "LAD21NM": "Two"}, "MultiPolygon", TWO)),
        ("b/la.geojson", 2, feature({"LAD21CD": "E06000003", "LAD21NM": None}, "Polygon", HOLED[0])),
        ("b/la.geojson", 3, feature({"LAD21CD": None, "LAD21NM": "No code"}, "Polygon", SQUARE[0])),
        ("b/la.geojson", 4, feature({"LAD21CD": "E06000004"}, None, None)),
        ("b/la.geojson", 5, '{"type":"Feature","properties":{"LAD21CD":"E0600'),
        ("b/la.geojson", 6, json.dumps({"type": "FeatureCollection", "features": []})),
        ("b/la.geojson", 7, feature({"STP21CD": "E54000001", "STP21NM": "Region"}, "Point", [0, 0])),
    ]
    return spark.createDataFrame(rows, "source_file string, feature_no long, feature string") \
        .withColumn("file_modified", F.lit("2024-01-01 00:00:00").cast("timestamp"))


def test_feature_scan_and_quarantine(boundary_rows):
    scanned = {r["feature_no"]: r for r in geojson.geojson_feature_scan(boundary_rows).collect()}
    assert sorted(scanned) == [0, 1, 2, 3, 4, 7]
    assert scanned[0]["coordinates"] == SQUARE and scanned[0]["geom_type"] == "Polygon"
    assert scanned[1]["coordinates"] == TWO and scanned[1]["layer"] == "la"
    assert scanned[2]["name"] is None and scanned[4]["geom_type"] is None
    assert scanned[7]["layer"] == "ics" and scanned[7]["geom_type"] is None
    reasons = {r["feature_no"]: r["reason"] for r in geojson.boundary_quarantine(boundary_rows).collect()}
    assert reasons == {3: "no_code", 4: "no_geometry", 5: "invalid_json", 6: "invalid_json", 7: "no_geometry"}


def test_geometry_stats(boundary_rows):
    stats = {r["feature_no"]: r for r in geometry.geometry_stats(geojson.geojson_feature_scan(boundary_rows)).collect()}
    assert (stats[1]["parts"], stats[1]["rings"], stats[1]["vertices"]) == (2, 2, 9)
    assert (stats[1]["min_lon"], stats[1]["max_lat"]) == (0.0, 6.0)
    assert stats[0]["closed"] is True and stats[1]["closed"] is False
    assert (stats[2]["rings"], stats[2]["vertices"]) == (2, 10)


def _inside(parts, x, y):
    crossings = 0
    for part in parts:
        for ring in part:
            n = len(ring)
            for i in range(n):
                (ax, ay), (bx, by) = ring[i], ring[i - 1]
                if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                    crossings += 1
    return crossings % 2 == 1


def test_points_in_polygons_equal_brute_force(spark):
    rnd = random.Random(3)
    polys = [("a", SQUARE), ("b", HOLED), ("c", TWO)]
    pts = [(i, rnd.uniform(-1, 7), rnd.uniform(-1, 7)) for i in range(300)]
    pdf = spark.createDataFrame(pts, "pid int, longitude double, latitude double")
    gdf = spark.createDataFrame(polys, "code string, coordinates array<array<array<array<double>>>>")
    got = {(r["pid"], r["code"]) for r in geometry.points_in_polygons(pdf, gdf, size=0.5).collect()}
    want = {(i, c) for i, x, y in pts for c, parts in polys if _inside(parts, x, y)}
    assert got == want


def test_large_polygon_is_indexed_without_its_coordinates(spark):
    wide = [[[[-50.0, -50.0], [50.0, -50.0], [50.0, 50.0], [-50.0, 50.0], [-50.0, -50.0]]]]
    gdf = spark.createDataFrame([("wide", wide), ("same", wide)], "code string, coordinates array<array<array<array<double>>>>")
    cells = geometry.polygon_cells(gdf, size=1.0)
    assert cells.columns == ["shape", "cx", "cy"] and cells.count() == 101 * 101
    pdf = spark.createDataFrame([(1, 0.5, 0.5), (1, 0.5, 0.5), (2, 60.0, 0.0)], "pid int, longitude double, latitude double")
    got = sorted((r["pid"], r["code"]) for r in geometry.points_in_polygons(pdf, gdf).collect())
    assert got == [(1, "same"), (1, "same"), (1, "wide"), (1, "wide")]
