"""Polygon measures and point-in-polygon joins, as Spark expressions.

Containment uses a grid index: the key of each polygon is listed under every
grid cell its bounding box touches, each point under its own cell, and the
equi-join on the cell leaves only nearby pairs. Only these are joined with the
coordinates for the exact even-odd ray test, so a large polygon is never
copied into its cells. The test itself is a higher-order expression over the ring arrays, so it runs
in the JVM without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.sources.geojson import FEATURE_SCAN_CTE

CELL_DEGREES = 0.1


def _vertices(coordinates: Column) -> Column:
    return F.flatten(F.flatten(coordinates))


def geometry_stats(scanned: DataFrame) -> DataFrame:
    """Parts, rings, vertices, bounds and ring closure of every parsed polygon."""
    coords = F.coalesce(F.col("coordinates"), F.array().cast("array<array<array<array<double>>>>"))
    rings = F.flatten(coords)
    verts = _vertices(coords)
    lons = F.transform(verts, lambda p: F.element_at(p, 1))
    lats = F.transform(verts, lambda p: F.element_at(p, 2))
    closed = F.forall(rings, lambda r: (F.size(r) >= 4) & (F.element_at(r, 1) == F.element_at(r, -1)))
    return (scanned.where(F.col("geom_type").isNotNull())
            .select("source_file", "feature_no", "layer", "code", "geom_type",
                    F.size(coords).cast("int").alias("parts"),
                    F.size(rings).cast("int").alias("rings"),
                    F.size(verts).cast("long").alias("vertices"),
                    F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
                    F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"),
                    closed.alias("closed")))


def _ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    n = F.size(ring)

    def step(acc, i):
        a = F.element_at(ring, i)
        b = F.element_at(ring, F.when(i == 1, n).otherwise(i - 1))
        ax, ay = F.element_at(a, 1), F.element_at(a, 2)
        bx, by = F.element_at(b, 1), F.element_at(b, 2)
        straddles = (ay > py) != (by > py)
        crosses = F.when(straddles, px < (bx - ax) * (py - ay) / (by - ay) + ax).otherwise(F.lit(False))
        return acc + F.when(crosses, F.lit(1)).otherwise(F.lit(0))
    return F.when(n < 1, F.lit(0)).otherwise(F.aggregate(F.sequence(F.lit(1), n), F.lit(0), step))


def contains_point(coordinates: Column, lon: Column, lat: Column) -> Column:
    """Even-odd rule over all rings of all parts (holes excluded)."""
    rings = F.flatten(coordinates)
    total = F.aggregate(rings, F.lit(0), lambda acc, r: acc + _ring_crossings(r, lon, lat))
    return (total % 2) == 1


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _shape(coordinates: Column) -> Column:
    """Key of a polygon's coordinates. Should two polygons share one, the exact test tells them apart."""
    return F.xxhash64(coordinates)


def polygon_cells(polygons: DataFrame, size: float = CELL_DEGREES) -> DataFrame:
    """(shape, cx, cy): the key of each polygon under every grid cell its bounding box touches."""
    verts = _vertices(F.col("coordinates"))
    lons = F.transform(verts, lambda p: F.element_at(p, 1))
    lats = F.transform(verts, lambda p: F.element_at(p, 2))
    boxed = polygons.where(F.size(verts) > 0).select(
        _shape(F.col("coordinates")).alias("shape"), _cell(F.array_min(lons), size).alias("_x0"), _cell(F.array_max(lons), size).alias("_x1"),
        _cell(F.array_min(lats), size).alias("_y0"), _cell(F.array_max(lats), size).alias("_y1"))
    return (boxed.withColumn("cx", F.explode(F.sequence("_x0", "_x1")))
            .withColumn("cy", F.explode(F.sequence("_y0", "_y1")))
            .select("shape", "cx", "cy").distinct())


def points_in_polygons(points: DataFrame, polygons: DataFrame, size: float = CELL_DEGREES) -> DataFrame:
    """Every (point row, polygon row) pair with the point inside the polygon.

    ``points`` needs longitude and latitude; ``polygons`` needs coordinates.
    Other columns of both pass through (names must not clash).
    """
    cells = polygon_cells(polygons, size)
    located = points.withColumn("cx", _cell(F.col("longitude"), size)).withColumn("cy", _cell(F.col("latitude"), size))
    near = located.join(cells, ["cx", "cy"]).drop("cx", "cy")
    pairs = near.join(polygons.withColumn("shape", _shape(F.col("coordinates"))), "shape").drop("shape")
    return pairs.where(contains_point(F.col("coordinates"), F.col("longitude"), F.col("latitude")))


# ---------------------------------------------------------- reference SQL
# Brute force: every vertex and every ring as its own row, aggregated back
# per feature.

BOUNDARY_GEOMETRY_STATS_SQL = f"""WITH {FEATURE_SCAN_CTE},
shapes AS (SELECT source_file, feature_no, layer, code, geom_type,
                  coalesce(coordinates, CAST([] AS DOUBLE[][][][])) AS coordinates
           FROM features WHERE geom_type IS NOT NULL),
ring_rows AS (
  SELECT source_file, feature_no, unnest(flatten(coordinates)) AS ring FROM shapes),
ring_stats AS (
  SELECT source_file, feature_no, count(*) AS rings,
         bool_and(len(ring) >= 4 AND ring[1] = ring[len(ring)]) AS closed
  FROM ring_rows GROUP BY source_file, feature_no),
vertex_rows AS (
  SELECT source_file, feature_no, unnest(ring) AS v FROM ring_rows),
vertex_stats AS (
  SELECT source_file, feature_no, count(*) AS vertices, min(v[1]) AS min_lon, min(v[2]) AS min_lat,
         max(v[1]) AS max_lon, max(v[2]) AS max_lat
  FROM vertex_rows GROUP BY source_file, feature_no)
SELECT s.source_file, s.feature_no, s.layer, s.code, s.geom_type, CAST(len(s.coordinates) AS INTEGER) AS parts,
       CAST(coalesce(r.rings, 0) AS INTEGER) AS rings, coalesce(v.vertices, 0) AS vertices,
       v.min_lon, v.min_lat, v.max_lon, v.max_lat, coalesce(r.closed, true) AS closed
FROM shapes s
LEFT JOIN ring_stats r USING (source_file, feature_no)
LEFT JOIN vertex_stats v USING (source_file, feature_no)"""
