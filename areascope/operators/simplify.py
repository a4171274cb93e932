"""Fewer vertices for boundary polygons, by least triangle area."""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascope.sources.geojson import COORDINATES

# Share of its vertices that a ring keeps, by layer; other layers stay as they are.
KEEP = {"la": 0.2141, "ics": 0.0475}


def _area(a, b, c) -> float:
    return abs((b[0] - a[0]) * (c[1] - a[1]) - (c[0] - a[0]) * (b[1] - a[1])) / 2


def thinned(ring: list, stay: int) -> list:
    """``stay`` vertices of an open ring: the one with the least triangle goes first, of equal ones the earliest.

    A removal changes only the triangles of the two neighbours. These are
    queued anew, and entries that no longer hold are passed over.
    """
    n = len(ring)
    before, after = [(i - 1) % n for i in range(n)], [(i + 1) % n for i in range(n)]
    areas = [_area(ring[before[i]], ring[i], ring[after[i]]) for i in range(n)]
    queue = [(area, i) for i, area in enumerate(areas)]
    heapq.heapify(queue)
    for _ in range(n - stay):
        area, i = heapq.heappop(queue)
        while areas[i] != area:
            area, i = heapq.heappop(queue)
        areas[i] = None
        a, b = before[i], after[i]
        after[a], before[b] = b, a
        for k in (a, b):
            areas[k] = _area(ring[before[k]], ring[k], ring[after[k]])
            heapq.heappush(queue, (areas[k], k))
    return [point for point, area in zip(ring, areas) if area is not None]


def simplified_ring(ring: list, keep: float) -> list:
    """A closed ring with the share ``keep`` of its vertices, rounded up, and at least 3."""
    own = ring[:-1] if len(ring) > 1 and ring[0] == ring[-1] else ring
    stay = max(3, math.ceil(Fraction(str(keep)) * len(own)))
    own = thinned(own, stay) if len(own) > stay else own
    return own + own[:1]


def _simplified(keep: float):
    @F.pandas_udf(COORDINATES)
    def run(shapes: pd.Series) -> pd.Series:
        points = lambda ring: [[float(v) for v in point] for point in ring]
        return shapes.map(lambda parts: None if parts is None else [
            [simplified_ring(points(ring), keep) for ring in part] for part in parts])
    return run


def _vertices(shape: Column) -> Column:
    sizes = F.transform(F.flatten(shape), F.size)
    return F.coalesce(F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))


def boundary_simplification(scanned: DataFrame, keep: dict[str, float] = KEEP) -> DataFrame:
    """Every parsed polygon with ``keep`` of its vertices by layer; parts, rings and order stay.

    Only layers to be thinned pass through Python; the others' rings are
    closed where they are not, and otherwise unchanged.
    """
    shapes = scanned.where(F.col("geom_type").isNotNull())
    closed = lambda ring: F.when((F.size(ring) > 0) & ((F.size(ring) == 1) | (F.get(ring, F.lit(0)) != F.element_at(ring, -1))),
                                 F.concat(ring, F.slice(ring, 1, 1))).otherwise(ring)
    layer = F.coalesce("layer", F.lit(""))
    whole = F.transform("coordinates", lambda part: F.transform(part, closed))
    parts = [shapes.where(~layer.isin(*keep)).withColumn("thin", whole)]
    parts += [shapes.where(layer == name).withColumn("thin", _simplified(share)("coordinates")) for name, share in keep.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("source_file", "feature_no", "layer", "code", "geom_type", _vertices(F.col("coordinates")).alias("vertices_before"),
                      _vertices(F.col("thin")).alias("vertices_after"), F.col("thin").alias("coordinates"))
