"""Expressions over the nested geometry type (parts -> rings -> vertices).

A geometry is ``array<array<array<struct<x double, y double>>>>``: parts of a multipolygon,
each a list of closed rings with the outer ring first and holes after it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def geometry_literal(parts) -> Column:
    """Literal geometry column from nested Python lists of (x, y) pairs or Rows with x and y."""

    def point(p):
        x, y = (p["x"], p["y"]) if not isinstance(p, (tuple, list)) else p
        return F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y"))

    return F.array(*[F.array(*[F.array(*[point(p) for p in ring]) for ring in part]) for part in parts])


def geometry_points(geometry: Column) -> Column:
    """All vertices of a geometry as one flat array."""
    return F.flatten(F.flatten(geometry))


def geometry_bbox(geometry: Column) -> Column:
    """struct(xmin, ymin, xmax, ymax) over all vertices."""
    pts = geometry_points(geometry)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"),
    )


def map_geometry(geometry: Column, fn) -> Column:
    """Apply ``fn(point) -> struct(x, y)`` to every vertex, keeping parts, rings and order."""
    return F.transform(geometry, lambda part: F.transform(part, lambda ring: F.transform(ring, fn)))
