"""Pixel <-> map coordinates on a north-up grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cell_centre(grid, px: Column, py: Column) -> tuple[Column, Column]:
    """Map coordinates of the centre of cell (px, py)."""
    x = F.lit(grid.x0) + (px + F.lit(0.5)) * F.lit(grid.dx)
    y = F.lit(grid.y0) + (py + F.lit(0.5)) * F.lit(grid.dy)
    return x, y
