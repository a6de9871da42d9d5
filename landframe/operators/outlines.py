"""Outlines of regions of cells, as rings along the cell borders.

An outline is set by the corners where it turns. At each corner, up to four cells meet, and which of
them belong to the region tells how the outline turns there. Following the cell borders from turn to
turn, level and upright by turns, gives the rings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.session import reliable_checkpoint

BUCKET_CORNERS = 100_000        # corners whose rings are followed in one task, more only for one larger region
ROW = 1 << 32                   # a corner is y * ROW + x

# The cells at a corner. An outline that turns there runs along two sides of one of them.
UPPER_LEFT, UPPER_RIGHT, LOWER_LEFT, LOWER_RIGHT = 1, 2, 4, 8
ALL = 15


def turns(cells: int) -> list[int]:
    """The cells around which an outline turns, given the cells of the region at a corner.

    That is a cell alone in or alone out of the region. Where two cells of the region meet only at the
    corner, the outline turns around both others, since cells are linked by their sides alone and
    what the region encloses there is a hole.
    """
    single = (UPPER_LEFT, UPPER_RIGHT, LOWER_LEFT, LOWER_RIGHT)
    if cells in single:
        return [cells]
    if ALL - cells in single:
        return [ALL - cells]
    if cells in (UPPER_LEFT + LOWER_RIGHT, UPPER_RIGHT + LOWER_LEFT):
        return [c for c in single if not c & cells]
    return []


def tile_corners(labelled: DataFrame, tile: int) -> DataFrame:
    """``region``, corner ``x``, ``y`` and the region's ``cells`` there, from each tile's own cells.

    Left out are corners within a tile where the outline does not turn. On the border of a tile the
    other tiles' cells are still to be added.
    """

    def corners(pdf: pd.DataFrame) -> pd.DataFrame:
        left, top = (int(pdf[c].iloc[0]) // tile * tile for c in ("px", "py"))
        region = np.full((tile + 2, tile + 2), -1)
        region[pdf.py - top + 1, pdf.px - left + 1] = pdf.region
        around = [region[:-1, :-1], region[:-1, 1:], region[1:, :-1], region[1:, 1:]]
        y, x = np.indices((tile + 1, tile + 1))
        border = (x % tile == 0) | (y % tile == 0)
        may_turn = np.array([bool(turns(c)) for c in range(ALL + 1)])
        parts = []
        for k, one in enumerate(around):
            cells = sum((other == one) << j for j, other in enumerate(around))
            first = (one >= 0) & (cells & ((1 << k) - 1) == 0)
            keep = first & (border | may_turn[cells])
            parts.append(pd.DataFrame({"region": one[keep], "x": x[keep] + left, "y": y[keep] + top, "cells": cells[keep]}))
        return pd.concat(parts)

    tiles = [F.floor(F.col(c) / tile) for c in ("px", "py")]
    return labelled.select("px", "py", "region").groupBy(*tiles).applyInPandas(
        corners, "region long, x long, y long, cells long")


def follow(region: np.ndarray, x: np.ndarray, y: np.ndarray, cell: np.ndarray) -> dict[int, list[list[int]]]:
    """Closed rings of corners for each region, its outer ring first; ``cell`` is what the outline turns around."""
    order = np.lexsort((cell, x, y, region))
    region, x, y, cell = region[order], x[order], y[order], cell[order]

    def partners(line: np.ndarray, at: np.ndarray, back: np.ndarray) -> list[int]:
        """The turn at the other end of the border that leaves each turn along its line."""
        ends = np.lexsort((~back, at, line, region))        # where two turns share a corner, one border ends first
        other = np.empty(len(ends), np.int64)
        other[ends[::2]], other[ends[1::2]] = ends[1::2], ends[::2]
        return other.tolist()

    level = partners(y, x, (cell & (UPPER_LEFT + LOWER_LEFT)) > 0)
    upright = partners(x, y, (cell & (UPPER_LEFT + UPPER_RIGHT)) > 0)
    corner, seen, rings = (y * ROW + x).tolist(), bytearray(len(order)), {}
    for start, name in enumerate(region.tolist()):          # a region's first turn lies on its outer ring
        if seen[start]:
            continue
        ring, at = [], start
        while not seen[at]:
            across = level[at]
            seen[at] = seen[across] = 1
            ring += [corner[at], corner[across]]
            at = upright[across]
        rings.setdefault(name, []).append([*ring, corner[start]])
    return rings


def region_rings(corners: DataFrame) -> DataFrame:
    """``region`` and its ``rings`` of corners, from the ``cells`` that tiles found at each corner.

    The turns of one region meet in one task, as its outline is one value of the result.
    """
    around = F.array(*[F.array(*[F.lit(c) for c in turns(cells)]).cast("array<long>") for cells in range(ALL + 1)])
    whole = corners.groupBy("region", "x", "y").agg(F.sum("cells").cast("int").alias("cells"))
    found = reliable_checkpoint(whole.select("region", "x", "y", F.explode(around[F.col("cells")]).alias("cell")))
    buckets = found.count() // BUCKET_CORNERS + 1

    def rings(pdf: pd.DataFrame) -> pd.DataFrame:
        found = follow(*(pdf[c].to_numpy() for c in ("region", "x", "y", "cell")))
        return pd.DataFrame({"region": list(found.keys()), "rings": list(found.values())})

    return found.groupBy(F.pmod(F.xxhash64("region"), F.lit(buckets))).applyInPandas(
        rings, "region long, rings array<array<long>>")


def ring_points(rings, grid):
    """Map coordinates of rings of corners on a grid."""
    def point(corner):
        return F.struct((F.lit(grid.x0) + (corner % ROW) * F.lit(grid.dx)).alias("x"),
                        (F.lit(grid.y0) + F.floor(corner / ROW) * F.lit(grid.dy)).alias("y"))

    return F.transform(rings, lambda ring: F.transform(ring, point))
