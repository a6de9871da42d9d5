"""Connected regions of a pixel table: cells that hang together over shared cell sides.

Cells are labelled within square tiles first, each tile in one task of bounded size. Regions of
neighbouring tiles that meet at their border are then linked, and the few links are followed to the
end, so a region may span any number of tiles. A region is named by its first cell in row order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.operators import outlines
from landframe.operators.components import components
from landframe.session import reliable_checkpoint

TILE = 256
ROW = 1 << 32       # region = py * ROW + px of its first cell


def label_cells(px: np.ndarray, py: np.ndarray, tile: int) -> np.ndarray:
    """Region of each cell of one tile."""
    name = py * ROW + px
    order = np.argsort(name)
    at = np.full((tile, tile), -1)
    at[py[order] % tile, px[order] % tile] = np.arange(len(order))
    a = np.concatenate([at[:, :-1].ravel(), at[:-1].ravel()])
    b = np.concatenate([at[:, 1:].ravel(), at[1:].ravel()])     # the cell to the right, then the one below
    both = (a >= 0) & (b >= 0)
    a, b = a[both], b[both]
    first = np.arange(len(order))
    while (first[a] != first[b]).any():
        low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
        np.minimum.at(first, high, low)
        while (first[first] != first).any():
            first = first[first]
    out = np.empty(len(order), np.int64)
    out[order] = name[order][first]
    return out


def tile_regions(pixels: DataFrame, by: str | None = None) -> DataFrame:
    """``pixels`` (one row a cell) with ``region``, connected within tiles only; cells need equal ``by``."""
    keep = ["px", "py", *([by] if by else [])]
    tile = TILE

    def label(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[keep].assign(region=label_cells(pdf.px.to_numpy(), pdf.py.to_numpy(), tile))

    keyed = pixels.select(*keep, F.floor(F.col("px") / tile).alias("_tx"), F.floor(F.col("py") / tile).alias("_ty"))
    schema = pixels.select(*keep).withColumn("region", F.lit(0).cast("long")).schema
    return keyed.groupBy("_tx", "_ty", *keep[2:]).applyInPandas(label, schema)


def border_links(labelled: DataFrame, by: str | None = None) -> DataFrame:
    """Regions ``a`` and ``b`` of neighbouring tiles that share a cell side."""
    same = ["px", "py", *([by] if by else [])]
    links = []
    for axis in ("px", "py"):
        last = labelled.where(F.pmod(axis, F.lit(TILE)) == TILE - 1).withColumn(axis, F.col(axis) + 1)
        first = labelled.where(F.pmod(axis, F.lit(TILE)) == 0)
        links.append(last.withColumnRenamed("region", "a").join(first.withColumnRenamed("region", "b"), same)
                     .select("a", "b"))
    return links[0].unionByName(links[1]).distinct()


def connected_regions(pixels: DataFrame, by: str | None = None) -> DataFrame:
    """Each cell (``px``, ``py``, ``by``) with the ``region`` it belongs to."""
    labelled = reliable_checkpoint(tile_regions(pixels, by))
    return _merged(labelled, components(border_links(labelled, by)))


def _merged(regions: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace the region of a tile by the whole region."""
    joined = regions.join(groups, regions.region == groups.node, "left")
    return joined.withColumn("region", F.coalesce("component", "region")).drop("node", "component")


def region_extents(pixels: DataFrame, by: str | None = None) -> DataFrame:
    """One row per region: its first cell (``first_px``, ``py_min``), ``pixels`` and extent.

    Cells are added up within tiles before regions are merged, so no region meets in one task.
    """
    labelled = reliable_checkpoint(tile_regions(pixels, by))
    return _extents(labelled, components(border_links(labelled, by)), by)


def _extents(labelled: DataFrame, groups: DataFrame, by: str | None) -> DataFrame:
    keys = ["region", *([by] if by else [])]
    parts = labelled.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pixels"), F.min("px").alias("px_min"), F.max("px").alias("px_max"),
        F.max("py").alias("py_max"))
    whole = _merged(parts, groups).groupBy(*keys).agg(
        F.sum("pixels").alias("pixels"), F.min("px_min").alias("px_min"), F.max("px_max").alias("px_max"),
        F.max("py_max").alias("py_max"))
    return whole.select((F.col("region") % ROW).alias("first_px"), F.floor(F.col("region") / ROW).alias("py_min"),
                        *keys[1:], "pixels", "px_min", "px_max", "py_max")


def region_outlines(pixels: DataFrame, by: str | None = None) -> DataFrame:
    """The rows of ``region_extents`` with ``rings``, the outline of each region.

    Tiles reduce their cells to the corners where an outline turns, so only these meet for a region.
    """
    labelled = reliable_checkpoint(tile_regions(pixels, by))
    groups = reliable_checkpoint(components(border_links(labelled, by)))
    rings = outlines.region_rings(_merged(outlines.tile_corners(labelled, TILE), groups)).select(
        (F.col("region") % ROW).alias("first_px"), F.floor(F.col("region") / ROW).alias("py_min"), "rings")
    return _extents(labelled, groups, by).join(rings, ["first_px", "py_min"])
