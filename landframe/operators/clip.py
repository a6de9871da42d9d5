"""Clip pixel tables to a region of interest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe.operators import rasterize as R
from landframe.session import broadcast_if_small


def region_spans(regions: DataFrame, grid, epsg: int) -> DataFrame:
    """Rasterise region polygons into runs of grid cells whose centre is inside: (py, px_lo, px_hi).

    ``regions`` holds ``geometry`` rows in ``epsg``. Edges are densified and projected into the
    grid's pixel space, then cut at row centres. The result has at most (grid rows x polygon
    crossings / 2) rows, independent of how many pixels are clipped.
    """
    polys = regions.select(F.lit(0).alias("_rid"), "geometry")
    edges = R.to_pixel_edges(R.geometry_edges(polys, "_rid"), grid, epsg, "_rid")
    return R.centre_spans(edges, grid, "_rid").select("py", "px_lo", "px_hi")


def clip_to_spans(df: DataFrame, spans: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Keep rows whose (px, py) falls in one of the spans: a semi join on py plus a range test.

    Spans are broadcast when their count is within ``max_broadcast_rows`` (their size depends on
    the region and grid, not on the pixel table); otherwise both sides shuffle on py.
    """
    s = broadcast_if_small(spans.select(F.col("py").alias("_py"), "px_lo", "px_hi"), max_broadcast_rows)
    cond = (F.col("py") == F.col("_py")) & (F.col("px") >= F.col("px_lo")) & (F.col("px") <= F.col("px_hi"))
    return df.join(s, cond, "left_semi")
