"""Resampling jobs: coarser grids, band harmonisation and reprojection of the 2019 composite."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions.projection import project_columns
from landframe.operators import resample as RS
from landframe.operators.composite import first_valid_mosaic
from landframe.plans.composites import composite_period
from landframe.sources.tables import Grid, Tables

PERIOD = "2019"
COARSE_GRID = "utm44n_20m"
GEOGRAPHIC_GRID = "wgs84_1e-4"
BORDER_STEPS = 32    # points per side that trace a grid's border in another coordinate system


def covering_grid(spark: SparkSession, source: Grid, epsg: int,
                  resolution: tuple[float, float] | None = None) -> Grid:
    """A grid in ``epsg`` that covers ``source``, with cells of ``resolution`` (width, height).

    Without a resolution, cells are square and the diagonal keeps its number of cells.
    """
    along = [k / BORDER_STEPS for k in range(BORDER_STEPS + 1)]
    border = [p for t in along for p in ((t, 0.0), (t, 1.0), (0.0, t), (1.0, t))]
    points = spark.createDataFrame([(source.x0 + u * source.width * source.dx, source.y0 + v * source.height * source.dy)
                                    for u, v in border], "x double, y double")
    left, right, low, high = project_columns(points, "x", "y", source.epsg, epsg, "u", "v").agg(
        F.min("u"), F.max("u"), F.min("v"), F.max("v")).first()
    if resolution is None:
        side = math.hypot(right - left, high - low) / math.hypot(source.width, source.height)
        resolution = side, side
    dx, dy = (math.copysign(r, d) for r, d in zip(resolution, (source.dx, source.dy)))
    return Grid(f"epsg{epsg}_{resolution[0]:g}x{resolution[1]:g}", epsg, left if dx > 0 else right,
                low if dy > 0 else high, dx, dy, math.ceil((right - left) / abs(dx) - 1e-6),
                math.ceil((high - low) / abs(dy) - 1e-6), source.nodata)


def joint_grid(spark: SparkSession, grids: list[Grid]) -> Grid:
    """The first grid, extended by whole cells until it covers all."""
    first = grids[0]
    cells = [(0, 0, first.width, first.height)]
    for g in grids[1:]:
        box = covering_grid(spark, g, first.epsg, (abs(first.dx), abs(first.dy)))
        left, top = (box.x0 - first.x0) / first.dx, (box.y0 - first.y0) / first.dy
        cells.append((math.floor(left), math.floor(top), math.ceil(left + box.width), math.ceil(top + box.height)))
    left, top, right, bottom = min(c[0] for c in cells), min(c[1] for c in cells), max(c[2] for c in cells), max(c[3] for c in cells)
    return Grid(f"{first.grid_id}_joint", first.epsg, first.x0 + left * first.dx, first.y0 + top * first.dy,
                first.dx, first.dy, right - left, bottom - top, first.nodata)


def mosaic_images(images: list[tuple[DataFrame, Grid]], bands=tuple(S.BANDS)) -> tuple[DataFrame, Grid]:
    """Merge images on different grids into one on the first image's grid, extended to cover all.

    Per band, a cell takes the value of the first image that has one in the cell under its centre. Cells
    move to the joint grid without a shuffle; one aggregation then picks the values.
    """
    grid = joint_grid(images[0][0].sparkSession, [g for _, g in images])
    rows = None
    for order, (image, own) in enumerate(images):
        moved = RS.resample_nearest(image, own, grid, bands).withColumn("_order", F.lit(order))
        rows = moved if rows is None else rows.unionByName(moved)
    return first_valid_mosaic(rows, "_order", bands), grid


def _source(spark: SparkSession, data_dir: str):
    tables = Tables(spark, data_dir)
    comp = composite_period(tables, PERIOD)
    return tables, comp, tables.grid(S.OBSERVATION_GRID)


def resample_bilinear(spark: SparkSession, data_dir: str, target: str = COARSE_GRID) -> DataFrame:
    """The 2019 composite resampled bilinearly onto the 20 m grid."""
    tables, comp, grid = _source(spark, data_dir)
    return RS.resample_bilinear(comp, grid, tables.grid(target))


def resample_nearest(spark: SparkSession, data_dir: str, target: str = COARSE_GRID) -> DataFrame:
    """The 2019 composite resampled onto the 20 m grid by nearest neighbour."""
    tables, comp, grid = _source(spark, data_dir)
    return RS.resample_nearest(comp, grid, tables.grid(target))


def resample_bicubic(spark: SparkSession, data_dir: str, target: str = COARSE_GRID) -> DataFrame:
    """The 2019 composite resampled onto the 20 m grid by cubic convolution (bilinear fallback)."""
    tables, comp, grid = _source(spark, data_dir)
    return RS.resample_bicubic(comp, grid, tables.grid(target))


def reproject_raster(spark: SparkSession, data_dir: str, target: str | Grid = GEOGRAPHIC_GRID) -> DataFrame:
    """The 2019 composite warped from UTM onto the geographic grid, bilinear.

    ``target`` names a row of ``grids``, or is a grid such as ``covering_grid`` makes.
    """
    tables, comp, grid = _source(spark, data_dir)
    onto = tables.grid(target) if isinstance(target, str) else target
    return RS.resample_bilinear(comp, grid, onto, require_containing="row")


def harmonize(native: DataFrame, native_grid, coarse: dict, bands=tuple(S.BANDS)) -> DataFrame:
    """Bring coarse bands back onto the native grid, passing native bands through.

    ``coarse`` maps a coarse Grid to (DataFrame on that grid, bands it carries). A resampled
    value needs the coarse cell containing the target centre to hold a value.
    """
    out = native
    for cgrid, (cdf, cbands) in coarse.items():
        back = RS.resample_bilinear(cdf, cgrid, native_grid, tuple(cbands), require_containing="value")
        out = out.drop(*cbands).join(back, ["px", "py"], "left")
    return out.select("px", "py", *bands)
