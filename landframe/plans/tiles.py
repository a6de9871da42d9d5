"""True-colour web map tiles of the composites.

Tiles follow the usual scheme: Web Mercator, 2 ** zoom tiles a side over the square world map, tile
(0, 0) in the north-west, 256 x 256 pixels each. Every tile lies in a folder of its own, addressed by
period, zoom and position, so a map reads just the tiles it shows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions.bands import rgb_stretch
from landframe.functions.projection import WEB_MERCATOR, WGS84_A, project_columns
from landframe.operators.resample import centres_between, computed_once, window_bounds
from landframe.plans.composites import annual_composites_df, read_written
from landframe.session import work_dir
from landframe.sources.tables import Grid, Tables

ZOOMS = (10, 11, 12, 13, 14)
TILE_PIXELS = 256
ADDRESS = ["period", "zoom", "tile_x", "tile_y"]


def world_grid(zoom: int) -> Grid:
    """All tile pixels of a zoom level as one grid."""
    half, size = math.pi * WGS84_A, TILE_PIXELS << zoom
    return Grid(f"web_{zoom}", WEB_MERCATOR, -half, half, 2 * half / size, -2 * half / size, size, size, None)


def tile_pixels(image: DataFrame, grid: Grid, zooms=ZOOMS, columns=("period", "red", "green", "blue")) -> DataFrame:
    """Tile pixels with the values of the cell that holds their centre.

    The place of a cell on the world map is worked out once, at the deepest zoom, and halved for each
    level above. Levels at which no tile pixel has its centre in a cell cost nothing further.
    """
    world = world_grid(max(zooms))
    cells = window_bounds(image, grid, world, 0.5, columns).withColumn("zoom", F.explode(F.array(*map(F.lit, zooms))))
    shrink = F.pow(F.lit(2.0), F.lit(max(zooms)) - F.col("zoom"))
    at = lambda bound: (F.col(bound) + 0.5) / shrink - 0.5
    size = (F.lit(TILE_PIXELS) * F.pow(F.lit(2.0), F.col("zoom"))).cast("long")
    cells = cells.withColumn("i", F.explode(centres_between(at("_ulo"), at("_uhi"), size)))
    cells = cells.withColumn("j", F.explode(centres_between(at("_vlo"), at("_vhi"), size)))
    cells = cells.withColumns({"_x": world.x0 + (F.col("i") + 0.5) * shrink * world.dx,
                               "_y": world.y0 + (F.col("j") + 0.5) * shrink * world.dy})
    cells = project_columns(cells, "_x", "_y", WEB_MERCATOR, grid.epsg, "_sx", "_sy")
    cells = cells.select("px", "py", "zoom", "i", "j", *columns, computed_once(
        under_x=F.floor((F.col("_sx") - grid.x0) / grid.dx), under_y=F.floor((F.col("_sy") - grid.y0) / grid.dy)))
    holds = (F.col("under_x") == F.col("px")) & (F.col("under_y") == F.col("py"))
    tile = lambda i: F.floor(F.col(i) / TILE_PIXELS)
    within = lambda i: F.pmod(i, F.lit(TILE_PIXELS)).cast("int")
    first, *rest = columns
    return cells.where(holds).select(first, "zoom", tile("i").alias("tile_x"), tile("j").alias("tile_y"),
                                     within("i").alias("col"), within("j").alias("row"), *rest)


def write_tiles(pixels: DataFrame, path: str) -> None:
    """Write each tile as one file in the folder of its address."""
    pixels.repartition(*ADDRESS).sortWithinPartitions(*ADDRESS, "row", "col").write.mode("errorifexists").partitionBy(
        *ADDRESS).parquet(path)


def web_map_tiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Render the composites of all periods as web map tiles, written tile by tile."""
    out = out_dir or work_dir(spark, "web_map_tiles")
    tables = Tables(spark, data_dir)
    image = rgb_stretch(annual_composites_df(tables), ["period", "px", "py"])
    pixels = tile_pixels(image, tables.grid(S.OBSERVATION_GRID))
    write_tiles(pixels, out)
    return read_written(spark, out, pixels.schema)
