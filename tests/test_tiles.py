"""Web map tiles: which cell each tile pixel shows, and how one tile is read."""

import math
import os

from pyspark.sql import functions as F

from landframe.functions.projection import project_columns
from landframe.plans import tiles
from landframe.sources.tables import Grid

GRID = Grid("g", 32644, 600_000.0, 2_100_000.0, 10.0, -10.0, 90, 70, None)


def image(spark):
    cells = spark.range(GRID.width * GRID.height).select(
        (F.col("id") % GRID.width).alias("px"), F.floor(F.col("id") / GRID.width).alias("py"))
    return cells.where("px % 7 <> 3").select("*", F.lit("2019").alias("period"), (F.col("px") % 256).cast("int").alias("red"),
                                             (F.col("py") % 256).cast("int").alias("green"), F.lit(None).cast("int").alias("blue"))


def all_centres(spark, zoom):
    """Every tile pixel around the image with its place on the grid, by the usual tile formulas."""
    corner = spark.createDataFrame([(GRID.x0 + x, GRID.y0 - y) for x in (0, 900) for y in (0, 700)], "x double, y double")
    box = [(r.lon, r.lat) for r in project_columns(corner, "x", "y", 32644, 4326, "lon", "lat").collect()]
    size = 256 << zoom
    across = lambda lon: (lon + 180) / 360 * size
    down = lambda lat: (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * size
    xs, ys = [across(lon) for lon, _ in box], [down(lat) for _, lat in box]
    rows = [(i, j, (i + 0.5) / size * 360 - 180, math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (j + 0.5) / size)))))
            for i in range(int(min(xs)) - 1, int(max(xs)) + 2) for j in range(int(min(ys)) - 1, int(max(ys)) + 2)]
    df = project_columns(spark.createDataFrame(rows, "i long, j long, lon double, lat double"), "lon", "lat", 4326, 32644, "x", "y")
    return {(r.i, r.j): (math.floor((r.x - GRID.x0) / 10), math.floor((GRID.y0 - r.y) / 10)) for r in df.collect()}


def test_tile_pixels_show_the_cell_under_their_centre(spark):
    got = {}
    for r in tiles.tile_pixels(image(spark), GRID).collect():
        got.setdefault(r.zoom, {})[r.tile_x * 256 + r.col, r.tile_y * 256 + r.row] = (r.red, r.green)
        assert 0 <= r.col < 256 and 0 <= r.row < 256 and r.blue is None
    for zoom in tiles.ZOOMS:
        want = {k: (x, y) for k, (x, y) in all_centres(spark, zoom).items() if 0 <= x < 90 and 0 <= y < 70 and x % 7 != 3}
        assert got.get(zoom, {}) == want and want


def test_one_tile_is_read_alone(spark, sf0001, scratch):
    out = tiles.web_map_tiles(spark, sf0001, f"{scratch}/tiles")
    assert {r.zoom for r in out.select("zoom").distinct().collect()} == set(tiles.ZOOMS)
    one = out.select(*tiles.ADDRESS).where("zoom = 14").first()
    folder = f"{scratch}/tiles/period={one.period}/zoom=14/tile_x={one.tile_x}/tile_y={one.tile_y}"
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1
    tile = out.where((F.col("period") == one.period) & (F.col("zoom") == 14) & (F.col("tile_x") == one.tile_x)
                     & (F.col("tile_y") == one.tile_y))
    plan = tile._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert all(name in filters for name in tiles.ADDRESS) and 0 < tile.count() <= 256 * 256
