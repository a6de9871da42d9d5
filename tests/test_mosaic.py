"""Images of two UTM zones and of another cell size merged into one, against a lookup cell by cell."""

import math

from pyspark.sql import functions as F

from landframe.functions.projection import project_columns
from landframe.plans.grids import joint_grid, mosaic_images
from landframe.sources.tables import Grid

# Both zones meet at 78 degrees east; the images overlap there.
EAST = Grid("east", 32644, 184_000.0, 2_101_000.0, 100.0, -100.0, 30, 25, None)
WEST = Grid("west", 32643, 813_000.0, 2_102_000.0, 60.0, -60.0, 50, 40, None)
COARSE = Grid("coarse", 32644, 183_930.0, 2_100_030.0, 250.0, -250.0, 14, 12, None)


def made_up(spark, grid, k):
    """Two bands; some cells lack one band, some lack both, some have no row."""
    cells = [(x, y, None if (x + y) % 5 == 0 else k + x / 100 + y / 10_000, None if x % 4 == 0 else float(k))
             for x in range(grid.width) for y in range(grid.height) if (x * y) % 7 != 3]
    return spark.createDataFrame(cells, "px long, py long, B1 double, B2 double"), {(x, y): v for x, y, *v in cells}


def test_mosaic_of_two_zones(spark):
    grids = [EAST, WEST, COARSE]
    images, cells = zip(*(made_up(spark, g, k + 1) for k, g in enumerate(grids)))
    out, grid = mosaic_images(list(zip(images, grids)), ("B1", "B2"))
    got = {(r.px, r.py): (r.B1, r.B2) for r in out.collect()}
    shift = round((EAST.x0 - grid.x0) / 100), round((grid.y0 - EAST.y0) / 100)
    assert (grid.epsg, grid.dx, grid.dy) == (32644, 100.0, -100.0) and min(shift) >= 0
    centres = spark.range(grid.width * grid.height).select(
        (F.col("id") % grid.width).alias("px"), F.floor(F.col("id") / grid.width).alias("py"))
    centres = centres.withColumns({"x": grid.x0 + (F.col("px") + 0.5) * grid.dx, "y": grid.y0 + (F.col("py") + 0.5) * grid.dy})
    centres = project_columns(centres, "x", "y", 32644, 32643, "west_x", "west_y")
    want = {}
    for r in centres.collect():
        places = [(r.x, r.y), (r.west_x, r.west_y), (r.x, r.y)]
        under = [c.get((math.floor((x - g.x0) / g.dx), math.floor((y - g.y0) / g.dy)), (None, None))
                 for c, g, (x, y) in zip(cells, grids, places)]
        value = tuple(next((u[b] for u in under if u[b] is not None), None) for b in (0, 1))
        if value != (None, None):
            want[r.px, r.py] = value
    assert got == want
    for (x, y), (b1, _) in cells[0].items():
        assert b1 is None or got[x + shift[0], y + shift[1]][0] == b1


def test_joint_grid_of_one_image(spark):
    grid = joint_grid(spark, [EAST])
    assert (grid.x0, grid.y0, grid.width, grid.height) == (EAST.x0, EAST.y0, EAST.width, EAST.height)
