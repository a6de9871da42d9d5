"""All-touched rasterisation against a brute-force geometric test."""

from pyspark.sql import functions as F

from landframe.operators.rasterize import touched_cells
from landframe.plans.training import polygons_df
from landframe.sources.tables import Grid, Tables


def seg_hits_open_square(a, b, px, py):
    """Liang-Barsky: does segment a-b meet the open square (px, px+1) x (py, py+1)?"""
    t0, t1 = 0.0, 1.0
    dx, dy = b[0] - a[0], b[1] - a[1]
    for p, q in ((-dx, a[0] - px), (dx, px + 1 - a[0]), (-dy, a[1] - py), (dy, py + 1 - a[1])):
        if p == 0:
            if q <= 0:
                return False
        else:
            r = q / p
            if p < 0:
                t0 = max(t0, r)
            else:
                t1 = min(t1, r)
    return t0 < t1


def inside(parts, x, y):
    for part in parts:
        odd = False
        for ring in part:
            for (ax, ay), (bx, by) in zip(ring, ring[1:]):
                if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                    odd = not odd
        if odd:
            return True
    return False


def brute_force(parts, width, height):
    xs = [p[0] for part in parts for ring in part for p in ring]
    ys = [p[1] for part in parts for ring in part for p in ring]
    out = set()
    for px in range(max(0, int(min(xs)) - 1), min(width, int(max(xs)) + 2)):
        for py in range(max(0, int(min(ys)) - 1), min(height, int(max(ys)) + 2)):
            hit = inside(parts, px + 0.5, py + 0.5) or any(
                seg_hits_open_square(a, b, px, py) for part in parts for ring in part for a, b in zip(ring, ring[1:]))
            if hit:
                out.add((px, py))
    return out


UNIT = Grid("unit", 32644, 0.0, 0.0, 1.0, 1.0, 100, 100, None)


def geom_df(spark, shapes):
    rows = [(i, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts])
            for i, parts in enumerate(shapes)]
    return spark.createDataFrame(rows, "polygon_id long, geometry array<array<array<struct<x:double,y:double>>>>")


def test_small_shapes(spark):
    shapes = [
        [[[(5.2, 5.3), (5.7, 5.3), (5.5, 5.8), (5.2, 5.3)]]],                       # inside one cell, off centre
        [[[(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)],      # square on grid lines with a hole
          [(3.0, 3.0), (6.0, 3.0), (6.0, 6.0), (3.0, 6.0), (3.0, 3.0)]]],
        [[[(20.3, 20.1), (27.9, 24.4), (22.2, 29.7), (20.3, 20.1)]], [[(40.5, 40.5), (44.5, 40.5), (44.5, 43.5), (40.5, 40.5)]]],
    ]
    got = {}
    for r in touched_cells(geom_df(spark, shapes), UNIT).collect():
        got.setdefault(r["polygon_id"], set()).add((r["px"], r["py"]))
    assert got[0] == {(5, 5)}
    assert (4, 4) not in got[1] and (3, 3) not in got[1] and (2, 2) in got[1] and (10, 5) not in got[1]
    for i, parts in enumerate(shapes):
        assert got.get(i, set()) == brute_force(parts, 100, 100), i


def test_training_polygons_match_brute_force(spark, sf001):
    tables = Tables(spark, sf001)
    grid = tables.grid("utm44n_10m")
    polys = polygons_df(tables)
    got = {}
    for r in touched_cells(polys.select("polygon_id", "geometry"), grid).collect():
        got.setdefault(r["polygon_id"], set()).add((r["px"], r["py"]))
    for row in polys.collect():
        parts = [[[((p["x"] - grid.x0) / grid.dx, (p["y"] - grid.y0) / grid.dy) for p in ring] for ring in part]
                 for part in row["geometry"]]
        assert got[row["polygon_id"]] == brute_force(parts, grid.width, grid.height), row["polygon_id"]


def test_join_plan_has_no_nested_loop(spark, sf001):
    from landframe.plans.training import touched_df

    plan = touched_df(Tables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
