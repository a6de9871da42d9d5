import math

import pytest
from pyspark.sql import functions as F

from landframe.operators import resample as RS
from landframe.sources.tables import Grid

G10 = Grid("g10", 32644, 600000.0, 2100000.0, 10.0, -10.0, 200, 200, 0.0)
G20 = Grid("g20", 32644, 600000.0, 2100000.0, 20.0, -20.0, 100, 100, 0.0)
G30 = Grid("g30", 32644, 600000.0, 2100000.0, 30.0, -30.0, 66, 66, 0.0)


def plane(spark, n=40):
    rows = [(px, py, 0.5 + 0.01 * px - 0.02 * py, None if (px, py) == (7, 7) else 1.0) for px in range(n) for py in range(n)]
    return spark.createDataFrame(rows, "px long, py long, B1 double, B2 double")


def test_bilinear_reproduces_plane(spark):
    out = RS.resample_bilinear(plane(spark), G10, G30, ("B1", "B2")).collect()
    for r in out:
        if 2 <= r["px"] <= 10 and 2 <= r["py"] <= 10:
            u, v = 3 * r["px"] + 1, 3 * r["py"] + 1  # centre of 30 m cell in 10 m centre units
            assert r["B1"] == pytest.approx(0.5 + 0.01 * u - 0.02 * v, abs=1e-9)
            # Cell (2, 2) centres exactly on source (7, 7), its only tap with positive weight, which is null.
            assert r["B2"] is None if (r["px"], r["py"]) == (2, 2) else r["B2"] == pytest.approx(1.0)


def test_factor_two_is_block_mean_and_nearest(spark):
    src = plane(spark, 10)
    bil = {(r["px"], r["py"]): r for r in RS.resample_bilinear(src, G10, G20, ("B1", "B2")).collect()}
    blk = {(r["px"], r["py"]): r for r in RS.block_mean(src, 2, ("B1", "B2")).collect()}
    assert set(bil) == set(blk)
    for k in bil:
        assert bil[k]["B1"] == pytest.approx(blk[k]["B1"]) and bil[k]["B2"] == pytest.approx(blk[k]["B2"])
    near = {(r["px"], r["py"]): r["B1"] for r in RS.resample_nearest(src, G10, G20, ("B1", "B2")).collect()}
    assert near[(1, 2)] == pytest.approx(0.5 + 0.01 * 3 - 0.02 * 5)


def test_bicubic_falls_back_to_bilinear(spark):
    src = plane(spark, 12)
    cub = {(r["px"], r["py"]): r for r in RS.resample_bicubic(src, G10, G20, ("B1", "B2")).collect()}
    bil = {(r["px"], r["py"]): r for r in RS.resample_bilinear(src, G10, G20, ("B1", "B2")).collect()}
    assert set(cub) == set(bil)
    assert cub[(3, 3)]["B1"] == pytest.approx(0.5 + 0.01 * 6.5 - 0.02 * 6.5, abs=1e-12)  # cubic is exact on a plane
    assert cub[(0, 0)]["B1"] == pytest.approx(bil[(0, 0)]["B1"])  # taps outside the grid: bilinear
    assert cub[(3, 3)]["B2"] == pytest.approx(bil[(3, 3)]["B2"])  # a null tap at (7, 7): bilinear


def test_warp_round_trip_grid(spark):
    geo = Grid("geo", 4326, 81.9, 19.0, 0.0001, -0.0001, 600, 600, None)
    src = plane(spark, 30)
    out = RS.resample_bilinear(src, G10, geo, ("B1",), require_containing="row")
    assert out.count() > 0
    assert out.where(F.col("B1").isNull()).count() == 0


def test_warp_matches_gather(spark):
    """Scatter-based warp equals a per-target gather over the projected centre."""

    from landframe.functions.projection import lonlat_to_utm

    geo = Grid("geo", 4326, 81.9, 19.0, 0.0001, -0.0001, 600, 600, None)
    n = 25
    vals = {(px, py): (None if (px * 7 + py) % 11 == 0 else 0.3 + 0.01 * px + 0.002 * py * py)
            for px in range(n) for py in range(n) if (px, py) != (12, 12)}
    src = spark.createDataFrame([(k[0], k[1], v) for k, v in vals.items()], "px long, py long, B1 double")
    got = {(r["px"], r["py"]): r["B1"] for r in RS.resample_bilinear(src, G10, geo, ("B1",), "row").collect()}
    i0, i1 = min(k[0] for k in got) - 3, max(k[0] for k in got) + 3
    j0, j1 = min(k[1] for k in got) - 3, max(k[1] for k in got) + 3
    cells = spark.createDataFrame([(i, j) for i in range(i0, i1 + 1) for j in range(j0, j1 + 1)], "i long, j long")
    x, y = lonlat_to_utm(F.lit(geo.x0) + (F.col("i") + 0.5) * geo.dx, F.lit(geo.y0) + (F.col("j") + 0.5) * geo.dy, 32644)
    want = {}
    for r in cells.select("i", "j", x.alias("x"), y.alias("y")).collect():
        u = (r["x"] - G10.x0) / G10.dx - 0.5
        v = (r["y"] - G10.y0) / G10.dy - 0.5
        if (math.floor(u + 0.5), math.floor(v + 0.5)) not in vals:
            continue
        fu, fv = math.floor(u), math.floor(v)
        num = den = 0.0
        for p, q in ((fu, fv), (fu + 1, fv), (fu, fv + 1), (fu + 1, fv + 1)):
            w = (1 - abs(u - p)) * (1 - abs(v - q))
            if vals.get((p, q)) is not None and w > 0:
                num += w * vals[(p, q)]
                den += w
        want[(r["i"], r["j"])] = num / den if den > 0 else None
    assert want and set(want) == set(got)
    for k, v in want.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v, abs=1e-12), k


def test_harmonized_bands(spark):
    """Coarse bands against bilinear weights worked out cell by cell; native bands pass through."""
    from landframe.plans.grids import harmonize

    coarse = Grid("coarse", 32644, G10.x0, G10.y0, 2 * G10.dx, 2 * G10.dy, 6, 5, None)
    native = {(x, y): x + y / 10 for x in range(12) for y in range(10) if (x, y) != (3, 3)}
    held = {(x, y): None if (x, y) == (2, 2) else x * x + y / 7 for x in range(6) for y in range(5) if (x, y) != (4, 1)}
    table = lambda cells, band: spark.createDataFrame([(*c, v) for c, v in cells.items()], f"px long, py long, {band} double")
    out = harmonize(table(native, "B2"), G10, {coarse: (table(held, "B5"), ["B5"])}, ("B2", "B5")).collect()
    assert {(r.px, r.py): r.B2 for r in out} == native
    for r in out:
        u, v = (r.px + 0.5) / 2 - 0.5, (r.py + 0.5) / 2 - 0.5
        taps = [(held.get((p, q)), (1 - abs(u - p)) * (1 - abs(v - q)))
                for p in (math.floor(u), math.floor(u) + 1) for q in (math.floor(v), math.floor(v) + 1)]
        taps = [(value, w) for value, w in taps if value is not None and w > 0]
        want = None
        if held.get((r.px // 2, r.py // 2)) is not None:
            want = pytest.approx(sum(x * w for x, w in taps) / sum(w for _, w in taps), abs=1e-12)
        assert r.B5 == want, (r.px, r.py)
