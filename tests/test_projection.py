import math

import pytest
from pyspark.sql import functions as F

from landframe.functions.projection import lonlat_to_utm, project_columns, utm_to_lonlat
from landframe.plans.grids import covering_grid
from landframe.operators.resample import resample_bilinear
from landframe.sources.tables import Grid

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563


def meridian_arc(lat_deg: float, steps: int = 20000) -> float:
    """Meridian arc length by Simpson integration, independent of the series."""
    e2 = WGS84_F * (2 - WGS84_F)
    phi = math.radians(lat_deg)
    h = phi / steps
    f = lambda t: (1 - e2 * math.sin(t) ** 2) ** -1.5
    s = f(0) + f(phi) + sum((4 if i % 2 else 2) * f(i * h) for i in range(1, steps))
    return WGS84_A * (1 - e2) * s * h / 3


def test_known_points(spark):
    df = spark.createDataFrame([(75.0, 0.0), (81.0, 19.0)], "lon double, lat double")
    e43, n43 = lonlat_to_utm(F.col("lon"), F.col("lat"), 32643)
    r = df.select(e43.alias("e"), n43.alias("n")).collect()
    assert r[0]["e"] == pytest.approx(500000.0, abs=1e-6) and r[0]["n"] == pytest.approx(0.0, abs=1e-6)
    e44, n44 = lonlat_to_utm(F.col("lon"), F.col("lat"), 32644)
    r = df.select(e44.alias("e"), n44.alias("n")).collect()
    assert r[1]["e"] == pytest.approx(500000.0, abs=1e-6)
    assert r[1]["n"] == pytest.approx(0.9996 * meridian_arc(19.0), abs=1e-3)


def test_round_trip_within_a_millimetre(spark):
    pts = [(81.9 + i * 0.05, 18.5 + j * 0.07) for i in range(12) for j in range(10)] + [(78.0, -33.0), (84.0, 60.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for epsg in (32644,):
        x, y = lonlat_to_utm(F.col("lon"), F.col("lat"), epsg)
        fwd = df.select("lon", "lat", x.alias("x"), y.alias("y"))
        lon, lat = utm_to_lonlat(F.col("x"), F.col("y"), epsg)
        back = fwd.select("lon", "lat", lon.alias("lon2"), lat.alias("lat2")).collect()
        for r in back:
            assert abs(r["lon2"] - r["lon"]) < 1e-9 and abs(r["lat2"] - r["lat"]) < 1e-9
    south = spark.createDataFrame([(-47.9, -15.8)], "lon double, lat double")
    x, y = lonlat_to_utm(F.col("lon"), F.col("lat"), 32723)
    r = south.select(x.alias("x"), y.alias("y")).select(*[c.alias(n) for c, n in zip(utm_to_lonlat(F.col("x"), F.col("y"), 32723), ["a", "b"])]).first()
    assert r["a"] == pytest.approx(-47.9, abs=1e-9) and r["b"] == pytest.approx(-15.8, abs=1e-9)


def test_staged_matches_expression_form(spark):
    df = spark.createDataFrame([(82.1, 18.9), (81.95, 19.05)], "lon double, lat double")
    x, y = lonlat_to_utm(F.col("lon"), F.col("lat"), 32644)
    a = df.select(x.alias("x"), y.alias("y")).collect()
    b = project_columns(df, "lon", "lat", 4326, 32644, "x", "y").select("x", "y").collect()
    for p, q in zip(a, b):
        assert p["x"] == pytest.approx(q["x"], abs=1e-6) and p["y"] == pytest.approx(q["y"], abs=1e-6)
    back = project_columns(spark.createDataFrame(b), "x", "y", 32644, 4326, "lon", "lat").collect()
    for r, o in zip(back, df.collect()):
        assert r["lon"] == pytest.approx(o["lon"], abs=1e-9) and r["lat"] == pytest.approx(o["lat"], abs=1e-9)


def test_rejects_unsupported_crs():
    with pytest.raises(ValueError):
        lonlat_to_utm(F.col("a"), F.col("b"), 3857)


def test_web_mercator_known_points_and_way_back(spark):
    half_world = math.pi * WGS84_A
    df = spark.createDataFrame([(180.0, 0.0), (0.0, 85.0511287798066), (81.0, 19.0)], "lon double, lat double")
    out = project_columns(df, "lon", "lat", 4326, 3857, "x", "y")
    a, b, _ = out.collect()
    assert a.x == pytest.approx(half_world) and a.y == pytest.approx(0.0, abs=1e-6)
    assert b.x == pytest.approx(0.0, abs=1e-6) and b.y == pytest.approx(half_world)
    for r in project_columns(out, "x", "y", 3857, 4326, "lon2", "lat2").collect():
        assert (r.lon2, r.lat2) == pytest.approx((r.lon, r.lat), abs=1e-9)


def test_grid_from_code_and_resolution(spark):
    source = Grid("g", 32644, 500000.0, 2100000.0, 10.0, -10.0, 30, 20, 0.0)
    coarse = covering_grid(spark, source, 32644, (20.0, 20.0))
    assert (coarse.x0, coarse.y0, coarse.dx, coarse.dy) == (500000.0, 2100000.0, 20.0, -20.0)
    assert (coarse.width, coarse.height) == (15, 10)
    mercator = covering_grid(spark, source, 3857)
    assert math.hypot(mercator.width, mercator.height) == pytest.approx(math.hypot(30, 20), abs=2)
    pixels = spark.range(600).selectExpr("id % 30 AS px", "id div 30 AS py", "0.25D AS B2")
    warped = resample_bilinear(pixels, source, mercator, ("B2",), require_containing="row").collect()
    assert len(warped) > 0.9 * mercator.width * mercator.height
    assert all(r.B2 == pytest.approx(0.25) for r in warped)
