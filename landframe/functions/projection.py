"""Universal Transverse Mercator and Web Mercator on WGS84 as Spark column expressions.

Forward and inverse use the Krüger series in the third flattening n (Karney, "Transverse
Mercator with an accuracy of a few nanometers", J. Geodesy 2011), to third order. The
truncation error is below 0.1 mm inside a zone. Latitude and conformal latitude are
converted exactly (closed form one way, a converging fixed-point iteration the other way), so
no further series is needed. Supported codes: EPSG:326zz (north), EPSG:327zz (south), EPSG:3857
(Web Mercator, spherical formulas) and EPSG:4326 (degrees).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WEB_MERCATOR = 3857
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2.0 - WGS84_F)
_E = 2.0 * math.sqrt(_N) / (1.0 + _N)  # first eccentricity
_A = WGS84_A / (1.0 + _N) * (1.0 + _N ** 2 / 4.0 + _N ** 4 / 64.0)  # rectifying radius
# Krüger series coefficients, forward (alpha) and inverse (beta).
_ALPHA = (
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5,
    61 * _N ** 3 / 240,
)
_BETA = (
    _N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96,
    _N ** 2 / 48 + _N ** 3 / 15,
    17 * _N ** 3 / 480,
)
_LAT_ITERATIONS = 6


def utm_zone(epsg: int) -> tuple[int, bool]:
    """(zone, northern) of a UTM EPSG code; other codes are rejected."""
    if 32601 <= epsg <= 32660:
        return epsg - 32600, True
    if 32701 <= epsg <= 32760:
        return epsg - 32700, False
    raise ValueError(f"EPSG:{epsg} is not a WGS84 UTM zone (326zz or 327zz)")


def central_meridian(zone: int) -> float:
    return -183.0 + 6.0 * zone


def lonlat_to_utm(lon: Column, lat: Column, epsg: int) -> tuple[Column, Column]:
    """Easting and northing in metres of longitude/latitude in degrees."""
    zone, north = utm_zone(epsg)
    lam = F.radians(lon - F.lit(central_meridian(zone)))
    sin_phi = F.sin(F.radians(lat))
    t = F.sinh(F.atanh(sin_phi) - F.lit(_E) * F.atanh(F.lit(_E) * sin_phi))
    cos_lam = F.cos(lam)
    xi_p = F.atan2(t, cos_lam)
    eta_p = F.asinh(F.sin(lam) / F.sqrt(t * t + cos_lam * cos_lam))
    xi = xi_p
    eta = eta_p
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        eta = eta + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
    k = UTM_K0 * _A
    easting = F.lit(UTM_FALSE_EASTING) + F.lit(k) * eta
    northing = F.lit(k) * xi + F.lit(0.0 if north else UTM_FALSE_NORTHING_SOUTH)
    return easting, northing


def utm_to_lonlat(x: Column, y: Column, epsg: int) -> tuple[Column, Column]:
    """Longitude and latitude in degrees of UTM easting/northing in metres."""
    zone, north = utm_zone(epsg)
    k = UTM_K0 * _A
    xi = (y - F.lit(0.0 if north else UTM_FALSE_NORTHING_SOUTH)) / F.lit(k)
    eta = (x - F.lit(UTM_FALSE_EASTING)) / F.lit(k)
    xi_p = xi
    eta_p = eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    sin_chi = F.sin(xi_p) / F.cosh(eta_p)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    # Conformal -> geodetic latitude: atanh(sin chi) = atanh(sin phi) - e atanh(e sin phi).
    psi = F.atanh(sin_chi)
    sin_phi = sin_chi
    for _ in range(_LAT_ITERATIONS):
        sin_phi = F.tanh(psi + F.lit(_E) * F.atanh(F.lit(_E) * sin_phi))
    lon = F.degrees(lam) + F.lit(central_meridian(zone))
    lat = F.degrees(F.asin(sin_phi))
    return lon, lat


def web_mercator_to_lonlat(x: Column, y: Column) -> tuple[Column, Column]:
    return F.degrees(x / F.lit(WGS84_A)), F.degrees(F.atan(F.sinh(y / F.lit(WGS84_A))))


def lonlat_to_web_mercator(lon: Column, lat: Column) -> tuple[Column, Column]:
    return F.lit(WGS84_A) * F.radians(lon), F.lit(WGS84_A) * F.asinh(F.tan(F.radians(lat)))


def to_lonlat(x: Column, y: Column, epsg: int) -> tuple[Column, Column]:
    """Longitude/latitude of coordinates in ``epsg`` (UTM, Web Mercator or already EPSG:4326)."""
    if epsg == 4326:
        return x, y
    return web_mercator_to_lonlat(x, y) if epsg == WEB_MERCATOR else utm_to_lonlat(x, y, epsg)


def from_lonlat(lon: Column, lat: Column, epsg: int) -> tuple[Column, Column]:
    """Coordinates in ``epsg`` (UTM, Web Mercator or EPSG:4326) of longitude/latitude."""
    if epsg == 4326:
        return lon, lat
    return lonlat_to_web_mercator(lon, lat) if epsg == WEB_MERCATOR else lonlat_to_utm(lon, lat, epsg)


def transform_point(x: Column, y: Column, src_epsg: int, dst_epsg: int) -> tuple[Column, Column]:
    """Move a point between the supported coordinate systems."""
    if src_epsg == dst_epsg:
        return x, y
    lon, lat = to_lonlat(x, y, src_epsg)
    return from_lonlat(lon, lat, dst_epsg)


# --- staged forms for pixel tables --------------------------------------------------------
# The same maths as above, added as intermediate columns one step at a time. Each step's
# expression stays small, so plans build and analyse quickly and every intermediate value is
# computed once per row by generated code.


def _staged_lonlat_to_utm(df: DataFrame, lon: str, lat: str, epsg: int, out_x: str, out_y: str) -> DataFrame:
    zone, north = utm_zone(epsg)
    df = df.withColumns({"_pj_lam": F.radians(F.col(lon) - F.lit(central_meridian(zone))),
                         "_pj_sphi": F.sin(F.radians(F.col(lat)))})
    df = df.withColumn("_pj_t", F.sinh(F.atanh("_pj_sphi") - F.lit(_E) * F.atanh(F.lit(_E) * F.col("_pj_sphi"))))
    df = df.withColumns({
        "_pj_xi": F.atan2(F.col("_pj_t"), F.cos("_pj_lam")),
        "_pj_eta": F.asinh(F.sin("_pj_lam") / F.sqrt(F.col("_pj_t") ** 2 + F.cos("_pj_lam") ** 2)),
    })
    xi, eta = F.col("_pj_xi"), F.col("_pj_eta")
    sx, sy = eta, xi
    for j, a in enumerate(_ALPHA, start=1):
        sy = sy + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        sx = sx + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    k = UTM_K0 * _A
    df = df.withColumns({out_x: F.lit(UTM_FALSE_EASTING) + F.lit(k) * sx,
                         out_y: F.lit(k) * sy + F.lit(0.0 if north else UTM_FALSE_NORTHING_SOUTH)})
    return df.drop("_pj_lam", "_pj_sphi", "_pj_t", "_pj_xi", "_pj_eta")


def _staged_utm_to_lonlat(df: DataFrame, x: str, y: str, epsg: int, out_lon: str, out_lat: str) -> DataFrame:
    zone, north = utm_zone(epsg)
    k = UTM_K0 * _A
    df = df.withColumns({"_pj_xi": (F.col(y) - F.lit(0.0 if north else UTM_FALSE_NORTHING_SOUTH)) / F.lit(k),
                         "_pj_eta": (F.col(x) - F.lit(UTM_FALSE_EASTING)) / F.lit(k)})
    xi, eta = F.col("_pj_xi"), F.col("_pj_eta")
    xp, ep = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xp = xp - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        ep = ep - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
    df = df.withColumns({"_pj_xp": xp, "_pj_ep": ep})
    df = df.withColumns({"_pj_s": F.sin("_pj_xp") / F.cosh("_pj_ep"),
                         "_pj_lam": F.atan2(F.sinh("_pj_ep"), F.cos("_pj_xp"))})
    df = df.withColumn("_pj_psi", F.atanh("_pj_s"))
    for _ in range(_LAT_ITERATIONS):
        df = df.withColumn("_pj_s", F.tanh(F.col("_pj_psi") + F.lit(_E) * F.atanh(F.lit(_E) * F.col("_pj_s"))))
    df = df.withColumns({out_lon: F.degrees("_pj_lam") + F.lit(central_meridian(zone)),
                         out_lat: F.degrees(F.asin("_pj_s"))})
    return df.drop("_pj_xi", "_pj_eta", "_pj_xp", "_pj_ep", "_pj_s", "_pj_lam", "_pj_psi")


def project_columns(df: DataFrame, x: str, y: str, src_epsg: int, dst_epsg: int, out_x: str, out_y: str) -> DataFrame:
    """Add ``out_x``/``out_y``: the point (x, y) moved from ``src_epsg`` to ``dst_epsg``."""
    if src_epsg == dst_epsg:
        return df.withColumns({out_x: F.col(x), out_y: F.col(y)})
    if src_epsg == WEB_MERCATOR:
        lon, lat = web_mercator_to_lonlat(F.col(x), F.col(y))
        df = df.withColumns({"_pj_lon": lon, "_pj_lat": lat})
    elif src_epsg != 4326:
        df = _staged_utm_to_lonlat(df, x, y, src_epsg, "_pj_lon", "_pj_lat")
    if src_epsg != 4326:
        x, y = "_pj_lon", "_pj_lat"
    if dst_epsg in (4326, WEB_MERCATOR):
        px, py = from_lonlat(F.col(x), F.col(y), dst_epsg)
        df = df.withColumns({out_x: px, out_y: py})
    else:
        df = _staged_lonlat_to_utm(df, x, y, dst_epsg, out_x, out_y)
    return df.drop("_pj_lon", "_pj_lat") if src_epsg != 4326 else df
