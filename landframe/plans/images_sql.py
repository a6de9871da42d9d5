"""DuckDB SQL stating what the per-pixel image jobs return, built on the annual composite SQL."""

from landframe.functions.bands import RGB_HIGH, RGB_LOW
from landframe.plans.composites_sql import ANNUAL_COMPOSITES_SQL

_BANDS = ["B1", "B2", "B3", "B4", "B5", "B6", "B7", "B8", "B8A", "B9", "B11", "B12"]
_C2019 = f"(SELECT * EXCLUDE (period) FROM ({ANNUAL_COMPOSITES_SQL}) WHERE period = '2019')"


def _ratio(n: str, d: str) -> str:
    return (f"CASE WHEN ({n}) IS NULL OR ({d}) IS NULL THEN NULL WHEN ({d}) = 0 THEN "
            f"CASE WHEN ({n}) = 0 THEN NULL ELSE sign({n})::DOUBLE END "
            f"ELSE greatest(-1.0, least(1.0, ({n}) / ({d}))) END")


_SAVI = ("CASE WHEN B8 IS NULL OR B4 IS NULL THEN NULL WHEN B8 + B4 + 0.5 = 0 THEN "
         "CASE WHEN B8 - B4 = 0 THEN NULL ELSE sign(B8 - B4)::DOUBLE END "
         "ELSE greatest(-1.0, least(1.0, (B8 - B4) / (B8 + B4 + 0.5) * 1.5)) END")

_INDEX = {
    "NDVI": _ratio("B8 - B4", "B8 + B4"),
    "SAVI": _SAVI,
    "MNDWI": _ratio("B3 - B11", "B3 + B11"),
    "NDBI": _ratio("B11 - B8", "B11 + B8"),
    "BSI": _ratio("(B11 + B4) - (B8 + B2)", "(B11 + B4) + (B8 + B2)"),
}

NDVI_SQL = f"SELECT px, py, {_INDEX['NDVI']} AS NDVI FROM {_C2019}"
SAVI_SQL = f"SELECT px, py, {_INDEX['SAVI']} AS SAVI FROM {_C2019}"
MNDWI_SQL = f"SELECT px, py, {_INDEX['MNDWI']} AS MNDWI FROM {_C2019}"
NDBI_SQL = f"SELECT px, py, {_INDEX['NDBI']} AS NDBI FROM {_C2019}"
BSI_SQL = f"SELECT px, py, {_INDEX['BSI']} AS BSI FROM {_C2019}"

SPECTRAL_INDICES_SQL = f"""
SELECT period, px, py, {", ".join(_BANDS)}, {", ".join(f"{e} AS {n}" for n, e in _INDEX.items())}
FROM ({ANNUAL_COMPOSITES_SQL})
"""

_SPAN = repr(RGB_HIGH - RGB_LOW)


def _byte(b: str) -> str:
    t = f"(({b} - {RGB_LOW!r}) / {_SPAN})"
    return f"CASE WHEN {b} IS NULL THEN NULL ELSE floor(255.0 * CASE WHEN {t} < 0 THEN 0.0 WHEN {t} > 1 THEN 1.0 ELSE {t} END)::INTEGER END"


RGB_STRETCH_SQL = f"SELECT px, py, {_byte('B4')} AS red, {_byte('B3')} AS green, {_byte('B2')} AS blue FROM {_C2019}"

PIXEL_COORDINATES_SQL = f"""
SELECT c.px, c.py, g.x0 + (c.px + 0.5) * g.dx AS x, g.y0 + (c.py + 0.5) * g.dy AS y, g.epsg
FROM {_C2019} c CROSS JOIN (SELECT * FROM grids WHERE grid_id = 'utm44n_10m') g
"""

VALID_PIXEL_MASK_SQL = f"""
SELECT px, py, {" AND ".join(f"coalesce({b} > 0, false)" for b in _BANDS)} AS valid FROM {_C2019}
"""

KEEP_FIRST_BANDS_SQL = f"SELECT px, py, {', '.join(_BANDS)} FROM {_C2019}"

STACK_BANDS_SQL = f"""
WITH a AS ({ANNUAL_COMPOSITES_SQL})
SELECT coalesce(x.px, y.px) AS px, coalesce(x.py, y.py) AS py,
       {", ".join(f"x.{b} AS {b}_2019" for b in _BANDS)}, {", ".join(f"y.{b} AS {b}_2024" for b in _BANDS)}
FROM (SELECT * FROM a WHERE period = '2019') x FULL OUTER JOIN (SELECT * FROM a WHERE period = '2024') y
  ON x.px = y.px AND x.py = y.py
"""

RESAMPLE_BILINEAR_SQL = f"""
SELECT px // 2 AS px, py // 2 AS py, {", ".join(f"avg({b}) AS {b}" for b in _BANDS)}
FROM {_C2019} GROUP BY px // 2, py // 2
"""

RESAMPLE_NEAREST_SQL = f"""
SELECT (px - 1) // 2 AS px, (py - 1) // 2 AS py, {", ".join(_BANDS)}
FROM {_C2019} WHERE px % 2 = 1 AND py % 2 = 1
"""

RESAMPLE_BICUBIC_SQL = f"""
WITH c AS {_C2019},
t AS (SELECT DISTINCT px // 2 AS i, py // 2 AS j FROM c),
w AS (SELECT * FROM (VALUES (-1, -0.0625::DOUBLE), (0, 0.5625::DOUBLE), (1, 0.5625::DOUBLE), (2, -0.0625::DOUBLE)) v(o, w)),
taps AS (SELECT t.i, t.j, wx.w * wy.w AS w, {", ".join("c." + b for b in _BANDS)}
         FROM t CROSS JOIN w wx CROSS JOIN w wy
         LEFT JOIN c ON c.px = 2 * t.i + wx.o AND c.py = 2 * t.j + wy.o),
cub AS (SELECT i, j, {", ".join(f"sum(w * {b}) AS s_{b}, count({b}) AS n_{b}" for b in _BANDS)} FROM taps GROUP BY i, j),
bil AS (SELECT px // 2 AS i, py // 2 AS j, {", ".join(f"avg({b}) AS a_{b}" for b in _BANDS)} FROM c GROUP BY 1, 2)
SELECT i AS px, j AS py, {", ".join(f"CASE WHEN n_{b} = 16 THEN s_{b} ELSE a_{b} END AS {b}" for b in _BANDS)}
FROM cub JOIN bil USING (i, j)
"""
