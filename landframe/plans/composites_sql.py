"""DuckDB SQL stating what the composite jobs return, over the raw tables registered as views.

Tests run these next to the Spark jobs and compare the results. The UTM inverse uses the
same Krüger coefficients as ``landframe.functions.projection``.
"""

from landframe.functions import projection as _P

_K = _P.UTM_K0 * _P._A
_B1, _B2, _B3 = _P._BETA
_E = _P._E
_BANDS = ["B1", "B2", "B3", "B4", "B5", "B6", "B7", "B8", "B8A", "B9", "B11", "B12"]
_BAND_LIST = ", ".join(_BANDS)

# Scenes passing the period, footprint and cloud filters, with their period.
PASSING_SCENES_SQL = """
WITH scn AS (SELECT DISTINCT * FROM scenes),
roi_pts AS (SELECT unnest(flatten(flatten(geometry))) AS p FROM rois WHERE name = 'study_area'),
roi_box AS (SELECT min(p.x) AS xmin, max(p.x) AS xmax, min(p.y) AS ymin, max(p.y) AS ymax FROM roi_pts),
per AS (SELECT * FROM (VALUES
    ('2019', TIMESTAMPTZ '2019-01-01 00:00:00+00', TIMESTAMPTZ '2019-12-30 00:00:00+00'),
    ('2024', TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-15 00:00:00+00')) t(period, t0, t1))
SELECT s.scene_id, per.period
FROM scn s JOIN per ON s.acquired >= per.t0 AND s.acquired < per.t1 CROSS JOIN roi_box b
WHERE s.lon_max >= b.xmin AND s.lon_min <= b.xmax AND s.lat_max >= b.ymin AND s.lat_min <= b.ymax
  AND s.cloud_pct < 2 AND NOT isnan(s.cloud_pct)
"""

# Pixel centres of utm44n_10m (EPSG:32644) converted to longitude/latitude.
_LONLAT_SQL = f"""
c1 AS (SELECT px, py, (g.y0 + (py + 0.5) * g.dy) / {_K!r} AS xi,
              (g.x0 + (px + 0.5) * g.dx - 500000.0) / {_K!r} AS eta
       FROM pix CROSS JOIN (SELECT * FROM grids WHERE grid_id = 'utm44n_10m') g),
c2 AS (SELECT px, py,
         xi - {_B1!r} * sin(2 * xi) * cosh(2 * eta) - {_B2!r} * sin(4 * xi) * cosh(4 * eta)
            - {_B3!r} * sin(6 * xi) * cosh(6 * eta) AS xip,
         eta - {_B1!r} * cos(2 * xi) * sinh(2 * eta) - {_B2!r} * cos(4 * xi) * sinh(4 * eta)
            - {_B3!r} * cos(6 * xi) * sinh(6 * eta) AS etap
       FROM c1),
c3 AS (SELECT px, py, sin(xip) / cosh(etap) AS s0, atanh(sin(xip) / cosh(etap)) AS psi,
              atan2(sinh(etap), cos(xip)) AS lam FROM c2),
c4 AS (SELECT px, py, lam, psi, tanh(psi + {_E!r} * atanh({_E!r} * s0)) AS s1 FROM c3),
c5 AS (SELECT px, py, lam, psi, tanh(psi + {_E!r} * atanh({_E!r} * s1)) AS s2 FROM c4),
c6 AS (SELECT px, py, lam, psi, tanh(psi + {_E!r} * atanh({_E!r} * s2)) AS s3 FROM c5),
c7 AS (SELECT px, py, lam, psi, tanh(psi + {_E!r} * atanh({_E!r} * s3)) AS s4 FROM c6),
c8 AS (SELECT px, py, lam, psi, tanh(psi + {_E!r} * atanh({_E!r} * s4)) AS s5 FROM c7),
c9 AS (SELECT px, py, lam, tanh(psi + {_E!r} * atanh({_E!r} * s5)) AS s6 FROM c8),
ll AS (SELECT px, py, degrees(lam) + 81.0 AS lon, degrees(asin(s6)) AS lat FROM c9)"""

# Even-odd test of points (ll: px, py, lon, lat) against the study area's rings.
_INSIDE_SQL = """
parts AS (SELECT unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pi
          FROM rois WHERE name = 'study_area'),
rings AS (SELECT pi, unnest(part) AS ring, generate_subscripts(part, 1) AS ri FROM parts),
idx AS (SELECT pi, ri, ring, unnest(range(1, len(ring))) AS i FROM rings),
edges AS (SELECT pi, ri, ring[i].x AS ax, ring[i].y AS ay, ring[i + 1].x AS bx, ring[i + 1].y AS by FROM idx),
crossings AS (
    SELECT ll.px, ll.py, e.pi,
           sum(CASE WHEN (e.ay > ll.lat) <> (e.by > ll.lat)
                     AND ll.lon < (e.bx - e.ax) * (ll.lat - e.ay) / (e.by - e.ay) + e.ax
                    THEN 1 ELSE 0 END) AS n
    FROM ll CROSS JOIN edges e GROUP BY ll.px, ll.py, e.pi),
inside AS (SELECT DISTINCT px, py FROM crossings WHERE n % 2 = 1)"""

_SCALED = ", ".join(f"CASE WHEN o.{b} = 0 THEN NULL ELSE o.{b}::DOUBLE / 10000.0 END AS {b}" for b in _BANDS)

# Clear reflectance rows inside the study area, one per period, scene and pixel.
CLEAR_OBSERVATIONS_SQL = f"""
WITH ok AS ({PASSING_SCENES_SQL}),
obs AS (SELECT DISTINCT o.scene_id, o.px, o.py, {", ".join("o." + b for b in _BANDS)}
        FROM observations o WHERE o.scene_id IN (SELECT scene_id FROM ok)),
q AS (SELECT DISTINCT scene_id, px, py FROM quality WHERE cs_cdf >= 0.6),
pix AS (SELECT DISTINCT px, py FROM obs),
{_LONLAT_SQL},
{_INSIDE_SQL}
SELECT ok.period, o.scene_id, o.px, o.py, {_SCALED}
FROM obs o JOIN ok USING (scene_id) JOIN q USING (scene_id, px, py) JOIN inside USING (px, py)
"""

# Per period and pixel, the median of each band's non-null clear values.
MEDIAN_COMPOSITE_SQL = f"""
WITH clear AS ({CLEAR_OBSERVATIONS_SQL}),
m AS (SELECT period, px, py, {", ".join(f"quantile_cont({b}, 0.5) AS {b}" for b in _BANDS)}
      FROM clear GROUP BY period, px, py)
SELECT * FROM m WHERE {" OR ".join(f"{b} IS NOT NULL" for b in _BANDS)}
"""

COMPOSITE_DEPTH_SQL = f"""
WITH clear AS ({CLEAR_OBSERVATIONS_SQL})
SELECT period, px, py, count(*) AS n_obs,
       count(*) FILTER (WHERE {" OR ".join(f"{b} IS NOT NULL" for b in _BANDS)}) AS n_valid
FROM clear GROUP BY period, px, py
"""

_PCT_COLS = ", ".join(
    f"quantile_cont({b}, 0.01) AS {b}_p1, quantile_cont({b}, 0.99) AS {b}_p99" for b in _BANDS)

# First and ninety-ninth percentile of each composite band per period.
BAND_PERCENTILES_SQL = f"""
WITH comp AS ({MEDIAN_COMPOSITE_SQL})
SELECT period, {_PCT_COLS} FROM comp GROUP BY period
"""

_CLAMPED = ", ".join(
    f"CASE WHEN c.{b} IS NULL THEN NULL WHEN c.{b} < p.{b}_p1 THEN p.{b}_p1 "
    f"WHEN c.{b} > p.{b}_p99 THEN p.{b}_p99 ELSE c.{b} END AS {b}" for b in _BANDS)

# The clamped annual composite (same rows as clamp_outliers).
ANNUAL_COMPOSITES_SQL = f"""
WITH comp AS ({MEDIAN_COMPOSITE_SQL}),
p AS (SELECT period, {_PCT_COLS} FROM comp GROUP BY period)
SELECT c.period, c.px, c.py, {_CLAMPED} FROM comp c JOIN p USING (period)
"""

# Per passing scene, the share of observed pixels with a clear quality row (no ROI clip).
SCENE_CLEAR_SHARE_SQL = f"""
WITH ok AS ({PASSING_SCENES_SQL}),
pix AS (SELECT DISTINCT scene_id, px, py FROM observations WHERE scene_id IN (SELECT scene_id FROM ok)),
q AS (SELECT DISTINCT scene_id, px, py FROM quality WHERE cs_cdf >= 0.6),
per_scene AS (SELECT p.scene_id, count(*) AS n_pixels, count(q.scene_id) AS n_clear
              FROM pix p LEFT JOIN q USING (scene_id, px, py) GROUP BY p.scene_id)
SELECT ok.period, ok.scene_id, coalesce(n_pixels, 0) AS n_pixels, coalesce(n_clear, 0) AS n_clear,
       CASE WHEN coalesce(n_pixels, 0) = 0 THEN NULL ELSE n_clear::DOUBLE / n_pixels END AS clear_share
FROM ok LEFT JOIN per_scene USING (scene_id)
"""

# Earliest valid value per pixel and band among the 2019 clear rows (scenes by acquired, id).
MOSAIC_SQL = f"""
WITH clear AS ({CLEAR_OBSERVATIONS_SQL}),
c AS (SELECT clear.*, s.acquired FROM clear JOIN (SELECT DISTINCT scene_id, acquired FROM scenes) s USING (scene_id)
      WHERE period = '2019'),
m AS (SELECT px, py, {", ".join(f"arg_min({b}, (acquired, scene_id)) FILTER (WHERE {b} IS NOT NULL) AS {b}" for b in _BANDS)}
      FROM c GROUP BY px, py)
SELECT * FROM m WHERE {" OR ".join(f"{b} IS NOT NULL" for b in _BANDS)}
"""
