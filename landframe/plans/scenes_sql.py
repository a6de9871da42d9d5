"""DuckDB SQL stating what the scene and observation jobs return, over the raw tables as views."""

_BANDS = ["B1", "B2", "B3", "B4", "B5", "B6", "B7", "B8", "B8A", "B9", "B11", "B12"]
_OBS_BANDS = ", ".join(_BANDS)

_PERIODS = """per AS (SELECT * FROM (VALUES
    ('2019', TIMESTAMPTZ '2019-01-01 00:00:00+00', TIMESTAMPTZ '2019-12-30 00:00:00+00'),
    ('2024', TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2024-12-15 00:00:00+00')) t(period, t0, t1))"""

FILTER_DATES_SQL = f"""
WITH {_PERIODS}
SELECT DISTINCT s.scene_id, per.period FROM scenes s JOIN per ON s.acquired >= per.t0 AND s.acquired < per.t1
"""

FILTER_BOUNDS_SQL = """
WITH pts AS (SELECT unnest(flatten(flatten(geometry))) AS p FROM rois WHERE name = 'study_area'),
b AS (SELECT min(p.x) AS xmin, max(p.x) AS xmax, min(p.y) AS ymin, max(p.y) AS ymax FROM pts)
SELECT DISTINCT s.scene_id FROM scenes s CROSS JOIN b
WHERE s.lon_max >= b.xmin AND s.lon_min <= b.xmax AND s.lat_max >= b.ymin AND s.lat_min <= b.ymax
"""

FILTER_CLOUD_COVER_SQL = """
SELECT DISTINCT scene_id, cloud_pct FROM scenes WHERE cloud_pct < 2 AND NOT isnan(cloud_pct)
"""

LINK_QUALITY_SQL = """
SELECT o.scene_id, o.px, o.py, q.cs, q.cs_cdf
FROM (SELECT DISTINCT scene_id, px, py FROM observations) o
LEFT JOIN (SELECT DISTINCT scene_id, px, py, cs, cs_cdf FROM quality) q USING (scene_id, px, py)
"""

MASK_CLOUDS_SQL = f"""
SELECT o.scene_id, o.px, o.py, q.cs_cdf, {", ".join("o." + b for b in _BANDS)}
FROM (SELECT DISTINCT scene_id, px, py, {_OBS_BANDS} FROM observations) o
JOIN (SELECT DISTINCT scene_id, px, py, cs_cdf FROM quality WHERE cs_cdf >= 0.6) q USING (scene_id, px, py)
"""

SCALE_REFLECTANCE_SQL = f"""
SELECT scene_id, px, py, {", ".join(f"{b}::DOUBLE / 10000.0 AS {b}" for b in _BANDS)}
FROM (SELECT DISTINCT scene_id, px, py, {_OBS_BANDS} FROM observations)
"""

MASK_NODATA_SQL = f"""
WITH sg AS (SELECT s.scene_id, g.nodata FROM (SELECT DISTINCT scene_id, grid_id FROM scenes) s
            LEFT JOIN grids g USING (grid_id))
SELECT o.scene_id, o.px, o.py,
       {", ".join(f"CASE WHEN o.{b} IS NULL OR o.{b}::DOUBLE = sg.nodata THEN NULL ELSE o.{b} END AS {b}" for b in _BANDS)}
FROM (SELECT DISTINCT scene_id, px, py, {_OBS_BANDS} FROM observations) o LEFT JOIN sg USING (scene_id)
"""

SELECT_BANDS_SQL = """
SELECT DISTINCT scene_id, px, py, B2 AS blue, B3 AS green, B4 AS red, B8 AS nir, B11 AS swir FROM observations
"""

RASTER_CATALOG_SQL = """
WITH o AS (SELECT DISTINCT o.scene_id, o.px, o.py, s.grid_id FROM observations o
           JOIN (SELECT DISTINCT scene_id, grid_id FROM scenes) s USING (scene_id)),
st AS (SELECT grid_id, count(DISTINCT scene_id) AS n_scenes, count(DISTINCT (px, py)) AS n_pixels,
              min(px) AS px_min, max(px) AS px_max, min(py) AS py_min, max(py) AS py_max FROM o GROUP BY grid_id)
SELECT g.grid_id, g.epsg, g.x0, g.y0, g.dx, g.dy, g.width, g.height, abs(g.dx) AS nominal_scale,
       coalesce(st.n_scenes, 0) AS n_scenes, coalesce(st.n_pixels, 0) AS n_pixels,
       st.px_min, st.px_max, st.py_min, st.py_max
FROM grids g LEFT JOIN st USING (grid_id)
"""

SCAN_SCENES_SQL = """
SELECT DISTINCT scene_id, product_id, grid_id, acquired AT TIME ZONE 'UTC' AS acquired, cloud_pct, orbit, baseline,
       lon_min, lat_min, lon_max, lat_max, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
       (acquired AT TIME ZONE 'UTC')::DATE AS acq_date
FROM scenes
"""

# Valid observations (known scene, pixel inside its grid, bands within 0..65535), one per key,
# with nodata values as null and the scene's UTC acquisition date.
INGEST_OBSERVATIONS_SQL = f"""
WITH sg AS (SELECT s.scene_id, (s.acquired AT TIME ZONE 'UTC')::DATE AS acq_date, g.width, g.height, g.nodata
            FROM (SELECT DISTINCT scene_id, grid_id, acquired FROM scenes) s JOIN grids g USING (grid_id)),
ok AS (SELECT DISTINCT o.*, sg.acq_date, sg.nodata FROM observations o JOIN sg USING (scene_id)
       WHERE o.px >= 0 AND o.px < sg.width AND o.py >= 0 AND o.py < sg.height
         AND {" AND ".join(f"coalesce({b} BETWEEN 0 AND 65535, true)" for b in _BANDS)})
SELECT scene_id, px, py,
       {", ".join(f"CASE WHEN {b}::DOUBLE = nodata THEN NULL ELSE {b} END AS {b}" for b in _BANDS)},
       delivered_at AT TIME ZONE 'UTC' AS delivered_at, acq_date
FROM ok
"""

# Catalog after merging the listings: latest ingested_at per scene_id, superseded when another
# scene_id shares acquired and orbit with a later ingested_at.
SCENE_CATALOG_UPSERT_SQL = """
WITH latest AS (SELECT DISTINCT ON (scene_id) scene_id, product_id, acquired, orbit, baseline, cloud_pct, ingested_at
                FROM scenes ORDER BY scene_id, ingested_at DESC),
newest AS (SELECT acquired, orbit, max(ingested_at) AS newest FROM latest GROUP BY acquired, orbit)
SELECT l.scene_id, l.product_id, l.acquired AT TIME ZONE 'UTC' AS acquired, l.orbit, l.baseline, l.cloud_pct,
       l.ingested_at AT TIME ZONE 'UTC' AS ingested_at, l.ingested_at < n.newest AS superseded
FROM latest l JOIN newest n USING (acquired, orbit)
"""

# Features of source survey_2019_b.geojson with the first class-like property, its text, and the geometry text.
LOAD_POLYGONS_SQL = """
WITH f AS (SELECT DISTINCT feature_id, properties, geometry FROM label_features WHERE source = 'survey_2019_b.geojson'),
k AS (SELECT feature_id, properties, geometry,
             list_filter(json_keys(properties),
                         lambda x: lower(x) IN ('class', 'classname', 'lulc', 'landcover', 'land_cover', 'land_use',
                                           'category'))[1] AS class_column
      FROM f)
SELECT feature_id, class_column, json_extract_string(properties, '$."' || class_column || '"') AS label, geometry
FROM k
"""

# Observation keys whose pixel centre is inside north_block (even-odd over all rings).
CLIP_TO_ROI_SQL = """
WITH g AS (SELECT * FROM grids WHERE grid_id = 'utm44n_10m'),
obs AS (SELECT DISTINCT scene_id, px, py FROM observations),
pix AS (SELECT DISTINCT px, py, g.x0 + (px + 0.5) * g.dx AS x, g.y0 + (py + 0.5) * g.dy AS y FROM obs CROSS JOIN g),
parts AS (SELECT unnest(geometry) AS part, generate_subscripts(geometry, 1) AS pi FROM rois WHERE name = 'north_block'),
rings AS (SELECT pi, unnest(part) AS ring FROM parts),
idx AS (SELECT pi, ring, unnest(range(1, len(ring))) AS i FROM rings),
edges AS (SELECT pi, ring[i].x AS ax, ring[i].y AS ay, ring[i + 1].x AS bx, ring[i + 1].y AS by FROM idx),
cr AS (SELECT p.px, p.py, e.pi,
              sum(CASE WHEN (e.ay > p.y) <> (e.by > p.y) AND p.x < (e.bx - e.ax) * (p.y - e.ay) / (e.by - e.ay) + e.ax
                       THEN 1 ELSE 0 END) AS n
       FROM pix p CROSS JOIN edges e GROUP BY p.px, p.py, e.pi),
inside AS (SELECT DISTINCT px, py FROM cr WHERE n % 2 = 1)
SELECT o.scene_id, o.px, o.py FROM obs o JOIN inside USING (px, py)
"""
