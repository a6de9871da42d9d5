"""Jobs on the scene catalog and raw observations: filters, masks, band selection, catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions import bands as B
from landframe.operators import scenes as SC
from landframe.operators.clip import clip_to_spans, region_spans
from landframe.operators.quality import (OBS_KEYS, distinct_observations, link_quality as link_quality_op,
                                         mask_clouds as mask_clouds_op)
from landframe.plans.composites import read_written, roi_lonlat_bbox
from landframe.session import broadcast_if_small, utc_date, work_dir
from landframe.sources.tables import Tables


def _obs(tables: Tables) -> DataFrame:
    return distinct_observations(tables.observations, tables.observations.count())


def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes acquired within a period (start inclusive, end exclusive), with the period."""
    return SC.filter_dates(SC.distinct_scenes(Tables(spark, data_dir).scenes)).select("scene_id", "period")


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes whose footprint box meets the study area's box."""
    tables = Tables(spark, data_dir)
    scenes = SC.distinct_scenes(tables.scenes)
    return SC.filter_bounds(scenes, roi_lonlat_bbox(tables.roi(S.STUDY_AREA))).select("scene_id")


def filter_cloud_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenes with reported cloud cover strictly below 2 percent."""
    return SC.filter_cloud_cover(SC.distinct_scenes(Tables(spark, data_dir).scenes)).select("scene_id", "cloud_pct")


def link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation key with its cloud scores, null where the quality row is missing."""
    tables = Tables(spark, data_dir)
    return link_quality_op(tables.observations.select(*OBS_KEYS), tables.quality).select(*OBS_KEYS, "cs", "cs_cdf")


def mask_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose clear-sky score reaches 0.60, raw DN unchanged."""
    tables = Tables(spark, data_dir)
    return mask_clouds_op(tables.observations.select(*OBS_KEYS, *S.BANDS), tables.quality).select(
        *OBS_KEYS, "cs_cdf", *S.BANDS)


def scale_reflectance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with every band divided by 10000."""
    obs = _obs(Tables(spark, data_dir)).select(*OBS_KEYS, *S.BANDS)
    return B.scale_reflectance(obs)


def clip_to_roi(spark: SparkSession, data_dir: str, roi_name: str = "north_block") -> DataFrame:
    """Observation keys whose pixel centre lies inside a region of interest (holes excluded)."""
    tables = Tables(spark, data_dir)
    region = tables.roi(roi_name)
    grid = tables.grid(S.OBSERVATION_GRID)
    x0, y0, x1, y1 = region.bbox() if region.epsg == grid.epsg else (None,) * 4
    obs = _obs(tables).select(*OBS_KEYS)
    if x0 is not None:
        # Cheap pixel-range prefilter from the region's box; reaches the scan as min/max stats.
        px_lo, px_hi = sorted(((x0 - grid.x0) / grid.dx, (x1 - grid.x0) / grid.dx))
        py_lo, py_hi = sorted(((y0 - grid.y0) / grid.dy, (y1 - grid.y0) / grid.dy))
        obs = obs.where(F.col("px").between(int(px_lo) - 1, int(px_hi) + 1)
                        & F.col("py").between(int(py_lo) - 1, int(py_hi) + 1))
    spans = region_spans(tables.rois.where(F.col("name") == roi_name), grid, region.epsg)
    return clip_to_spans(obs, spans)


def _scene_grids(tables: Tables) -> DataFrame:
    scenes = SC.distinct_scenes(tables.scenes).select("scene_id", "grid_id", "acquired")
    return scenes.join(F.broadcast(tables.grids.select("grid_id", "nodata", "width", "height")), "grid_id", "left")


def mask_nodata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with band values equal to their grid's nodata (or null) set to null."""
    tables = Tables(spark, data_dir)
    scenes = broadcast_if_small(_scene_grids(tables).select("scene_id", "nodata"))
    obs = _obs(tables).select(*OBS_KEYS, *S.BANDS).join(scenes, "scene_id", "left")
    return B.mask_nodata(obs, F.col("nodata")).select(*OBS_KEYS, *S.BANDS)


def select_bands(spark: SparkSession, data_dir: str, positions=(2, 3, 4, 8, 11)) -> DataFrame:
    """Bands at the given band-table positions, renamed to their spectral role."""
    tables = Tables(spark, data_dir)
    table = tables.band_table()
    names = B.bands_at_positions(table, positions)
    roles = {r["band"]: r["role"] or r["band"] for r in table}
    return B.select_bands(_obs(tables), OBS_KEYS, names, [roles[n] for n in names])


def scan_scenes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scene catalog read with its declared schema, one row per scene, written by acquisition date."""
    out = out_dir or work_dir(spark, "scan_scenes")
    df = SC.distinct_scenes(Tables(spark, data_dir).scenes).withColumn("acq_date", utc_date(F.col("acquired")))
    df.write.mode("errorifexists").partitionBy("acq_date").parquet(out)
    return read_written(spark, out, df.schema)


def raster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One metadata row per grid: CRS, transform, size, nominal scale and the observed extent."""
    tables = Tables(spark, data_dir)
    scenes = broadcast_if_small(SC.distinct_scenes(tables.scenes).select("scene_id", "grid_id"))
    obs = tables.observations.select(*OBS_KEYS).join(scenes, "scene_id", "inner")
    pixels = obs.select("grid_id", "px", "py").distinct().groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("n_pixels"), F.min("px").alias("px_min"), F.max("px").alias("px_max"),
        F.min("py").alias("py_min"), F.max("py").alias("py_max"))
    n_scenes = obs.select("grid_id", "scene_id").distinct().groupBy("grid_id").agg(F.count(F.lit(1)).alias("n_scenes"))
    out = tables.grids.join(n_scenes, "grid_id", "left").join(pixels, "grid_id", "left")
    return out.select(
        "grid_id", "epsg", "x0", "y0", "dx", "dy", "width", "height", F.abs("dx").alias("nominal_scale"),
        F.coalesce("n_scenes", F.lit(0)).alias("n_scenes"), F.coalesce("n_pixels", F.lit(0)).alias("n_pixels"),
        "px_min", "px_max", "py_min", "py_max")
