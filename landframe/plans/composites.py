"""From raw scenes to clear observations and clamped annual composites.

Plan shape: the scene catalog is filtered (periods, footprint, cloud cover) and broadcast
after a size check; observations join it map-side and are clipped to the region of interest
by a broadcast semi join with the region's rasterised row spans; quality rows are filtered at
the scan (cs_cdf >= 0.60) and semi-joined to the passing scenes before the shuffle. Both sides
are unioned and hash-partitioned on (px, py) once; grouping by the full key pairs and
deduplicates them, and the median by (period, px, py) reuses that partitioning. The composite is
stored because both the percentiles and the clamp read it, in buckets of (px, py), so that stacking
periods and joining training pixels do not shuffle it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions.geometry import geometry_bbox, map_geometry
from landframe.functions.projection import to_lonlat
from landframe.operators import composite as C
from landframe.operators.clip import clip_to_spans, region_spans
from landframe.operators.quality import OBS_KEYS, clear_quality
from landframe.operators.scenes import distinct_scenes, filter_bounds, filter_cloud_cover, filter_dates
from landframe.session import broadcast_if_small, bucketed_checkpoint, reliable_checkpoint, work_dir
from landframe.sources.tables import Region, Tables


def roi_lonlat_bbox(region: Region):
    """Bounding box (struct xmin, ymin, xmax, ymax) of a region's vertices in degrees."""
    geom = region.geometry()
    if region.epsg != 4326:
        def to_deg(p):
            lon, lat = to_lonlat(p["x"], p["y"], region.epsg)
            return F.struct(lon.alias("x"), lat.alias("y"))
        geom = map_geometry(geom, to_deg)
    return geometry_bbox(geom)


def passing_scenes(tables: Tables, periods=S.PERIODS, roi_name=S.STUDY_AREA, cloud_limit=S.MAX_CLOUD_PCT) -> DataFrame:
    """Scenes in a period whose footprint meets the ROI's box and whose cloud cover is below the limit."""
    scenes = filter_dates(distinct_scenes(tables.scenes), periods)
    scenes = filter_bounds(scenes, roi_lonlat_bbox(tables.roi(roi_name)))
    return filter_cloud_cover(scenes, cloud_limit)


def reflectance_or_null(b: str, nodata: float | None):
    """DN / 10000 as double; nodata (0) and null become null."""
    keep = F.col(b).isNotNull()
    if nodata is not None:
        keep = keep & (F.col(b).cast("double") != F.lit(nodata))
    return F.when(keep, F.col(b).cast("double") / F.lit(S.REFLECTANCE_SCALE)).alias(b)


def clear_observations_df(tables: Tables, periods=S.PERIODS, roi_name=S.STUDY_AREA, grid_id=S.OBSERVATION_GRID,
                          threshold=S.CLEAR_THRESHOLD, cloud_limit=S.MAX_CLOUD_PCT, bands=tuple(S.BANDS),
                          observations: DataFrame | None = None, quality: DataFrame | None = None) -> DataFrame:
    """Cloud-free reflectance rows inside the ROI: one row per period, scene and pixel of one grid.

    ``observations`` and ``quality`` replace the tables of the same name, for example by one delivery.
    """
    grid = tables.grid(grid_id)
    scenes = passing_scenes(tables, periods, roi_name, cloud_limit).where(F.col("grid_id") == grid.grid_id)
    scenes = broadcast_if_small(scenes.select("scene_id", "period"))
    obs = (observations if observations is not None else tables.observations).select(*OBS_KEYS, *bands)
    obs = obs.join(scenes, "scene_id", "inner")
    region = tables.roi(roi_name)
    spans = region_spans(tables.rois.where(F.col("name") == roi_name), grid, region.epsg)
    obs = clip_to_spans(obs, spans)
    quality = clear_quality(quality if quality is not None else tables.quality, threshold).select(*OBS_KEYS).join(scenes, "scene_id", "inner")
    quality = clip_to_spans(quality, spans)
    clear = pair_by_pixel(obs, quality, bands)
    return clear.select("period", *OBS_KEYS, *[reflectance_or_null(b, grid.nodata) for b in bands])


def pair_by_pixel(obs: DataFrame, clear_keys: DataFrame, bands) -> DataFrame:
    """Observations that have a clear quality key, one row per (period, scene_id, px, py).

    Written as a union of both inputs, hash-partitioned once on (px, py), then grouped by the
    full key: the grouping is the join and the deduplication at once, and the later median by
    (period, px, py) reuses the same partitioning. So the pixel data is shuffled once. A join
    would shuffle on (scene_id, px, py) and the median again on (period, px, py). A pixel holds
    one row per scene, so (px, py) keys cannot be skewed.
    """
    o = obs.select("period", *OBS_KEYS, *bands, F.lit(True).alias("_obs"), F.lit(False).alias("_clear"))
    q = clear_keys.select("period", *OBS_KEYS, *[F.lit(None).cast("int").alias(b) for b in bands],
                          F.lit(False).alias("_obs"), F.lit(True).alias("_clear"))
    both = o.unionByName(q).repartition("px", "py")
    # Repeated observation rows are identical copies, so max() returns the band value itself.
    grouped = both.groupBy("period", *OBS_KEYS).agg(
        *[F.max(b).alias(b) for b in bands], F.max("_obs").alias("_obs"), F.max("_clear").alias("_clear"))
    return grouped.where(F.col("_obs") & F.col("_clear")).drop("_obs", "_clear")


def median_composite_df(tables: Tables, bands=tuple(S.BANDS), **kw) -> DataFrame:
    return C.median_composite(clear_observations_df(tables, bands=bands, **kw), bands=bands)


def only_period(name: str) -> dict:
    """The period parameter restricted to one named period."""
    return {name: S.PERIODS[name]}


def annual_composites_df(tables: Tables, checkpoint: bool = True, bands=tuple(S.BANDS), **kw) -> DataFrame:
    """Median composite per period, each band clamped to its period's 1st/99th percentile.

    Pass ``periods=only_period("2019")`` when one period is needed: the scene filter then drops
    the other periods before any pixel is read (a filter on the result cannot reach through the
    checkpoint).
    """
    comp = median_composite_df(tables, bands=bands, **kw)
    if checkpoint:
        comp = bucketed_checkpoint(comp, "px", "py")
    percentiles = C.band_percentiles(comp, bands=bands)
    return C.clamp_outliers(comp, reliable_checkpoint(percentiles) if checkpoint else percentiles, bands=bands)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a table this job wrote, with its own schema (partition columns keep their type)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_composites(df: DataFrame, path: str) -> None:
    """Write a composite table partitioned by period (rebalanced so hot periods split across files)."""
    df.hint("rebalance", "period").write.mode("errorifexists").partitionBy("period").parquet(path)


# --- jobs over a data folder -------------------------------------------------------------


def clear_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear reflectance rows inside the study area for the 2019 and 2024 periods."""
    return clear_observations_df(Tables(spark, data_dir))


def median_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclamped per-period median composite of the clear observations."""
    return median_composite_df(Tables(spark, data_dir))


def composite_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear observations (and those with any value) behind each composite pixel."""
    return C.composite_depth(clear_observations_df(Tables(spark, data_dir)))


def band_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st and 99th percentile of every composite band per period."""
    return C.band_percentiles(median_composite_df(Tables(spark, data_dir)))


def approx_band_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 1st and 99th percentiles per period, rank error below 0.0001 n."""
    return C.approx_band_percentiles(median_composite_df(Tables(spark, data_dir)))


def clamp_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite bands clamped to their own 1st/99th percentile per period."""
    return annual_composites_df(Tables(spark, data_dir))


def annual_composites(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job: build each period's clamped composite and write it partitioned by period."""
    out = out_dir or work_dir(spark, "annual_composites")
    df = annual_composites_df(Tables(spark, data_dir))
    write_composites(df, out)
    return read_written(spark, out, df.schema)


def composite_period(tables: Tables, period: str) -> DataFrame:
    """One period's rows of the clamped composite, without the period column."""
    return annual_composites_df(tables, periods=only_period(period)).drop("period")


def mosaic(spark: SparkSession, data_dir: str, period: str = "2019") -> DataFrame:
    """Per pixel and band, the earliest valid clear value of the period (scenes by acquired, scene_id)."""
    tables = Tables(spark, data_dir)
    clear = clear_observations_df(tables, periods=only_period(period))
    order = distinct_scenes(tables.scenes).select(
        "scene_id", F.struct("acquired", "scene_id").alias("_order"))
    rows = clear.join(broadcast_if_small(order), "scene_id", "inner")
    return C.first_valid_mosaic(rows, "_order")


def scene_clear_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per passing scene, the share of its observed pixels with a clear quality score (no ROI clip)."""
    tables = Tables(spark, data_dir)
    scenes = broadcast_if_small(passing_scenes(tables).select("period", "scene_id"))
    obs = tables.observations.select(*OBS_KEYS).join(scenes.select("scene_id"), "scene_id", "left_semi").distinct()
    q = clear_quality(tables.quality).select(*OBS_KEYS).distinct().withColumn("_clear", F.lit(1))
    per_scene = obs.join(q, OBS_KEYS, "left").groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("n_pixels"), F.count("_clear").alias("n_clear"))
    out = scenes.join(per_scene, "scene_id", "left")
    return out.select(
        "period", "scene_id",
        F.coalesce("n_pixels", F.lit(0)).alias("n_pixels"),
        F.coalesce("n_clear", F.lit(0)).alias("n_clear"),
        F.try_divide(F.col("n_clear").cast("double"), F.col("n_pixels").cast("double")).alias("clear_share"),
    )
