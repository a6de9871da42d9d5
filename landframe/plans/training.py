"""From raw label features and composites to polygons, touched pixels and training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions.indices import add_spectral_indices, ndvi as ndvi_expr
from landframe.operators import rasterize as R
from landframe.operators import samples as SM
from landframe.operators.scenes import distinct_scenes
from landframe.plans.composites import annual_composites_df, clear_observations_df, composite_period, read_written
from landframe.session import broadcast_if_small, utc_date, work_dir
from landframe.sources import geojson as G
from landframe.sources.tables import Tables

SAMPLE_PERIOD = "2019"
# Properties that hold the class code and the class name, by source file.
CODE_AND_NAME = {
    "survey_2019_b.geojson": ("class", "LandCover"),
    "field_d.geojson": ("Class_ID", "land_cover"),
}


def polygons_df(tables: Tables) -> DataFrame:
    """Usable training polygons (quarantined features left out)."""
    return G.polygons_from_features(tables.label_features)[0]


def touched_df(tables: Tables, grid_id: str = S.OBSERVATION_GRID, polygons: DataFrame | None = None) -> DataFrame:
    """(polygon_id, label, px, py) of every grid cell each training polygon touches."""
    grid = tables.grid(grid_id)
    polys = polygons if polygons is not None else polygons_df(tables)
    polys = polys.where(F.col("epsg") == grid.epsg).unionByName(
        R.reproject_polygons(polys.where(F.col("epsg") != grid.epsg), grid.epsg, src_epsg=None)
    ) if _mixed_crs(polys, grid.epsg) else polys
    return R.polygon_pixel_join(polys, grid)


def _mixed_crs(polys: DataFrame, epsg: int) -> bool:
    return polys.where(F.col("epsg") != epsg).limit(1).count() > 0


def composite_with_indices(tables: Tables, period: str | None = SAMPLE_PERIOD, composite: DataFrame | None = None) -> DataFrame:
    """The clamped composite (one period, or all with ``period=None``) with the five indices appended."""
    if composite is None:
        comp = annual_composites_df(tables) if period is None else composite_period(tables, period)
    else:
        comp = composite if period is None else composite.where(F.col("period") == period).drop("period")
    return add_spectral_indices(comp)


def training_samples_df(tables: Tables, composite: DataFrame | None = None) -> DataFrame:
    """The 17-feature samples of the 2019 composite: one row per label and touched pixel."""
    comp = composite_with_indices(tables, SAMPLE_PERIOD, composite)
    return SM.extract_samples(comp, touched_df(tables), keys=(), features=S.FEATURES)


def labelled_samples_df(tables: Tables) -> DataFrame:
    """Training samples restricted to the four land-cover classes."""
    return SM.filter_classes(training_samples_df(tables))


# --- jobs over a data folder -------------------------------------------------------------


def ingest_label_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw GeoJSON features into the polygon table; unusable features go to quarantine."""
    out = out_dir or work_dir(spark, "ingest_label_features")
    return G.ingest_label_features(spark, Tables(spark, data_dir).label_features, out)


def load_polygons(spark: SparkSession, data_dir: str, source: str = "survey_2019_b.geojson",
                  class_column: str | None = None) -> DataFrame:
    """Features of one source file, with the class column picked by name."""
    return G.load_polygons(Tables(spark, data_dir).label_features, source, class_column)


def class_code_crosswalk(spark: SparkSession, data_dir: str, columns: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Which numeric class code stands for which class name in the sources that carry both."""
    return G.class_codes(Tables(spark, data_dir).label_features, columns or CODE_AND_NAME)


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels of the usable training polygons, as exact text."""
    return polygons_df(Tables(spark, data_dir)).select("label").distinct()


def polygon_pixel_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid cell each training polygon touches (all-touched rule)."""
    return touched_df(Tables(spark, data_dir))


def reproject_polygons(spark: SparkSession, data_dir: str, dst_epsg: int = 4326) -> DataFrame:
    """Training polygons with every vertex moved to longitude/latitude."""
    polys = polygons_df(Tables(spark, data_dir))
    return R.reproject_polygons(polys, dst_epsg).select("polygon_id", "epsg", "geometry")


def extract_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled band samples of each period's composite, without nodata."""
    tables = Tables(spark, data_dir)
    return SM.extract_samples(annual_composites_df(tables), touched_df(tables))


def training_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the 17-feature sample table of the 2019 composite and return it."""
    out = out_dir or work_dir(spark, "training_samples")
    df = training_samples_df(Tables(spark, data_dir))
    df.write.mode("errorifexists").parquet(out)
    return read_written(spark, out, df.schema)


def class_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and band, touched pixels with a valid 2019 composite value."""
    tables = Tables(spark, data_dir)
    return SM.class_band_counts(touched_df(tables), composite_period(tables, SAMPLE_PERIOD))


def filter_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples of the four land-cover classes only."""
    return labelled_samples_df(Tables(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sample rows per label, largest first."""
    return SM.class_counts(training_samples_df(Tables(spark, data_dir)))


def max_safe_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold count that keeps 100 samples of the rarest class per fold; fails below 3."""
    return SM.max_safe_folds(labelled_samples_df(Tables(spark, data_dir)))


def union_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 training samples and 2024 band samples in one table, matched by column name."""
    tables = Tables(spark, data_dir)
    comp = annual_composites_df(tables)
    touched = touched_df(tables)
    s2019 = SM.extract_samples(composite_with_indices(tables, SAMPLE_PERIOD, comp), touched, keys=(),
                               features=S.FEATURES).withColumn("period", F.lit(SAMPLE_PERIOD))
    s2024 = SM.extract_samples(comp.where(F.col("period") == "2024"), touched)
    out = SM.union_samples(s2019, s2024)
    return out.select("period", "px", "py", "label", *S.FEATURES)


def class_mean_ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDVI of the 2019 composite per training label, with the pixel count behind it."""
    tables = Tables(spark, data_dir)
    samples = SM.extract_samples(composite_period(tables, SAMPLE_PERIOD), touched_df(tables), keys=())
    return samples.groupBy("label").agg(
        F.count(F.lit(1)).alias("pixels"), F.avg(ndvi_expr(F.col("B8"), F.col("B4"))).alias("mean_ndvi"))


def class_phenology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly NDVI of each label over single clear observations, which shows the season that tells classes apart."""
    tables = Tables(spark, data_dir)
    touched = touched_df(tables).select("label", "px", "py").distinct()
    scenes = distinct_scenes(tables.scenes).select("scene_id", F.trunc(utc_date(F.col("acquired")), "month").alias("month"))
    observed = (clear_observations_df(tables, bands=("B4", "B8"))
                .select("scene_id", "px", "py", ndvi_expr(F.col("B8"), F.col("B4")).alias("ndvi"))
                .where(F.col("ndvi").isNotNull()))
    return (observed.join(touched, ["px", "py"]).join(broadcast_if_small(scenes), "scene_id")
            .groupBy("label", "month").agg(F.count(F.lit(1)).alias("observations"), F.avg("ndvi").alias("mean_ndvi"),
                                           F.stddev_pop("ndvi").alias("std_ndvi")))
