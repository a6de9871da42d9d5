"""Per-pixel image jobs on the composites: indices, display stretch, coordinates, stacking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions import bands as B
from landframe.functions.grid import cell_centre
from landframe.functions.indices import add_spectral_indices, index_column
from landframe.plans.composites import annual_composites_df, composite_period
from landframe.sources.tables import Tables

PERIOD = "2019"


def _composite_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    return composite_period(Tables(spark, data_dir), PERIOD)


def _index(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _composite_2019(spark, data_dir).select("px", "py", index_column(name).alias(name))


def ndvi(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDVI of each 2019 composite pixel."""
    return _index(spark, data_dir, "NDVI")


def savi(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAVI (L = 0.5) of each 2019 composite pixel."""
    return _index(spark, data_dir, "SAVI")


def mndwi(spark: SparkSession, data_dir: str) -> DataFrame:
    """MNDWI of each 2019 composite pixel."""
    return _index(spark, data_dir, "MNDWI")


def ndbi(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDBI of each 2019 composite pixel."""
    return _index(spark, data_dir, "NDBI")


def bsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """BSI of each 2019 composite pixel."""
    return _index(spark, data_dir, "BSI")


def spectral_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both periods' composites with NDVI, SAVI, MNDWI, NDBI and BSI appended (with metadata)."""
    return add_spectral_indices(annual_composites_df(Tables(spark, data_dir)))


def rgb_stretch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display bytes of B4, B3, B2 of the 2019 composite."""
    return B.rgb_stretch(_composite_2019(spark, data_dir), ["px", "py"])


def pixel_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map coordinates of each 2019 composite pixel centre, with the grid's EPSG code."""
    tables = Tables(spark, data_dir)
    grid = tables.grid(S.OBSERVATION_GRID)
    comp = composite_period(tables, PERIOD)
    x, y = cell_centre(grid, F.col("px"), F.col("py"))
    return comp.select("px", "py", x.alias("x"), y.alias("y"), F.lit(grid.epsg).alias("epsg"))


def valid_pixel_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """True where every band of the 2019 composite pixel is present and positive."""
    return _composite_2019(spark, data_dir).select("px", "py", B.all_positive(S.BANDS).alias("valid"))


def keep_first_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2019 17-band image (bands + indices) reduced to its first twelve bands."""
    tables = Tables(spark, data_dir)
    image = add_spectral_indices(composite_period(tables, PERIOD))
    order = [r["band"] for r in tables.band_table()] + S.INDEX_NAMES
    return B.keep_first_bands(image, ["px", "py"], order, 12)


def stack_bands(spark: SparkSession, data_dir: str, periods=("2019", "2024")) -> DataFrame:
    """The composites of two periods side by side, one row per pixel present in either.

    Equivalent to a full outer join on (px, py); written as one conditional aggregation so the
    composite is shuffled once instead of once per side.
    """
    comp = annual_composites_df(Tables(spark, data_dir), periods={p: S.PERIODS[p] for p in periods})
    aggs = [F.max(F.when(F.col("period") == p, F.col(b))).alias(f"{b}_{p}") for p in periods for b in S.BANDS]
    return comp.groupBy("px", "py").agg(*aggs)
