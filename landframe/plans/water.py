"""Water bodies of a composite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe.operators.regions import region_extents
from landframe.plans.images import mndwi

WATER_INDEX = 1e-9      # MNDWI above this is water; closer values count as 0
CELL_HA = 0.01          # a cell of 10 m


def bodies(index: DataFrame) -> DataFrame:
    """Connected water of ``px``, ``py``, ``MNDWI`` rows, with size and extent."""
    water = index.where(F.col("MNDWI") > WATER_INDEX).select("px", "py")
    return region_extents(water).select(
        "first_px", "py_min", "pixels", (F.col("pixels") * CELL_HA).alias("area_ha"), "px_min", "px_max", "py_max")


def water_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected water bodies of the 2019 composite."""
    return bodies(mndwi(spark, data_dir))
