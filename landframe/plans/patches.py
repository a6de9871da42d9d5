"""Class maps as polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.operators.outlines import ring_points
from landframe.operators.regions import region_outlines
from landframe.plans.composites import read_written
from landframe.plans.models import classify_raster
from landframe.session import work_dir
from landframe.sources.tables import Grid, Tables

CELL_HA = 0.01


def patches(class_map: DataFrame, grid: Grid) -> DataFrame:
    """Connected patches of each ``label`` with size and outline in the grid's coordinates."""
    labelled = class_map.where("label IS NOT NULL").select("px", "py", "label")
    return region_outlines(labelled, "label").select(
        "first_px", "py_min", "label", "pixels", (F.col("pixels") * CELL_HA).alias("area_ha"),
        ring_points(F.col("rings"), grid).alias("geometry"))


def landcover_polygons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 2019 class map as polygons, written as a table."""
    out = out_dir or work_dir(spark, "landcover_polygons")
    found = patches(classify_raster(spark, data_dir), Tables(spark, data_dir).grid(S.OBSERVATION_GRID))
    found.write.mode("errorifexists").parquet(out)
    return read_written(spark, out, found.schema)
