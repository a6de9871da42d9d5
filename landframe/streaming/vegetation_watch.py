"""Watch vegetation while observations stream in, and raise an alert where it is lost.

A look is all that was seen of a pixel at one time. An alert needs two low looks in a row, in order of
acquisition. Observations may come months late and change which looks follow each other, so the looks
of every tile that a batch touches are judged anew from all of its rows. The result thus depends on the
rows alone, not on their order or batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landframe.functions.indices import index_column
from landframe.operators.scenes import distinct_scenes
from landframe.plans.composites import only_period
from landframe.plans.images import ndvi
from landframe.session import broadcast_if_small, work_dir
from landframe.sources.tables import Tables
from landframe.streaming.clear_stream import OBSERVATION_FILES, ClearBatches
from landframe.streaming.composite_refresh import start_upserts, tile_of

LOSS = 0.3          # NDVI below the baseline that makes a look low
NEAR = 1e-9
PIXEL = ["period", "tile", "px", "py"]


def watch(rows: DataFrame, baseline: DataFrame) -> DataFrame:
    """State of each pixel from all its ``rows`` (``PIXEL``, ``acquired``, ``NDVI``).

    ``baseline`` holds ``tile``, ``px``, ``py`` and ``baseline_ndvi``; pixels without one are not watched.
    """
    looks = rows.groupBy(*PIXEL, "acquired").agg(F.avg("NDVI").alias("look")).where("look IS NOT NULL")
    known = looks.join(baseline.where("baseline_ndvi IS NOT NULL"), ["tile", "px", "py"])
    low = F.col("baseline_ndvi") - F.col("look") >= LOSS - NEAR
    in_time = Window.partitionBy(*PIXEL).orderBy("acquired")
    judged = known.withColumn("low", low).withColumn("again", F.col("low") & F.lag("low", 1, False).over(in_time))
    return judged.groupBy(*PIXEL, "baseline_ndvi").agg(
        F.count(F.lit(1)).alias("looks"), F.max_by("look", "acquired").alias("last_ndvi"),
        F.min(F.when(F.col("again"), F.col("acquired"))).alias("alert_at"))


def stored_baseline(spark: SparkSession, index: DataFrame) -> DataFrame:
    """``NDVI`` per pixel, stored in a folder per tile, so that a batch reads only its own tiles."""
    path = work_dir(spark, "baseline_ndvi")
    tiled = index.select("px", "py", F.col("NDVI").alias("baseline_ndvi"), tile_of().alias("tile"))
    tiled.hint("rebalance", "tile").write.partitionBy("tile").parquet(path)
    return spark.read.schema(tiled.schema).parquet(path)


def start_watch(spark: SparkSession, tables: Tables, baseline: DataFrame, source_dir: str, root: str, period: str = "2024",
                glob: str = OBSERVATION_FILES, files_per_batch: int | None = None, available_now: bool = True):
    """Start the watch of one period; ``baseline`` comes from ``stored_baseline``."""
    times = broadcast_if_small(distinct_scenes(tables.scenes).select("scene_id", "acquired"))

    def with_index(clear: DataFrame) -> DataFrame:
        return clear.select("period", "scene_id", "px", "py", index_column("NDVI").alias("NDVI")).join(times, "scene_id")

    clear = ClearBatches(tables, only_period(period), ("B4", "B8"), several=not available_now or files_per_batch is not None)
    return start_upserts(spark, clear, source_dir, root, "watch",
                         lambda rows: watch(rows, baseline), with_index, glob, files_per_batch, available_now)


def read_watch(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/watch").select("px", "py", "baseline_ndvi", "looks", "last_ndvi", "alert_at")


def vegetation_watch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watch 2024 against the vegetation of 2019 over every delivered file; returns the state of all pixels."""
    root = out_dir or work_dir(spark, "vegetation_watch")
    baseline = stored_baseline(spark, ndvi(spark, data_dir))
    start_watch(spark, Tables(spark, data_dir), baseline, data_dir, root).awaitTermination()
    return read_watch(spark, root)
