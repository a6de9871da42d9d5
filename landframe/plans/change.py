"""Land-cover change between two years, and land cover of regions, from class maps made by one model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.operators import model as ML
from landframe.operators import rasterize as R
from landframe.operators.samples import filter_classes
from landframe.plans.composites import annual_composites_df, read_written
from landframe.plans.models import baseline_split, train_on_split
from landframe.plans.training import composite_with_indices, training_samples_df
from landframe.session import broadcast_if_small, reliable_checkpoint, work_dir
from landframe.sources.tables import Grid, Tables

CELL_HA = 0.01


def class_maps(tables: Tables) -> DataFrame:
    """``period``, ``px``, ``py`` and ``label`` of every classified pixel, stored; one model for all periods."""
    composite = annual_composites_df(tables)
    samples = reliable_checkpoint(filter_classes(training_samples_df(tables, composite)))
    model = train_on_split(baseline_split(samples))
    maps = ML.classify(model, composite_with_indices(tables, None, composite), keep=("period", "px", "py"))
    return reliable_checkpoint(maps.where(F.col("label").isNotNull()).select("period", "px", "py", "label"))


def change_map(maps: DataFrame, before: str, after: str) -> DataFrame:
    """``px``, ``py``, ``from_label`` and ``to_label`` of the pixels that both periods classify."""
    label = lambda period: F.max(F.when(F.col("period") == period, F.col("label")))
    return maps.where(F.col("period").isin(before, after)).groupBy("px", "py").agg(
        label(before).alias("from_label"), label(after).alias("to_label")).where(
        "from_label IS NOT NULL AND to_label IS NOT NULL")


def change_matrix(changes: DataFrame, classes=tuple(S.CLASS_NAMES)) -> DataFrame:
    """Pixels, area and share of every pair of classes, zero counts included."""
    pairs = changes.sparkSession.createDataFrame([(a, b) for a in classes for b in classes],
                                                 "from_label string, to_label string")
    counts = changes.groupBy("from_label", "to_label").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("pixels").over(Window.partitionBy("from_label"))
    return pairs.join(counts, ["from_label", "to_label"], "left").withColumn(
        "pixels", F.coalesce("n", F.lit(0))).select(
        "from_label", "to_label", "pixels", (F.col("pixels") * CELL_HA).alias("area_ha"),
        F.try_divide(F.col("pixels"), total).alias("share"))


def landcover_change(spark: SparkSession, data_dir: str, before: str = "2019", after: str = "2024",
                     out_dir: str | None = None) -> DataFrame:
    """How much land changed from each class to each other; writes the change map."""
    out = out_dir or work_dir(spark, "landcover_change")
    changes = change_map(class_maps(Tables(spark, data_dir)), before, after)
    changes.write.mode("errorifexists").parquet(out)
    return change_matrix(read_written(spark, out, changes.schema))


def region_rows(regions: DataFrame, grid: Grid) -> DataFrame:
    """Runs of cells (``roi_id``, ``row``, ``px_lo``, ``px_hi``) whose centre is in a region; runs do not overlap."""
    spans = None
    for epsg in sorted(r.epsg for r in regions.select("epsg").distinct().collect()):     # a few coordinate systems
        edges = R.to_pixel_edges(R.geometry_edges(regions.where(F.col("epsg") == epsg), "roi_id"), grid, epsg, "roi_id")
        part = R.centre_spans(edges, grid, "roi_id")
        spans = part if spans is None else spans.unionByName(part)
    # Polygons of one region may overlap: join their runs where they touch.
    row = Window.partitionBy("roi_id", "py").orderBy("px_lo", "px_hi")
    reach = F.max("px_hi").over(row.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("px_lo") > reach + 1, F.lit(True)).cast("int")
    return (spans.withColumn("begins", begins).withColumn("run", F.sum("begins").over(row))
            .groupBy("roi_id", F.col("py").alias("row"), "run")
            .agg(F.min("px_lo").alias("px_lo"), F.max("px_hi").alias("px_hi")).drop("run"))


def region_cover(maps: DataFrame, regions: DataFrame, grid: Grid, periods, classes=tuple(S.CLASS_NAMES)) -> DataFrame:
    """Pixels, area and share of each class in every region and period, zero counts included."""
    spans = broadcast_if_small(region_rows(regions, grid))
    inside = (F.col("py") == F.col("row")) & F.col("px").between(F.col("px_lo"), F.col("px_hi"))
    keys = ["roi_id", "period", "label"]
    counts = maps.join(spans, inside).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    options = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(c).alias("label")) for p in periods for c in classes])
    every = regions.select("roi_id", "name", F.inline(options))
    total = F.sum("pixels").over(Window.partitionBy("roi_id", "period"))
    return every.join(counts, keys, "left").withColumn("pixels", F.coalesce("n", F.lit(0))).select(
        "roi_id", "name", "period", "label", "pixels", (F.col("pixels") * CELL_HA).alias("area_ha"),
        F.try_divide(F.col("pixels"), total).alias("share"))


def region_landcover(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every region of interest each land-cover class takes up in each period."""
    tables = Tables(spark, data_dir)
    return region_cover(class_maps(tables), tables.rois, tables.grid(S.OBSERVATION_GRID), tuple(S.PERIODS))
