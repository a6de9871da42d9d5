"""Keep median composites current while observation deliveries stream in.

Each micro-batch's clear rows are added to a row store with folders by period, tile and batch, so a
repeated batch overwrites its own folders. The composite table is partitioned by (period, tile); for
every tile that received rows, the median is recomputed from that tile's folders and its partition is
overwritten, so pixels that change are upserted and a repeated batch writes the same result. The
stream's checkpoint records completed batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.operators.composite import median_composite
from landframe.session import work_dir
from landframe.sources.tables import Tables
from landframe.streaming.clear_stream import OBSERVATION_FILES, ClearBatches, observation_stream

TILE = 256


def tile_of(px="px", py="py", size: int = TILE):
    return F.concat_ws("_", F.floor(F.col(px) / size).cast("string"), F.floor(F.col(py) / size).cast("string"))


def tile_medians(rows: DataFrame) -> DataFrame:
    return median_composite(rows, keys=("period", "tile"))


def refresh_batch(spark: SparkSession, clear_rows: DataFrame, batch_id: int, store: str, table: str,
                  summarise: Callable[[DataFrame], DataFrame] = tile_medians) -> None:
    """Add one batch of clear rows to the store and upsert the tiles of ``table`` that it touched.

    ``summarise`` makes the rows of ``table`` from all clear rows of some tiles. The list of touched
    tiles is held by the driver; it is bounded by the tiles of the grid.
    """
    rows = (clear_rows.withColumn("tile", tile_of()).withColumn("batch_id", F.lit(batch_id).cast("long"))
            .repartition("period", "tile").persist())
    _overwrite(rows, store, "period", "tile", "batch_id")
    folders = [f"{store}/period={r.period}/tile={r.tile}" for r in rows.select("period", "tile").distinct().collect()]
    if folders:
        stored = (spark.read.schema(rows.schema).option("basePath", store).parquet(*folders)
                  .dropDuplicates(["period", "scene_id", "px", "py"]))
        _overwrite(summarise(stored).repartition("period", "tile"), table, "period", "tile")
    rows.unpersist()


def _overwrite(df: DataFrame, path: str, *folders: str) -> None:
    """Replace the folders that ``df`` has rows for and leave the others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def start_refresh(spark: SparkSession, tables: Tables, source_dir: str, root: str, glob: str = OBSERVATION_FILES,
                  files_per_batch: int | None = None, available_now: bool = True):
    clear = ClearBatches(tables, several=not available_now or files_per_batch is not None)
    return start_upserts(spark, clear, source_dir, root, "composite", tile_medians, glob=glob,
                         files_per_batch=files_per_batch, available_now=available_now)


def start_upserts(spark: SparkSession, clear: ClearBatches, source_dir: str, root: str, name: str,
                  summarise: Callable[[DataFrame], DataFrame], prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                  glob: str = OBSERVATION_FILES, files_per_batch: int | None = None, available_now: bool = True):
    """Keep the table ``name`` below ``root`` current; ``prepare`` turns clear rows into those to be stored."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = prepare(clear.clear_rows(batch, clear.dates(batch)))
        refresh_batch(spark, rows, batch_id, f"{root}/store", f"{root}/{name}", summarise)
        batch.unpersist()

    writer = (observation_stream(spark, source_dir, glob, files_per_batch).writeStream
              .option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(refresh))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_composite(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/composite").select(
        F.col("period").cast("string").alias("period"), "px", "py", *S.BANDS)


def stream_composite_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the refresh stream over every delivered file and return the composite table."""
    root = out_dir or work_dir(spark, "stream_composite_refresh")
    q = start_refresh(spark, Tables(spark, data_dir), data_dir, root)
    q.awaitTermination()
    return read_composite(spark, root)
