"""Streaming clear observations: append cloud-free reflectance rows as deliveries arrive.

Observations are read as a file stream; scenes, quality, regions and grids are static. Where several
micro-batches are to come, the clear quality rows of passing scenes are stored at the start in folders by
acquisition date, so that each batch reads only the folders of its own dates. A start that takes all
waiting files as one batch reads the quality table once and stores nothing. A batch's rows go to folders by acquisition date and
batch, without the keys that earlier batches wrote for these dates. So no state grows with the
stream, and a batch that is repeated after a stop overwrites its own folders with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.operators.quality import OBS_KEYS, clear_quality
from landframe.plans.composites import clear_observations_df, passing_scenes
from landframe.session import broadcast_if_small, existing_folders, utc_date, work_dir
from landframe.sources.tables import Tables

OBSERVATION_FILES = "observations*.parquet"


def observation_stream(spark: SparkSession, source_dir: str, glob: str = OBSERVATION_FILES,
                       files_per_batch: int | None = None) -> DataFrame:
    """Deliveries below ``source_dir`` whose names match ``glob``: single files or folders of part files."""
    reader = spark.readStream.schema(S.OBSERVATIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir.rstrip('/')}/{glob}")


class ClearBatches:
    """Turns batches of observations into clear rows, reading quality rows of the batch's dates only.

    With ``several`` false the quality table is read as it is, which is cheaper for a single batch.
    """

    def __init__(self, tables: Tables, periods=S.PERIODS, bands=tuple(S.BANDS), several: bool = True):
        self.tables, self.periods, self.bands = tables, periods, bands
        self.scene_dates = broadcast_if_small(passing_scenes(tables, periods).select(
            "scene_id", utc_date(F.col("acquired")).alias("acq_date")).distinct())
        dated = clear_quality(tables.quality).join(self.scene_dates, "scene_id")
        if not several:
            self.quality = dated
            return
        path = work_dir(tables.spark, "clear_quality")
        dated.hint("rebalance", "acq_date").write.partitionBy("acq_date").parquet(path)
        self.quality = tables.spark.read.schema(dated.schema).parquet(path)

    def dates(self, batch: DataFrame) -> list:
        """Acquisition dates in a batch: at most the days of all periods."""
        found = batch.select("scene_id").join(self.scene_dates, "scene_id").select("acq_date").distinct()
        return [r.acq_date for r in found.collect()]

    def clear_rows(self, batch: DataFrame, dates: list) -> DataFrame:
        quality = self.quality.where(F.col("acq_date").isin(dates))
        return clear_observations_df(self.tables, self.periods, bands=self.bands, observations=batch, quality=quality)


def append_batch(clear: ClearBatches, batch: DataFrame, batch_id: int, table: str) -> None:
    """Append the clear rows of one batch that no earlier batch has written."""
    batch = batch.persist()
    dates = clear.dates(batch)
    rows = (clear.clear_rows(batch, dates).join(clear.scene_dates, "scene_id")
            .withColumn("batch_id", F.lit(batch_id).cast("long")))
    spark = clear.tables.spark
    folders = existing_folders(spark, [f"{table}/acq_date={d}" for d in dates])
    if folders:
        keys = ["period", *OBS_KEYS]
        earlier = (spark.read.schema(rows.schema).option("basePath", table).parquet(*folders)
                   .where(F.col("batch_id") < batch_id).select(*keys))
        rows = rows.join(earlier, keys, "left_anti")
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("acq_date", "batch_id").parquet(table))
    batch.unpersist()


def start_clear_stream(spark: SparkSession, tables: Tables, source_dir: str, out_dir: str, checkpoint_dir: str,
                       glob: str = OBSERVATION_FILES, files_per_batch: int | None = None, available_now: bool = True):
    """Start the query; returns the StreamingQuery (call ``awaitTermination`` or ``stop``)."""
    clear = ClearBatches(tables, several=not available_now or files_per_batch is not None)
    writer = (observation_stream(spark, source_dir, glob, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda batch, batch_id: append_batch(clear, batch, batch_id, out_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_clear_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over every delivered file and return the appended table."""
    root = out_dir or work_dir(spark, "stream_clear_observations")
    tables = Tables(spark, data_dir)
    q = start_clear_stream(spark, tables, data_dir, f"{root}/table", f"{root}/_checkpoint")
    q.awaitTermination()
    cols = ["period", "scene_id", "px", "py", *S.BANDS]
    return spark.read.parquet(f"{root}/table").select(*cols)
