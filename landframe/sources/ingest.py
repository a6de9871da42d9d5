"""Ingest raw observation files into a clean pixel table, quarantining invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from landframe import schema as S
from landframe.functions.bands import null_if_nodata
from landframe.operators.quality import OBS_KEYS, distinct_observations
from landframe.operators.scenes import distinct_scenes
from landframe.session import broadcast_if_small, utc_date, work_dir
from landframe.sources.tables import Tables, read_table

MAX_DN = 65535


def validate_observations(obs: DataFrame, scenes: DataFrame, grids: DataFrame) -> DataFrame:
    """Observations with their scene's acquisition date, grid size and nodata, plus a ``reason``
    (null when valid): unknown scene, pixel missing or outside the grid, or a band value outside 0..65535."""
    scene_grid = distinct_scenes(scenes).select("scene_id", "grid_id", utc_date(F.col("acquired")).alias("acq_date"))
    scene_grid = scene_grid.join(F.broadcast(grids.select("grid_id", "width", "height", "nodata")), "grid_id", "left")
    j = obs.join(broadcast_if_small(scene_grid.drop("grid_id")), "scene_id", "left")
    bad_band = F.lit(False)
    for b in S.BANDS:
        bad_band = bad_band | F.coalesce((F.col(b) < 0) | (F.col(b) > MAX_DN), F.lit(False))
    reason = (
        F.when(F.col("acq_date").isNull(), F.lit("unknown scene"))
        .when(F.col("width").isNull(), F.lit("scene grid not in grids"))
        .when(~F.coalesce(F.col("px").between(0, F.col("width") - 1) & F.col("py").between(0, F.col("height") - 1),
                          F.lit(False)), F.lit("pixel outside grid"))
        .when(bad_band, F.lit("band value outside 0..65535"))
    )
    return j.withColumn("reason", reason)


def clean_observations(validated: DataFrame, rows: int | None = None) -> DataFrame:
    """Valid rows, one per (scene_id, px, py), with nodata band values turned into null.

    ``rows`` is the number of observations that were validated; without it they are counted.
    """
    rows = validated.count() if rows is None else rows
    ok = distinct_observations(validated.where(F.col("reason").isNull()), rows)
    return ok.select(*OBS_KEYS, *[null_if_nodata(F.col(b), F.col("nodata")).alias(b) for b in S.BANDS],
                     "delivered_at", "acq_date")


def ingest(spark: SparkSession, tables: Tables, out_dir: str, source: DataFrame | None = None) -> DataFrame:
    """Write the clean table partitioned by acq_date and the quarantine table; return the clean table.

    The rebalance hint lets adaptive execution split a date that holds most rows into several
    files instead of one straggler task.
    """
    obs = source if source is not None else tables.observations
    validated = validate_observations(obs, tables.scenes, tables.grids)
    clean = clean_observations(validated, obs.count())
    clean.hint("rebalance", "acq_date").write.mode("errorifexists").partitionBy("acq_date").parquet(f"{out_dir}/observations")
    validated.where(F.col("reason").isNotNull()).select(*S.OBSERVATIONS.fieldNames(), "reason") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out_dir}/observations").select(*clean.columns)


def ingest_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, deduplicate and write raw observations; invalid rows go to quarantine."""
    return ingest(spark, Tables(spark, data_dir), out_dir or work_dir(spark, "ingest_observations"))


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read an ingested observation table (partition pruning by acq_date)."""
    schema = StructType([*S.OBSERVATIONS.fields, StructField("acq_date", DateType())])
    return spark.read.schema(schema).parquet(path)


__all__ = ["validate_observations", "clean_observations", "ingest", "ingest_observations", "read_ingested",
           "read_table"]
