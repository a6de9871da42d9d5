"""Texture features of the composites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landframe.operators import texture
from landframe.plans.composites import annual_composites_df, read_written, write_composites
from landframe.session import work_dir
from landframe.sources.tables import Tables


def texture_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Texture and edges of the near-infrared band in both composites, written by period."""
    out = out_dir or work_dir(spark, "texture_features")
    features = texture.texture_features(annual_composites_df(Tables(spark, data_dir)))
    write_composites(features, out)
    return read_written(spark, out, features.schema)
