"""Clear observations without brightness steps between scenes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landframe.operators.levelling import levelled, scene_offsets
from landframe.plans.composites import clear_observations_df, write_composites
from landframe.session import reliable_checkpoint, work_dir
from landframe.sources.tables import Tables


def level_scenes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Brightness offset of every scene and band; writes the clear observations without them."""
    clear = reliable_checkpoint(clear_observations_df(Tables(spark, data_dir)))
    offsets = reliable_checkpoint(scene_offsets(clear))
    write_composites(levelled(clear, offsets), out_dir or work_dir(spark, "level_scenes"))
    return offsets
