"""Distinct observations, their per-pixel cloud scores and the mask of cloudy ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe import schema as S

OBS_KEYS = ["scene_id", "px", "py"]
TASK_ROWS = 250_000


def distinct_observations(obs: DataFrame, rows: int) -> DataFrame:
    """One row per ``OBS_KEYS``; repeated rows are identical copies. ``rows`` is about how many come in.

    Hardly any row is a copy, so grouping holds nearly all rows of a task in memory. They are dealt by
    key first, over as many partitions as keep a task at about ``TASK_ROWS``, whatever the size of the files.
    """
    partitions = max(obs.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
    return obs.repartition(partitions, *OBS_KEYS).dropDuplicates(OBS_KEYS)


def link_quality(obs: DataFrame, quality: DataFrame, columns=("cs", "cs_cdf")) -> DataFrame:
    """Left join of observations to their quality rows on (scene_id, px, py).

    Observations without a quality row keep null scores. Both sides are deduplicated on the
    key first (repeated rows are identical copies), so each observation appears once.
    """
    q = quality.select(*OBS_KEYS, *columns).dropDuplicates(OBS_KEYS)
    return obs.dropDuplicates(OBS_KEYS).join(q, OBS_KEYS, "left")


def clear_quality(quality: DataFrame, threshold: float = S.CLEAR_THRESHOLD) -> DataFrame:
    """Quality rows whose clear-sky score reaches ``threshold``; the filter reaches the Parquet scan."""
    return quality.where(F.col("cs_cdf") >= threshold).select(*OBS_KEYS, "cs_cdf")


def mask_clouds(obs: DataFrame, quality: DataFrame, threshold: float = S.CLEAR_THRESHOLD) -> DataFrame:
    """Keep observations whose quality row exists with cs_cdf >= threshold, adding cs_cdf.

    A missing row or null score drops the observation, so the join is inner and the score
    filter is applied to the quality side before the shuffle.
    """
    return obs.join(clear_quality(quality, threshold), OBS_KEYS, "inner").dropDuplicates(OBS_KEYS)
