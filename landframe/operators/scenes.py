"""Scene catalog filters: acquisition period, footprint overlap and cloud cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landframe import schema as S


def distinct_scenes(scenes: DataFrame) -> DataFrame:
    """One row per scene_id; repeated listings of a scene are identical copies."""
    return scenes.dropDuplicates(["scene_id"])


def periods_column(periods: dict) -> Column:
    """Literal array of struct(period, start, end) for the given {name: (start, end)}."""
    return F.array(*[
        F.struct(F.lit(name).alias("period"), F.lit(start).alias("start"), F.lit(end).alias("end"))
        for name, (start, end) in periods.items()
    ])


def filter_dates(scenes: DataFrame, periods: dict = S.PERIODS, ts: str = "acquired") -> DataFrame:
    """Keep scenes acquired within a period, start inclusive and end exclusive, adding ``period``.

    A scene inside two overlapping periods yields a row for each.
    """
    matching = F.filter(periods_column(periods), lambda p: (F.col(ts) >= p["start"]) & (F.col(ts) < p["end"]))
    return scenes.withColumn("_p", F.explode(matching)).withColumn("period", F.col("_p.period")).drop("_p")


def filter_bounds(scenes: DataFrame, bbox: Column) -> DataFrame:
    """Keep scenes whose lon/lat footprint box meets ``bbox`` (struct xmin, ymin, xmax, ymax).

    Both boxes are closed, so touching edges count.
    """
    return scenes.where(
        (F.col("lon_max") >= bbox["xmin"]) & (F.col("lon_min") <= bbox["xmax"])
        & (F.col("lat_max") >= bbox["ymin"]) & (F.col("lat_min") <= bbox["ymax"])
    )


def filter_cloud_cover(scenes: DataFrame, limit: float = S.MAX_CLOUD_PCT) -> DataFrame:
    """Keep scenes with cloud percentage strictly below ``limit``; null or NaN fails."""
    return scenes.where(F.col("cloud_pct").isNotNull() & ~F.isnan("cloud_pct") & (F.col("cloud_pct") < limit))
