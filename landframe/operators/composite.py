"""Temporal compositing and per-band statistics of pixel tables.

A composite reduces the clear observations of each pixel over time, band by band. Groups are
keyed by (period, px, py), so a group holds at most one row per scene: group sizes are bounded
by the number of scenes in a period, never by the size of the area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe import schema as S


def any_present(bands):
    cond = F.lit(False)
    for b in bands:
        cond = cond | F.col(b).isNotNull()
    return cond


def median_composite(clear: DataFrame, keys=("period",), bands=tuple(S.BANDS)) -> DataFrame:
    """Per key and pixel, the median of each band's non-null values (mean of the middle two).

    Bands are reduced independently, so one pixel's bands may rest on different scenes. A
    pixel with no value in any band gets no row.
    """
    out = clear.groupBy(*keys, "px", "py").agg(*[F.median(b).alias(b) for b in bands])
    return out.where(any_present(bands))


def composite_depth(clear: DataFrame, keys=("period",), bands=tuple(S.BANDS)) -> DataFrame:
    """Per key and pixel: n_obs rows behind the composite and n_valid rows with any band value."""
    return clear.groupBy(*keys, "px", "py").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(any_present(bands), F.lit(1))).alias("n_valid"),
    )


def band_percentiles(composite: DataFrame, keys=("period",), bands=tuple(S.BANDS), low=0.01, high=0.99) -> DataFrame:
    """Exact low/high percentiles of each band per key, linear interpolation between ranks.

    Columns are ``<band>_p1`` and ``<band>_p99`` (named from the probabilities). Pixels are counted
    per value first, spread over all tasks. What then meets for one band is its distinct values, whose
    number is bounded by the integer DN behind them, however many pixels there are.
    """
    lo_name, hi_name = _suffix(low), _suffix(high)
    values = composite.select(*keys, *[F.col(b).cast("double").alias(b) for b in bands]).unpivot(
        list(keys), list(bands), "_band", "_value")
    counts = values.groupBy(*keys, "_band", "_value").agg(F.count("_value").alias("_n"))
    per_band = counts.groupBy(*keys, "_band").agg(F.percentile("_value", [low, high], F.col("_n")).alias("_pct"))
    pct = per_band.groupBy(*keys).agg(*[F.max_by("_pct", F.when(F.col("_band") == b, 1)).alias(b) for b in bands])
    return pct.select(*keys, *[
        c for b in bands for c in (F.col(b)[0].alias(f"{b}_{lo_name}"), F.col(b)[1].alias(f"{b}_{hi_name}"))
    ])


def approx_band_percentiles(composite: DataFrame, keys=("period",), bands=tuple(S.BANDS), low=0.01, high=0.99,
                            accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch) with rank error at most n / ``accuracy``.

    Every returned value is an input value. Sketches merge map-side, so memory per group is
    O(accuracy) whatever the input size.
    """
    lo_name, hi_name = _suffix(low), _suffix(high)
    aggs = [F.percentile_approx(F.col(b), [low, high], accuracy).alias(b) for b in bands]
    pct = composite.groupBy(*keys).agg(*aggs)
    return pct.select(*keys, *[
        c for b in bands for c in (F.col(b)[0].alias(f"{b}_{lo_name}"), F.col(b)[1].alias(f"{b}_{hi_name}"))
    ])


def _suffix(p: float) -> str:
    v = p * 100
    return f"p{int(v)}" if float(v).is_integer() else f"p{v:g}".replace(".", "_")


def clamp_outliers(composite: DataFrame, percentiles: DataFrame, keys=("period",), bands=tuple(S.BANDS),
                   low="p1", high="p99") -> DataFrame:
    """Clamp each band to its own [low, high] percentile bounds of the same key; null stays null.

    The bounds table has one row per key (a handful of periods), so it is broadcast.
    """
    bounds = F.broadcast(percentiles.select(*keys, *[f"{b}_{s}" for b in bands for s in (low, high)]))
    joined = composite.join(bounds, list(keys), "inner")

    def clamp(b):
        lo, hi = F.col(f"{b}_{low}"), F.col(f"{b}_{high}")
        v = F.col(b)
        return F.when(v.isNull(), v).when(v < lo, lo).when(v > hi, hi).otherwise(v).alias(b)

    return joined.select(*keys, "px", "py", *[clamp(b) for b in bands])


def first_valid_mosaic(rows: DataFrame, order: str, bands=tuple(S.BANDS), keys=()) -> DataFrame:
    """Per pixel and band, the value of the first row in ``order`` whose band is non-null.

    ``order`` is an orderable column (e.g. a scene rank); rows with a null band are skipped for
    that band only, so a pixel's bands may come from different rows.
    """
    aggs = [F.min_by(F.col(b), F.when(F.col(b).isNotNull(), F.col(order))).alias(b) for b in bands]
    out = rows.groupBy(*keys, "px", "py").agg(*aggs)
    return out.where(any_present(bands))
