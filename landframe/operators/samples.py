"""Labelled pixel samples: join touched cells to composites, filter, count and combine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions.bands import all_present


def extract_samples(composite: DataFrame, touched: DataFrame, keys=("period",), features=tuple(S.BANDS)) -> DataFrame:
    """One row per key, label and touched pixel whose features are all present.

    A pixel under several polygons of one label counts once; under two labels, once per label.
    Rows with any missing feature are dropped whole, so a row's values come from one pixel.
    """
    pix = touched.select("label", "px", "py").distinct()
    joined = composite.join(pix, ["px", "py"], "inner")
    return joined.where(all_present(features)).select(*keys, "px", "py", "label", *features)


def class_band_counts(touched: DataFrame, composite: DataFrame, bands=tuple(S.BANDS)) -> DataFrame:
    """Per label and band, the distinct touched pixels holding a value in the composite (zeros kept)."""
    pix = touched.select("label", "px", "py").distinct()
    joined = pix.join(composite.select("px", "py", *bands), ["px", "py"], "left")
    wide = joined.groupBy("label").agg(*[F.count(b).alias(b) for b in bands])
    return wide.unpivot("label", list(bands), "band", "valid_pixels")


def filter_classes(samples: DataFrame, classes=tuple(S.CLASS_NAMES)) -> DataFrame:
    """Rows whose label equals one of ``classes`` exactly (case, spaces and variants excluded)."""
    return samples.where(F.col("label").isin(*classes))


def class_counts(samples: DataFrame) -> DataFrame:
    """Rows per label, largest first, then label ascending."""
    return samples.groupBy("label").count().orderBy(F.desc("count"), F.asc("label"))


def max_safe_folds(samples: DataFrame, min_per_fold: int = 100, min_folds: int = 3) -> DataFrame:
    """Largest fold count leaving ``min_per_fold`` rows of the rarest class in every fold.

    Returns one row (rarest_label, rarest_count, max_folds); raises ``ValueError`` listing the
    class counts when fewer than ``min_folds`` folds are possible.
    """
    counts = samples.groupBy("label").count()
    rarest = counts.orderBy(F.asc("count"), F.asc("label")).limit(1).select(
        F.col("label").alias("rarest_label"), F.col("count").alias("rarest_count"),
        F.floor(F.col("count") / F.lit(min_per_fold)).cast("int").alias("max_folds"))
    row = rarest.collect()
    if not row or row[0].max_folds < min_folds:
        listing = ", ".join(f"{r['label']}: {r['count']}" for r in counts.orderBy("label").collect())
        raise ValueError(
            f"too few samples for {min_folds}-fold cross-validation with {min_per_fold} per fold "
            f"(class counts: {listing or 'none'})")
    return rarest


def union_samples(*tables: DataFrame) -> DataFrame:
    """Append sample tables by column name, keeping duplicates; missing columns become null."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out
