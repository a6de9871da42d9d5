"""Band-level column transforms: scaling, nodata masking, selection and validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions.indices import stretch_byte


def scale_reflectance(df: DataFrame, bands=tuple(S.BANDS), factor: float = S.REFLECTANCE_SCALE) -> DataFrame:
    """Digital numbers to reflectance: each band divided by ``factor`` as double; null stays null."""
    return df.withColumns({b: F.col(b).cast("double") / F.lit(factor) for b in bands})


def null_if_nodata(b: Column, nodata: Column | float | None) -> Column:
    """Null when the value is null, NaN or equal to ``nodata``; otherwise unchanged."""
    keep = b.isNotNull() & ~F.isnan(b.cast("double"))
    if nodata is not None:
        nd = nodata if isinstance(nodata, Column) else F.lit(nodata)
        keep = keep & ~b.cast("double").eqNullSafe(nd)
    return F.when(keep, b)


def mask_nodata(df: DataFrame, nodata: Column | float | None, bands=tuple(S.BANDS)) -> DataFrame:
    """Turn band values equal to ``nodata`` (a literal or a column, e.g. joined per grid) into null."""
    return df.withColumns({b: null_if_nodata(F.col(b), nodata) for b in bands})


def select_bands(df: DataFrame, keys, band_names, new_names=None) -> DataFrame:
    """Keep key columns and the given bands, optionally renamed (e.g. to their spectral role)."""
    new_names = new_names or band_names
    return df.select(*keys, *[F.col(b).alias(n) for b, n in zip(band_names, new_names)])


def bands_at_positions(band_table, positions) -> list[str]:
    """Band names at 1-based positions of the band table (rows with ``band`` and ``position``)."""
    by_pos = {int(r["position"]): r["band"] for r in band_table}
    missing = [p for p in positions if p not in by_pos]
    if missing:
        raise ValueError(f"no band at positions {missing}")
    return [by_pos[p] for p in positions]


def keep_first_bands(df: DataFrame, keys, band_order, n: int = 12) -> DataFrame:
    """Keep the keys and the first ``n`` bands of an image, in band order; fail with fewer."""
    bands = [c for c in band_order if c in df.columns] + [
        c for c in df.columns if c not in keys and c not in band_order
    ]
    if len(bands) < n:
        raise ValueError(f"image has {len(bands)} bands, at least {n} are needed")
    return df.select(*keys, *bands[:n])


def all_positive(bands) -> Column:
    """True when every band is non-null and above 0; a missing band gives false."""
    cond = F.lit(True)
    for b in bands:
        cond = cond & F.coalesce(F.col(b) > 0, F.lit(False))
    return cond


def all_present(columns) -> Column:
    """True when every listed column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


# Display range of the RGB preview, 88 to 2443 DN, expressed as reflectance.
RGB_LOW = 0.0088
RGB_HIGH = 0.2443


def rgb_stretch(df: DataFrame, keys, red="B4", green="B3", blue="B2", lo=RGB_LOW, hi=RGB_HIGH) -> DataFrame:
    """Stretch red, green and blue bands linearly between ``lo`` and ``hi`` to bytes 0-255."""
    return df.select(
        *keys,
        stretch_byte(F.col(red), lo, hi).alias("red"),
        stretch_byte(F.col(green), lo, hi).alias("green"),
        stretch_byte(F.col(blue), lo, hi).alias("blue"),
    )
