"""Spectral indices of reflectance bands, with array-arithmetic semantics.

``ratio(n, d)`` is n / d clipped to [-1, 1]: a missing input or 0 / 0 gives null, and n / 0
with n != 0 gives the sign of n (the infinite quotient clipped). Clipping uses explicit
branches because ``greatest``/``least`` skip nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landframe import schema as S

SAVI_L = 0.5


def clip_unit(v: Column) -> Column:
    """Clip to [-1, 1], keeping null."""
    return F.when(v > 1.0, F.lit(1.0)).when(v < -1.0, F.lit(-1.0)).otherwise(v)


def ratio(n: Column, d: Column) -> Column:
    """n / d clipped to [-1, 1] with the zero and null rules of array arithmetic."""
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0.0, F.when(n == 0.0, F.lit(None).cast("double")).otherwise(F.signum(n)))
        .otherwise(clip_unit(n / d))
    )


def ndvi(nir: Column, red: Column) -> Column:
    """Normalized difference vegetation index."""
    return ratio(nir - red, nir + red)


def savi(nir: Column, red: Column, soil: float = SAVI_L) -> Column:
    """Soil-adjusted vegetation index (nir - red) / (nir + red + L) * (1 + L), clipped last."""
    num = nir - red
    den = nir + red + F.lit(soil)
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den == 0.0, F.when(num == 0.0, F.lit(None).cast("double")).otherwise(F.signum(num)))
        .otherwise(clip_unit(num / den * F.lit(1.0 + soil)))
    )


def mndwi(green: Column, swir: Column) -> Column:
    """Modified normalized difference water index."""
    return ratio(green - swir, green + swir)


def ndbi(swir: Column, nir: Column) -> Column:
    """Normalized difference built-up index."""
    return ratio(swir - nir, swir + nir)


def bsi(blue: Column, red: Column, nir: Column, swir: Column) -> Column:
    """Bare soil index ((swir + red) - (nir + blue)) / ((swir + red) + (nir + blue))."""
    u = swir + red
    v = nir + blue
    return ratio(u - v, u + v)


# Bands each index reads, by band name.
INDEX_INPUTS = {
    "NDVI": ("B8", "B4"),
    "SAVI": ("B8", "B4"),
    "MNDWI": ("B3", "B11"),
    "NDBI": ("B11", "B8"),
    "BSI": ("B2", "B4", "B8", "B11"),
}

_INDEX_FUNCS = {"NDVI": ndvi, "SAVI": savi, "MNDWI": mndwi, "NDBI": ndbi, "BSI": bsi}


def index_column(name: str) -> Column:
    """Column expression of one index over band columns of the current DataFrame."""
    return _INDEX_FUNCS[name](*[F.col(b) for b in INDEX_INPUTS[name]])


def add_spectral_indices(df: DataFrame, names=tuple(S.INDEX_NAMES)) -> DataFrame:
    """Append indices (default NDVI, SAVI, MNDWI, NDBI, BSI, in that order) with metadata.

    Each index column carries ``long_name`` and ``units`` metadata. A missing input band
    raises ``ValueError`` naming it.
    """
    present = set(df.columns)
    for name in names:
        for band in INDEX_INPUTS[name]:
            if band not in present:
                raise ValueError(f"cannot compute {name}: band {band} is missing")
    out = df.withColumns({name: index_column(name) for name in names})
    for name in names:
        out = out.withMetadata(name, {"long_name": S.INDEX_LONG_NAMES[name], "units": "unitless"})
    return out


def stretch_byte(b: Column, lo: float, hi: float) -> Column:
    """floor(255 * clamp((b - lo) / (hi - lo), 0, 1)) as int; null stays null."""
    t = (b - F.lit(lo)) / F.lit(hi - lo)
    clamped = F.when(t < 0.0, F.lit(0.0)).when(t > 1.0, F.lit(1.0)).otherwise(t)
    return F.floor(clamped * F.lit(255.0)).cast("int")
