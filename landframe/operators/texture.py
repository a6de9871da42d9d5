"""Texture and edges of one band in the surroundings of each pixel.

Pixels are worked on in square tiles, each with a margin of its neighbours' cells, so a task holds a
bounded block of the image whatever its extent, and every window is complete.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 256
REACH = 3           # cells on each side of the pixel in its window
ROWS = 16           # rows of a tile whose pairs are held at once
GREYS = 100         # grey levels per unit of reflectance
NEAR = 1e-9         # values this close to a whole number, or to no edge, count as it
FEATURES = ["contrast", "homogeneity", "entropy", "edge"]
STEPS = [(0, 1), (1, 0), (1, 1), (1, -1)]       # rows and columns to the other cell of a pair


def shifted(block: np.ndarray, dy: int, dx: int) -> np.ndarray:
    """The cells ``dy`` rows below and ``dx`` columns right of each cell within the margin."""
    h, w = block.shape
    return block[REACH + dy:h - REACH + dy, REACH + dx:w - REACH + dx]


def texture(grey: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contrast, homogeneity and entropy of the pairs of adjacent cells in each pixel's window.

    ``grey`` has NaN for missing cells and a margin of ``REACH``; without any pair all three are NaN.
    """
    inside = range(-REACH, REACH + 1)
    ends = [((y, x), (y + dy, x + dx)) for dy, dx in STEPS for y in inside for x in inside
            if y + dy in inside and x + dx in inside]
    a, b = (np.stack([shifted(grey, *pair[k]).ravel() for pair in ends], axis=1) for k in (0, 1))
    apart = (a - b) ** 2
    n = np.where(pairs := (~np.isnan(apart)).sum(1), pairs, np.nan)
    # Sorted pairs of greys: equal ones form runs. Missing pairs come last, each a run of its own.
    kinds = np.sort(np.minimum(a, b) * 2.0 ** 24 + np.maximum(a, b), axis=1)
    begins = np.ones(kinds.shape, bool)
    begins[:, 1:] = kinds[:, 1:] != kinds[:, :-1]
    at = np.flatnonzero(begins)
    length, known = np.diff(at, append=kinds.size), ~np.isnan(kinds.ravel()[at])
    row = at[known] // kinds.shape[1]
    share = length[known] / n[row]
    unlike = (apart > 0).sum(1) / n         # such pairs count in both orders
    entropy = np.bincount(row, -share * np.log(share), len(n)) + np.log(2) * unlike
    shape = shifted(grey, 0, 0).shape
    return tuple(v.reshape(shape) for v in (np.nansum(apart, 1) / n, np.nansum(1 / (1 + apart), 1) / n, entropy))


def edges(value: np.ndarray) -> np.ndarray:
    """Steepness of the band at each cell; missing neighbours count as the cell itself."""
    own = shifted(value, 0, 0)

    def at(dy, dx):
        other = shifted(value, dy, dx)
        return np.where(np.isnan(other), own, other)

    across = sum(w * (at(k, 1) - at(k, -1)) for k, w in ((-1, 1), (0, 2), (1, 1)))
    down = sum(w * (at(1, k) - at(-1, k)) for k, w in ((-1, 1), (0, 2), (1, 1)))
    steep = np.hypot(across, down)
    return np.where(np.isnan(own), np.nan, np.where(steep < NEAR, 0.0, steep))


def describe_tile(px: np.ndarray, py: np.ndarray, value: np.ndarray, tile: int) -> np.ndarray:
    """Contrast, homogeneity, entropy and edge (last axis) of all cells of a tile.

    ``px`` and ``py`` count from the tile's first cell and may lie up to ``REACH`` cells outside.
    """
    block = np.full((tile + 2 * REACH,) * 2, np.nan)
    block[py + REACH, px + REACH] = value
    grey = np.floor(block * GREYS + NEAR)
    parts = [texture(grey[r:min(r + ROWS, tile) + 2 * REACH]) for r in range(0, tile, ROWS)]
    return np.stack([*(np.concatenate(p) for p in zip(*parts)), edges(block)], axis=-1)


def texture_features(image: DataFrame, band: str = "B8", key: str = "period") -> DataFrame:
    """``contrast``, ``homogeneity``, ``entropy`` and ``edge`` of a band for every row of ``image``."""
    tile = TILE

    def tiles(axis: str):
        """Tiles along an axis that have the cell inside or in their margin."""
        return F.explode(F.sequence(F.floor((F.col(axis) - REACH) / tile), F.floor((F.col(axis) + REACH) / tile)))

    def describe(pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = ((pdf[c] - pdf[t] * tile).to_numpy() for c, t in (("px", "_tx"), ("py", "_ty")))
        features = describe_tile(x, y, pdf.value.to_numpy(np.float64), tile)
        own = (x >= 0) & (x < tile) & (y >= 0) & (y < tile)
        out = pdf.loc[own, [key, "px", "py"]].reset_index(drop=True)
        out[FEATURES] = features[y[own], x[own]]
        return out

    spread = image.select(key, "px", "py", F.col(band).cast("double").alias("value"), tiles("px").alias("_tx"))
    return spread.withColumn("_ty", tiles("py")).groupBy(key, "_tx", "_ty").applyInPandas(
        describe, f"{key} string, px long, py long, {', '.join(f'{c} double' for c in FEATURES)}")
