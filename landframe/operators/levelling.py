"""Brightness offsets between scenes, from the pixels they share.

Tiles of the image count, for each pair of their scenes, the shared pixels and add up the differences.
Only these sums leave a tile, so no pair of observations is ever a row. The sums of a period and band
then form one small system of equations with an unknown for every scene of the catalog.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.session import broadcast_if_small

TILE = 64


def shared_pixels(clear: DataFrame, bands=tuple(S.BANDS)) -> DataFrame:
    """Per ``period``, ``band`` and scenes ``a`` <= ``b``: pixels ``n`` with both and the sum ``d`` of a minus b."""

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        scene, scenes = pd.factorize(pdf.scene_id, sort=True)
        pixel = pdf.groupby(["px", "py"]).ngroup().to_numpy()
        a, b = np.triu_indices(len(scenes))
        parts = []
        for band in bands:
            values = np.full((pixel.max() + 1, len(scenes)), np.nan)
            values[pixel, scene] = pdf[band].to_numpy(np.float64)
            known = (~np.isnan(values)).astype(np.float64)
            n, total = known.T @ known, np.nan_to_num(values).T @ known
            part = pd.DataFrame({"period": pdf.period.iloc[0], "band": band, "a": scenes[a], "b": scenes[b],
                                 "n": n[a, b].astype(np.int64), "d": (total - total.T)[a, b]})
            parts.append(part[part.n > 0])
        return pd.concat(parts)

    tile = [F.floor(F.col(c) / TILE).alias(t) for c, t in (("px", "_tx"), ("py", "_ty"))]
    sums = clear.select("period", "scene_id", "px", "py", *bands, *tile).groupBy("period", "_tx", "_ty").applyInPandas(
        compare, "period string, band string, a long, b long, n long, d double")
    return sums.groupBy("period", "band", "a", "b").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))


def solve_offsets(a: np.ndarray, b: np.ndarray, n: np.ndarray, d: np.ndarray, size: int) -> np.ndarray:
    """Least-squares offsets of scenes 0 to ``size``, adding up to 0 in each group that shares pixels."""
    group = np.arange(size)
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
    weight, right = np.zeros((size, size)), np.zeros(size)
    np.add.at(weight, (a, b), n)
    weight += weight.T
    np.add.at(right, a, d)
    np.add.at(right, b, -d)
    offset = np.zeros(size)
    for g in np.unique(group):
        own = np.flatnonzero(group == g)
        if len(own) > 1:
            w = weight[np.ix_(own, own)]
            # The constant added to all cells of the matrix makes the sum of the offsets 0.
            offset[own] = np.linalg.solve(np.diag(w.sum(1)) - w + w.max(), right[own])
    return offset


def scene_offsets(clear: DataFrame, bands=tuple(S.BANDS)) -> DataFrame:
    """Per ``period``, ``scene_id`` and ``band``: ``pixels`` with a value and the scene's ``offset``."""

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        alone = pdf.a == pdf.b
        own, pairs = pdf[alone].sort_values("a"), pdf[~alone]
        scenes = own.a.to_numpy()
        a, b = np.searchsorted(scenes, pairs.a), np.searchsorted(scenes, pairs.b)
        offset = solve_offsets(a, b, pairs.n.to_numpy(np.float64), pairs.d.to_numpy(), len(scenes))
        return pd.DataFrame({"period": own.period, "scene_id": scenes, "band": own.band, "pixels": own.n, "offset": offset})

    return shared_pixels(clear, bands).groupBy("period", "band").applyInPandas(
        solve, "period string, scene_id long, band string, pixels long, offset double")


def levelled(clear: DataFrame, offsets: DataFrame, bands=tuple(S.BANDS)) -> DataFrame:
    """``clear`` with each scene's offsets taken off."""
    wide = offsets.groupBy("period", "scene_id").agg(
        *[F.max(F.when(F.col("band") == b, F.col("offset"))).alias(f"_{b}") for b in bands])
    return clear.join(broadcast_if_small(wide), ["period", "scene_id"], "left").select(
        *[(F.col(c) - F.col(f"_{c}")).alias(c) if c in bands else c for c in clear.columns])
