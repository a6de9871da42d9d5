"""Resampling and reprojection of pixel tables between grids.

Work is driven by the source pixels: each source pixel emits the target cells for which it is
an interpolation tap, with the exact tap offset, and one aggregation per target cell combines
the taps. This needs one shuffle (by target cell), never enumerates empty parts of the target
grid, and never joins target cells back to sources. Nearest neighbour needs no shuffle at all,
since every target cell has exactly one containing source cell.

Positions are in source "centre units": the centre of target cell (i, j) maps to
u = (X - x0) / dx - 0.5 and v = (Y - y0) / dy - 0.5, so source cell (p, q) sits at u = p,
v = q. A source pixel is a tap at offset (du, dv) = (u - p, v - q).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions.projection import project_columns

# Keys (1981) cubic convolution kernel parameter.
CUBIC_A = -0.5


def _affine_axis(src0: float, sd: float, tgt0: float, td: float):
    """u = a + b * i for target index i on one axis (same CRS)."""
    b = td / sd
    a = (tgt0 - src0) / sd + 0.5 * b - 0.5
    return a, b


# Slack on candidate ranges so rounding never drops a tap; the exact test on (du, dv) follows.
_EPS = 1e-7


def _index_range(p: Column, radius: float, a: float, b: float, n: int) -> Column:
    """Target indices i with a + b * i within ``radius`` of source index p."""
    lo = F.greatest(F.ceil((p - F.lit(radius) - F.lit(a)) / F.lit(b) - F.lit(_EPS)), F.lit(0)).cast("bigint")
    hi = F.least(F.floor((p + F.lit(radius) - F.lit(a)) / F.lit(b) + F.lit(_EPS)), F.lit(n - 1)).cast("bigint")
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def tap_candidates(src: DataFrame, src_grid, tgt_grid, radius: float, bands) -> DataFrame:
    """Source rows paired with the target cells within ``radius`` source cells: adds i, j, du, dv."""
    if src_grid.epsg == tgt_grid.epsg:
        ax, bx = _affine_axis(src_grid.x0, src_grid.dx, tgt_grid.x0, tgt_grid.dx)
        ay, by = _affine_axis(src_grid.y0, src_grid.dy, tgt_grid.y0, tgt_grid.dy)
        if bx <= 0 or by <= 0:
            raise ValueError("grids must share axis directions")
        e = src.select("px", "py", *bands,
                       F.explode(_index_range(F.col("px"), radius, ax, bx, tgt_grid.width)).alias("i"))
        e = e.withColumn("j", F.explode(_index_range(F.col("py"), radius, ay, by, tgt_grid.height)))
        return e.withColumns({"du": F.lit(ax) + F.lit(bx) * F.col("i") - F.col("px"),
                              "dv": F.lit(ay) + F.lit(by) * F.col("j") - F.col("py")})
    return _warp_candidates(src, src_grid, tgt_grid, radius, bands)


_SLACK = 0.01


def computed_once(**columns: Column) -> Column:
    """The columns, for a ``select``, kept apart from later filters.

    A filter on a projected coordinate would otherwise move below the projection, with the whole series
    written out again at each use, which between two UTM zones outgrows any memory.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def window_bounds(src: DataFrame, sg, tg, radius: float, columns) -> DataFrame:
    """Where the window of ``radius`` cells around each source pixel lies on a grid in another CRS.

    Adds ``_ulo``, ``_uhi``, ``_vlo`` and ``_vhi``, in centre units of the target grid.
    """
    e = src.select("px", "py", *columns)
    cu, cv = [], []
    for n, (sx, sy) in enumerate([(a, b) for a in (-1, 1) for b in (-1, 1)]):
        e = e.withColumns({
            f"_cx{n}": F.lit(sg.x0) + (F.col("px") + F.lit(0.5 + sx * radius)) * F.lit(sg.dx),
            f"_cy{n}": F.lit(sg.y0) + (F.col("py") + F.lit(0.5 + sy * radius)) * F.lit(sg.dy)})
        e = project_columns(e, f"_cx{n}", f"_cy{n}", sg.epsg, tg.epsg, f"_tx{n}", f"_ty{n}")
        cu.append((F.col(f"_tx{n}") - F.lit(tg.x0)) / F.lit(tg.dx) - 0.5)
        cv.append((F.col(f"_ty{n}") - F.lit(tg.y0)) / F.lit(tg.dy) - 0.5)
    return e.select("px", "py", *columns, F.least(*cu).alias("_ulo"), F.greatest(*cu).alias("_uhi"),
                    F.least(*cv).alias("_vlo"), F.greatest(*cv).alias("_vhi"))


def centres_between(lo: Column, hi: Column, n) -> Column:
    """Target centres i with lo <= i <= hi. The window's image is near-affine over a few cells, so a
    small slack covers the curvature of its edges."""
    a = F.greatest(F.ceil(lo - F.lit(_SLACK)), F.lit(0)).cast("bigint")
    b = F.least(F.floor(hi + F.lit(_SLACK)), n - 1 if isinstance(n, Column) else F.lit(n - 1)).cast("bigint")
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<bigint>"))


def _warp_candidates(src: DataFrame, sg, tg, radius: float, bands) -> DataFrame:
    """Candidates across CRSs: the source window's corners, projected, bound the target cells;
    the exact offsets come from projecting each candidate target centre into the source CRS."""
    e = window_bounds(src, sg, tg, radius, bands)
    e = e.withColumn("i", F.explode(centres_between(F.col("_ulo"), F.col("_uhi"), tg.width)))
    e = e.withColumn("j", F.explode(centres_between(F.col("_vlo"), F.col("_vhi"), tg.height)))
    e = e.withColumns({"_tx": F.lit(tg.x0) + (F.col("i") + 0.5) * F.lit(tg.dx),
                       "_ty": F.lit(tg.y0) + (F.col("j") + 0.5) * F.lit(tg.dy)})
    e = project_columns(e, "_tx", "_ty", tg.epsg, sg.epsg, "_sx", "_sy")
    du = (F.col("_sx") - F.lit(sg.x0)) / F.lit(sg.dx) - 0.5 - F.col("px")
    dv = (F.col("_sy") - F.lit(sg.y0)) / F.lit(sg.dy) - 0.5 - F.col("py")
    return e.select("px", "py", *bands, "i", "j", computed_once(du=du, dv=dv))


def _in(d: Column, lo: float, hi: float) -> Column:
    return (d >= lo) & (d < hi)


def _containing(du: Column, dv: Column) -> Column:
    """The source cell contains the target centre (a centre on a border belongs right/below)."""
    return _in(du, -0.5, 0.5) & _in(dv, -0.5, 0.5)


def _bilinear_w(d: Column) -> Column:
    return F.lit(1.0) - F.abs(d)


def _cubic_w(d: Column, a: float = CUBIC_A) -> Column:
    t = F.abs(d)
    near = (F.lit(a + 2) * t - F.lit(a + 3)) * t * t + F.lit(1.0)
    far = ((F.lit(a) * t - F.lit(5 * a)) * t + F.lit(8 * a)) * t - F.lit(4 * a)
    return F.when(t <= 1.0, near).when(t < 2.0, far).otherwise(F.lit(0.0))


def _bilinear_parts(bands):
    """Per band: (weighted sum, weight sum) over non-null bilinear taps."""
    tap = (F.abs(F.col("du")) < 1.0) & (F.abs(F.col("dv")) < 1.0)
    w = _bilinear_w(F.col("du")) * _bilinear_w(F.col("dv"))
    aggs = []
    for b in bands:
        ok = tap & F.col(b).isNotNull()
        aggs += [F.sum(F.when(ok, w * F.col(b))).alias(f"_bs_{b}"), F.sum(F.when(ok, w)).alias(f"_bw_{b}")]
    return tap, aggs


def _bilinear_value(b: str) -> Column:
    return F.when(F.col(f"_bw_{b}") > 0, F.col(f"_bs_{b}") / F.col(f"_bw_{b}"))


def resample_bilinear(src: DataFrame, src_grid, tgt_grid, bands=tuple(S.BANDS), require_containing: str | None = None
                      ) -> DataFrame:
    """Bilinear resampling onto ``tgt_grid`` (any supported CRS), weights renormalised over valid taps.

    Target cells get a row when any of their four taps has a source row. With
    ``require_containing='row'`` a cell needs a source row containing its centre; with
    ``'value'`` each band is also null unless the containing cell holds a value for it.
    """
    cand = tap_candidates(src, src_grid, tgt_grid, 1.0, bands)
    tap, aggs = _bilinear_parts(bands)
    cont = _containing(F.col("du"), F.col("dv"))
    extra = [F.max(tap.cast("int")).alias("_any"), F.max(cont.cast("int")).alias("_cont")]
    if require_containing == "value":
        extra += [F.max((cont & F.col(b).isNotNull()).cast("int")).alias(f"_cv_{b}") for b in bands]
    out = cand.where(tap | cont).groupBy("i", "j").agg(*aggs, *extra)
    keep = F.col("_any") == 1
    if require_containing in ("row", "value"):
        keep = keep & (F.col("_cont") == 1)
    vals = []
    for b in bands:
        v = _bilinear_value(b)
        if require_containing == "value":
            v = F.when(F.col(f"_cv_{b}") == 1, v)
        vals.append(v.alias(b))
    return out.where(keep).select(F.col("i").alias("px"), F.col("j").alias("py"), *vals)


def resample_nearest(src: DataFrame, src_grid, tgt_grid, bands=tuple(S.BANDS)) -> DataFrame:
    """Each target cell takes every band of the source cell containing its centre (nulls copied).

    A narrow operation: each target cell has one containing source cell, so no shuffle.
    """
    cand = tap_candidates(src, src_grid, tgt_grid, 0.5, bands)
    return cand.where(_containing(F.col("du"), F.col("dv"))).select(
        F.col("i").alias("px"), F.col("j").alias("py"), *bands)


def resample_bicubic(src: DataFrame, src_grid, tgt_grid, bands=tuple(S.BANDS), a: float = CUBIC_A) -> DataFrame:
    """Cubic convolution over 4 x 4 taps; a band with any absent or null tap falls back to bilinear.

    Rows are the target cells with at least one bilinear tap present.
    """
    cand = tap_candidates(src, src_grid, tgt_grid, 2.0, bands)
    cub = _in(F.col("du"), -2.0, 2.0) & _in(F.col("dv"), -2.0, 2.0)
    wc = _cubic_w(F.col("du"), a) * _cubic_w(F.col("dv"), a)
    tap, aggs = _bilinear_parts(bands)
    for b in bands:
        ok = cub & F.col(b).isNotNull()
        aggs += [F.sum(F.when(ok, wc * F.col(b))).alias(f"_cs_{b}"), F.count(F.when(ok, F.lit(1))).alias(f"_cn_{b}")]
    out = cand.where(cub).groupBy("i", "j").agg(*aggs, F.max(tap.cast("int")).alias("_any"))
    vals = [F.when(F.col(f"_cn_{b}") == 16, F.col(f"_cs_{b}")).otherwise(_bilinear_value(b)).alias(b) for b in bands]
    return out.where(F.col("_any") == 1).select(F.col("i").alias("px"), F.col("j").alias("py"), *vals)


def block_mean(src: DataFrame, factor: int, bands) -> DataFrame:
    """Mean of non-null values over factor x factor blocks (an aligned coarser grid)."""
    return src.groupBy((F.floor(F.col("px") / factor)).alias("px"), (F.floor(F.col("py") / factor)).alias("py")).agg(
        *[F.avg(b).alias(b) for b in bands])
