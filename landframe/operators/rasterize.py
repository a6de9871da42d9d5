"""All-touched rasterisation of polygons onto a grid, and polygon reprojection.

A cell is touched when the polygon's interior (holes excluded) and the open square of the cell
overlap in positive area. That holds exactly when either

* an edge passes through the open square (the interior lies on one side of every edge), or
* no edge does and the cell centre is inside (then the whole cell is inside or outside).

So the touched set is the union of *boundary cells*, found by walking each edge through the
columns and rows it crosses, and *interior cells*, found by a scanline even-odd pass at row
centres. Both emit output-sized rows per edge or per polygon row; nothing pairs a polygon with
all cells of its bounding box, and no group holds more than one polygon row's crossings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landframe.functions.geometry import map_geometry
from landframe.functions.projection import project_columns, transform_point

def _empty() -> Column:
    return F.array().cast("array<bigint>")


def _range(lo: Column, hi: Column, lo_clip: int, hi_clip: int) -> Column:
    """Integers lo..hi clipped to [lo_clip, hi_clip]; empty when the range is empty."""
    a, b = F.greatest(lo, F.lit(lo_clip)).cast("bigint"), F.least(hi, F.lit(hi_clip)).cast("bigint")
    return F.when(a <= b, F.sequence(a, b)).otherwise(_empty())


def geometry_edges(polygons: DataFrame, id_col: str = "polygon_id") -> DataFrame:
    """One row per polygon edge in the polygon's own coordinates: (id, part, x1, y1, x2, y2)."""
    parts = polygons.select(id_col, F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select(id_col, "part", F.explode("rings").alias("ring"))
    edges = rings.select(id_col, "part", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("ring") - 1),
        lambda i: F.struct(F.col("ring")[i - 1].alias("a"), F.col("ring")[i].alias("b")))).alias("e"))
    return edges.select(id_col, "part", F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
                        F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))


def densify_edges(edges: DataFrame, max_step: float, id_col: str = "polygon_id") -> DataFrame:
    """Split edges into pieces no longer than ``max_step`` (straight in the source coordinates).

    Used before a map projection so the projected polyline follows the image of each edge.
    """
    length = F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1")))
    n = F.greatest(F.ceil(length / F.lit(max_step)), F.lit(1)).cast("int")
    e = edges.withColumn("_n", n).withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    t0 = F.col("_k") / F.col("_n")
    t1 = (F.col("_k") + 1) / F.col("_n")
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    return e.select(
        id_col, "part",
        (F.col("x1") + dx * t0).alias("x1"), (F.col("y1") + dy * t0).alias("y1"),
        F.when(F.col("_k") == F.col("_n") - 1, F.col("x2")).otherwise(F.col("x1") + dx * t1).alias("x2"),
        F.when(F.col("_k") == F.col("_n") - 1, F.col("y2")).otherwise(F.col("y1") + dy * t1).alias("y2"))


def to_pixel_edges(edges: DataFrame, grid, src_epsg: int | None = None, id_col: str = "polygon_id",
                   max_step: float | None = None) -> DataFrame:
    """Edges in pixel units (id, part, u1, v1, u2, v2); cell (px, py) spans [px, px+1] x [py, py+1].

    Edges in another CRS are densified (0.001 degree or 100 m pieces by default) and projected.
    """
    if src_epsg is not None and src_epsg != grid.epsg:
        step = max_step or (0.001 if src_epsg == 4326 else 100.0)
        edges = densify_edges(edges, step, id_col)
        edges = project_columns(edges, "x1", "y1", src_epsg, grid.epsg, "_a_x", "_a_y")
        edges = project_columns(edges, "x2", "y2", src_epsg, grid.epsg, "_b_x", "_b_y")
        edges = edges.select(id_col, "part", F.col("_a_x").alias("x1"), F.col("_a_y").alias("y1"),
                             F.col("_b_x").alias("x2"), F.col("_b_y").alias("y2"))
    return edges.select(
        id_col, "part",
        ((F.col("x1") - grid.x0) / grid.dx).alias("u1"), ((F.col("y1") - grid.y0) / grid.dy).alias("v1"),
        ((F.col("x2") - grid.x0) / grid.dx).alias("u2"), ((F.col("y2") - grid.y0) / grid.dy).alias("v2"),
    )


def polygon_edges(polygons: DataFrame, grid, id_col: str = "polygon_id") -> DataFrame:
    """One row per polygon edge in pixel units: (id, part, u1, v1, u2, v2), polygons in the grid's CRS."""
    return to_pixel_edges(geometry_edges(polygons, id_col), grid, None, id_col)


def boundary_cells(edges: DataFrame, grid, id_col: str = "polygon_id") -> DataFrame:
    """Cells whose open square an edge passes through."""
    u1, v1, u2, v2 = (F.col(c) for c in ("u1", "v1", "u2", "v2"))
    umin, umax = F.least(u1, u2), F.greatest(u1, u2)
    vertical = u1 == u2
    cols = F.when(vertical, F.when(u1 == F.floor(u1), _empty()).otherwise(_range(F.floor(u1), F.floor(u1), 0, grid.width - 1))) \
        .otherwise(_range(F.floor(umin), F.ceil(umax) - 1, 0, grid.width - 1))
    e = edges.withColumn("px", F.explode(cols))
    slope = (v2 - v1) / F.when(vertical, F.lit(None)).otherwise(u2 - u1)
    ua = F.greatest(F.col("px").cast("double"), umin)
    ub = F.least(F.col("px").cast("double") + 1.0, umax)
    va = F.when(vertical, F.least(v1, v2)).otherwise(v1 + (ua - u1) * slope)
    vb = F.when(vertical, F.greatest(v1, v2)).otherwise(v1 + (ub - u1) * slope)
    e = e.withColumns({"_lo": F.least(va, vb), "_hi": F.greatest(va, vb)})
    lo, hi = F.col("_lo"), F.col("_hi")
    rows = F.when(lo < hi, _range(F.floor(lo), F.ceil(hi) - 1, 0, grid.height - 1)) \
        .when(lo == F.floor(lo), _empty()).otherwise(_range(F.floor(lo), F.floor(lo), 0, grid.height - 1))
    return e.select(id_col, "px", F.explode(rows).alias("py"))


def centre_spans(edges: DataFrame, grid, id_col: str = "polygon_id") -> DataFrame:
    """Runs of cells whose centre is inside a part by the even-odd rule: (id, py, px_lo, px_hi).

    Each edge is cut at the row centres it crosses (half-open, so a vertex counts once); the
    sorted crossings of one part and row pair up into inside runs. Holes are rings like any
    other, so they cut runs. A group holds one part's crossings of one row.
    """
    u1, v1, u2, v2 = (F.col(c) for c in ("u1", "v1", "u2", "v2"))
    vmin, vmax = F.least(v1, v2), F.greatest(v1, v2)
    rows = _range(F.ceil(vmin - 0.5), F.ceil(vmax - 0.5) - 1, 0, grid.height - 1)
    e = edges.where(v1 != v2).withColumn("py", F.explode(rows))
    c = F.col("py") + 0.5
    e = e.withColumn("ux", u1 + (c - v1) * (u2 - u1) / (v2 - v1))
    runs = e.groupBy(id_col, "part", "py").agg(F.array_sort(F.collect_list("ux")).alias("xs"))
    pairs = runs.where(F.size("xs") >= 2).select(id_col, "py", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1),
        lambda k: F.struct(F.col("xs")[2 * k].alias("a"), F.col("xs")[2 * k + 1].alias("b")))).alias("s"))
    lo = F.greatest(F.ceil(F.col("s.a") - 0.5), F.lit(0)).cast("bigint")
    hi = F.least(F.ceil(F.col("s.b") - 0.5) - 1, F.lit(grid.width - 1)).cast("bigint")
    return pairs.select(id_col, "py", lo.alias("px_lo"), hi.alias("px_hi")).where(F.col("px_lo") <= F.col("px_hi"))


def interior_cells(edges: DataFrame, grid, id_col: str = "polygon_id") -> DataFrame:
    """Cells whose centre is inside a part by the even-odd rule (holes excluded)."""
    spans = centre_spans(edges, grid, id_col)
    return spans.select(id_col, F.explode(F.sequence("px_lo", "px_hi")).alias("px"), "py")


def touched_cells(polygons: DataFrame, grid, id_col: str = "polygon_id") -> DataFrame:
    """Distinct (id, px, py) of every grid cell each polygon touches (all-touched rule)."""
    edges = polygon_edges(polygons, grid, id_col)
    cells = boundary_cells(edges, grid, id_col).unionByName(interior_cells(edges, grid, id_col))
    return cells.distinct()


def polygon_pixel_join(polygons: DataFrame, grid, id_col: str = "polygon_id", keep=("label",)) -> DataFrame:
    """One row per polygon and touched cell, carrying the polygon's ``keep`` columns.

    Polygons must be in the grid's CRS (see ``reproject_polygons``). The key and the kept columns
    travel with the edges as one value, so a huge polygon needs no join on its key.
    """
    keyed = polygons.select(F.struct(id_col, *keep).alias("_polygon"), "geometry")
    return touched_cells(keyed, grid, "_polygon").select("_polygon.*", "px", "py")


def reproject_polygons(polygons: DataFrame, dst_epsg: int, src_epsg: int | None = None) -> DataFrame:
    """Transform every vertex to ``dst_epsg``; parts, rings, vertex order and count unchanged.

    ``src_epsg`` defaults to the table's ``epsg`` column, which must then hold a single code.
    """
    if src_epsg is None:
        codes = [r.epsg for r in polygons.select("epsg").distinct().limit(3).collect()]
        if len(codes) != 1:
            raise ValueError(f"polygons must share one source CRS, found {codes}")
        src_epsg = int(codes[0])

    def move(p):
        x, y = transform_point(p["x"], p["y"], src_epsg, dst_epsg)
        return F.struct(x.alias("x"), y.alias("y"))

    return polygons.withColumns({"geometry": map_geometry(F.col("geometry"), move), "epsg": F.lit(dst_epsg)})
