"""Read the raw tables of a data folder with their declared schemas.

A data folder holds one Parquet file (or folder) per table: ``grids``, ``band_info``,
``scenes``, ``observations``, ``quality``, ``rois`` and ``label_features``. Reading with a
declared schema skips inference and fails fast when a file drifts from the declared layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions.geometry import geometry_literal


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(S.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Grid:
    """Georeferencing of one raster grid: cell (px, py) spans x0 + [px, px+1] dx, y0 + [py, py+1] dy."""

    grid_id: str
    epsg: int
    x0: float
    y0: float
    dx: float
    dy: float
    width: int
    height: int
    nodata: float | None


@dataclass(frozen=True)
class Region:
    """A region of interest: name, CRS and (multi)polygon as parts -> rings -> (x, y) vertices."""

    name: str
    epsg: int
    parts: list

    def geometry(self):
        return geometry_literal(self.parts)

    def bbox(self):
        xs = [x for part in self.parts for ring in part for x, _ in ring]
        ys = [y for part in self.parts for ring in part for _, y in ring]
        return min(xs), min(ys), max(xs), max(ys)


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._meta: dict = {}

    def _memo(self, key, fn):
        if key not in self._meta:
            self._meta[key] = fn()
        return self._meta[key]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def scenes(self) -> DataFrame:
        return self.read("scenes")

    @property
    def observations(self) -> DataFrame:
        return self.read("observations")

    @property
    def quality(self) -> DataFrame:
        return self.read("quality")

    @property
    def rois(self) -> DataFrame:
        return self.read("rois")

    @property
    def grids(self) -> DataFrame:
        return self.read("grids")

    @property
    def band_info(self) -> DataFrame:
        return self.read("band_info")

    @property
    def label_features(self) -> DataFrame:
        return self.read("label_features")

    def grid(self, grid_id: str) -> Grid:
        """Georeferencing of one grid, read as a job parameter (the grid table is a small catalog)."""
        return self._memo(("grid", grid_id), lambda: self._grid(grid_id))

    def _grid(self, grid_id: str) -> Grid:
        rows = self.grids.where(F.col("grid_id") == grid_id).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"grid {grid_id!r} not found in grids")
        r = rows[0]
        nodata = None if r.nodata is None or r.nodata != r.nodata else float(r.nodata)
        return Grid(r.grid_id, int(r.epsg), float(r.x0), float(r.y0), float(r.dx), float(r.dy),
                    int(r.width), int(r.height), nodata)

    def band_table(self) -> list:
        """Band metadata rows in position order (12 rows)."""
        return self._memo("bands", lambda: self.band_info.orderBy("position").collect())

    def roi(self, name: str) -> Region:
        """A region of interest, read as a job parameter (one row of the small ``rois`` table)."""
        return self._memo(("roi", name), lambda: self._roi(name))

    def _roi(self, name: str) -> Region:
        rows = self.rois.where(F.col("name") == name).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"region of interest {name!r} not found in rois")
        r = rows[0]
        parts = [[[(p["x"], p["y"]) for p in ring] for ring in part] for part in r.geometry]
        return Region(r.name, int(r.epsg), parts)
