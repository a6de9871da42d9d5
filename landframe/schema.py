"""Declared schemas, band names, periods and class names shared by every module."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Spectral bands in export order (band positions 1..12), as delivered by the sensor.
BANDS = ["B1", "B2", "B3", "B4", "B5", "B6", "B7", "B8", "B8A", "B9", "B11", "B12"]

# Spectral indices appended after the bands, in this order.
INDEX_NAMES = ["NDVI", "SAVI", "MNDWI", "NDBI", "BSI"]

# Long names attached as column metadata to the index columns.
INDEX_LONG_NAMES = {
    "NDVI": "Normalized Difference Vegetation Index",
    "SAVI": "Soil Adjusted Vegetation Index",
    "MNDWI": "Modified Normalized Difference Water Index",
    "NDBI": "Normalized Difference Built-up Index",
    "BSI": "Bare Soil Index",
}

FEATURES = BANDS + INDEX_NAMES

# The four land-cover classes, in sorted order (their class codes are 0..3).
CLASS_NAMES = ["Barren", "Builtup", "Vegetation", "Water"]

# Property names (lower-cased) that name the class of a training polygon, in priority of
# appearance: the first property of a feature whose lower-cased name is one of these wins.
CLASS_PROPERTY_NAMES = ["class", "classname", "lulc", "landcover", "land_cover", "land_use", "category"]

_UTC = _dt.timezone.utc

# Compositing periods: name -> [start, end), UTC.
PERIODS = {
    "2019": (_dt.datetime(2019, 1, 1, tzinfo=_UTC), _dt.datetime(2019, 12, 30, tzinfo=_UTC)),
    "2024": (_dt.datetime(2024, 1, 1, tzinfo=_UTC), _dt.datetime(2024, 12, 15, tzinfo=_UTC)),
}

# Scene cloud percentage must be strictly below this to pass.
MAX_CLOUD_PCT = 2.0
# Per-pixel clear-sky score (cs_cdf) needed to keep an observation.
CLEAR_THRESHOLD = 0.60
# Raw digital numbers are reflectance times this factor.
REFLECTANCE_SCALE = 10000.0

OBSERVATION_GRID = "utm44n_10m"
STUDY_AREA = "study_area"

GRIDS = T.StructType([
    T.StructField("grid_id", T.StringType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("dx", T.DoubleType()),
    T.StructField("dy", T.DoubleType()),
    T.StructField("width", T.LongType()),
    T.StructField("height", T.LongType()),
    T.StructField("nodata", T.DoubleType()),
])

BAND_INFO = T.StructType([
    T.StructField("band", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("centre_nm", T.DoubleType()),
    T.StructField("native_m", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("scale_factor", T.DoubleType()),
])

SCENES = T.StructType([
    T.StructField("scene_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("grid_id", T.StringType()),
    T.StructField("acquired", T.TimestampType()),
    T.StructField("cloud_pct", T.DoubleType()),
    T.StructField("orbit", T.IntegerType()),
    T.StructField("baseline", T.StringType()),
    T.StructField("lon_min", T.DoubleType()),
    T.StructField("lat_min", T.DoubleType()),
    T.StructField("lon_max", T.DoubleType()),
    T.StructField("lat_max", T.DoubleType()),
    T.StructField("ingested_at", T.TimestampType()),
])

OBSERVATIONS = T.StructType(
    [T.StructField("scene_id", T.LongType()), T.StructField("px", T.LongType()), T.StructField("py", T.LongType())]
    + [T.StructField(b, T.IntegerType()) for b in BANDS]
    + [T.StructField("delivered_at", T.TimestampType())]
)

QUALITY = T.StructType([
    T.StructField("scene_id", T.LongType()),
    T.StructField("px", T.LongType()),
    T.StructField("py", T.LongType()),
    T.StructField("cs", T.DoubleType()),
    T.StructField("cs_cdf", T.DoubleType()),
])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# A (multi)polygon: parts, each a list of rings (outer first, then holes), each a closed vertex list.
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

ROIS = T.StructType([
    T.StructField("roi_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("epsg", T.IntegerType()),
    T.StructField("geometry", GEOMETRY),
])

LABEL_FEATURES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("geometry", T.StringType()),
    T.StructField("crs", T.StringType()),
])

TABLE_SCHEMAS = {
    "grids": GRIDS,
    "band_info": BAND_INFO,
    "scenes": SCENES,
    "observations": OBSERVATIONS,
    "quality": QUALITY,
    "rois": ROIS,
    "label_features": LABEL_FEATURES,
}
