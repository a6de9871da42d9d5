"""Training polygons from raw GeoJSON feature text.

Each raw row holds a feature's ``properties`` and ``geometry`` as JSON text. The class
property is the first key, in written order, whose lower-cased name is one of
``schema.CLASS_PROPERTY_NAMES``; its value is kept exactly as written. Geometry becomes the
nested parts -> rings -> vertices type, with unclosed rings closed. Rows that cannot be used
go to a quarantine table with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S

DEFAULT_EPSG = 32644


def class_property(properties: Column, names=tuple(S.CLASS_PROPERTY_NAMES)) -> Column:
    """Name of the first property key, in written order, whose lower-cased name is a class name."""
    keys = F.json_object_keys(properties)
    return F.get(F.filter(keys, lambda k: F.lower(k).isin(*names)), 0)


def property_value(properties: Column, key: Column) -> Column:
    """The variant value of one property (keeps JSON types, so text can be told from numbers)."""
    return F.try_element_at(F.from_json(properties, "map<string,variant>"), key)


def epsg_of(crs: Column, default: int = DEFAULT_EPSG) -> Column:
    """EPSG code from 'EPSG:n' or its URN form; null means the default."""
    code = F.regexp_extract(crs, r"(?i)EPSG:(?:[0-9.]*:)?(\d+)$", 1)
    return F.when(crs.isNull(), F.lit(default)).when(code != "", code.cast("int"))


def _vertex(v: Column) -> Column:
    return F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y"))


def _close_ring(ring: Column) -> Column:
    first, last = F.get(ring, 0), F.element_at(ring, -1)
    closed = (first["x"] == last["x"]) & (first["y"] == last["y"])
    return F.when(closed, ring).otherwise(F.concat(ring, F.array(first)))


def parse_geometry(text: Column) -> tuple[Column, Column]:
    """(geometry, geometry type) of GeoJSON Polygon/MultiPolygon text; null when unparsable."""
    gtype = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    parts = F.when(gtype == "Polygon", F.array(poly)).when(gtype == "MultiPolygon", multi)
    geom = F.transform(parts, lambda part: F.transform(part, lambda ring: _close_ring(F.transform(ring, _vertex))))
    return geom, gtype


def _incomplete(part: Column) -> Column:
    """A part that is null, or holds a null in place of a ring."""
    return part.isNull() | F.coalesce(F.exists(part, lambda ring: ring.isNull()), F.lit(False))


def _geometry_problem(geom: Column, gtype: Column, text: Column) -> Column:
    vertices = F.flatten(F.flatten(geom))
    return (
        F.when(text.isNull(), F.lit("null geometry"))
        .when(gtype.isNull(), F.lit("unparsable geometry"))
        .when(~gtype.isin("Polygon", "MultiPolygon"), F.concat(F.lit("unsupported geometry type "), gtype))
        .when(geom.isNull() | (F.size(geom) == 0) | F.exists(geom, _incomplete), F.lit("unparsable geometry"))
        .when(F.exists(geom, lambda part: (F.size(part) == 0) | F.exists(part, lambda r: F.size(r) < 4)),
              F.lit("ring with fewer than four vertices"))
        .when(F.exists(vertices, lambda p: p["x"].isNull() | p["y"].isNull()), F.lit("vertex without x and y"))
    )


def parse_label_features(features: DataFrame) -> DataFrame:
    """Parse raw features; adds class_column, label, epsg, parsed geometry and a quarantine reason."""
    f = features.dropDuplicates(["feature_id"])
    f = f.withColumn("class_column", class_property(F.col("properties")))
    f = f.withColumn("_value", property_value(F.col("properties"), F.col("class_column")))
    f = f.withColumn("_vtype", F.schema_of_variant("_value"))
    f = f.withColumn("label", F.when(F.col("_vtype") == "STRING", F.variant_get("_value", "$", "string")))
    geom, gtype = parse_geometry(F.col("geometry"))
    f = f.withColumns({"parsed": geom, "_gtype": gtype, "epsg": epsg_of(F.col("crs"))})
    reason = (
        F.when(F.col("class_column").isNull(), F.lit("no class property"))
        .when(F.col("_value").isNull() | (F.col("_vtype") == "VOID"), F.lit("null label"))
        .when(F.col("_vtype") != "STRING", F.lit("label is not text"))
        .otherwise(_geometry_problem(F.col("parsed"), F.col("_gtype"), F.col("geometry")))
    )
    reason = F.coalesce(reason, F.when(F.col("epsg").isNull(), F.concat(F.lit("unknown crs "), F.col("crs"))))
    return f.withColumn("reason", reason).drop("_value", "_vtype", "_gtype")


def polygons_from_features(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(polygons, quarantine) from raw label features; a reason sends a feature to quarantine."""
    parsed = parse_label_features(features)
    polygons = parsed.where(F.col("reason").isNull()).select(
        F.col("feature_id").alias("polygon_id"), "source", "label", "epsg", F.col("parsed").alias("geometry"))
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "feature_id", "source", "properties", "geometry", "crs", "reason")
    return polygons, quarantine


def load_polygons(features: DataFrame, source: str, class_column: str | None = None) -> DataFrame:
    """Features of one source file with their class column name, label text and geometry text.

    The class column is ``class_column``, written exactly so, or else the first matching property.
    A file without it raises.
    """
    f = features.where(F.col("source") == source).dropDuplicates(["feature_id"])
    if class_column is None:
        key, wanted = class_property(F.col("properties")), ", ".join(S.CLASS_PROPERTY_NAMES)
    else:
        has_key = F.array_contains(F.json_object_keys("properties"), class_column)
        key, wanted = F.when(has_key, F.lit(class_column)), class_column
    f = f.withColumn("class_column", key)
    if f.where(F.col("class_column").isNotNull()).limit(1).isEmpty():
        raise ValueError(f"no class property ({wanted}) in source {source!r}")
    label = F.variant_get(property_value(F.col("properties"), F.col("class_column")), "$", "string")
    return f.select("feature_id", "class_column", label.alias("label"), "geometry")


def class_codes(features: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Features per source, numeric class code and class name.

    ``columns`` names the code and the name property of each source, written exactly as in the file.
    A missing value is a null of its own group. A source that has features but none with one of its
    properties raises.
    """
    f = features.where(F.col("source").isin(*columns)).dropDuplicates(["feature_id"])
    keys = F.json_object_keys("properties")
    has = [F.coalesce(F.max(F.array_contains(keys, F.element_at(_keys_of(columns), i))), F.lit(False)) for i in (1, 2)]
    for source, *found in f.groupBy("source").agg(*has).collect():
        missing = [k for k, there in zip(columns[source], found) if not there]
        if missing:
            raise ValueError(f"no property {', '.join(missing)} in source {source!r}")
    code, label = (property_value(F.col("properties"), F.element_at(_keys_of(columns), i)) for i in (1, 2))
    return (f.select("source", F.try_variant_get(code, "$", "int").alias("code"),
                     F.variant_get(label, "$", "string").alias("label"))
            .groupBy("source", "code", "label").agg(F.count(F.lit(1)).alias("features")))


def _keys_of(columns: dict[str, tuple[str, str]]) -> Column:
    """The code and name property of the row's source, as an array."""
    return F.coalesce(*[F.when(F.col("source") == s, F.array(*map(F.lit, keys))) for s, keys in columns.items()])


def ingest_label_features(spark: SparkSession, features: DataFrame, out_dir: str) -> DataFrame:
    """Write the polygon table and its quarantine below ``out_dir``; return the polygons read back."""
    polygons, quarantine = polygons_from_features(features)
    polygons.write.mode("errorifexists").parquet(f"{out_dir}/polygons")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(polygons.schema).parquet(f"{out_dir}/polygons")
