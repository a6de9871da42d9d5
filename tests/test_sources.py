import json
import os

import pytest

from landframe import schema as S
from landframe.sources import geojson

POLY = {"type": "Polygon", "coordinates": [[[0, 0], [10, 0], [10, 10], [0, 10]]]}  # ring left open on purpose
MULTI = {"type": "MultiPolygon", "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}


def features(spark):
    # Made-up features exercising each parsing rule.
    rows = [
        (1, "a", '{"id": 1, "LandCover": "Water", "class": 4}', json.dumps(POLY), "EPSG:32644"),
        (2, "a", '{"id": 2, "lulc": " water\\u00a0"}', json.dumps(MULTI), "urn:ogc:def:crs:EPSG::32644"),
        (3, "b", '{"Class_ID": 3, "note": "x"}', json.dumps(POLY), None),
        (4, "b", '{"class": null}', json.dumps(POLY), None),
        (5, "b", '{"category": 7}', json.dumps(POLY), None),
        (6, "c", '{"class": "Barren"}', '{"type": "Polygon", "coordinates": [[[0, 0], [1', None),
        (7, "c", '{"class": "Barren"}', '{"type": "Point", "coordinates": [0, 0]}', None),
        (8, "c", '{"class": "Barren"}', '{"type": "Polygon", "coordinates": [[[0, 0], [1, 1], [0, 0]]]}', None),
        (9, "c", '{"class": "Barren"}', None, None),
        (10, "c", '{"class": "Barren"}', '{"type": "Polygon", "coordinates": null}', None),
        (11, "c", '{"class": "Barren"}', '{"type": "Polygon"}', None),
        (12, "c", '{"class": "Barren"}', '{"type": "Polygon", "coordinates": [null]}', None),
        (13, "c", '{"class": "Barren"}', '{"type": "MultiPolygon", "coordinates": [null]}', None),
        (1, "a", '{"id": 1, "LandCover": "Water", "class": 4}', json.dumps(POLY), "EPSG:32644"),
    ]
    return spark.createDataFrame(rows, S.LABEL_FEATURES)


def test_polygons_and_quarantine(spark):
    polys, quarantine = geojson.polygons_from_features(features(spark))
    got = {r["polygon_id"]: r for r in polys.collect()}
    assert set(got) == {1, 2}
    assert got[1]["label"] == "Water" and got[1]["epsg"] == 32644
    ring = got[1]["geometry"][0][0]
    assert len(ring) == 5 and (ring[0]["x"], ring[0]["y"]) == (ring[-1]["x"], ring[-1]["y"])
    assert got[2]["label"] == " water " and len(got[2]["geometry"]) == 2
    reasons = {r["feature_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {3: "no class property", 4: "null label", 5: "label is not text", 6: "unparsable geometry",
                       7: "unsupported geometry type Point", 8: "ring with fewer than four vertices",
                       9: "null geometry", **dict.fromkeys((10, 11, 12, 13), "unparsable geometry")}


def test_load_polygons_picks_first_class_key(spark):
    out = geojson.load_polygons(features(spark), "a").orderBy("feature_id").collect()
    assert [(r["class_column"], r["label"]) for r in out] == [("LandCover", "Water"), ("lulc", " water ")]
    with pytest.raises(ValueError):
        geojson.load_polygons(features(spark).where("feature_id = 3"), "b")


def test_load_polygons_with_a_named_class_column(spark):
    out = geojson.load_polygons(features(spark), "a", "class").orderBy("feature_id").collect()
    assert [(r["class_column"], r["label"]) for r in out] == [("class", "4"), (None, None)]
    with pytest.raises(ValueError, match="Class"):
        geojson.load_polygons(features(spark), "a", "Class")


def test_class_codes(spark):
    # Made-up features: a repeated row, a null name, an absent code.
    rows = [(1, "a", '{"class": 4, "Name": "Water"}'), (1, "a", '{"class": 4, "Name": "Water"}'),
            (2, "a", '{"class": 4, "Name": "Water"}'), (3, "a", '{"class": 4, "Name": null}'),
            (4, "a", '{"Name": " Water"}'), (5, "b", '{"code": 1, "kind": "Barren"}'), (6, "c", '{"class": 9}')]
    raw = spark.createDataFrame(rows, "feature_id long, source string, properties string")
    out = geojson.class_codes(raw, {"a": ("class", "Name"), "b": ("code", "kind"), "absent": ("x", "y")}).collect()
    assert {tuple(r) for r in out} == {("a", 4, "Water", 2), ("a", 4, None, 1), ("a", None, " Water", 1), ("b", 1, "Barren", 1)}
    with pytest.raises(ValueError, match="name"):
        geojson.class_codes(raw, {"a": ("class", "name")})
