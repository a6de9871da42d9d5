"""Sample-table jobs recomputed in plain Python from the touched pixels and the composite."""

from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.operators import model as ML
from landframe.operators import rasterize as R
from landframe.operators import samples as SM
from landframe.plans import training as TR
from landframe.plans.composites import clear_observations, composite_period
from landframe.sources.tables import Tables


@pytest.fixture(scope="module")
def parts(spark, sf001):
    tables = Tables(spark, sf001)
    comp = {(r["px"], r["py"]): r for r in composite_period(tables, "2019").collect()}
    touched = [(r["label"], r["px"], r["py"]) for r in TR.touched_df(tables).collect()]
    return tables, comp, touched


def test_training_samples_and_counts(spark, parts):
    tables, comp, touched = parts
    from landframe.functions.indices import add_spectral_indices

    image = {(r["px"], r["py"]): r for r in add_spectral_indices(composite_period(tables, "2019")).collect()}
    want = sorted({(lab, px, py) for lab, px, py in touched
                   if (px, py) in image and all(image[(px, py)][c] is not None for c in S.FEATURES)})
    got_df = TR.training_samples_df(tables)
    got = sorted((r["label"], r["px"], r["py"]) for r in got_df.collect())
    assert got == want
    counts = SM.class_counts(got_df).collect()
    per = {}
    for lab, _, _ in want:
        per[lab] = per.get(lab, 0) + 1
    assert [(r["label"], r["count"]) for r in counts] == sorted(per.items(), key=lambda kv: (-kv[1], kv[0]))
    arr = ML.assemble_features(got_df).first()
    row = image[(arr["px"], arr["py"])]
    assert arr["features"] == [row[c] for c in S.FEATURES]


def test_class_band_counts_and_mean_ndvi(spark, parts, sf001):
    tables, comp, touched = parts
    pix = set(touched)
    got = {(r["label"], r["band"]): r["valid_pixels"] for r in TR.class_band_counts(spark, sf001).collect()}
    labels = {lab for lab, _, _ in pix}
    assert set(got) == {(lab, b) for lab in labels for b in S.BANDS}
    for lab in labels:
        for b in S.BANDS:
            want = sum(1 for l2, px, py in pix if l2 == lab and (px, py) in comp and comp[(px, py)][b] is not None)
            assert got[(lab, b)] == want
    mean = {r["label"]: (r["pixels"], r["mean_ndvi"]) for r in TR.class_mean_ndvi(spark, sf001).collect()}
    for lab in labels:
        rows = [comp[(px, py)] for l2, px, py in pix if l2 == lab and (px, py) in comp
                and all(comp[(px, py)][b] is not None for b in S.BANDS)]
        nd = [(r["B8"] - r["B4"]) / (r["B8"] + r["B4"]) for r in rows if r["B8"] + r["B4"] != 0]
        assert mean[lab][0] == len(rows)
        assert mean[lab][1] == pytest.approx(sum(nd) / len(nd), abs=1e-12)


def test_union_and_distinct_classes(spark, sf001):
    tables = Tables(spark, sf001)
    union = TR.union_samples(spark, sf001)
    s2019 = TR.training_samples_df(tables).count()
    s2024 = TR.extract_samples(spark, sf001).where(F.col("period") == "2024").count()
    assert union.count() == s2019 + s2024
    assert union.where((F.col("period") == "2024") & F.col("NDVI").isNotNull()).count() == 0
    labels = {r["label"] for r in TR.polygons_df(tables).collect()}
    assert {r["label"] for r in TR.distinct_classes(spark, sf001).collect()} == labels


def test_reproject_polygons_round_trip(spark, sf001):
    polys = TR.polygons_df(Tables(spark, sf001))
    there = R.reproject_polygons(polys, 4326)
    back = R.reproject_polygons(there, 32644, src_epsg=4326)
    a = {r["polygon_id"]: r["geometry"] for r in polys.collect()}
    b = {r["polygon_id"]: r["geometry"] for r in back.collect()}
    deg = {r["polygon_id"]: r for r in there.collect()}
    assert set(a) == set(b) and all(r["epsg"] == 4326 for r in deg.values())
    for pid, geom in a.items():
        assert [[len(ring) for ring in part] for part in geom] == [[len(ring) for ring in part] for part in b[pid]]
        for part, part2 in zip(geom, b[pid]):
            for ring, ring2 in zip(part, part2):
                for p, q in zip(ring, ring2):
                    assert abs(p["x"] - q["x"]) < 1e-3 and abs(p["y"] - q["y"]) < 1e-3
        lon = deg[pid]["geometry"][0][0][0]["x"]
        assert 81.9 < lon < 82.1


def test_class_phenology_against_plain_python(spark, sf001):
    cells = {(r.label, r.px, r.py) for r in TR.polygon_pixel_join(spark, sf001).collect()}
    labels = {}
    for label, px, py in cells:
        labels.setdefault((px, py), []).append(label)
    acquired = {r.scene_id: r.acquired for r in Tables(spark, sf001).scenes.select(
        "scene_id", F.date_format("acquired", "yyyy-MM-01").alias("acquired")).collect()}
    want = {}
    for r in clear_observations(spark, sf001).select("scene_id", "px", "py", "B4", "B8").collect():
        if r.B4 is not None and r.B8 is not None and r.B4 + r.B8:
            for label in labels.get((r.px, r.py), ()):
                want.setdefault((label, acquired[r.scene_id]), []).append((r.B8 - r.B4) / (r.B8 + r.B4))
    got = {(r.label, str(r.month)): r for r in TR.class_phenology(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key].observations == len(values)
        assert (got[key].mean_ndvi, got[key].std_ndvi) == pytest.approx((fmean(values), pstdev(values)), abs=1e-9)


def test_only_exact_class_names_stay(spark):
    labels = ["Water", "water", "BARREN", "Built-up", " Water", "Water ", "Barren ", "Cloud", None, "Barren", "Builtup", "Vegetation"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "px long, label string")
    assert [r.px for r in SM.filter_classes(rows).orderBy("px").collect()] == [0, 9, 10, 11]
