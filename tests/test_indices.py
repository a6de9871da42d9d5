import math

import pytest
from pyspark.sql import functions as F

from landframe.functions.indices import add_spectral_indices, stretch_byte

# (case, blue, green, red, nir, swir) -> NDVI, SAVI, MNDWI, NDBI, BSI, from the index formulas
# evaluated with array arithmetic (NaN written as None).
CASES = [
    ("vegetation", 0.04, 0.08, 0.05, 0.45, 0.2, (0.8, 0.6, -0.428571, -0.384615, -0.324324)),
    ("water", 0.08, 0.1, 0.06, 0.02, 0.01, (-0.5, -0.103448, 0.818182, -0.333333, -0.176471)),
    ("all zero", 0.0, 0.0, 0.0, 0.0, 0.0, (None, 0.0, None, None, None)),
    ("zero denominator", 0.1, 0.1, -0.25, 0.25, 0.1, (1.0, 1.0, 0.0, -0.428571, -1.0)),
    ("missing red", 0.1, 0.1, None, 0.3, 0.2, (None, None, -0.333333, -0.2, None)),
    ("savi clipped", 0.1, 0.1, 0.0, 2.0, 0.1, (1.0, 1.0, 0.0, -0.904762, -0.909091)),
]


def test_index_cases(spark):
    rows = [(c, b, g, r, n, s) for c, b, g, r, n, s, _ in CASES]
    df = spark.createDataFrame(rows, "case string, B2 double, B3 double, B4 double, B8 double, B11 double")
    out = {r["case"]: r for r in add_spectral_indices(df).collect()}
    for case, *_, expected in CASES:
        got = out[case]
        for name, want in zip(["NDVI", "SAVI", "MNDWI", "NDBI", "BSI"], expected):
            if want is None:
                assert got[name] is None, (case, name, got[name])
            else:
                assert got[name] == pytest.approx(want, abs=1e-6), (case, name)


def test_index_metadata_and_missing_band(spark):
    df = spark.createDataFrame([(0.1, 0.1, 0.1, 0.1, 0.1)], "B2 double, B3 double, B4 double, B8 double, B11 double")
    out = add_spectral_indices(df)
    assert out.columns[-5:] == ["NDVI", "SAVI", "MNDWI", "NDBI", "BSI"]
    meta = out.schema["NDVI"].metadata
    assert meta["long_name"] == "Normalized Difference Vegetation Index" and meta["units"] == "unitless"
    with pytest.raises(ValueError, match="B11"):
        add_spectral_indices(df.drop("B11"))


def test_indices_stay_in_unit_range(spark):
    import random

    rnd = random.Random(7)
    rows = [tuple(rnd.choice([0.0, -0.3, 1e-9, None, rnd.uniform(-1, 3)]) for _ in range(5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "B2 double, B3 double, B4 double, B8 double, B11 double")
    for r in add_spectral_indices(df).collect():
        for name in ["NDVI", "SAVI", "MNDWI", "NDBI", "BSI"]:
            v = r[name]
            assert v is None or (-1.0 <= v <= 1.0 and not math.isnan(v))


def test_stretch_byte(spark):
    df = spark.createDataFrame([(0.0,), (0.0088,), (0.2443,), (1.0,), (None,), (0.1,)], "b double")
    got = [r[0] for r in df.select(stretch_byte(F.col("b"), 0.0088, 0.2443)).collect()]
    assert got == [0, 0, 255, 255, None, int(255 * (0.1 - 0.0088) / (0.2443 - 0.0088))]
