import pytest
from pyspark.sql import functions as F

from landframe.operators import sampling as SP
from landframe.operators.samples import max_safe_folds


def table(spark, sizes):
    rows = [(i, c, lab) for lab, n in sizes.items() for i in range(n) for c in [i % 7]]
    return spark.createDataFrame(rows, "px long, py long, label string")


def test_balanced_sample_exact_and_stable(spark):
    df = table(spark, {"A": 500, "B": 120, "C": 800})
    s = SP.balanced_sample(df, ["px", "py", "label"], ["A", "B", "C"], n=100, seed=42)
    counts = {r["label"]: r["count"] for r in s.groupBy("label").count().collect()}
    assert counts == {"A": 100, "B": 100, "C": 100}
    again = SP.balanced_sample(df.repartition(7), ["px", "py", "label"], ["A", "B", "C"], n=100, seed=42)
    assert s.exceptAll(again).count() == 0
    small = SP.balanced_sample(df, ["px", "py", "label"], ["A", "B", "C"], n=10000, seed=42)
    assert small.count() == 360
    with pytest.raises(ValueError, match="D"):
        SP.balanced_sample(df, ["px", "py", "label"], ["A", "D"], n=10)


def test_small_buckets_rank_exactly(spark):
    df = table(spark, {"A": 3000, "B": 50})
    ranked = SP.hash_rank(df, ["px", "py", "label"], bucket_rows=100)
    for lab, n in (("A", 3000), ("B", 50)):
        ranks = sorted(r["_rank"] for r in ranked.where(F.col("label") == lab).collect())
        assert ranks == list(range(1, n + 1))


def test_split_quotas_and_folds(spark):
    sizes = {"A": 193, "B": 118, "C": 17}
    df = table(spark, sizes)
    split = SP.stratified_split(df, ["px", "py", "label"], 0.2, 42)
    test = {r["label"]: r["count"] for r in split.where("is_test").groupBy("label").count().collect()}
    assert sum(test.values()) == 66  # ceil(0.2 * 328)
    assert test == SP.split_quotas(sizes, 0.2)
    assert SP.split_quotas({"a": 1, "b": 1, "c": 1}, 0.5) == {"a": 1, "b": 1, "c": 0}
    folds = SP.stratified_folds(df, ["px", "py", "label"], 4, 42)
    for lab in sizes:
        c = [r["count"] for r in folds.where(F.col("label") == lab).groupBy("fold").count().collect()]
        assert max(c) - min(c) <= 1 and sum(c) == sizes[lab]


def test_max_safe_folds(spark):
    with pytest.raises(ValueError, match="A: 299"):
        max_safe_folds(table(spark, {"A": 299, "B": 400})).collect()
    r = max_safe_folds(table(spark, {"A": 300, "B": 400})).first()
    assert (r["rarest_label"], r["rarest_count"], r["max_folds"]) == ("A", 300, 3)


def test_encode_labels(spark):
    enc, labels = SP.encode_labels(table(spark, {"Water": 2, "Barren": 2, "Vegetation": 1}))
    assert labels == ["Barren", "Vegetation", "Water"]
    assert {r["label"]: r["class_code"] for r in enc.collect()} == {"Barren": 0, "Vegetation": 1, "Water": 2}
