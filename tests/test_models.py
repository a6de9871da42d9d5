"""Forest training, evaluation, persistence and class maps on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.operators import model as ML
from landframe.plans import models as PM


def test_classify_keeps_incomplete_pixels(spark, sf001, scratch):
    from landframe.plans.training import labelled_samples_df
    from landframe.sources.tables import Tables

    samples = labelled_samples_df(Tables(spark, sf001)).cache()
    split = PM.baseline_split(samples)
    model = PM.train_on_split(split)
    pix = samples.drop("label").limit(20).unionByName(
        samples.drop("label").limit(1).withColumn("NDVI", F.lit(None).cast("double")))
    out = ML.classify(model, pix).collect()
    assert len(out) == 21
    assert sum(r["class_code"] is None for r in out) == 1
    labels = ML.model_labels(model)
    assert all(r["label"] == labels[r["class_code"]] for r in out if r["class_code"] is not None)


def test_few_rows_are_fitted_in_few_partitions(spark):
    rows = lambda n: spark.range(n).select(F.col("id").alias("px"), F.lit(0).alias("py"), F.lit("Water").alias("label"))
    assert ML.deal_rows(rows(500)).rdd.getNumPartitions() == 4
    assert ML.deal_rows(rows(50_000)).rdd.getNumPartitions() == 7
    assert ML.forest_pipeline(S.FEATURES).getStages()[-1].getCacheNodeIds()


def test_grid_search_small_grid(spark, sf001, scratch):
    from landframe.plans.training import labelled_samples_df
    from landframe.sources.tables import Tables

    samples = labelled_samples_df(Tables(spark, sf001)).cache()
    split = PM.baseline_split(samples)
    results, best = PM._grid_search(spark, samples, split, scratch, min_per_fold=5,
                                    trees=(5,), depths=(None, 3), min_split=(2, 5), min_leaf=(1,))
    rows = results.collect()
    assert len(rows) == 4 and all(0 <= r["mean_score"] <= 1 for r in rows)
    assert {r["max_depth"] for r in rows} == {None, 3}
    assert min(r["rank"] for r in rows) == 1
    assert ML.load_model(f"{scratch}/best_model") is not None


def test_search_scores_cuts_of_one_forest_like_forests_of_their_own(spark, monkeypatch):
    # Made-up samples: features follow the class so loosely that depth matters.
    rows = spark.range(480).select(
        F.col("id").alias("px"), F.lit(0).alias("py"), (F.col("id") / 4 % 3).cast("int").alias("fold"),
        F.element_at(F.array(*map(F.lit, S.CLASS_NAMES)), (F.col("id") % 4 + 1).cast("int")).alias("label"),
        *[(F.col("id") % 4 * 0.1 + F.rand(i) * 0.6).alias(f) for i, f in enumerate(S.FEATURES)]).cache()
    fitted, pipeline = [], ML.forest_pipeline
    monkeypatch.setattr(ML, "forest_pipeline", lambda features, params: fitted.append(params) or pipeline(features, params))
    results, best, _ = ML.grid_search(rows, "fold", 3, trees=(3, 6), depths=(None, 2, 4), min_split=(2,), min_leaf=(1,))
    assert len(results) == 6 and len(fitted) == 4 and fitted[-1] == best
    got = {(n, depth): (mean, std) for n, depth, _, _, mean, std in results}
    for depth in (None, 2, 4):
        scores = []
        for fold in range(3):
            train = rows.where(F.col("fold") != fold).repartition(1, *PM.KEYS).sortWithinPartitions(*PM.KEYS)
            model = pipeline(S.FEATURES, ML.ForestParams(num_trees=6, max_depth=ML.depth_limit(depth))).fit(train)
            found = ML.predict_codes(model, rows.where(F.col("fold") == fold)).collect()
            scores.append(sum(S.CLASS_NAMES[r.prediction] == r.label for r in found) / len(found))
        mean = sum(scores) / 3
        assert got[6, depth] == pytest.approx((mean, (sum((s - mean) ** 2 for s in scores) / 3) ** 0.5))
    assert got[6, 2] != got[6, None] and got[3, None] != got[6, None]


def test_map_agreement_counts(spark):
    # Made-up touched pixels and class map: (1, 1) is ambiguous, (3, 3) has no class, (5, 5) is off the map.
    touched = spark.createDataFrame(
        [(1, "Water", 0, 0), (1, "Water", 0, 1), (2, "Barren", 1, 1), (3, "Water", 1, 1), (4, "Barren", 2, 2),
         (4, "Barren", 3, 3), (5, "Cloud", 4, 4), (6, "Water", 5, 5)], "polygon_id long, label string, px long, py long")
    classified = spark.createDataFrame(
        [(0, 0, 3, "Water"), (0, 1, 0, "Barren"), (1, 1, 3, "Water"), (2, 2, 0, "Barren"), (3, 3, None, None)],
        "px long, py long, class_code int, label string")
    got = {r["label"]: (r["pixels"], r["agreeing"], r["agreement"]) for r in PM.map_agreement(classified, touched).collect()}
    assert got == {"Water": (2, 1, 0.5), "Barren": (2, 1, 0.5)}


def test_class_map_agreement(spark, sf001):
    rows = PM.class_map_agreement(spark, sf001).collect()
    assert rows and all(r["agreement"] >= 0.9 for r in rows if r["pixels"] >= 10)


@pytest.fixture()
def four_classes(spark, monkeypatch):
    """Made-up samples: 330 rows of each class, told apart by their features."""
    noise = lambda i: F.rand(i) * 0.1
    samples = spark.range(1320).select(
        (F.col("id") % 40).alias("px"), F.floor(F.col("id") / 40).alias("py"),
        F.element_at(F.array(*map(F.lit, S.CLASS_NAMES)), (F.col("id") % 4 + 1).cast("int")).alias("label"),
        *[(F.col("id") % 4 * (0.1 + i % 3 / 10) + noise(i)).alias(f) for i, f in enumerate(S.FEATURES)]).cache()
    monkeypatch.setattr(PM, "labelled_samples_df", lambda tables: samples)
    return samples


def test_search_folds_follow_the_training_rows(spark, four_classes, sf0001, scratch, monkeypatch):
    folds, search = [], ML.grid_search
    monkeypatch.setattr(ML, "grid_search", lambda rows, col, k, *a, **b: folds.append(k) or search(rows, col, k, *a, **b))
    PM.grid_search(spark, sf0001, scratch, min_per_fold=60, trees=(2,), depths=(2,), min_split=(2,), min_leaf=(1,))
    assert folds == [4]  # 330 samples a class, of which 264 are for training
