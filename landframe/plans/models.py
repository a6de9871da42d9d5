"""Model jobs: sampling, splitting, training, tuning, evaluation and class maps.

Only class counts, metrics and the fitted model reach the driver; samples, predictions and
class maps stay distributed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.operators import metrics as M
from landframe.operators import model as ML
from landframe.operators import sampling as SP
from landframe.operators import samples as SM
from landframe.plans.composites import annual_composites_df, composite_period, read_written, write_composites
from landframe.plans.training import composite_with_indices, labelled_samples_df, training_samples_df
from landframe.session import reliable_checkpoint, work_dir
from landframe.sources.tables import Tables

KEYS = ("px", "py", "label")
SEED = 42
N_PER_CLASS = 10_000
TEST_SIZE = 0.2
MIN_FOLDS = 3


def _labelled(tables: Tables) -> DataFrame:
    return reliable_checkpoint(labelled_samples_df(tables))


def present_classes(samples: DataFrame, classes=tuple(S.CLASS_NAMES)) -> list:
    counts = SP.class_counts_local(samples)
    return [c for c in classes if counts.get(c, 0) > 0]


def baseline_split(samples: DataFrame, classes=None, n: int = N_PER_CLASS, seed: int = SEED) -> DataFrame:
    """Balanced rows of the present classes with ``is_test`` marking the stratified 20% test set."""
    classes = classes or present_classes(samples)
    if len(classes) < 2:
        raise ValueError(f"need at least two classes to train, found {classes}")
    balanced = SP.balanced_sample(samples, KEYS, classes, n, seed)
    return reliable_checkpoint(SP.stratified_split(balanced, KEYS, TEST_SIZE, seed))


def train_on_split(split: DataFrame, params: ML.ForestParams = ML.ForestParams()) -> PipelineModel:
    return ML.fit_forest(split.where(~F.col("is_test")), S.FEATURES, params, KEYS)


def _predict_test(model: PipelineModel, split: DataFrame) -> DataFrame:
    return ML.predict_codes(model, split.where(F.col("is_test")), KEYS)


# --- jobs over a data folder -------------------------------------------------------------


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same number of rows (up to 10,000) from each of the four classes, seed 42."""
    return SP.balanced_sample(labelled_samples_df(Tables(spark, data_dir)), KEYS, S.CLASS_NAMES, N_PER_CLASS, SEED)


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class codes numbering the labels in ascending text order."""
    encoded, _ = SP.encode_labels(labelled_samples_df(Tables(spark, data_dir)))
    return encoded.select(*KEYS, "class_code")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of the class samples keeping each class's share."""
    return SP.stratified_split(labelled_samples_df(Tables(spark, data_dir)), KEYS, TEST_SIZE, SEED).select(
        *KEYS, "is_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation folds (k from max_safe_folds) with class shares kept in each fold."""
    samples = _labelled(Tables(spark, data_dir))
    k = SM.max_safe_folds(samples).collect()[0].max_folds
    return SP.stratified_folds(samples, KEYS, k, SEED).select(*KEYS, "fold")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature column of the training samples as one ordered double array."""
    return ML.assemble_features(training_samples_df(Tables(spark, data_dir)))


def _forest_on_four_classes(tables: Tables):
    split = baseline_split(_labelled(tables), classes=list(S.CLASS_NAMES))
    return split, train_on_split(split)


def train_forest(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the baseline forest on the training split, keep the model, and predict the test split."""
    split, model = _forest_on_four_classes(Tables(spark, data_dir))
    ML.save_model(model, model_dir or work_dir(spark, "train_forest"))
    return _predict_test(model, split)


def feature_importance(spark: SparkSession, data_dir: str, csv_dir: str | None = None) -> DataFrame:
    """Impurity importance per feature of the fitted forest, also written as CSV."""
    from landframe.sources.csv import write_csv
    _, model = _forest_on_four_classes(Tables(spark, data_dir))
    imp = ML.feature_importance(model, spark)
    write_csv(imp.select(F.col("feature").alias("Feature"), F.col("importance").alias("Importance")),
              csv_dir or work_dir(spark, "feature_importance"))
    return imp


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forest under new nested folders, load it back and predict the test split with both."""
    split, model = _forest_on_four_classes(Tables(spark, data_dir))
    path = f"{work_dir(spark, 'model_roundtrip')}/models/forest/v1"
    loaded = ML.load_model(ML.save_model(model, path))
    test = split.where(F.col("is_test"))
    a = ML.predict_codes(model, test, KEYS)
    b = ML.predict_codes(loaded, test, KEYS).withColumnRenamed("prediction", "reloaded_prediction")
    return a.join(b, list(KEYS), "inner")


def _baseline(tables: Tables):
    samples = _labelled(tables)
    split = baseline_split(samples)
    return samples, split, train_on_split(split)


def train_baseline(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Balance, encode, split, fit and score: one row per class with the hold-out accuracy."""
    _, split, model = _baseline(Tables(spark, data_dir))
    ML.save_model(model, model_dir or work_dir(spark, "train_baseline"))
    return _baseline_report(spark, model, split)


def _baseline_report(spark: SparkSession, model: PipelineModel, split: DataFrame) -> DataFrame:
    labels = ML.model_labels(model)
    pred = _predict_test(model, split)
    codes = spark.createDataFrame(list(enumerate(labels)), "class_code int, label string")
    acc = M.accuracy(pred.withColumn("code", F.element_at(F.array(*[F.lit(x) for x in labels]),
                                                           F.col("prediction") + 1)), "label", "code")
    per = split.where(F.col("is_test")).groupBy("label").agg(F.count(F.lit(1)).alias("test_rows"))
    out = codes.join(per, "label", "left").join(F.broadcast(acc.select("accuracy")), how="left")
    return out.select("class_code", "label", F.coalesce("test_rows", F.lit(0)).alias("test_rows"), "accuracy")


def grid_search(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_per_fold: int = 100,
                **grid) -> DataFrame:
    """Cross-validated search over the forest grid; writes the results and the refitted best model.

    There are as many folds as leave ``min_per_fold`` training rows of the rarest class in each, and at least
    three; ``grid`` overrides the searched values (trees, depths, min_split, min_leaf).
    """
    samples = _labelled(Tables(spark, data_dir))
    return _grid_search(spark, samples, baseline_split(samples), out_dir or work_dir(spark, "grid_search"), min_per_fold, **grid)[0]


def _grid_search(spark: SparkSession, samples: DataFrame, split: DataFrame, out: str, min_per_fold: int = 100,
                 **grid):
    SM.max_safe_folds(samples, min_per_fold, MIN_FOLDS)  # too few samples are an error that gives the class counts
    train = split.where(~F.col("is_test")).drop("is_test")
    # Training rows stop at N_PER_CLASS a class; counted over all samples, folds would go on growing with the table.
    k = max(MIN_FOLDS, min(SP.class_counts_local(train).values()) // min_per_fold)
    folds = reliable_checkpoint(SP.stratified_folds(train, KEYS, k, SEED))
    rows, best, model = ML.grid_search(folds, "fold", k, S.FEATURES, SEED, **grid)
    results = spark.createDataFrame(
        rows, "n_trees int, max_depth int, min_samples_split int, min_samples_leaf int, "
              "mean_score double, std_score double")
    results = results.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_score"))).cast("int"))
    ML.save_model(model, f"{out}/best_model")
    results.write.mode("errorifexists").parquet(f"{out}/results")
    spark.createDataFrame([best.__dict__]).write.mode("errorifexists").json(f"{out}/best_params")
    return read_written(spark, f"{out}/results", results.schema), model


def evaluate_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_per_fold: int = 100,
                   **grid) -> DataFrame:
    """Classification report of the tuned model on the hold-out rows; writes it and the confusion matrix."""
    out = out_dir or work_dir(spark, "evaluate_model")
    samples = _labelled(Tables(spark, data_dir))
    split = baseline_split(samples)
    _, best = _grid_search(spark, samples, split, f"{out}/grid_search", min_per_fold, **grid)
    return _evaluate(spark, best, split, out)


def _evaluate(spark: SparkSession, model: PipelineModel, split: DataFrame, out: str) -> DataFrame:
    labels = ML.model_labels(model)
    pred = _predict_test(model, split).withColumn(
        "predicted", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction") + 1))
    pred = reliable_checkpoint(pred)
    M.confusion_matrix(pred, S.CLASS_NAMES, "label", "predicted").write.mode("errorifexists").parquet(f"{out}/confusion")
    report = M.classification_report(pred, S.CLASS_NAMES, "label", "predicted")
    report.write.mode("errorifexists").parquet(f"{out}/report")
    return read_written(spark, f"{out}/report", report.schema)


def classify_raster(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Class map of the 2019 composite from the baseline model, written and returned."""
    tables = Tables(spark, data_dir)
    out = out_dir or work_dir(spark, "classify_raster")
    comp = composite_period(tables, "2019").withColumn("period", F.lit("2019"))
    _, _, model = _baseline_from(tables, comp)
    classified = ML.classify(model, composite_with_indices(tables, "2019", comp))
    classified.write.mode("errorifexists").parquet(out)
    return read_written(spark, out, classified.schema)


def _baseline_from(tables: Tables, comp: DataFrame):
    samples = reliable_checkpoint(SM.filter_classes(training_samples_df(tables, comp)))
    split = baseline_split(samples)
    return samples, split, train_on_split(split)


def landcover_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entry job from raw tables to class maps of both periods, writing every intermediate product."""
    tables = Tables(spark, data_dir)
    out = out_dir or work_dir(spark, "landcover_map")
    comp = annual_composites_df(tables)
    write_composites(comp, f"{out}/composites")
    comp = read_written(spark, f"{out}/composites", comp.schema)
    samples = training_samples_df(tables, comp)
    samples.write.mode("errorifexists").parquet(f"{out}/samples")
    samples = SM.filter_classes(read_written(spark, f"{out}/samples", samples.schema))
    split = baseline_split(samples)
    model = train_on_split(split)
    ML.save_model(model, f"{out}/model")
    _evaluate(spark, model, split, f"{out}/evaluation")
    image = composite_with_indices(tables, None, comp)
    maps = ML.classify(model, image, keep=("period", "px", "py"))
    write_composites(maps, f"{out}/class_maps")
    return read_written(spark, f"{out}/class_maps", maps.schema)


def map_agreement(classified: DataFrame, touched: DataFrame, classes=tuple(S.CLASS_NAMES)) -> DataFrame:
    """Per label, mapped pixels touched by exactly one of ``classes`` and the share that agrees.

    A pixel touched by polygons of two labels is ambiguous and left out, as is a touched pixel
    the map has no row for; a map row without a class (missing features) counts as disagreeing.
    """
    pix = touched.where(F.col("label").isin(*classes)).select("label", "px", "py").distinct()
    per_pixel = pix.groupBy("px", "py").agg(F.count(F.lit(1)).alias("_n"), F.min("label").alias("label"))
    single = per_pixel.where(F.col("_n") == 1).drop("_n")
    joined = single.join(classified.select("px", "py", F.col("label").alias("mapped")), ["px", "py"], "inner")
    out = joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("pixels"),
        F.count(F.when(F.col("mapped") == F.col("label"), F.lit(1))).alias("agreeing"))
    return out.withColumn("agreement", F.col("agreeing") / F.col("pixels"))


def class_map_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the 2019 class map reproduces the training polygons, per label."""
    from landframe.plans.training import touched_df

    tables = Tables(spark, data_dir)
    comp = composite_period(tables, "2019").withColumn("period", F.lit("2019"))
    _, _, model = _baseline_from(tables, comp)
    classified = ML.classify(model, composite_with_indices(tables, "2019", comp))
    return map_agreement(classified, touched_df(tables))
