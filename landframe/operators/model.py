"""Random forest training, tuning, evaluation and inference with Spark MLlib.

A fitted model is a ``PipelineModel`` of a label indexer (fixed codes, whichever classes occur), a
feature assembler (features matched by column name) and the forest, so it carries its own
label order and feature names when saved.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landframe import schema as S
from landframe.functions.bands import all_present
from landframe.operators.forest_cuts import cut_votes, saved_nodes
from landframe.session import work_dir

# MLlib caps tree depth at 30; it stands in for "no depth limit".
UNLIMITED_DEPTH = 30
# Every partition builds statistics for all open nodes of all trees, so few rows go in few partitions.
FIT_PARTITIONS = 4
FIT_ROWS = 8_000
# Fits side by side need no partitions to keep cores busy, and one holds the rows of a balanced sample.
SEARCH_ROWS = 50_000


@dataclass(frozen=True)
class ForestParams:
    """Forest settings: 100 trees, no depth limit, leaves of one row, sqrt features, Gini, bootstrap."""

    num_trees: int = 100
    max_depth: int = UNLIMITED_DEPTH
    min_instances_per_node: int = 1
    feature_subset: str = "sqrt"
    impurity: str = "gini"
    bootstrap: bool = True
    max_bins: int = 64
    seed: int = 42


def assemble_features(df: DataFrame, features=tuple(S.FEATURES), keep=("px", "py", "label")) -> DataFrame:
    """Key and label columns plus ``features``: the listed columns as one ordered double array."""
    return df.select(*keep, F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def forest_pipeline(features, params: ForestParams = ForestParams(), label: str = "label") -> Pipeline:
    """Label indexer, feature assembler and forest. Each row's tree nodes are cached: deep trees are large, and
    would otherwise be sent to every task anew for each level."""
    indexer = StringIndexerModel.from_labels(list(S.CLASS_NAMES), inputCol=label, outputCol="class_index")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features_vec", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="features_vec", labelCol="class_index", predictionCol="prediction",
        numTrees=params.num_trees, maxDepth=params.max_depth, minInstancesPerNode=params.min_instances_per_node,
        featureSubsetStrategy=params.feature_subset, impurity=params.impurity, bootstrap=params.bootstrap,
        maxBins=params.max_bins, seed=params.seed, cacheNodeIds=True)
    return Pipeline(stages=[indexer, assembler, forest])


def fit_forest(train: DataFrame, features=tuple(S.FEATURES), params: ForestParams = ForestParams(),
               keys=("px", "py", "label")) -> PipelineModel:
    """Fit the forest pipeline on rows dealt by ``deal_rows``."""
    return forest_pipeline(features, params).fit(deal_rows(train, keys))


def deal_rows(train: DataFrame, keys=("px", "py", "label")) -> DataFrame:
    """Deal rows by key over sorted partitions, whose number depends on the row count alone, so that
    a fit does not depend on how the input happened to be partitioned."""
    partitions = max(FIT_PARTITIONS, math.ceil(train.count() / FIT_ROWS))
    return train.repartition(partitions, *keys).sortWithinPartitions(*keys)


def model_labels(model: PipelineModel) -> list:
    return list(model.stages[0].labels)


def model_features(model: PipelineModel) -> list:
    return list(model.stages[1].getInputCols())


def predict_codes(model: PipelineModel, df: DataFrame, keep=("px", "py", "label")) -> DataFrame:
    """``keep`` columns plus ``prediction``, the predicted class code (int)."""
    scored = PipelineModel(stages=model.stages[1:]).transform(df)
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def classify(model: PipelineModel, pixels: DataFrame, keep=("px", "py")) -> DataFrame:
    """Class code and label per pixel; a pixel with a missing feature keeps its row with nulls.

    Features are matched to the model by name, not position.
    """
    features = model_features(model)
    missing = [c for c in features if c not in pixels.columns]
    if missing:
        raise ValueError(f"pixels lack model features: {missing}")
    labels = F.array(*[F.lit(x) for x in model_labels(model)])
    scored = PipelineModel(stages=model.stages[1:]).transform(pixels)
    code = F.when(all_present(features), F.col("prediction").cast("int"))
    return scored.select(*keep, code.alias("class_code")).withColumn(
        "label", F.when(F.col("class_code").isNotNull(), F.element_at(labels, F.col("class_code") + 1)))


def feature_importance(model: PipelineModel, spark) -> DataFrame:
    """(feature, importance) of the forest, largest first, then by name."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = list(zip(model_features(model), [float(v) for v in imp]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.orderBy(F.desc("importance"), F.asc("feature"))


def save_model(model: PipelineModel, path: str) -> str:
    """Save the model, creating missing folders; an existing model at ``path`` is an error."""
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved model; a missing path raises ``FileNotFoundError``."""
    sc = SparkSession.getActiveSession().sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(sc._jsc.hadoopConfiguration()).exists(folder):
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(path)


# The search grid: trees x depth x minimum split size x minimum leaf size. MLlib has no
# minimum split size, so both of its values map to the same model and share a score.
GRID_TREES = (100, 200)
GRID_DEPTHS = (None, 10, 20)
GRID_MIN_SPLIT = (2, 5)
GRID_MIN_LEAF = (1, 2)


# A forest of the search is fitted in parts of so many trees. Each level of a part is a job, whatever its number
# of trees, so that small parts cost more; large ones leave cores idle at the end.
TREES_A_FIT = 100
# While one fit waits for the next level of its trees to be planned, another can use the core.
FITS_A_CORE = 2


def grid_search(train: DataFrame, fold_col: str, k: int, features=tuple(S.FEATURES), seed: int = 42,
                parallelism: int | None = None, trees=GRID_TREES, depths=GRID_DEPTHS, min_split=GRID_MIN_SPLIT,
                min_leaf=GRID_MIN_LEAF, keys=("px", "py", "label")):
    """Cross-validate the grid over the given folds, scored by balanced accuracy.

    For each fold and leaf size the largest forest is fitted; the others are cuts of it (see ``forest_cuts``).
    Returns (results rows, best ForestParams, best model refitted on all rows).
    """
    scores = fold_scores(train, fold_col, k, features, seed, parallelism, trees, depths, min_leaf, keys)
    results = [(n, depth, split, leaf, float(np.mean(scores[n, depth, leaf])), float(np.std(scores[n, depth, leaf])))
               for n, depth, leaf in scores for split in min_split]
    n, depth, leaf = max(scores, key=lambda setting: np.mean(scores[setting]))
    best = ForestParams(num_trees=n, max_depth=depth_limit(depth), min_instances_per_node=leaf, seed=seed)
    return results, best, fit_forest(train, features, best, keys)


def depth_limit(depth: int | None) -> int:
    return UNLIMITED_DEPTH if depth is None else depth


def fold_scores(train: DataFrame, fold_col: str, k: int, features, seed: int, parallelism: int | None, trees, depths,
                min_leaf, keys) -> dict[tuple, list[float]]:
    """Balanced accuracy on each held-out fold by (trees, depth, minimum leaf size)."""
    spark = train.sparkSession
    root = work_dir(spark, "search_forests")
    levels = sorted({depth_limit(d) for d in depths})
    starts = range(0, max(trees), TREES_A_FIT)
    partitions = math.ceil(train.count() / SEARCH_ROWS)

    def fit_part(part: tuple) -> None:
        leaf, fold, start = part
        params = ForestParams(num_trees=min(TREES_A_FIT, max(trees) - start), max_depth=max(levels),
                              min_instances_per_node=leaf, seed=seed + start)
        rows = train.where(F.col(fold_col) != fold).repartition(partitions, *keys).sortWithinPartitions(*keys)
        forest = forest_pipeline(features, params).fit(rows).stages[-1]
        save_model(forest, f"{root}/leaf={leaf}/fold={fold}/start={start}")

    # The levels of a tree are short jobs one after another; fits side by side keep all cores busy.
    parts = [(leaf, fold, start) for fold in range(k) for leaf in min_leaf for start in starts]
    with ThreadPool(min(len(parts), parallelism or FITS_A_CORE * spark.sparkContext.defaultParallelism)) as pool:
        pool.map(inheritable_thread_target(spark)(fit_part), parts, chunksize=1)

    def votes(nodes: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        start, found = rows["start"].iloc[0], []
        for depth, shares in cut_votes(nodes, np.stack(rows["x"].to_numpy()), levels):
            found += [rows[["row", "label", "leaf", "fold"]].assign(n=n, depth=depth, votes=list(shares[:n - start].sum(axis=0)))
                      for n in trees if n > start]
        return pd.concat(found)

    group = ["leaf", "fold", "start"]
    held_out = train.select(
        F.monotonically_increasing_id().alias("row"), "label", F.col(fold_col).cast("int").alias("fold"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("x"))
    for name, values in (("leaf", min_leaf), ("start", starts)):
        held_out = held_out.withColumn(name, F.explode(F.array(*map(F.lit, values))))
    voted = saved_nodes(spark, root, *group).groupBy(*group).cogroup(held_out.groupBy(*group)).applyInPandas(
        votes, "row long, label string, leaf int, fold int, n int, depth int, votes array<double>")
    total = F.array(*[F.sum(F.get("votes", F.lit(i))) for i in range(len(S.CLASS_NAMES))])
    named = F.element_at(F.array(*map(F.lit, S.CLASS_NAMES)), F.array_position("votes", F.array_max("votes")).cast("int"))
    setting = ["n", "depth", "leaf", "fold"]
    recall = (voted.groupBy("row", "label", *setting).agg(total.alias("votes"))
              .groupBy("label", *setting).agg(F.avg((named == F.col("label")).cast("int")).alias("recall")))
    recalls = defaultdict(list)
    for r in recall.collect():
        recalls[r.n, r.depth, r.leaf, r.fold].append(r.recall)
    # fsum does not depend on the order of the classes, so that equal settings get equal scores.
    score = {setting: math.fsum(found) / len(found) for setting, found in recalls.items()}
    return {(n, d, leaf): [score[n, depth_limit(d), leaf, fold] for fold in range(k)]
            for n in trees for d in depths for leaf in min_leaf}
