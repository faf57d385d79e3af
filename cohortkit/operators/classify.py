"""Response classifiers: feature preparation, the three model families,
cross-validation, random parameter search and split counts.

Everything is an MLlib estimator or pipeline, so each fit is a distributed
job and every fitted object can be saved to shared storage and loaded again.
The driver only holds results sized by the parameter count (coefficients,
tree nodes through a saved model, one metric per trial).
"""

from __future__ import annotations

import math
import random
import statistics
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from ..session import stored

VECTOR = "features"
RAW = "_assembled"
SCORE = "score"
FILLED = "__filled"


def preparation(features: Sequence[str]) -> list:
    """Stages that mode-impute, assemble and standardise ``features``.

    The mode and the scaling are learned from the rows the pipeline is fitted
    on and stored with it, so scoring new rows applies the same values.
    """
    filled = [f + FILLED for f in features]
    return [
        Imputer(strategy="mode", inputCols=list(features), outputCols=filled),
        VectorAssembler(inputCols=filled, outputCol=RAW, handleInvalid="keep"),
        StandardScaler(inputCol=RAW, outputCol=VECTOR, withMean=True, withStd=True),
    ]


def logistic(label: str, rows: int, max_iter: int = 200) -> LogisticRegression:
    """L2 logistic regression with inverse strength C = 1 and a free intercept.

    MLlib minimises ``mean loss + regParam / 2 * |w|^2``; dividing the C = 1
    objective ``|w|^2 / 2 + sum loss`` by the row count gives
    ``regParam = 1 / rows``.  Inputs are already standardised.
    """
    return LogisticRegression(featuresCol=VECTOR, labelCol=label, regParam=1.0 / max(rows, 1),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=max_iter, tol=1e-8)


def bagging(label: str, trees: int = 10, seed: int = 11) -> RandomForestClassifier:
    """Bootstrap-aggregated full-depth trees: every feature is a split candidate.

    A random forest that samples rows with replacement and considers all
    features at every node is bagging of decision trees; its probability is the
    mean of the trees' class shares.  30 is MLlib's deepest tree.
    """
    return RandomForestClassifier(featuresCol=VECTOR, labelCol=label, numTrees=trees,
                                  featureSubsetStrategy="all", maxDepth=30, bootstrap=True,
                                  subsamplingRate=1.0, minInstancesPerNode=1, seed=seed,
                                  cacheNodeIds=True)


def boosted(label: str, weight: str | None = None, trees: int = 100, seed: int = 13,
            **params) -> GBTClassifier:
    """Gradient-boosted trees, optionally row-weighted; ``params`` override defaults.

    The default learner is a stump (depth 1) with at least 20 rows per leaf and
    a step of 0.05, so the 100 trees add up to a smooth additive score.  A
    campaign response is rare and only weakly tied to each code; with balanced
    class weights, deeper trees fit the few responders' noise and rank the
    holdout worse.
    """
    gbt = GBTClassifier(featuresCol=VECTOR, labelCol=label, maxIter=trees, maxDepth=1,
                        stepSize=0.05, minInstancesPerNode=20, seed=seed, cacheNodeIds=False,
                        checkpointInterval=10)
    if weight:
        gbt.setWeightCol(weight)
    for name, value in params.items():
        gbt.set(gbt.getParam(name), value)
    return gbt


def pipeline(features: Sequence[str], model: Estimator) -> Pipeline:
    return Pipeline(stages=preparation(features) + [model])


def with_score(scored: DataFrame) -> DataFrame:
    """Add ``score``, the probability of the positive class."""
    return scored.withColumn(SCORE, vector_to_array("probability")[1])


def evaluator(label: str) -> BinaryClassificationEvaluator:
    """Exact area under the ROC curve (no score binning; tied scores count one half)."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label,
                                         metricName="areaUnderROC", numBins=0)


def persist(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def gathered(df: DataFrame) -> DataFrame:
    """Rows to fit on, cached in no more parts than their size asks for.

    A fit of trees runs several short jobs per tree, so its time is that of
    starting their tasks: one for each part, however few rows it has.
    """
    return persist(stored(df, "gathered"))


def prepared(features: Sequence[str], fit_on: DataFrame, *frames: DataFrame
             ) -> tuple[PipelineModel, list[DataFrame]]:
    """Fit the preparation stages on ``fit_on`` and apply them to ``frames``."""
    model = Pipeline(stages=preparation(features)).fit(fit_on)
    return model, [model.transform(f) for f in frames]


def cross_validate(estimator: Estimator, data: DataFrame, label: str, fold: str,
                   folds: int, param_maps: list[dict] | None = None,
                   parallelism: int = 8, judged: int | None = None) -> tuple[list[float], list[float]]:
    """Mean and sample standard deviation of the fold AUCs for each parameter map.

    ``fold`` holds each row's fold number 0 .. ``folds`` - 1, so folds are
    chosen by the caller (stratified, key-ordered) rather than at random.
    Every (parameter map, fold) fit is its own distributed job; up to
    ``parallelism`` of them are submitted at once from driver threads, as
    MLlib's own cross-validator does for parameter maps, so small fits do not
    leave the cluster idle.  ``data`` should be persisted by the caller.  A fold
    with rows of one class only has no AUC and is left out of the mean.  Only the
    first ``judged`` of the other folds are held out in turn, by default all.
    """
    maps = param_maps if param_maps else [{}]
    ev = evaluator(label)
    # One row per fold.
    both = sorted(r[0] for r in data.groupBy(fold).agg(F.countDistinct(label).alias("n")).filter(
        "n > 1").collect())[:judged]

    def one(task: tuple[int, int]) -> float:
        m, k = task
        train = data.filter(F.col(fold) != k)
        test = data.filter(F.col(fold) == k)
        model = estimator.fit(train, maps[m])
        return ev.evaluate(model.transform(test))

    tasks = [(m, k) for m in range(len(maps)) for k in both]
    if not tasks:
        return [math.nan] * len(maps), [math.nan] * len(maps)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        # A wrapper of its own for every task: threads that share one overwrite each other's job properties.
        fits = [pool.submit(inheritable_thread_target(one), task) for task in tasks]
        scores = [fit.result() for fit in fits]
    means, stds = [], []
    for m in range(len(maps)):
        fold_scores = scores[m * len(both):(m + 1) * len(both)]
        means.append(statistics.fmean(fold_scores))
        stds.append(statistics.stdev(fold_scores) if len(fold_scores) > 1 else 0.0)
    return means, stds


# Search ranges of the boosted model's parameters, as (low, high):
# learning rate (log-uniform), leaves per tree (integer), minimum rows per leaf
# (step 50), and bins per feature and share of features per split (uniform).
SEARCH_SPACE = {
    "learning_rate": (0.00001, 0.0075),
    "num_leaves": (3, 15),
    "min_data_in_leaf": (1000, 1500),
    "max_bin": (10, 80),
    "feature_fraction": (0.3, 0.7),
}
# Rows of the labelled set the leaf-size range was chosen for (two thirds of
# about 43 thousand); leaf sizes are scaled by the rows actually fitted.
SEARCH_ROWS = 28_800


@dataclass(frozen=True)
class Trial:
    trial: int
    learning_rate: float
    num_leaves: int
    min_data_in_leaf: int
    max_bin: int
    feature_fraction: float

    def gbt_params(self, rows: int) -> dict:
        """The trial as ``GBTClassifier`` parameters for a fit on ``rows`` rows."""
        depth = max(1, math.ceil(math.log2(self.num_leaves)))
        min_rows = max(1, round(self.min_data_in_leaf * rows / SEARCH_ROWS))
        return {"stepSize": self.learning_rate, "maxDepth": depth,
                "minInstancesPerNode": min_rows, "maxBins": max(self.max_bin, 2),
                "featureSubsetStrategy": f"{self.feature_fraction:.4f}"}


def sample_trials(count: int, seed: int = 2020) -> list[Trial]:
    """``count`` seeded random draws from ``SEARCH_SPACE``."""
    rng = random.Random(seed)
    out = []
    for i in range(count):
        lo, hi = SEARCH_SPACE["learning_rate"]
        lr = math.exp(rng.uniform(math.log(lo), math.log(hi)))
        leaves = rng.randint(*SEARCH_SPACE["num_leaves"])
        lo, hi = SEARCH_SPACE["min_data_in_leaf"]
        leaf = lo + 50 * rng.randint(0, (hi - lo) // 50)
        bins = rng.randint(*SEARCH_SPACE["max_bin"])
        frac = rng.uniform(*SEARCH_SPACE["feature_fraction"])
        out.append(Trial(i, lr, leaves, leaf, bins, frac))
    return out


def param_maps(gbt: GBTClassifier, trials: Sequence[Trial], rows: int) -> list[dict]:
    return [{gbt.getParam(k): v for k, v in t.gbt_params(rows).items()} for t in trials]


def split_counts(spark: SparkSession, tree_model, path: str,
                 features: Sequence[str]) -> DataFrame:
    """``(feature, splits, importance)``: how many internal nodes split on each feature.

    The model is saved to shared storage and its node table read back, so the
    count is a distributed aggregation over the saved trees; ``importance`` is
    MLlib's gain-based share.  Features never used get zero splits.
    """
    tree_model.write().overwrite().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    internal = nodes.filter(F.col("nodeData.leftChild") >= 0)
    counts = internal.groupBy(F.col("nodeData.split.featureIndex").alias("index")).agg(
        F.count(F.lit(1)).alias("splits"))
    gains = tree_model.featureImportances.toArray()
    names = spark.createDataFrame([(i, f, float(gains[i])) for i, f in enumerate(features)],
                                  "index int, feature string, importance double")
    out = names.join(F.broadcast(counts), "index", "left")
    return out.select("feature", F.coalesce("splits", F.lit(0)).cast("long").alias("splits"),
                      "importance")
