"""Jobs over the labelled campaign data: rate, split, weights, folds, AUC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import response
from ..sources.tables import KEY, LABEL, load_cohort
from . import common


def response_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled recipients who responded, before any cleaning."""
    df = load_cohort(spark, data_dir, "mailout_train", [LABEL])
    out = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col(LABEL) == 1, 1)).alias("responders"))
    return out.select("rows", "responders",
                      (F.lit(100.0) * F.col("responders") / F.col("rows")).alias("response_pct"))


def holdout_split(spark: SparkSession, data_dir: str, share: float = 0.33) -> DataFrame:
    """A one-third holdout of labelled persons that depends only on the key."""
    df = load_cohort(spark, data_dir, "mailout_train", [])
    return df.select(KEY, response.holdout_flag(F.col(KEY), share).alias("holdout"))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row weights that balance the response classes."""
    df = load_cohort(spark, data_dir, "mailout_train", [LABEL])
    return response.class_weights(df, LABEL)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten folds per response class in key order, sizes differing by at most one."""
    df = load_cohort(spark, data_dir, "mailout_train", [LABEL])
    return response.stratified_folds(df, KEY, LABEL, k).select(KEY, LABEL, "fold")


def roc_auc(spark: SparkSession, data_dir: str, feature: str = "saver_score") -> DataFrame:
    """ROC AUC of one feature used as a response score on the labelled data."""
    df = common.cohort(spark, data_dir, "mailout_train", [feature, LABEL])
    out = response.roc_auc(df, feature, LABEL)
    return out.select(F.lit(feature).alias("feature"), "pairs", "auc")
