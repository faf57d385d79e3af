"""Jobs of the fitted transforms: fences, clipping, box statistics, imputation,
scaling, complete cases and correlation of the count-like features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import fitted
from ..operators.correlation import abs_correlation_pairs
from ..sources.tables import KEY
from . import common

NUMERIC = common.NUMERIC_FEATURES


def _numeric_population(spark, data_dir, features=NUMERIC):
    df = common.cohort(spark, data_dir, "population", features)
    return common.as_doubles(df, features)


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipping fences of each count-like feature from its quartiles, within the
    observed range."""
    df = _numeric_population(spark, data_dir)
    return fitted.fit_fences(df, NUMERIC).select("feature", "q1", "q3", "lo", "hi")


def _clipped_population(spark, data_dir):
    df = _numeric_population(spark, data_dir)
    return fitted.clip(df, fitted.fit_fences(df, NUMERIC))


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count-like feature clamped to the population fences; nulls and rows kept."""
    return _clipped_population(spark, data_dir).select(KEY, *NUMERIC)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each count-like population feature."""
    df = _numeric_population(spark, data_dir)
    return fitted.box_stats(df, NUMERIC)


def box_stats_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per cohort (population and distinct customers)."""
    df = common.cohorts(spark, data_dir, ["population", "customer_base"], NUMERIC)
    df = common.as_doubles(df, NUMERIC)
    return fitted.box_stats(df, NUMERIC, group="cohort")


def box_stats_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of the population before and after clipping."""
    before = _numeric_population(spark, data_dir)
    after = fitted.clip(before, fitted.fit_fences(before, NUMERIC))
    both = (before.select(F.lit("before").alias("stage"), *NUMERIC)
            .unionByName(after.select(F.lit("after").alias("stage"), *NUMERIC)))
    return fitted.box_stats(both, NUMERIC, group="stage")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of each count-like feature filled with its population median."""
    df = _numeric_population(spark, data_dir)
    return fitted.fill_nulls(df, fitted.fit_medians(df, NUMERIC)).select(KEY, *NUMERIC)


MODE_FEATURES = ["age_coarse", "saver_score", "life_phase", "building_type", "online_affinity"]


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls of coded features filled with their mode among labelled mailouts."""
    df = common.cohort(spark, data_dir, "mailout_train", MODE_FEATURES)
    return fitted.fill_nulls(df, fitted.fit_modes(df, MODE_FEATURES)).select(KEY, *MODE_FEATURES)


def impute_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median for numeric-level features and mode for the others, in one table."""
    fd = common.dictionary(spark, data_dir)
    feats = ["households_active", "children", "age_coarse", "saver_score", "life_phase"]
    df = common.as_doubles(common.cohort(spark, data_dir, "population", feats, fd=fd), feats)
    by_median = [f for f in feats if fd[f].kind == "numeric"]
    by_mode = [f for f in feats if fd[f].kind != "numeric"]
    fills = fitted.fit_medians(df, by_median).unionByName(fitted.fit_modes(df, by_mode))
    return fitted.fill_nulls(df, fills).select(KEY, *feats)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed count-like features standardised with the population std."""
    df = impute_median(spark, data_dir)
    return fitted.scale(df, fitted.fit_scaler(df, NUMERIC)).select(KEY, *NUMERIC)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population persons with every count-like feature present."""
    df = _numeric_population(spark, data_dir)
    complete = F.lit(True)
    for c in NUMERIC:
        complete = complete & F.col(c).isNotNull()
    out = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(complete, 1)).alias("complete"))
    return out.select("rows", "complete",
                      (F.col("complete") / F.col("rows")).alias("share"))


def abs_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute Pearson correlation of every pair of clipped count-like features,
    over complete cases."""
    return abs_correlation_pairs(_clipped_population(spark, data_dir), NUMERIC)
