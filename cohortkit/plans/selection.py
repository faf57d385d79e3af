"""Feature-selection jobs and the row filters of the cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import recode
from ..functions.codes import null_unknowns
from ..operators import fitted, missing, profile as prof, selection
from ..operators.correlation import abs_correlation_pairs, collinear_flags
from ..sources.tables import CELL, KEY, LABEL, load_cohort, read_table
from ..session import work_path
from . import common
from .encoding import MIXED_DATES, MIXED_RULES
from ..operators import encode

PROFILED = ("population", "customer_base")


def _columns_of(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c, i + 1) for i, c in enumerate(df.columns)],
                                 "column string, position int")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the checkpoint root and read it back."""
    path = work_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def select_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary features by measurement level, less key and cell columns."""
    from ..sources.dictionary import read_dictionary
    from ..sources.tables import DICTIONARY, table_path
    d = read_dictionary(spark, table_path(data_dir, DICTIONARY))
    d = d.filter(~F.col("feature").isin(KEY, CELL)).select(
        "feature", F.lower(F.col("level")).alias("level"), "position")
    # The dictionary has one row per feature; the window is over at most its width.
    w = Window.partitionBy("level").orderBy("position")
    return d.select("feature", "level", F.row_number().over(w).cast("int").alias("ordinal_rank"))


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table cut to the population's columns; lists its columns.

    The aligned table is written whole (every row, repeats included) and its
    stored schema is reported.
    """
    pop = read_table(spark, data_dir, "population")
    cust = read_table(spark, data_dir, "customer_base")
    aligned = _written(spark, selection.align_columns(cust, pop.columns), "aligned_customers")
    return _columns_of(aligned)


DEFAULT_DROP_LIST = ["mostly_missing", "last_branch", "youth_code", "age_fine"]


def apply_drop_list(spark: SparkSession, data_dir: str,
                    names: list[str] | None = None) -> DataFrame:
    """The population without the listed features (mixed ones spared); lists its columns."""
    fd = common.dictionary(spark, data_dir)
    pop = read_table(spark, data_dir, "population")
    reduced = selection.apply_drop_list(pop, names or DEFAULT_DROP_LIST, fd)
    return _columns_of(_written(spark, reduced, "reduced_population"))


def exclude_rows(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """The population without persons rejected for sparse records.

    The kept rows are written with every column as stored; the rule is judged
    on nulled codes, but the rows leave unchanged.
    """
    fd = common.dictionary(spark, data_dir)
    pop = read_table(spark, data_dir, "population")
    judged = null_unknowns(pop.select(*fd.features, F.struct("*").alias("_stored")), fd)
    kept = missing.kept_rows(judged, fd.features, threshold).select("_stored.*")
    return _written(spark, kept, "kept_population").select(KEY, CELL)


def align_labels(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """Labels of the labelled persons that survive the sparse-record rule.

    The key is not counted: the label is carried beside the features.
    """
    fd = common.dictionary(spark, data_dir)
    counted = [f for f in fd.features if f != KEY]
    df = common.cohort(spark, data_dir, "mailout_train", fd.features + [LABEL], fd=fd)
    return missing.kept_rows(df, counted, threshold).select(KEY, LABEL)


def drop_high_missing(spark: SparkSession, data_dir: str, threshold: float = 0.6,
                      row_threshold: float = 0.25) -> DataFrame:
    """Features whose rounded null rate exceeds ``threshold`` in both cohorts,
    measured on the rows kept by the sparse-record rule."""
    fd = common.dictionary(spark, data_dir)
    df = common.cohorts(spark, data_dir, PROFILED, fd.features, fd=fd)
    kept = missing.kept_rows(df, fd.features, row_threshold)
    rates = missing.column_null_rates(kept, fd.features)
    rounded = F.rint(F.col("null_rate") * 1000.0) / 1000.0
    wide = rates.groupBy("feature").agg(
        F.max(F.when(F.col("cohort") == "population", rounded)).alias("population_rate"),
        F.max(F.when(F.col("cohort") == "customer_base", rounded)).alias("customer_rate"))
    return wide.select("feature", "population_rate", "customer_rate",
                       ((F.col("population_rate") > threshold)
                        & (F.col("customer_rate") > threshold)).alias("dropped"))


def drop_redundant(spark: SparkSession, data_dir: str,
                   drop: list[str] | None = None) -> DataFrame:
    """Value shares of coarse/fine feature pairs, with the fine one dropped."""
    fd = common.dictionary(spark, data_dir)
    pairs = selection.pair_by_stem(fd.features)
    feats = sorted({f for p in pairs for f in p})
    drop = set(drop if drop is not None else [fine for fine, _ in pairs])
    df = common.cohort(spark, data_dir, "population", feats, fd=fd)
    shares = prof.value_shares(df.select(F.lit("population").alias("cohort"), *feats), feats)
    return shares.select("feature", "value", "share",
                         F.col("feature").isin(*drop).alias("dropped"))


def drop_high_cardinality(spark: SparkSession, data_dir: str, limit: int = 40) -> DataFrame:
    """Features with more than ``limit`` distinct values (null counted) in either cohort."""
    fd = common.dictionary(spark, data_dir)
    parts = []
    for name in PROFILED:
        df = common.cohort(spark, data_dir, name, fd.features, fd=fd)
        feats = fd.present_in(df.columns)
        numeric, text = prof.split_by_type(df, feats)
        g = df.select(F.lit(name).alias("cohort"), *feats)
        vc = prof.value_counts(g, feats, as_text=True)
        parts.append(vc.groupBy("cohort", "feature").agg(
            (F.count("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_distinct")))
    both = parts[0].unionByName(parts[1])
    wide = both.groupBy("feature").agg(
        F.max(F.when(F.col("cohort") == "population", F.col("n_distinct")))
        .cast("long").alias("population_distinct"),
        F.max(F.when(F.col("cohort") == "customer_base", F.col("n_distinct")))
        .cast("long").alias("customer_distinct"))
    return wide.select("feature", "population_distinct", "customer_distinct",
                       ((F.col("population_distinct") > limit)
                        | (F.col("customer_distinct") > limit)).alias("dropped"))


def recoded(df: DataFrame) -> DataFrame:
    """Apply the text recodes and the mixed-feature splits to a nulled cohort."""
    exprs = []
    for c in df.columns:
        if c == "region_flag":
            exprs.append(recode.region_to_number(F.col(c)).alias(c))
        elif c == "wealth_group":
            exprs.append(recode.text_to_number(F.col(c)).alias(c))
        else:
            exprs.append(F.col(c))
    out = df.select(*exprs)
    return encode.split_mixed(out, {k: v for k, v in MIXED_RULES.items() if k in out.columns},
                              {k: v for k, v in MIXED_DATES.items() if k in out.columns})


def drop_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features still stored as text once the recodes and splits are applied."""
    fd = common.dictionary(spark, data_dir)
    df = recoded(common.cohort(spark, data_dir, "population", fd.features, fd=fd))
    names = selection.text_columns(df)
    return spark.createDataFrame([(n, True) for n in names], "feature string, dropped boolean")


COLLINEAR_FEATURES = common.NUMERIC_FEATURES


def collinear_by_cohort(spark: SparkSession, data_dir: str, name: str,
                        features=COLLINEAR_FEATURES, threshold: float = 0.85) -> DataFrame:
    df = common.as_doubles(common.cohort(spark, data_dir, name, features), features)
    clipped = fitted.clip(df, fitted.fit_fences(df, features))
    return collinear_flags(abs_correlation_pairs(clipped, features), features, threshold)


def drop_collinear(spark: SparkSession, data_dir: str, threshold: float = 0.85) -> DataFrame:
    """Features flagged as collinear with an earlier one in both cohorts."""
    pop = collinear_by_cohort(spark, data_dir, "population", threshold=threshold)
    cust = collinear_by_cohort(spark, data_dir, "customer_base", threshold=threshold)
    out = (pop.withColumnRenamed("flagged", "flag_population")
           .join(cust.withColumnRenamed("flagged", "flag_customer"), "feature"))
    return out.select("feature", "flag_population", "flag_customer",
                      (F.col("flag_population") & F.col("flag_customer")).alias("dropped"))
