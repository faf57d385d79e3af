"""Micro-cell and customer-group jobs, branch text, and approximate summaries.

The micro-cell key is skewed: one cell holds about a tenth of every table's
rows.  Every per-cell job therefore aggregates each table to one row per cell
(a partial aggregation, so the hot cell costs one row per map task) before
any join; the joins only ever see one row per cell and side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import CELL, COHORTS, KEY, LABEL, load_cohort, read_table
from . import common


def cell_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per thousand population persons in each micro-cell."""
    pop = (load_cohort(spark, data_dir, "population", [CELL])
           .groupBy(CELL).agg(F.count(F.lit(1)).alias("population")))
    cust = (load_cohort(spark, data_dir, "customer_base", [CELL])
            .groupBy(CELL).agg(F.count(F.lit(1)).alias("customers")))
    out = pop.join(cust, CELL, "left")
    return out.select(CELL, "population",
                      F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                      (F.lit(1000.0) * F.coalesce("customers", F.lit(0)) / F.col("population"))
                      .alias("per_thousand"))


def cell_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response rate of labelled recipients per cell, with the cell's population."""
    train = load_cohort(spark, data_dir, "mailout_train", [CELL, LABEL])
    rates = train.groupBy(CELL).agg(
        F.count(F.lit(1)).alias("recipients"),
        F.count(F.when(F.col(LABEL) == 1, 1)).alias("responders"))
    pop = (load_cohort(spark, data_dir, "population", [CELL])
           .groupBy(CELL).agg(F.count(F.lit(1)).alias("population")))
    out = rates.join(pop, CELL, "left")
    return out.select(CELL, "recipients", "responders",
                      (F.col("responders") / F.col("recipients")).alias("rate"),
                      F.coalesce("population", F.lit(0)).cast("long").alias("population"))


def approx_distinct_cells(spark: SparkSession, data_dir: str,
                          relative_error: float = 0.02) -> DataFrame:
    """Rows as delivered and an HyperLogLog++ estimate of distinct cells per cohort."""
    frames = []
    for name in COHORTS:
        df = read_table(spark, data_dir, name)
        frames.append(df.agg(F.count(F.lit(1)).alias("rows"),
                             F.approx_count_distinct(CELL, relative_error).alias("cells"))
                      .select(F.lit(name).alias("cohort"), "rows", "cells"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


QUANTILE_FEATURES = ["households_active", "persons_in_household", "children", "birth_year"]


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of count-like features over all cohorts, as delivered.

    ``percentile_approx`` keeps a bounded sketch per feature, so memory does not
    grow with the rows; the rank error is at most ``1 / accuracy`` of n.
    """
    fd = common.dictionary(spark, data_dir)
    feats = QUANTILE_FEATURES
    df = common.cohorts(spark, data_dir, COHORTS, feats, fd=fd, distinct=False)
    long = common.as_doubles(df, feats).unpivot(["cohort"], feats, "feature", "value")
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    q = long.filter(F.col("value").isNotNull()).groupBy("feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("qs"))
    return q.select("feature", F.posexplode("qs").alias("i", "value")).select(
        "feature", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"))


def customer_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean saver score, age and children per customer group, product group and
    online flag among distinct customers."""
    groups = ["customer_group", "product_group", "online_purchase"]
    feats = ["saver_score", "age_coarse", "children"]
    df = common.cohort(spark, data_dir, "customer_base", groups + feats)
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(f).cast("double")).alias(f"mean_{f}") for f in feats])


def normalise_branch(column, max_length: int = 64):
    """Trim and upper-case a branch name; over-long values become ``'INVALID'``.

    The length is that of the trimmed text: upper case can be longer.
    """
    t = F.regexp_replace(column, r"^\s+|\s+$", "")
    return F.when(F.length(t) > max_length, F.lit("INVALID")).otherwise(F.upper(t))


def branch_text_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per last purchase branch after normalising case and white space."""
    df = load_cohort(spark, data_dir, "population", ["last_branch"])
    return df.groupBy(normalise_branch(F.col("last_branch")).alias("branch")).agg(
        F.count(F.lit(1)).alias("persons"))
