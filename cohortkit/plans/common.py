"""Shared loading steps of the jobs: dictionary, cohorts and nulled features."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import null_unknowns
from ..sources.dictionary import FeatureDictionary, read_dictionary
from ..sources.tables import DICTIONARY, KEY, load_cohort, table_path

# The four blocks of small ordinal codes used as the model and matrix features.
MAIL = [f"mail_activity_{i:02d}" for i in range(1, 13)]
VEHICLE = [f"vehicle_share_{i:02d}" for i in range(1, 25)]
CELL_SCORES = [f"cell_score_{i:02d}" for i in range(1, 9)]
MATRIX_FEATURES = MAIL + VEHICLE + CELL_SCORES
MODEL_FEATURES = MATRIX_FEATURES + ["saver_score"]

# Count-like numeric features used for fences, box statistics and imputation.
NUMERIC_FEATURES = ["households_active", "households_stat", "persons_in_household",
                    "children", "saver_score"]

# Attributes compared between customers and the population.
COMPARED_FEATURES = ["age_coarse", "life_phase", "youth_code", "saver_score", "children"]


def dictionary(spark: SparkSession, data_dir: str) -> FeatureDictionary:
    return FeatureDictionary.from_frame(read_dictionary(spark, table_path(data_dir, DICTIONARY)))


def cohort(spark: SparkSession, data_dir: str, name: str, columns: Iterable[str] | None = None,
           nulled: bool = True, fd: FeatureDictionary | None = None,
           distinct: bool = True) -> DataFrame:
    """A cohort's current rows, NaN as null, and unknown codes nulled if ``nulled``."""
    df = load_cohort(spark, data_dir, name, columns, distinct=distinct)
    if nulled:
        df = null_unknowns(df, fd or dictionary(spark, data_dir))
    return df


def cohorts(spark: SparkSession, data_dir: str, names: Sequence[str], columns: Sequence[str],
            nulled: bool = True, fd: FeatureDictionary | None = None,
            distinct: bool = True) -> DataFrame:
    """Several cohorts stacked over ``columns`` with a ``cohort`` column."""
    fd = fd or dictionary(spark, data_dir)
    cols = [KEY] + [c for c in columns if c != KEY]
    out = None
    for name in names:
        df = cohort(spark, data_dir, name, cols, nulled, fd, distinct)
        df = df.select(F.lit(name).alias("cohort"), *cols)
        out = df if out is None else out.unionByName(df)
    return out


def as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    wanted = set(columns)
    return df.select(*[F.col(c).cast("double").alias(c) if c in wanted else F.col(c)
                       for c in df.columns])
