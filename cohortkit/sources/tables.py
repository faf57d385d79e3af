"""Person tables: reading, repeat removal and the cohort union.

Four cohorts share the dictionary's columns: ``population``, ``customer_base``
(plus customer columns), ``mailout_train`` (plus ``response``) and
``mailout_test`` (plus ``recorded_at`` and ``received_at``, a feed where a
person may have several versions).

Repeats: rows of ``customer_base`` and ``mailout_train`` that share a person
key are identical copies, so removing repeats only needs the key.  Rows of
``mailout_test`` that share key and capture time are copies; the current view
keeps each person's latest version.  Both reductions first run within map
tasks, so they shuffle at most one row per key and map task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ..session import keep_methods_compiled

KEY = "person_id"
CELL = "cell_id"
LABEL = "response"
VERSION = "recorded_at"
ARRIVAL = "received_at"
COHORTS = ("population", "customer_base", "mailout_train", "mailout_test")
DICTIONARY = "feature_dictionary"

# Identity of a copy, per cohort: rows equal on these columns are identical.
COPY_KEYS = {
    "customer_base": (KEY,),
    "mailout_train": (KEY,),
    "mailout_test": (KEY, VERSION),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    keep_methods_compiled(spark)
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null in floating-point columns, in one projection."""
    wanted = set(columns) if columns is not None else None
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)) and (wanted is None or f.name in wanted):
            exprs.append(F.when(F.isnan(f.name), F.lit(None).cast(f.dataType))
                         .otherwise(F.col(f.name)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def drop_copies(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keep one row of each group of identical copies identified by ``keys``.

    Rows are numbered within their group and move as a whole; an aggregation
    would handle each of their columns on its own.
    """
    keys = list(keys)
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("_copy", number).filter("_copy = 1").drop("_copy")


def latest_versions(df: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """Keep each key's row with the greatest version column.

    ``max_by`` over a struct of the row is a hash aggregate with a partial
    step, so a key's versions are reduced before the shuffle and no sort of the
    whole table is needed.  Rows tied on key and version are identical copies.
    """
    others = [c for c in df.columns if c != key]
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def current_rows(df: DataFrame, cohort: str) -> DataFrame:
    """One row per distinct record of a cohort: copies once, latest version for the feed."""
    if cohort == "mailout_test" and VERSION in df.columns:
        return latest_versions(df)
    keys = COPY_KEYS.get(cohort)
    if keys and all(k in df.columns for k in keys):
        return drop_copies(df, keys)
    return df


def load_cohort(spark: SparkSession, data_dir: str, cohort: str,
                columns: Iterable[str] | None = None, distinct: bool = True,
                nan_as_null: bool = True) -> DataFrame:
    """Read one cohort, pruned to ``columns`` (key always kept), copies removed.

    Pruning happens before repeat removal so the scan reads only the needed
    columns; copies are identical, so pruning first does not change which rows
    survive.
    """
    df = read_table(spark, data_dir, cohort)
    if columns is not None:
        keep = [KEY] + [c for c in columns if c != KEY]
        if cohort == "mailout_test" and distinct and VERSION not in keep:
            keep.append(VERSION)
        df = df.select(*[c for c in keep if c in df.columns])
    if nan_as_null:
        df = nan_to_null(df)
    if distinct:
        df = current_rows(df, cohort)
        if columns is not None and VERSION not in columns and VERSION in df.columns \
                and cohort == "mailout_test":
            df = df.drop(VERSION)
    return df


def cohort_union(spark: SparkSession, data_dir: str, cohorts: Iterable[str],
                 columns: Iterable[str], distinct: bool = True) -> DataFrame:
    """Stack several cohorts with a ``cohort`` column, over shared ``columns``."""
    columns = list(columns)
    frames = []
    for name in cohorts:
        df = load_cohort(spark, data_dir, name, columns, distinct=distinct)
        frames.append(df.select(F.lit(name).alias("cohort"), *columns))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
