"""Missing-value measures: per row, per column, before and after nulling codes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.codes import is_missing


def add_all(columns: list[Column]) -> Column:
    """Sum of columns as a balanced tree of additions.

    Plain arithmetic stays inside whole-stage code generation, unlike a
    higher-order ``aggregate`` over an array, and the balanced tree keeps the
    expression shallow for hundreds of columns.
    """
    if not columns:
        return F.lit(0)
    while len(columns) > 1:
        paired = [columns[i] + columns[i + 1] for i in range(0, len(columns) - 1, 2)]
        if len(columns) % 2:
            paired.append(columns[-1])
        columns = paired
    return columns[0]


def null_flags(df: DataFrame, columns: Iterable[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [F.when(is_missing(c, types[c]), 1).otherwise(0) for c in columns]


def row_null_count(df: DataFrame, counted: list[str]) -> Column:
    """Number of null (or NaN) cells among ``counted`` in each row."""
    return add_all(null_flags(df, counted))


def with_row_null_rate(df: DataFrame, counted: list[str]) -> DataFrame:
    """Add ``null_count`` and ``null_rate`` = null cells / number of counted columns.

    ``counted`` is an argument because the denominator depends on the stage:
    the whole dictionary when the drop list is learnt, the surviving features
    when a saved drop list is applied.
    """
    width = len(counted)
    count = row_null_count(df, counted)
    return (df.withColumn("null_count", count.cast("int"))
              .withColumn("null_rate", F.col("null_count") / F.lit(float(width))))


def split_by_missing(df: DataFrame, counted: list[str], threshold: float = 0.25) -> DataFrame:
    """Add ``null_rate`` and ``kept``: true when the rate is at most ``threshold``.

    Both halves come from one projection, so they always partition the input.
    """
    out = with_row_null_rate(df, counted)
    return out.withColumn("kept", F.col("null_rate") <= F.lit(threshold))


def kept_rows(df: DataFrame, counted: list[str], threshold: float = 0.25) -> DataFrame:
    """Rows whose null rate over ``counted`` is at most ``threshold``, columns unchanged."""
    nulls = add_all(null_flags(df, counted))
    return df.filter(nulls <= F.lit(threshold * len(counted)))


def column_null_rates(df: DataFrame, features: list[str], group: str = "cohort") -> DataFrame:
    """Unrounded share of null cells per group and feature, in one aggregation.

    The aggregation is wide (one average per feature) rather than long, so the
    table is scanned once and each map task emits one row per group.
    """
    flags = null_flags(df, features)
    aggs = [F.avg(flag).alias(name) for flag, name in zip(flags, features)]
    wide = df.groupBy(group).agg(*aggs)
    return wide.unpivot([group], features, "feature", "null_rate")


def null_cells(df: DataFrame, features: list[str], group: str = "cohort") -> DataFrame:
    """Total null cells over ``features`` per group."""
    return df.groupBy(group).agg(F.sum(row_null_count(df, features)).cast("long").alias("nulls"))


def rate_histogram(rates: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``column`` from its min to its max.

    Bin ``floor((x - min) / width) + 1``, the maximum in the last bin; every
    bin is reported, empty ones with count 0.  When all values are equal, bin 1
    holds every row and all edges equal that value.  The two bounds are scalars
    fetched by one aggregation; the counts are a partial-then-final aggregation.
    """
    spark = rates.sparkSession
    x = F.col(column)
    lo_all, hi_all = rates.agg(F.min(x), F.max(x)).first()
    if lo_all is None:
        return spark.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("lo"),
            F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("n"))
    lo_all, hi_all = float(lo_all), float(hi_all)
    width = (hi_all - lo_all) / bins
    if width == 0:
        bucket = F.lit(1)
    else:
        bucket = F.least(F.floor((x - F.lit(lo_all)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = rates.filter(x.isNotNull()).groupBy(bucket.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select(
        "bin",
        (F.lit(lo_all) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        F.when(F.col("bin") == bins, F.lit(hi_all))
         .otherwise(F.lit(lo_all) + F.col("bin") * F.lit(width)).alias("hi"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
