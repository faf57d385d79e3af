"""Feature profiles, value shares and distinct values from one long-form count.

Every per-feature statistic is derived from a frequency table
``(group, feature, value, n)``: values are counted per batch of rows, then the
counts are added up, so coded features with a handful of values shuffle a
handful of rows per map task however many persons there are.  Numeric and text
features are counted separately so values keep their meaning (a double ``3.0``
and a text ``'3'`` are different values).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from ..functions.codes import is_numeric, text_form
from ..session import stored
from .stats import quantile_columns

GROUP = "cohort"


def split_by_type(df: DataFrame, features: Sequence[str]) -> tuple[list[str], list[str]]:
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [f for f in features if is_numeric(types[f])]
    text = [f for f in features if isinstance(types[f], StringType)]
    return numeric, text


def _long(df: DataFrame, features: Sequence[str], group: str, cast: str) -> DataFrame:
    values = [F.col(f).cast(cast).alias(f) for f in features]
    wide = df.select(F.col(group), *values)
    return wide.unpivot([group], list(features), "feature", "value")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each column's values per batch: whole numbers and texts as ``text``, others as ``number``."""
    for batch in batches:
        keys = batch.column(0)
        for key in keys.unique():
            own = batch.filter(pc.equal(keys, key) if key.is_valid else pc.is_null(keys))
            for name, column in zip(batch.schema.names[1:], own.columns[1:], strict=True):
                values, n = pc.value_counts(column).flatten()
                fractional = pa.types.is_floating(values.type)
                none = pa.nulls(len(n), pa.float64())
                yield pa.record_batch({
                    "key": pa.array([key.as_py()] * len(n), keys.type), "feature": pa.array([name] * len(n)),
                    "number": values.cast(pa.float64(), safe=False) if fractional or pa.types.is_integer(values.type)
                    else none,
                    "text": none.cast(pa.string()) if fractional else values.cast(pa.string()), "n": n})


def value_counts(df: DataFrame, features: Sequence[str], group: str = GROUP,
                 as_text: bool = False) -> DataFrame:
    """``(group, feature, value, n)`` with nulls kept as a value.

    Numeric features give a double ``value``; with ``as_text`` every feature is
    turned into its text form (integral numbers without decimals).  Values are
    counted per batch of rows and column first, so a row is never spread over
    as many rows as it has features.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    plain = {f: F.col(f) if is_numeric(types[f]) and not isinstance(types[f], DecimalType)
             else F.col(f).cast("string" if as_text else "double") for f in features}
    wide = df.select(F.col(group).alias("key"), *[c.alias(f) for f, c in plain.items()])
    schema = StructType([StructField("key", types[group])]).add("feature", "string").add(
        "number", "double").add("text", "string").add("n", "long")
    counted = wide.mapInArrow(_count_batches, schema)
    value = F.coalesce("text", text_form(F.col("number"), DoubleType())) if as_text else F.col("number")
    return counted.groupBy(F.col("key").alias(group), "feature", value.alias("value")).agg(F.sum("n").alias("n"))


def _null_and_distinct(vc: DataFrame, group: str) -> DataFrame:
    is_null = F.col("value").isNull()
    return vc.groupBy(group, "feature").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(is_null, F.col("n"))), F.lit(0)).cast("long").alias("n_nulls"),
        (F.count("value") + F.max(is_null.cast("int"))).cast("long").alias("n_distinct"),
    )


def profile(df: DataFrame, features: Sequence[str], group: str = GROUP) -> DataFrame:
    """Profile of each feature per group.

    Columns: group, feature, n_nulls, null_rate (rounded half to even to three
    places), n_distinct (null counts as one value), and for numeric features
    n_values, mean, std (sample), min, max, q1, q3, iqr.  Text features carry
    null statistics.  NaN must already be null.
    """
    numeric, text = split_by_type(df, features)
    parts = []
    stat_cols = ["n_values", "mean", "std", "min", "max", "q1", "q3", "iqr"]
    if numeric:
        vc = stored(value_counts(df, numeric, group), "value-counts")
        base = _null_and_distinct(vc, group)
        nn = vc.filter(F.col("value").isNotNull())
        moments = nn.groupBy(group, "feature").agg(
            F.sum("n").alias("n_values"),
            (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
            F.min("value").alias("min"), F.max("value").alias("max"))
        # Second pass for a stable variance; one row per (group, feature).
        dev = nn.join(F.broadcast(moments.select(group, "feature", "mean")), [group, "feature"])
        var = dev.groupBy(group, "feature").agg(
            F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("_ss"))
        quarts = quantile_columns(nn, [group, "feature"], "value", "n", {"q1": 0.25, "q3": 0.75})
        num = (base.join(moments, [group, "feature"], "left")
               .join(var, [group, "feature"], "left")
               .join(quarts, [group, "feature"], "left"))
        num = num.select(
            group, "feature", "rows", "n_nulls", "n_distinct",
            F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
            "mean",
            F.when(F.col("n_values") >= 2, F.sqrt(F.col("_ss") / (F.col("n_values") - 1)))
             .alias("std"),
            "min", "max", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
        parts.append(num)
    if text:
        vc = _long(df, text, group, "string").groupBy(group, "feature", "value").agg(
            F.count(F.lit(1)).alias("n"))
        base = _null_and_distinct(vc, group)
        parts.append(base.select(group, "feature", "rows", "n_nulls", "n_distinct",
                                 F.lit(None).cast("long").alias("n_values"),
                                 *[F.lit(None).cast("double").alias(c) for c in stat_cols[1:]]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rate = F.rint(F.col("n_nulls") / F.col("rows") * F.lit(1000.0)) / F.lit(1000.0)
    return out.select(group, "feature", "n_nulls", rate.alias("null_rate"), "n_distinct",
                      *stat_cols)


def value_shares(df: DataFrame, features: Sequence[str], group: str = GROUP) -> DataFrame:
    """Share of each non-null value among the non-null rows of its feature.

    ``(group, feature, value double, n, share)``; a value absent from a group has
    no row there.  Totals are one row per (group, feature), joined by broadcast.
    """
    vc = value_counts(df, features, group).filter(F.col("value").isNotNull())
    totals = vc.groupBy(group, "feature").agg(F.sum("n").alias("_total"))
    out = vc.join(F.broadcast(totals), [group, "feature"])
    return out.select(group, "feature", "value", "n",
                      (F.col("n") / F.col("_total")).alias("share"))


def share_gap(shares: DataFrame, target: str, base: str, group: str = GROUP) -> DataFrame:
    """Side-by-side shares of two groups with ``gap = target - base``.

    A value present in only one group gets share 0 in the other.  ``rank``
    orders by gap descending, then feature and value; the ranked table has one
    row per distinct (feature, value) of the compared features.
    """
    # One aggregation puts both groups side by side, so the shares are
    # computed once rather than once per side of a self-join.
    def side(name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col(group) == name, F.col("share"))), F.lit(0.0))

    both = (shares.filter(F.col(group).isin(target, base))
            .groupBy("feature", "value")
            .agg(side(target).alias("target_share"), side(base).alias("base_share")))
    both = both.withColumn("gap", F.col("target_share") - F.col("base_share"))
    w = Window.orderBy(F.col("gap").desc(), F.col("feature").asc(), F.col("value").asc())
    return both.withColumn("rank", F.row_number().over(w))


def distinct_values(df: DataFrame, features: Sequence[str], group: str = GROUP) -> DataFrame:
    """Every distinct value (text form, null included) of each feature, with counts."""
    return value_counts(df, features, group, as_text=True)
