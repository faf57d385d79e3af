"""Fitted column transforms: fences and clipping, imputation, standard scaling.

Each transform is one aggregation to fit and one projection to apply.  A fit
returns a small table with one row per feature (its size is bounded by the
table width, never by the row count); applying it reads that table once on
the driver and turns the fitted values into literals, the way MLlib models
keep their fitted parameters.  Applying is then a single projection with no
join at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .profile import value_counts
from .stats import quantile_columns

GROUP = "cohort"


def _with_group(df: DataFrame, group: str | None) -> tuple[DataFrame, str]:
    if group is None:
        return df.withColumn("_group", F.lit("all")), "_group"
    return df, group


def quartiles(df: DataFrame, features: Sequence[str], group: str | None = None,
              probs: dict[str, float] | None = None) -> DataFrame:
    """Exact interpolated quantiles and range per (group, feature)."""
    probs = probs or {"q1": 0.25, "median": 0.5, "q3": 0.75}
    g_df, g = _with_group(df, group)
    vc = stored(value_counts(g_df, features, g).filter(F.col("value").isNotNull()), "value-counts")
    q = quantile_columns(vc, [g, "feature"], "value", "n", probs)
    rng = vc.groupBy(g, "feature").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    out = q.join(rng, [g, "feature"])
    return out if group is not None else out.drop("_group")


def fit_fences(df: DataFrame, features: Sequence[str], group: str | None = None,
               whisker: float = 1.5) -> DataFrame:
    """``(feature, q1, q3, lo, hi)`` with ``lo = max(min, q1 - 1.5 iqr)`` and
    ``hi = min(max, q3 + 1.5 iqr)``.  A feature without values gives nulls."""
    q = quartiles(df, features, group, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    keys = ([group] if group else []) + ["feature"]
    fitted = q.select(*keys, "q1", "q3",
                      F.greatest(F.col("min"), F.col("q1") - whisker * iqr).alias("lo"),
                      F.least(F.col("max"), F.col("q3") + whisker * iqr).alias("hi"))
    spark = df.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    if group:
        return fitted
    return names.join(fitted, "feature", "left")


def collect_by_feature(fitted: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Read a per-feature fitted table (bounded by width) into a dict."""
    return {r["feature"]: {c: r[c] for c in columns}
            for r in fitted.select("feature", *columns).collect()}


def clip_expr(column: str, lo, hi) -> Column:
    """Clamp with a ``when`` chain, so null stays null (``least``/``greatest``
    would turn a null into a bound)."""
    c = F.col(column).cast("double")
    if lo is None or hi is None:
        return c.alias(column)
    return (F.when(c < F.lit(float(lo)), F.lit(float(lo)))
            .when(c > F.lit(float(hi)), F.lit(float(hi)))
            .otherwise(c).alias(column))


def clip(df: DataFrame, fences: DataFrame) -> DataFrame:
    """Clamp every fenced feature to ``[lo, hi]``; other columns unchanged."""
    f = collect_by_feature(fences, ["lo", "hi"])
    return df.select(*[clip_expr(c, f[c]["lo"], f[c]["hi"]) if c in f else F.col(c)
                       for c in df.columns])


def box_stats(df: DataFrame, features: Sequence[str], group: str | None = None,
              whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest observed values within 1.5 IQR of the
    box, and the number of values outside the whiskers, per (group, feature).

    A feature without values in a group has null statistics and no outliers."""
    g_df, g = _with_group(df, group)
    vc = stored(value_counts(g_df, features, g).filter(F.col("value").isNotNull()), "value-counts")
    q = quantile_columns(vc, [g, "feature"], "value", "n",
                         {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    q = q.select(g, "feature", "q1", "median", "q3",
                 (F.col("q1") - whisker * iqr).alias("_lf"),
                 (F.col("q3") + whisker * iqr).alias("_hf"))
    # q has one row per (group, feature).
    j = vc.join(F.broadcast(q), [g, "feature"])
    wl = j.groupBy(g, "feature").agg(
        F.min(F.when(F.col("value") >= F.col("_lf"), F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("_hf"), F.col("value"))).alias("whisker_hi"))
    j2 = vc.join(F.broadcast(wl), [g, "feature"])
    outside = (F.col("value") < F.col("whisker_lo")) | (F.col("value") > F.col("whisker_hi"))
    outl = j2.groupBy(g, "feature").agg(
        F.sum(F.when(outside, F.col("n")).otherwise(0)).cast("long").alias("n_outliers"))
    out = q.join(wl, [g, "feature"]).join(outl, [g, "feature"]).select(
        g, "feature", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")
    # A feature without values still has a row.
    names = F.explode(F.array(*[F.lit(f) for f in features])).alias("feature")
    out = g_df.select(g).distinct().select(g, names).join(out, [g, "feature"], "left").fillna(
        0, ["n_outliers"])
    return out if group is not None else out.drop("_group")


def fit_medians(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, fill)``: the interpolated median of each feature."""
    q = quartiles(df, features, None, {"fill": 0.5})
    return q.select("feature", "fill")


def fit_modes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, fill)``: the commonest non-null value, the smallest on ties."""
    g_df, g = _with_group(df, None)
    vc = value_counts(g_df, features, g).filter(F.col("value").isNotNull())
    pick = F.max_by(F.col("value"), F.struct(F.col("n"), -F.col("value")))
    return vc.groupBy("feature").agg(pick.alias("fill"))


def fill_nulls(df: DataFrame, fills: DataFrame) -> DataFrame:
    """Replace nulls of each filled feature by its fitted value, keeping types."""
    f = collect_by_feature(fills, ["fill"])
    types = {s.name: s.dataType for s in df.schema.fields}
    exprs = []
    for c in df.columns:
        if c in f and f[c]["fill"] is not None:
            exprs.append(F.coalesce(F.col(c), F.lit(f[c]["fill"]).cast(types[c])).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, mean, std, constant)`` with the population standard deviation.

    One wide aggregation over the table: four statistics per feature.
    """
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    row = df.agg(*aggs).first()
    rows = [(c, row[f"{c}__mean"], row[f"{c}__std"],
             row[f"{c}__min"] is not None and row[f"{c}__min"] == row[f"{c}__max"])
            for c in features]
    return df.sparkSession.createDataFrame(
        rows, "feature string, mean double, std double, constant boolean")


def fit_filled_scaler(df: DataFrame, features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``fit_medians`` of ``df``, and ``fit_scaler`` of its rows with gaps filled by them, in one pass.

    Both come from the counts of each feature's values.
    """
    g_df, g = _with_group(df, None)
    vc = stored(value_counts(g_df, features, g).drop(g), "value-counts")
    medians = quantile_columns(vc, ["feature"], "value", "n", {"fill": 0.5})
    # One row per feature.
    medians = df.sparkSession.createDataFrame(medians.collect(), medians.schema)
    filled = vc.join(F.broadcast(medians), "feature", "left").select(
        "feature", F.coalesce("value", "fill").alias("value"), "n").filter("value IS NOT NULL")
    moments = filled.groupBy("feature").agg(
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        (F.min("value") == F.max("value")).alias("constant"))
    # The deviations are summed in a second step, which keeps small variances exact.
    off = F.col("value") - F.col("mean")
    scaler = filled.join(F.broadcast(moments), "feature").groupBy("feature").agg(
        F.first("mean").alias("mean"), F.sqrt(F.sum(F.col("n") * off * off) / F.sum("n")).alias("std"),
        F.first("constant").alias("constant"))
    return medians, df.sparkSession.createDataFrame(scaler.collect(), scaler.schema)


def scale(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """``(x - mean) / std``; a constant feature becomes exactly 0."""
    s = collect_by_feature(scaler, ["mean", "std", "constant"])
    exprs = []
    for c in df.columns:
        if c not in s:
            exprs.append(F.col(c))
            continue
        x = F.col(c).cast("double")
        p = s[c]
        if p["mean"] is None:
            exprs.append(x.alias(c))
        elif p["constant"] or not p["std"]:
            exprs.append(F.when(x.isNull(), F.lit(None).cast("double"))
                         .otherwise(F.lit(0.0)).alias(c))
        else:
            exprs.append(((x - F.lit(p["mean"])) / F.lit(p["std"])).alias(c))
    return df.select(*exprs)
