"""Exact order statistics over frequency tables, without one task per group.

Quartiles, medians and ROC curves need running totals over sorted values.  A
window partitioned only by feature would put every distinct value of a feature
(all person keys, for the key column) into one task.  Instead values are parted
by sign and power of two, and the range that the values of a part really span
is cut into equal-width buckets, so that far-off values don't push all others
into one bucket.  A small window over the bucket totals gives
each bucket's offset, and the running total inside a bucket is a window
partitioned by (group, bucket).  The result is exact; only the work per task is
bounded.

Inputs are frequency tables ``(group..., value, weight)`` with one row per
distinct value, which the callers build with a partial-then-final aggregation,
so a common value costs one row however many persons hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def with_buckets(freq: DataFrame, groups: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_bucket``, which ascends with the value within each group."""
    v = F.col(value).cast("double")
    # Doubles have powers from -1074 to 1023; infinite values get one of their own.
    power = F.floor(F.least(F.log2(F.abs(v)), F.lit(1024.0))) + 1075
    parted = freq.withColumn("_part", F.when(v == 0, 0).when(v < 0, -power).otherwise(power).cast("int"))
    by = [*groups, "_part"]
    # One row per group and power in use: bounded by features x cohorts.
    extremes = F.broadcast(parted.groupBy(*by).agg(F.min(v).alias("_vmin"), F.max(v).alias("_vmax")))
    place = F.when(F.col("_vmin") == F.col("_vmax"), F.lit(0)).otherwise(F.least(
        F.floor((v - F.col("_vmin")) / (F.col("_vmax") - F.col("_vmin")) * F.lit(buckets)), F.lit(buckets - 1)))
    return parted.join(extremes, by).withColumn(
        "_bucket", (F.col("_part") * buckets + place).cast("int")).drop("_part", "_vmin", "_vmax")


def running_totals(freq: DataFrame, groups: Sequence[str], value: str,
                   weights: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<w>_before`` and ``<w>_through``: sums of each weight over smaller
    values, and over values up to and including this one, within each group.

    ``freq`` must hold at most one row per group and non-null ``value``.
    """
    groups = list(groups)
    if not groups:
        out = running_totals(freq.withColumn("_g", F.lit(0)), ["_g"], value, weights, buckets)
        return out.drop("_g")
    b = with_buckets(freq, groups, value, buckets)
    totals = b.groupBy(*groups, "_bucket").agg(*[F.sum(w).alias(f"_bt_{w}") for w in weights])
    offset_win = (Window.partitionBy(*groups).orderBy("_bucket")
                  .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_bt_{w}").over(offset_win), F.lit(0)).alias(f"_off_{w}")
          for w in weights])

    inner = (Window.partitionBy(*groups, "_bucket").orderBy(value)
             .rowsBetween(Window.unboundedPreceding, 0))
    out = b.join(offsets, [*groups, "_bucket"])
    for w in weights:
        through = F.col(f"_off_{w}") + F.sum(w).over(inner)
        out = out.withColumn(f"{w}_through", through)
        out = out.withColumn(f"{w}_before", F.col(f"{w}_through") - F.col(w))
    return out.drop("_bucket", *[f"_off_{w}" for w in weights])


def exact_quantiles(freq: DataFrame, groups: Sequence[str], value: str, weight: str,
                    probs: Sequence[float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Quantiles by linear interpolation at position ``(n - 1) p`` (0-based).

    Returns ``(group..., p, q)`` for every group with a non-null value.  The
    same definition as pandas' default and DuckDB's ``quantile_cont``.
    """
    groups = list(groups)
    if not groups:
        out = exact_quantiles(freq.withColumn("_g", F.lit(0)), ["_g"], value, weight, probs,
                              buckets)
        return out.drop("_g")
    nn = freq.filter(F.col(value).isNotNull() & (F.col(weight) > 0))
    ranked = running_totals(nn, groups, value, [weight], buckets)

    total = nn.groupBy(*groups).agg(F.sum(weight).alias("_n"))
    # Targets: groups x probabilities, bounded by the table width.
    targets = total.select(*groups, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs]))
                           .alias("p"))
    targets = targets.select(*groups, "p", ((F.col("_n") - 1) * F.col("p")).alias("_pos"))
    targets = targets.select(
        *groups, "p",
        F.floor("_pos").cast("long").alias("_klo"),
        F.ceil("_pos").cast("long").alias("_khi"),
        (F.col("_pos") - F.floor("_pos")).alias("_frac"))

    before, through = f"{weight}_before", f"{weight}_through"
    joined = ranked.join(F.broadcast(targets), groups)
    hit_lo = (F.col("_klo") >= F.col(before)) & (F.col("_klo") < F.col(through))
    hit_hi = (F.col("_khi") >= F.col(before)) & (F.col("_khi") < F.col(through))
    hits = joined.filter(hit_lo | hit_hi)
    vd = F.col(value).cast("double")
    agg = hits.groupBy(*groups, "p").agg(
        F.max(F.when(hit_lo, vd)).alias("_vlo"),
        F.max(F.when(hit_hi, vd)).alias("_vhi"),
        F.first("_frac").alias("_frac"))
    q = F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))
    return agg.select(*groups, "p", F.when(F.col("_frac") == 0, F.col("_vlo")).otherwise(q).alias("q"))


def quantile_columns(freq: DataFrame, groups: Sequence[str], value: str, weight: str,
                     named_probs: dict[str, float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per named probability."""
    groups = list(groups)
    q = exact_quantiles(freq, groups, value, weight, list(named_probs.values()), buckets)
    aggs = [F.max(F.when(F.col("p") == F.lit(float(p)), F.col("q"))).alias(name)
            for name, p in named_probs.items()]
    return q.groupBy(*groups).agg(*aggs)
