"""Labelled-data operators: splits, folds, class weights and ROC AUC.

Splits and folds depend only on the person key (and a seed), never on row
order or partitioning, so every rerun and every recomputation after a lost
executor assigns the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stats import running_totals

HOLDOUT_SEED = 2020
_HASH_RANGE = 1_000_000


def holdout_flag(key: Column, share: float = 0.33, seed: int = HOLDOUT_SEED) -> Column:
    """True for about ``share`` of keys, from a seeded hash of the key alone."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_HASH_RANGE))
    return bucket < F.lit(int(round(share * _HASH_RANGE)))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """``(label, rows, weight)`` with ``weight = n / (classes * rows of class)``.

    The class table has one row per label value, so the window over it is tiny.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    n = F.sum("rows").over(everything)
    c = F.count(F.lit(1)).over(everything)
    return counts.select(label, "rows", (n / (c * F.col("rows"))).alias("weight"))


def with_class_weights(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Attach balanced class weights to every row (broadcast of one row per class)."""
    w = class_weights(df, label).select(label, F.col("weight").alias(out))
    return df.join(F.broadcast(w), label)


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 10) -> DataFrame:
    """Add ``fold``: within each class, keys in ascending order cut into ``k``
    groups whose sizes differ by at most one, larger groups first.

    Positions come from bucketed running counts, so the largest class is not
    ordered inside one task.  ``df`` must hold one row per key.
    """
    ones = df.select(label, key).withColumn("_one", F.lit(1))
    ranked = running_totals(ones, [label], key, ["_one"])
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    r = F.col("_one_before")
    q = F.floor(F.col("_size") / k)
    rem = F.col("_size") - q * k
    big = rem * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / q))
    out = ranked.join(F.broadcast(sizes), label).select(key, fold.cast("int").alias("fold"))
    return df.join(out, key)


def roc_auc(scored: DataFrame, score: str, label: str, groups: list[str] | None = None
            ) -> DataFrame:
    """Area under the ROC curve per group; tied scores count one half.

    ``(groups..., pairs, auc)`` with ``pairs = positives * negatives``; null when
    a class is empty.  Exact: per distinct score, the negatives with a lower
    score come from bucketed running totals.
    """
    groups = list(groups or [])
    g = groups or ["_g"]
    base = scored if groups else scored.withColumn("_g", F.lit(0))
    base = base.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    freq = base.groupBy(*g, score).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"),
        F.count(F.when(F.col(label) != 1, 1)).alias("_neg"))
    ranked = running_totals(freq, g, score, ["_neg"])
    contrib = F.col("_pos") * (F.col("_neg_before") + 0.5 * F.col("_neg"))
    sums = F.sum(contrib).alias("_num"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n")
    # Without groups there is one row, even if nothing has a score.
    agg = ranked.groupBy(*g).agg(*sums) if groups else ranked.agg(*sums)
    pairs = F.coalesce(F.col("_p") * F.col("_n"), F.lit(0)).cast("long")
    auc = F.when(pairs > 0, F.col("_num") / (F.col("_p") * F.col("_n")))
    return agg.select(*groups, pairs.alias("pairs"), auc.alias("auc"))


def score_bands(scored: DataFrame, score: str, label: str, bands: int = 10) -> DataFrame:
    """Lift table: rows cut into ``bands`` equal-count bands by descending score.

    A row's band is ``1 + floor(bands * higher / n)``, where ``higher`` counts
    rows with a strictly higher score, so tied scores share a band and band
    sizes differ from ``n / bands`` only by ties.  Positions come from
    bucketed running totals over the distinct scores.

    Returns ``(band, persons, responders, response_rate, lift, min_score,
    max_score, cumulative_responder_share)``, band 1 holding the highest
    scores; only bands holding rows are listed.
    """
    base = scored.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    freq = base.groupBy(score).agg(F.count(F.lit(1)).alias("_n"),
                                   F.sum(F.col(label).cast("long")).alias("_pos"))
    freq = freq.withColumn("_desc", -F.col(score).cast("double")).withColumn("_g", F.lit(0))
    ranked = running_totals(freq, ["_g"], "_desc", ["_n"])
    totals = freq.groupBy("_g").agg(F.sum("_n").alias("_total"), F.sum("_pos").alias("_resp"))
    band = F.least(F.floor(F.lit(bands) * F.col("_n_before") / F.col("_total")),
                   F.lit(bands - 1)) + 1
    # One row (the overall totals) is broadcast.
    banded = ranked.join(F.broadcast(totals), "_g").withColumn("band", band.cast("int"))
    per_band = banded.groupBy("band").agg(
        F.sum("_n").alias("persons"), F.sum("_pos").alias("responders"),
        F.min(score).cast("double").alias("min_score"),
        F.max(score).cast("double").alias("max_score"),
        F.first("_total").alias("_total"), F.first("_resp").alias("_resp"))
    rate = F.col("responders") / F.col("persons")
    overall = F.col("_resp") / F.col("_total")
    # At most ``bands`` rows reach this window.
    upto = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = F.when(F.col("_resp") > 0, F.sum("responders").over(upto) / F.col("_resp"))
    return per_band.select(
        "band", "persons", "responders", rate.alias("response_rate"),
        F.when(overall > 0, rate / overall).alias("lift"), "min_score", "max_score",
        cumulative.alias("cumulative_responder_share")).orderBy("band")
