"""Pairwise correlation of features on complete cases, and collinear flags."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def abs_correlation_pairs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(a, b, abs_r)`` for every pair with ``a`` listed before ``b``.

    Only rows where every feature is present count.  The correlation matrix
    comes from MLlib's distributed Gramian (a tree aggregation whose result is
    features x features), so the work is one pass over the rows.  A constant
    feature, or fewer than two rows, gives null rather than NaN: NaN compares
    greater than any threshold in Spark and would flag everything.
    """
    features = list(features)
    complete = df.select(*[F.col(c).cast("double") for c in features]).dropna()
    n = complete.count()
    spark = df.sparkSession
    pairs = [(features[i], features[j]) for i in range(len(features))
             for j in range(i + 1, len(features))]
    values: dict[tuple[str, str], float | None] = {}
    if n >= 2:
        vec = VectorAssembler(inputCols=features, outputCol="_v").transform(complete)
        matrix = Correlation.corr(vec, "_v").first()[0].toArray()
        for i, j in ((features.index(a), features.index(b)) for a, b in pairs):
            r = float(matrix[i][j])
            values[(features[i], features[j])] = None if math.isnan(r) else abs(r)
    rows = [(a, b, values.get((a, b))) for a, b in pairs]
    return spark.createDataFrame(rows, "a string, b string, abs_r double")


def collinear_flags(pairs: DataFrame, features: Sequence[str], threshold: float) -> DataFrame:
    """``(feature, flagged)``: true when some earlier feature has ``abs_r > threshold``.

    Not greedy: a flagged feature still flags later ones.  Null correlations
    flag nothing.
    """
    order = {f: i for i, f in enumerate(features)}
    hits = {r["b"] for r in pairs.filter(F.col("abs_r") > F.lit(threshold)).collect()
            if order[r["a"]] < order[r["b"]]}
    return pairs.sparkSession.createDataFrame([(f, f in hits) for f in features],
                                              "feature string, flagged boolean")
