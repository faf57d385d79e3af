"""Exact running totals, whatever the spread of the values."""

import random

from pyspark.sql import functions as F

from cohortkit.operators.stats import running_totals, with_buckets


def test_far_off_values_leave_the_others_spread(spark):
    near = spark.range(20_000).select(F.lit("a").alias("g"), (F.col("id") / 20_000).alias("v"))
    far = spark.createDataFrame([("a", 1e12), ("a", -3e9)], "g string, v double")
    sizes = [r["count"] for r in with_buckets(near.union(far), ["g"], "v").groupBy("_bucket").count().collect()]
    assert sum(sizes) == 20_002 and max(sizes) <= 20


def test_totals_equal_a_plain_count(spark):
    draw = random.Random(4)
    rows = list({(g, draw.choice([draw.random(), draw.randint(-5, 5) * 10.0 ** draw.randint(0, 12)])): draw.randint(1, 9)
                 for g in "ab" for _ in range(150)}.items()) + [
        (("c", 7.0), 2), (("a", float("inf")), 1), (("a", float("-inf")), 3), (("b", 5e-324), 1)]
    freq = spark.createDataFrame([(g, v, n) for (g, v), n in rows], "g string, v double, n long")
    found = running_totals(freq, ["g"], "v", ["n"]).collect()
    assert len(found) == len(rows)
    for r in found:
        before = sum(n for (g, v), n in rows if g == r.g and v < r.v)
        assert (r.n_before, r.n_through) == (before, before + r.n)
