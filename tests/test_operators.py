"""Operators checked against brute-force versions on small made-up rows.

The rows are invented for the tests and include the awkward cases the real
tables have: nulls, NaN, repeated rows, repeated keys, tied scores and
unknown codes written as text.
"""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from cohortkit.functions import recode
from cohortkit.functions.codes import null_unknown
from cohortkit.operators import response, stats
from cohortkit.plans.ingest import bootstrap_draws
from cohortkit.sources.dictionary import parse_code_list
from cohortkit.sources.tables import drop_copies, latest_versions


def test_code_list_literals(spark):
    texts = ["[]", "[-1,9]", "[-1, 0]", "['-1','XX']", "[-1,0]\r", '["a", ""]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_code_list(F.col("t"))).collect()]
    assert got == [[], ["-1", "9"], ["-1", "0"], ["-1", "XX"], ["-1", "0"], ["a"]]


@pytest.mark.parametrize("dtype, values, codes, want", [
    (IntegerType(), [-1, 0, 3, None], ["-1", "0"], [None, None, 3, None]),
    (StringType(), ["-1", "XX", "5", None], ["-1", "XX"], [None, None, "5", None]),
    (DoubleType(), [-1.0, float("nan"), 2.5, None], ["-1"], [None, None, 2.5, None]),
    (IntegerType(), [-1, 7], ["XX", "-1"], [None, 7]),
])
def test_unknown_codes_become_null(spark, dtype, values, codes, want):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype.simpleString()}")
    got = [r[0] for r in df.select(null_unknown("x", dtype, codes)).collect()]
    assert got == want


def test_split_lookups_keep_null_and_unknown(spark):
    df = spark.createDataFrame([(c,) for c in [1, 2, 6, 15, 16, None]], "c int")
    got = df.select(recode.youth_decade(F.col("c")), recode.youth_movement(F.col("c"))).collect()
    assert [tuple(r) for r in got] == [(0, 0), (0, 1), (2, 1), (5, 1), (None, 16), (None, None)]


def test_latest_version_and_copies(spark):
    rows = [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (1, 30, "c"), (2, 5, None), (3, 7, "x"),
            (3, 7, "x")]
    df = spark.createDataFrame(rows, "person_id long, recorded_at long, v string")
    got = sorted(tuple(r) for r in latest_versions(df).collect())
    assert got == [(1, 30, "c"), (2, 5, None), (3, 7, "x")]
    assert drop_copies(df.filter("person_id = 3"), ["person_id"]).count() == 1


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_all_pairs_with_ties(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 6)), int(rng.random() < 0.3)) for _ in range(300)]
    rows += [(None, 1), (2.0, None)]
    df = spark.createDataFrame(rows, "s double, y int")
    got = response.roc_auc(df, "s", "y").first()
    clean = [(s, y) for s, y in rows if s is not None and y is not None]
    assert got["auc"] == pytest.approx(brute_auc(*zip(*clean)), abs=1e-12)
    assert got["pairs"] == sum(y == 1 for _, y in clean) * sum(y != 1 for _, y in clean)


def test_stratified_folds_sizes_and_order(spark):
    rows = [(k, int(k % 7 == 0)) for k in range(1, 238)]
    df = spark.createDataFrame(rows, "person_id long, response int").repartition(5)
    got = {r["person_id"]: r["fold"] for r in
           response.stratified_folds(df, "person_id", "response", 10).collect()}
    for label in (0, 1):
        keys = sorted(k for k, y in rows if y == label)
        n = len(keys)
        sizes = [n // 10 + (1 if i < n % 10 else 0) for i in range(10)]
        want = list(itertools.chain.from_iterable([i] * s for i, s in enumerate(sizes)))
        assert [got[k] for k in keys] == want


def test_holdout_depends_only_on_key(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "person_id")
    a = df.select("person_id", response.holdout_flag(F.col("person_id")).alias("h"))
    b = df.repartition(7).orderBy(F.rand(5)).select(
        "person_id", response.holdout_flag(F.col("person_id")).alias("h"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.filter("h").count() / 5000
    assert abs(share - 0.33) < 0.02


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(0,)] * 90 + [(1,)] * 10, "y int")
    w = {r["y"]: r["weight"] for r in response.class_weights(df, "y").collect()}
    assert w[0] == pytest.approx(100 / (2 * 90))
    assert w[1] == pytest.approx(100 / (2 * 10))


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 40, 500).astype(float)
    rows = [("a", float(v)) for v in values] + [("b", 3.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    freq = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    got = {(r["g"], r["p"]): r["q"] for r in
           stats.exact_quantiles(freq, ["g"], "v", "n", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    for p in [0.0, 0.25, 0.5, 0.9, 1.0]:
        assert got[("a", p)] == pytest.approx(np.quantile(values, p))
        assert got[("b", p)] == 3.0


def test_bootstrap_draws_exact_size_and_reproducible(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "person_id").repartition(4)
    a = bootstrap_draws(df, 0.1, seed=9)
    b = bootstrap_draws(df.repartition(3), 0.1, seed=9)
    rows = sorted(tuple(r) for r in a.collect())
    assert len(rows) == 100
    assert [r[0] for r in rows] == list(range(100))
    assert rows == sorted(tuple(r) for r in b.collect())
    assert all(1 <= r[1] <= 1000 for r in rows)


def brute_bands(rows, bands):
    """Lift table by counting, for each row, the rows with a higher score."""
    rows = [(s, y) for s, y in rows if s is not None and y is not None]
    n, total_pos = len(rows), sum(y for _, y in rows)
    out = {}
    for s, y in rows:
        higher = sum(1 for t, _ in rows if t > s)
        b = min(bands * higher // n, bands - 1) + 1
        cur = out.setdefault(b, [0, 0, s, s])
        cur[0] += 1
        cur[1] += y
        cur[2] = min(cur[2], s)
        cur[3] = max(cur[3], s)
    table, cum = [], 0
    for b in sorted(out):
        persons, resp, lo, hi = out[b]
        cum += resp
        rate = resp / persons
        table.append((b, persons, resp, rate, rate / (total_pos / n), lo, hi, cum / total_pos))
    return table


def test_score_bands_match_counting_with_ties_and_nulls(spark):
    rng = random.Random(5)
    # Made-up scores: few distinct values so that ties cross band edges.
    rows = [(round(rng.random(), 1), int(rng.random() < 0.3)) for _ in range(157)]
    rows += [(None, 1), (0.5, None), (None, None)]
    df = spark.createDataFrame(rows, "score double, response int")
    got = [tuple(r) for r in response.score_bands(df, "score", "response", 10).collect()]
    want = brute_bands(rows, 10)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert np.allclose(g[3:], w[3:])
    assert sum(g[1] for g in got) == 157
