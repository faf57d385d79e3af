"""How often the jobs read their rows, and in how many parts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators import classify, fitted, profile
from cohortkit.streaming.tables import SeenKeys


@pytest.fixture
def watched(spark):
    """Rows that count how often they are computed."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def read(x):
        seen.add(1)
        return None if x % 5 == 0 else float(x % 7)

    return spark.range(40).select(F.lit("a").alias("cohort"), read.asNondeterministic()("id").alias("x")), seen


@pytest.mark.parametrize("job", [fitted.fit_medians, fitted.fit_fences, fitted.box_stats, profile.profile,
                                 fitted.fit_filled_scaler])
def test_values_are_counted_in_one_pass(watched, job):
    df, seen = watched
    found = job(df, ["x"])
    for table in found if isinstance(found, tuple) else [found]:
        assert table.count() == 1
    rows_of_groups = 40 if job is fitted.box_stats else 0  # it lists the groups, too
    assert seen.value <= 40 + rows_of_groups


def test_scaler_of_filled_rows_equals_two_separate_fits(spark):
    rows = [(1.0, 5.0, None), (2.0, 5.0, None), (None, None, None), (7.0, 5.0, None), (2.5, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    medians, scaler = fitted.fit_filled_scaler(df, ["a", "b", "c"])
    fills = {r.feature: r.fill for r in fitted.fit_medians(df, ["a", "b", "c"]).collect()}
    assert {r.feature: r.fill for r in medians.collect()} == fills
    got = {r.feature: r for r in scaler.collect()}
    for want in fitted.fit_scaler(fitted.fill_nulls(df, medians), ["a", "b"]).collect():
        assert np.allclose([got[want.feature].mean, got[want.feature].std], [want.mean, want.std])
        assert got[want.feature].constant == want.constant


def test_few_rows_to_fit_on_are_gathered_in_few_parts(spark):
    scattered = spark.range(500).repartition(200)
    rows = classify.gathered(scattered)
    assert rows.count() == 500
    assert rows.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    rows.unpersist()


def test_seen_keys_are_not_broadcast(spark, tmp_path):
    seen = SeenKeys(spark, str(tmp_path / "pairs"), ["id"])
    seen.record(spark.range(5), 0)
    new = seen.new_in(spark.range(8), 1)
    assert sorted(r.id for r in new.collect()) == [5, 6, 7]
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
