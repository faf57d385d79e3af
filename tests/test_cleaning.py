"""The cleaning learned on two cohorts is stored, reloaded and applied unchanged."""

import math

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import cleaning, common
from cohortkit.plans.cleaning_model import CleaningModel
from cohortkit.sources.dictionary import FeatureDictionary, FeatureSpec


@pytest.fixture(scope="module")
def learned(spark, small_dir):
    return cleaning.learn(spark, small_dir)


def test_learned_values_clean_later_rows_after_reloading(spark, tmp_path):
    fd = FeatureDictionary([FeatureSpec(1, "person_id", "ordinal"), FeatureSpec(2, "households_active", "numeric"),
                            FeatureSpec(3, "saver_score", "ordinal", ("-1", "9"))])
    fences = spark.createDataFrame([("households_active", math.log(2), math.log(12))], "feature string, lo double, hi double")
    fills = spark.createDataFrame([("households_active", math.log(4)), ("saver_score", 3.0)], "feature string, fill double")
    scaler = spark.createDataFrame([("households_active", 1.0, 0.5, False), ("saver_score", 2.0, 2.0, False)],
                                   "feature string, mean double, std double, constant boolean")
    CleaningModel.of(fd, ["households_active", "saver_score"], fences, fills, scaler).save(f"{tmp_path}/model")
    rows = spark.createDataFrame([(1, 6.0, 5, 1), (2, 998.0, 9, 0), (3, None, None, 0), (4, math.nan, -1, 1)],
                                 "person_id long, households_active double, saver_score int, response int")
    got = CleaningModel.load(f"{tmp_path}/model").transform(rows).collect()
    assert [(r.person_id, r.response) for r in got] == [(1, 1), (2, 0), (3, 0), (4, 1)]
    want = [(math.log(8), 5), (math.log(12), 3), (math.log(4), 3), (math.log(4), 3)]
    assert [(r.households_active, r.saver_score) for r in got] == [
        pytest.approx(((a - 1.0) / 0.5, (b - 2.0) / 2.0)) for a, b in want]


def test_population_is_standardised(spark, learned):
    scaled = spark.read.parquet(learned.scaled_path("population"))
    features = [c for c in scaled.columns if c != "person_id"]
    assert not set(features) & set(learned.drop) and len(features) > 30
    row = scaled.agg(*[F.avg(c).alias(f"a_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features],
                     *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in features]).first()
    for c in features:
        assert abs(row[f"a_{c}"]) < 1e-6 and row[f"n_{c}"] == 0
        assert row[f"s_{c}"] == pytest.approx(1, abs=1e-6) or row[f"s_{c}"] == 0
