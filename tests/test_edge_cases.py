"""Small inputs with results worked out by hand."""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from cohortkit.operators import classify, fitted, response
from cohortkit.plans.cells import normalise_branch
from cohortkit.sources.dictionary import parse_dictionary
from cohortkit.streaming.feed import merge_day_counts


def test_branch_length_is_measured_before_upper_case(spark):
    # Made-up branch names; a sharp s doubles in upper case.
    rows = [(" " + "ß" * 40 + "\t",), ("x" * 64,), ("x" * 65,), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "b string").select(normalise_branch(F.col("b"))).collect()]
    assert got == ["SS" * 40, "X" * 64, "INVALID", None]


def test_dictionary_texts_lose_all_white_space_around_them(spark):
    raw = spark.createDataFrame([(1, "\tage_group \r", " ordinal\t", "[-1, 0]\r")],
                                "position int, feature string, level string, unknown_codes string")
    assert tuple(parse_dictionary(raw).first()) == (1, "age_group", "ordinal", ["-1", "0"], 2)


def test_a_feature_without_values_has_a_box_row(spark):
    df = spark.createDataFrame([("p", 1.0, None), ("p", 3.0, None), ("c", None, 2.0)],
                               "cohort string, a double, b double")
    got = {(r.cohort, r.feature): (r.median, r.n_outliers)
           for r in fitted.box_stats(df, ["a", "b"], "cohort").collect()}
    assert got == {("p", "a"): (2.0, 0), ("p", "b"): (None, 0), ("c", "a"): (None, 0), ("c", "b"): (2.0, 0)}


def test_late_records_and_days_are_exact_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [(1, "2020-03-01T23:30:00Z", "2020-03-03T23:30:00.5Z"), (2, "2020-03-01T00:10:00Z", "2020-03-03T00:10:00Z")]
    first = spark.createDataFrame(rows, "person_id long, a string, b string").select(
        "person_id", F.col("a").cast("timestamp").alias("recorded_at"), F.col("b").cast("timestamp").alias("received_at"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [tuple(r) for r in merge_day_counts(None, first).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [(dt.date(2020, 3, 1), 2, 1, 48 * 3600)]


def test_a_fold_of_one_class_is_left_out_of_the_mean(spark):
    rows = [(i, float(i % 2), i % 2, 0 if i < 8 else 1) for i in range(16)] + [(99, 0.0, 0, 2)]
    data = spark.createDataFrame(rows, "id int, x double, response int, fold int")
    data = data.withColumn("features", array_to_vector(F.array("x"))).persist()
    mean, _ = classify.cross_validate(classify.logistic("response", 16), data, "response", "fold", 3)
    assert mean == [1.0]


def test_auc_without_any_score_is_one_null_row(spark):
    rows = spark.createDataFrame([(None, 1), (None, 0)], "score double, response int")
    assert [tuple(r) for r in response.roc_auc(rows, "score", "response").collect()] == [(0, None)]
