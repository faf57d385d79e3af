"""Campaign drift and outcome on small inputs with results worked out by hand."""

import pytest

from cohortkit.plans.campaign import _distances, judge_scores


def test_distances_of_numbers_and_texts(spark):
    train, test = "mailout_train", "mailout_test"
    rows = [(train, "x", 1.0, 3), (train, "x", 2.0, 1), (test, "x", 2.0, 2), (test, "x", 3.0, 2), (train, "x", None, 5),
            (train, "only", 1.0, 1)]
    counts = spark.createDataFrame(rows, "cohort string, feature string, value double, n long")
    assert dict(map(tuple, _distances(counts, ordered=True).collect())) == {"x": 0.75, "only": None}
    rows = [(train, "t", "a", 1), (train, "t", "b", 1), (test, "t", "b", 1), (test, "t", "B", 3)]
    counts = spark.createDataFrame(rows, "cohort string, feature string, value string, n long")
    assert dict(map(tuple, _distances(counts, ordered=False).collect())) == {"t": 0.75}


def test_outcome_counts_each_responder_once_and_ignores_strangers(spark):
    scores = spark.createDataFrame([(1, 0.9), (2, 0.5), (3, 0.5), (4, 0.1)], "person_id long, score double")
    replies = spark.createDataFrame([(1,), (1,), (3,), (None,), (77,)], "person_id long")
    got = judge_scores(scores, replies).first()
    assert (got.recipients, got.responders, got.response_rate) == (4, 2, 50.0)
    assert got.auc == pytest.approx(3.5 / 4)
    nobody = judge_scores(scores, replies.limit(0)).first()
    assert (nobody.responders, nobody.response_rate, nobody.auc) == (0, 0.0, None)
