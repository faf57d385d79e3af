"""Response scores: one per person, keyed by id, and ranking held-out persons."""

import numpy as np
from pyspark.sql import functions as F

from cohortkit.plans import labelled, models


def _auc(scores, labels):
    scores, labels = np.asarray(scores), np.asarray(labels)
    pos, neg = scores[labels == 1], scores[labels == 0]
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_attach_scores_one_score_per_recipient(spark, small_dir):
    got = models.attach_scores(spark, small_dir)
    recipients = spark.read.parquet(f"{small_dir}/mailout_test.parquet").select("person_id")
    r = got.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("person_id").alias("ids"),
                F.count("score").alias("scored"), F.min("score").alias("lo"),
                F.max("score").alias("hi")).first()
    assert r.n == r.ids == r.scored == recipients.distinct().count()
    assert 0.0 <= r.lo <= r.hi <= 1.0
    assert got.select("person_id").exceptAll(recipients.distinct()).count() == 0


def test_boosted_scores_rank_the_holdout(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scores = models.score_response(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/mailout_train.parquet").select(
        "person_id", "response").distinct()
    holdout = labelled.holdout_split(spark, data_dir).filter("holdout")
    rows = scores.join(holdout, "person_id").join(labels, "person_id").collect()
    y = [r.response for r in rows]
    assert sum(y) >= 30
    assert all(r.score is not None and 0.0 <= r.score <= 1.0 for r in rows)
    assert _auc([r.score for r in rows], y) >= 0.6
