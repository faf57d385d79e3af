"""Neighbour voting on held-out documents, against brute force, and on odd tables."""

import numpy as np

from cohortkit.llm.quality_neighbours import NEIGHBOURS, score_quality, vote
from cohortkit.llm.queries import quality_scores


def test_vote_matches_plain_loops():
    rng = np.random.default_rng(2)
    own, known, label = rng.normal(size=(20, 4)), rng.normal(size=(60, 4)), rng.integers(0, 2, 60)
    for score, x in zip(vote(own, known, label), own, strict=True):
        best = sorted(((float(x @ k), int(y)) for k, y in zip(known, label, strict=True)), reverse=True)
        near = [(max(c, 1e-6), y) for c, y in best[:NEIGHBOURS]]
        assert np.isclose(score, sum(c * y for c, y in near) / sum(c for c, _ in near))


def test_held_out_documents_rank_well(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_scores(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    wrong = sum(r.predicted != r.quality for r in rows)
    assert len(rows) > 500 and wrong < 0.03 * len(rows)


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "x " * 90000), (2, "y")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (9, None)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_quality(docs, labels).collect())
    assert [r.score for r in score_quality(docs, labels.limit(0)).collect()] == [0.0] * 4
    assert score_quality(docs.limit(0), labels).count() == 0
