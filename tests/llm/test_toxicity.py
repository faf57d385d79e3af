"""The factorization machine on held-out documents, and on odd tables."""

import random

from cohortkit.llm.queries import toxicity_scores
from cohortkit.llm.toxicity import score_toxicity


def auc(pairs):
    good, bad = ([s for s, y in pairs if y == k] for k in (0, 1))
    return sum((b > g) + (b == g) / 2 for b in bad for g in good) / (len(good) * len(bad))


def test_held_out_documents_rank_well(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scores = toxicity_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.filter("held_out").join(labels, "doc_id").select("score", "toxic", "predicted").collect()
    assert auc([(r.score, r.toxic) for r in rows]) > 0.95
    assert sum(r.predicted and not r.toxic for r in rows) < 0.02 * len(rows)


def test_pairs_of_neutral_words_are_learned(spark):
    """Invented texts: each of four words is as common in toxic texts as in others; only their pairs tell."""
    draw = random.Random(3)
    rows = []
    for i in range(4000):
        first, second = draw.choice("ac"), draw.choice("bd")
        line = [f"word{draw.randint(0, 4000)}" for _ in range(12)] + [first * 6, second * 6]
        draw.shuffle(line)
        rows.append((i, " ".join(line), int((first == "a") == (second == "b"))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r.score for r in score_toxicity(docs, docs.filter("doc_id < 3000")).collect()}
    assert auc([(found[i], toxic) for i, _, toxic in rows[3000:]]) > 0.95


def test_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None, 3.0), (None, "", 1.0), (2, "x " * 90000, 0.0), (2, "x", 0.0)],
                                 "doc_id long, text string, score double")
    none = spark.createDataFrame([(5, 1), (6, None), (None, 0)], "doc_id long, toxic int")
    rows = score_toxicity(docs, none).collect()
    assert len(rows) == 4 and all(r.score == 0 and r.predicted == 0 for r in rows)
    one = score_toxicity(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).collect()
    assert len(one) == 4 and all(0 <= r.score <= 1 for r in one)
    assert score_toxicity(docs.limit(0), none).count() == 0
