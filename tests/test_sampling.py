"""Holdout split and bootstrap sample against their stated properties."""

from pyspark.sql import functions as F

from cohortkit.plans import ingest, labelled


def test_holdout_is_a_third_of_distinct_persons(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    split = labelled.holdout_split(spark, data_dir)
    persons = spark.read.parquet(f"{data_dir}/mailout_train.parquet").select("person_id").distinct()
    r = split.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("person_id").alias("ids"),
                  F.avg(F.col("holdout").cast("double")).alias("share")).first()
    assert r.n == r.ids == persons.count() >= 1000
    assert abs(r.share - 0.33) <= 0.02
    again = labelled.holdout_split(spark, data_dir)
    assert split.exceptAll(again).count() == 0


def test_sample_has_exact_size_and_keeps_cell_shares(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    pop = spark.read.parquet(f"{data_dir}/population.parquet").select("person_id", "cell_id")
    n = pop.count()
    sample = ingest.sample_rows(spark, data_dir)
    m = sample.count()
    assert m == n // 10
    ids = sample.agg(F.min("draw_id"), F.max("draw_id"), F.countDistinct("draw_id")).first()
    assert tuple(ids) == (0, m - 1, m)
    top = pop.groupBy("cell_id").count().orderBy(F.desc("count"), "cell_id").first()
    drawn = sample.join(pop, "person_id").filter(F.col("cell_id") == top.cell_id).count()
    assert abs(drawn / m - top["count"] / n) <= 0.02
    assert sample.exceptAll(ingest.sample_rows(spark, data_dir)).count() == 0
