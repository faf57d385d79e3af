"""Campaign jobs around the response model: drift before scoring, outcome after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import recode
from ..operators import missing, profile, response
from ..operators.classify import SCORE
from ..operators.stats import running_totals
from ..session import work_path
from ..sources.tables import CELL, KEY, LABEL, VERSION, read_table
from . import common, models

TIMES = ("inserted_at",)


def _distances(counts: DataFrame, ordered: bool) -> DataFrame:
    """Distance of two tables' value shares per feature, from counts per value."""
    def of(name: str):
        return F.coalesce(F.sum(F.when(F.col("cohort") == name, F.col("n"))), F.lit(0))

    both = counts.filter(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        of(models.LABELLED).alias("a"), of(models.CAMPAIGN).alias("b"))
    totals = both.groupBy("feature").agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    if ordered:
        both = running_totals(both, ["feature"], "value", ["a", "b"]).select(
            "feature", F.col("a_through").alias("a"), F.col("b_through").alias("b"))
    gap = F.abs(F.col("a") / F.nullif(F.col("all_a"), F.lit(0))
                - F.col("b") / F.nullif(F.col("all_b"), F.lit(0)))
    joined = both.join(F.broadcast(totals), "feature")  # one row per feature
    return joined.groupBy("feature").agg((F.max(gap) if ordered else F.sum(gap) / 2).alias("distance"))


def campaign_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a campaign's recipients differ from the persons the model learned from.

    Per feature: null rates of both tables and a distance between 0 and 1 of their
    values. Numbers and times are compared by their cumulative shares (the largest
    difference), texts by half the sum of share differences.
    """
    fd = common.dictionary(spark, data_dir)
    names = [f for f in fd.features if f not in (KEY, CELL)]
    df = common.cohorts(spark, data_dir, [models.LABELLED, models.CAMPAIGN], names, fd=fd)
    numeric, text = profile.split_by_type(df, names)
    times = [f for f in TIMES if f in text]
    start = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    dated = df.select("cohort", *numeric, *[
        F.timestamp_diff("SECOND", start, recode.parse_timestamp(F.col(f))).cast("double").alias(f)
        for f in times])
    texts = [f for f in text if f not in times]
    distances = _distances(profile.value_counts(dated, [*numeric, *times]), ordered=True)
    if texts:
        distances = distances.unionByName(_distances(
            profile.value_counts(df.select("cohort", *texts), texts, as_text=True), ordered=False))
    rates = missing.column_null_rates(df, names).groupBy("feature").agg(*[
        F.max(F.when(F.col("cohort") == name, F.col("null_rate"))).alias(alias)
        for name, alias in ((models.LABELLED, "train_null_rate"), (models.CAMPAIGN, "test_null_rate"))])
    return rates.join(distances, "feature", "left")


def judge_scores(scores: DataFrame, replies: DataFrame) -> DataFrame:
    """One row: recipients, responders, response rate in percent and ROC AUC of the scores.

    A recipient responds if any reply names them; other replies are ignored.
    """
    who = replies.filter(F.col(KEY).isNotNull()).select(KEY).distinct().withColumn("replied", F.lit(1))
    judged = scores.join(who, KEY, "left").withColumn("replied", F.coalesce("replied", F.lit(0)))
    auc = response.roc_auc(judged, SCORE, "replied").first()["auc"]
    responders = F.sum("replied")
    return judged.agg(
        F.count("*").alias("recipients"), F.coalesce(responders, F.lit(0)).cast("long").alias("responders"),
        (F.lit(100.0) * responders / F.nullif(F.count("*"), F.lit(0))).alias("response_rate"),
        F.lit(auc).cast("double").alias("auc"))


def campaign_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the campaign's exported scores by the replies that came in."""
    return judge_scores(models.campaign_ranking(spark, data_dir),
                        read_table(spark, data_dir, "mailout_replies"))


def label_records(records: DataFrame, replies: DataFrame) -> DataFrame:
    """One row per recipient: the record as it stood before the first reply, and whether one came.

    ``records`` holds versions (person_id, recorded_at, attributes), of which
    copies are equal; ``replies`` has person_id and replied_at.  The version is
    the latest one up to the reply, or the earliest if all came after it, or
    without a reply the latest.  Versions are chosen by their times alone, so
    only the chosen rows are joined whole.
    """
    first = replies.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("replied_at").alias("replied_at"))
    version = F.col(VERSION)
    chosen = records.select(KEY, VERSION).join(first, KEY, "left").groupBy(KEY, "replied_at").agg(
        F.when(F.col("replied_at").isNull(), F.max(version)).otherwise(
            F.coalesce(F.max(F.when(version <= F.col("replied_at"), version)), F.min(version))).alias(VERSION))
    responded = F.col("replied_at").isNotNull().cast("int").alias(LABEL)
    return chosen.join(records.distinct(), [KEY, VERSION]).select(
        KEY, responded, "replied_at", VERSION, *[c for c in records.columns if c not in (KEY, VERSION)])


def label_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training records of the finished campaign, written whole with every dictionary feature."""
    fd = common.dictionary(spark, data_dir)
    records = read_table(spark, data_dir, models.CAMPAIGN).select(
        KEY, VERSION, *[f for f in fd.features if f != KEY])
    path = work_path(spark, "labelled-campaign")
    label_records(records, read_table(spark, data_dir, "mailout_replies")).write.parquet(path)
    return spark.read.parquet(path).select(KEY, LABEL, "replied_at", VERSION, "saver_score", "life_phase")
