"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of the tables, and returns the documents it keeps, with the same columns; the
last stage returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.decontamination import find_benchmark_items
from cohortkit.llm.neardup import near_duplicates
from cohortkit.llm.packing import pack
from cohortkit.llm.personal_data import with_personal_data
from cohortkit.llm.quality_rules import apply_rules
from cohortkit.llm.store import saved
from cohortkit.sources.tables import table_path


def _named(docs: DataFrame) -> DataFrame:
    """Rows with an id that is never null and stands for one text.

    Where there is no id, or it repeats with another text, one is made of id and text.
    """
    code = F.xxhash64("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct("*").alias("row"))
    shared = rows.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min(code).alias("first"), F.max(code).alias("last")).filter("first < last").select("doc_id", "first")
    made = F.lit(1 << 62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62))
    return rows.join(saved(shared, "shared-ids"), "doc_id", "left").select(
        F.when(F.col("doc_id").isNull() | (code != F.col("first")), made).otherwise(F.col("doc_id")).alias("doc_id"),
        "text", "row")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects, null and empty texts among them."""
    return apply_rules(docs.select("text", F.struct("*").alias("row"))).filter("kept").select("row.*")


def keep_one_of_each_kind(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates.

    Rows that repeat an id and its text count as one document; a row without an id goes before one with.
    """
    rows = _named(docs)
    first = near_duplicates(rows).filter("kept").select("doc_id").distinct()
    return rows.join(saved(first, "kept-documents"), "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, exactly or reworded."""
    rows = _named(docs)
    found = find_benchmark_items(rows, spark.read.parquet(table_path(data_dir, "benchmark")))
    leaks = saved(found.select("doc_id").distinct(), "leaks")
    return rows.join(leaks, "doc_id", "left_anti").select("row.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of data in place of personal data, and count characters anew."""
    masked = with_personal_data(docs, mask=True)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        masked = masked.withColumn("n_chars", F.length("text").cast(kind))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place all tokens in training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_kind),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
