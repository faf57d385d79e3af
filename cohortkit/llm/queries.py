"""The corpus operators over the tables of a data folder, as digests of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.alignment import align_tokenizers
from cohortkit.llm.byte_pairs import decode_ids, encode_texts
from cohortkit.llm.decontamination import find_benchmark_items
from cohortkit.llm.learning import in_part
from cohortkit.llm.licenses import scan_licenses
from cohortkit.llm.main_text import extract_main_text
from cohortkit.llm.manifest import fold, leaf_digest, prove
from cohortkit.llm.neardup import near_duplicates
from cohortkit.llm.packing import pack
from cohortkit.llm.personal_data import KINDS, with_personal_data
from cohortkit.llm.quality_neighbours import score_quality
from cohortkit.llm.quality_rules import apply_rules
from cohortkit.llm.toxicity import score_toxicity
from cohortkit.llm.warc import read_archives, write_archives
from cohortkit.session import work_path
from cohortkit.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, by four-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=4, percent=80)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in the training sequences."""
    return pack(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and their verdict."""
    found = apply_rules(_table(spark, data_dir, "documents").select("doc_id", "text"),
                        with_measures=True)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", failed.alias("base_failed"), "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain, exactly or reworded."""
    return find_benchmark_items(_table(spark, data_dir, "documents"),
                                _table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of the fit."""
    held_out = in_part(F.col("doc_id"), 4, 2)
    scored = score_toxicity(_table(spark, data_dir, "documents"),
                            _table(spark, data_dir, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and notices of every document.

    The score is 1 for a notice, a half for names alone and 0 for neither.
    """
    found = scan_licenses(_table(spark, data_dir, "documents"))
    named = F.filter("matches", lambda m: m["named"])

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(named, lambda m: m["first_word"])).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(F.exists("matches", lambda m: ~m["named"]), 1.0)
        .when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and where it stands."""
    found = with_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                            ",")

    def count(kind):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(places("base_spans"), 256).alias("base_sha256"),
                        places("spans").alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and report what the archives hold when read back."""
    path = work_path(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest",
                                             "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of the labels."""
    held_out = in_part(F.col("doc_id"), 5, 0)
    scored = score_quality(_table(spark, data_dir, "documents"),
                           _table(spark, data_dir, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level tokens of every document, and the text that they decode to."""
    coded = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    return decode_ids(coded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document in the manifest, tried on a copy whose line breaks are lost for half of the ids."""
    def digest(text):
        return leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = _table(spark, data_dir, "documents").select(
        "doc_id", "source", digest(F.col("text")).alias("leaf"),
        F.when(altered, digest(F.translate("text", "\n", ""))).alias("altered"))
    proved = prove(leaves).withColumn("folded_root", fold(F.coalesce("altered", "leaf"), F.col("path")))
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["left"], run["right"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    aligned = align_tokenizers(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
