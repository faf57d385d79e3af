"""The campaign record feed and the streaming jobs over it.

Records arrive as Parquet files in a feed folder, in arrival (``received_at``)
order.  A person may be delivered several times: corrected versions carry a
later ``recorded_at``, redeliveries repeat a (person, ``recorded_at``) pair,
and some versions arrive days after they were recorded.  No watermark is used
because late versions must never be dropped; instead the jobs keep their
memory of seen pairs in tables (see ``tables``), which grow with the distinct
records, not with the redeliveries.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.codes import null_unknowns
from ..operators.classify import SCORE, with_score
from ..sources.dictionary import FeatureDictionary
from ..sources.tables import ARRIVAL, KEY, VERSION, latest_versions, nan_to_null
from .tables import SeenKeys, VersionedTable

LATE_AFTER_S = 48 * 3600


def read_feed(spark: SparkSession, feed_dir: str, schema: StructType,
              files_per_batch: int | None = 1) -> DataFrame:
    """The feed folder as a stream, a bounded number of files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


def _run(stream: DataFrame, checkpoint: str, batch_fn, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- latest version per person -------------------------------------------------

def merge_latest(current: DataFrame | None, batch: DataFrame, new_pairs: DataFrame
                 ) -> DataFrame:
    """Merge one batch into the current table.

    The batch's latest row per person replaces the stored row only when its
    ``recorded_at`` is greater; ``versions`` grows by the person's pairs that
    no earlier batch delivered.  Every other column of the chosen row is kept
    as delivered.
    """
    latest = latest_versions(batch)
    cols = latest.columns
    inc = new_pairs.groupBy(KEY).agg(F.count(F.lit(1)).alias("_new"))
    b = latest.select(KEY, F.struct(*cols).alias("_b")).join(inc.hint("merge"), KEY, "left")
    if current is None:
        return b.select("_b.*", F.coalesce("_new", F.lit(0)).cast("long").alias("versions"))
    c = current.select(KEY, F.struct(*cols).alias("_c"), F.col("versions").alias("_v"))
    j = c.join(b, KEY, "full")
    newer = F.col("_c").isNull() | (F.col(f"_b.{VERSION}") > F.col(f"_c.{VERSION}"))
    chosen = F.when(F.col("_b").isNotNull() & newer, F.col("_b")).otherwise(F.col("_c"))
    versions = F.coalesce("_v", F.lit(0)) + F.coalesce("_new", F.lit(0))
    return j.select(chosen.alias("_row"), versions.cast("long").alias("versions")).select(
        "_row.*", "versions")


def upsert_latest(stream: DataFrame, table_root: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep a current table with each person's latest version, per micro-batch."""
    spark = stream.sparkSession
    table = VersionedTable(spark, f"{table_root}/current")
    seen = SeenKeys(spark, f"{table_root}/pairs", [KEY, VERSION])

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        pairs = seen.new_in(batch.select(KEY, VERSION).distinct(), batch_id)
        seen.record(pairs, batch_id)
        pairs = seen.spark.read.parquet(f"{seen.root}/batch_id={batch_id}")
        table.commit(batch_id, merge_latest(table.read(before=batch_id), batch, pairs))

    return _run(stream, checkpoint, batch_fn, available_now)


def current_table(spark: SparkSession, table_root: str) -> DataFrame:
    return VersionedTable(spark, f"{table_root}/current").read()


# -- arrivals per capture day ---------------------------------------------------

def merge_day_counts(current: DataFrame | None, first: DataFrame) -> DataFrame:
    """Add one batch's first deliveries to the per-day counts."""
    micros = F.unix_micros(ARRIVAL) - F.unix_micros(VERSION)
    # Days since the epoch of the instant itself, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros(VERSION) / F.lit(86_400_000_000)).cast("int"))
    per_day = first.select(day.alias("day"), micros.alias("_us"),
                           F.floor(micros / F.lit(1_000_000)).cast("long").alias("_d"))
    batch = per_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_us") > LATE_AFTER_S * 1_000_000, 1)).alias("late"),
        F.max("_d").alias("max_delay_s"))
    if current is None:
        return batch
    j = current.alias("c").join(batch.alias("b"), "day", "full")
    return j.select(
        "day",
        (F.coalesce("c.records", F.lit(0)) + F.coalesce("b.records", F.lit(0))).alias("records"),
        (F.coalesce("c.late", F.lit(0)) + F.coalesce("b.late", F.lit(0))).alias("late"),
        F.greatest("c.max_delay_s", "b.max_delay_s").alias("max_delay_s"))


def count_arrivals(stream: DataFrame, table_root: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Count distinct records per capture day; redeliveries count once.

    A pair's first delivery is its earliest ``received_at`` in the first batch
    that holds it; pairs seen by earlier batches are skipped.
    """
    spark = stream.sparkSession
    table = VersionedTable(spark, f"{table_root}/days")
    seen = SeenKeys(spark, f"{table_root}/pairs", [KEY, VERSION])

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy(KEY, VERSION).agg(F.min(ARRIVAL).alias(ARRIVAL))
        first = seen.new_in(first, batch_id)
        seen.record(first, batch_id)
        recorded = seen.spark.read.parquet(f"{seen.root}/batch_id={batch_id}")
        first = first.join(recorded.hint("merge"), [KEY, VERSION], "left_semi")
        table.commit(batch_id, merge_day_counts(table.read(before=batch_id), first))

    return _run(stream, checkpoint, batch_fn, available_now)


def day_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return VersionedTable(spark, f"{table_root}/days").read()


# -- scoring ----------------------------------------------------------------------

def score_records(stream: DataFrame, model_path: str, results_dir: str, checkpoint: str,
                  dictionary: FeatureDictionary | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Append ``(person_id, recorded_at, score)`` for every arriving record.

    The stored pipeline's stages are row-wise (imputation with stored modes,
    assembly, scaling, trees), so it scores a stream directly; the Parquet
    sink with a checkpoint writes each batch exactly once.  With ``dictionary``
    each feature's unknown codes become null first, as when the model was fitted.
    """
    model = PipelineModel.load(model_path)
    records = nan_to_null(stream)
    if dictionary is not None:
        records = null_unknowns(records, dictionary)
    scored = with_score(model.transform(records)).select(KEY, VERSION, SCORE)
    writer = (scored.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(results_dir)
