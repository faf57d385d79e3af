"""Ingest jobs: the parsed dictionary, typed cohort snapshots and row samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.missing import row_null_count
from ..operators.stats import running_totals
from ..session import work_path
from ..sources.dictionary import read_dictionary
from ..sources.tables import (COHORTS, DICTIONARY, KEY, current_rows, nan_to_null, read_table,
                              table_path)
from . import common


def parse_feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per dictionary feature, in file order, codes as a text list."""
    return read_dictionary(spark, table_path(data_dir, DICTIONARY)).orderBy("position")


def snapshot_size(snap: DataFrame, features: list[str]) -> DataFrame:
    """One row: ``rows_kept``, ``null_cells`` over ``features`` and ``persons``.

    Persons are counted apart: a distinct count beside other sums would keep
    those sums for every person.
    """
    sums = snap.agg(F.count(F.lit(1)).alias("rows_kept"), F.sum(row_null_count(snap, features)).alias("null_cells"))
    return sums.crossJoin(snap.agg(F.count_distinct(KEY).alias("persons")))


def snapshot_cohorts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write one typed snapshot per cohort and report what went in and out.

    Each snapshot holds the cohort's current rows (copies once, the latest
    version per person for the campaign feed), every column with its stored
    type, NaN stored as null and a ``cohort`` column.  The folder is derived
    from the input folder, so a rerun overwrites the same snapshot.  A cohort
    missing a dictionary feature fails the job.
    """
    fd = common.dictionary(spark, data_dir)
    root = root or work_path(spark, "snapshots", stable_key=data_dir)
    out = []
    for name in COHORTS:
        raw = read_table(spark, data_dir, name)
        absent = fd.missing_from(raw.columns)
        if absent:
            raise ValueError(f"{name} lacks dictionary features: {absent}")
        rows_read = raw.count()
        kept = current_rows(nan_to_null(raw), name)
        kept = kept.select(F.lit(name).alias("cohort"), *raw.columns)
        path = f"{root}/{name}"
        kept.write.mode("overwrite").parquet(path)
        snap = spark.read.parquet(path)
        stats = snapshot_size(snap, fd.features).first()
        out.append((name, rows_read, stats["rows_kept"], stats["persons"], len(absent),
                    int(stats["null_cells"] or 0)))
    return spark.createDataFrame(
        out, "cohort string, rows_read bigint, rows_kept bigint, persons bigint, "
             "missing_features bigint, null_cells bigint")


def bootstrap_draws(df: DataFrame, fraction: float = 0.1, seed: int = 2020) -> DataFrame:
    """``(draw_id, person_id)``: floor(fraction * n) draws with replacement.

    Each row gets its position in key order from bucketed running counts (no
    single task orders the table).  Draw ``i`` picks position
    ``floor(u_i * n)`` with ``u_i`` a seeded hash of ``i`` mapped to [0, 1), so
    draws are independent, uniform and reproducible, and the sample has
    exactly the requested size.  Draws meet rows through an equi-join on the
    position.
    """
    spark = df.sparkSession
    n = df.count()
    m = int(fraction * n)
    ones = df.select(KEY).withColumn("_one", F.lit(1))
    buckets = max(1024, n // 1_000_000)
    positioned = running_totals(ones, [], KEY, ["_one"], buckets=buckets).select(
        KEY, F.col("_one_before").cast("long").alias("_pos"))
    scale = float(2 ** 53)
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(2 ** 53)).cast("double") / scale
    draws = spark.range(m).select(F.col("id").alias("draw_id"),
                                  F.floor(u * F.lit(n)).cast("long").alias("_pos"))
    return draws.join(positioned, "_pos").select("draw_id", KEY)


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                seed: int = 2020) -> DataFrame:
    """A tenth of the population rows drawn with replacement, one row per draw."""
    pop = read_table(spark, data_dir, "population").select(KEY)
    return bootstrap_draws(pop, fraction, seed)
