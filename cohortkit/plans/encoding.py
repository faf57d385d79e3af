"""Encoding jobs: recodes of text codes, compound-code splits, dates and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import recode
from ..operators import encode
from ..sources.tables import KEY, load_cohort
from . import common

# Rules for the mixed-level features of the dictionary.
MIXED_RULES = {
    "youth_code": encode.YOUTH_RULE,
    "wealth_stage": encode.DIGITS_RULE,
    "life_phase": encode.LIFE_RULE,
}
# Mixed features holding an insertion timestamp, and the prefix of their parts.
MIXED_DATES = {"inserted_at": "inserted"}


def map_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region flag as a number: exactly 'W' is 1, exactly 'O' is 0, else null."""
    df = load_cohort(spark, data_dir, "population", ["region_flag"])
    return df.select(KEY, recode.region_to_number(F.col("region_flag")).alias("region_flag_num"))


def token_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded text columns as doubles, placeholders and unknown codes null."""
    df = common.cohort(spark, data_dir, "population", ["wealth_group", "wealth_stage"])
    return df.select(KEY,
                     recode.text_to_number(F.col("wealth_group")).alias("wealth_group_num"),
                     recode.text_to_number(F.col("wealth_stage")).alias("wealth_stage_num"))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lifestyle category replaced by its 0-based rank by population frequency."""
    df = load_cohort(spark, data_dir, "population", ["lifestyle_code"])
    out = encode.frequency_encode(df, "lifestyle_code", "lifestyle_rank")
    return out.select(KEY, "lifestyle_rank")


def log_scale(spark: SparkSession, data_dir: str, offset: float = 2.0) -> DataFrame:
    """``ln(households_active + offset)``, null where undefined."""
    df = load_cohort(spark, data_dir, "population", ["households_active"])
    return df.select(KEY, recode.log_offset(F.col("households_active"), offset)
                     .alias("households_log"))


def split_youth_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Youth-decade code split into decade and movement."""
    df = common.cohort(spark, data_dir, "population", ["youth_code"])
    return encode.split_mixed(df, {"youth_code": encode.YOUTH_RULE})


def split_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-digit wealth and life-stage code split into tens and units."""
    df = common.cohort(spark, data_dir, "population", ["wealth_stage"])
    return encode.split_mixed(df, {"wealth_stage": encode.DIGITS_RULE})


def split_life_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse life-phase code split into family type, age and income."""
    df = common.cohort(spark, data_dir, "population", ["life_phase"])
    return encode.split_mixed(df, {"life_phase": encode.LIFE_RULE})


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insertion timestamp parsed, with its calendar year and month."""
    df = load_cohort(spark, data_dir, "population", ["inserted_at"])
    ts = recode.parse_timestamp(F.col("inserted_at"))
    return df.select(KEY, ts.alias("inserted_ts"), F.year(ts).alias("inserted_year"),
                     F.month(ts).alias("inserted_month"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day, quarter, month length, period boundary flags and season of insertion."""
    df = load_cohort(spark, data_dir, "population", ["inserted_at"])
    parts = recode.calendar_parts(recode.parse_timestamp(F.col("inserted_at")))
    return df.select(KEY, *[c.cast("int").alias(name) for name, c in parts.items()])


def check_mixed_rules(fd) -> None:
    """Every mixed-level dictionary feature must have a split rule."""
    known = set(MIXED_RULES) | set(MIXED_DATES)
    missing = [f for f in fd.of_kind("mixed") if f not in known]
    if missing:
        raise ValueError(f"mixed features without a split rule: {missing}")


def split_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All mixed features replaced by their parts in one projection."""
    fd = common.dictionary(spark, data_dir)
    check_mixed_rules(fd)
    sources = [f for f in fd.of_kind("mixed")]
    df = common.cohort(spark, data_dir, "population", sources, fd=fd)
    return encode.split_mixed(df, {k: v for k, v in MIXED_RULES.items() if k in sources},
                              {k: v for k, v in MIXED_DATES.items() if k in sources})
