"""The cleaning job: learn a drop list on population and customers, clean both,
and apply the saved list to other cohorts.

Learning runs these stages on the two cohorts stacked with a ``cohort``
column, unknown codes nulled:

1. drop persons with more than a quarter of features null;
2. flag features whose rounded null rate exceeds 0.6 in both cohorts;
3. flag the fine member of each coarse/fine pair of features;
4. recode text codes, split the mixed features into parts and take the
   logarithm of skewed counts;
5. flag features with more than 40 distinct values (null counted) in either
   cohort, and features still stored as text;
6. clip numeric-level features to the population's fences, then flag a
   feature when an earlier one correlates with it above 0.85 in both cohorts;
7. impute (median for numeric level, mode otherwise) and standardise, both
   fitted on the population, store these steps as a model, and write the
   tables that it makes and the sorted drop list.

Other cohorts are cleaned by the stored model, with the values learned here.
Rows are counted while they pass on to storage, not in passes of their own.

The nulled, row-filtered input is written once below the checkpoint root and
read back, so later stages restart from storage rather than from the raw
tables after a lost executor.  Every flag is a distributed aggregation whose
result is one row per feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import null_unknowns
from ..operators import fitted, missing, profile as prof, selection
from ..operators.correlation import abs_correlation_pairs, collinear_flags
from ..session import work_path
from ..sources.dictionary import FeatureDictionary
from ..sources.tables import KEY, LABEL
from . import common
from .cleaning_model import LOG_SCALED, CleaningModel, encoded
from .encoding import MIXED_DATES, MIXED_RULES

PROFILED = ("population", "customer_base")
BASE = "population"
RECODED = ("region_flag", "wealth_group")


@dataclass
class Learned:
    """What learning produced: decisions, stage sizes and where outputs went."""
    root: str
    drop: dict[str, str] = field(default_factory=dict)       # feature -> stage that dropped it
    actions: dict[str, str] = field(default_factory=dict)    # feature -> last action
    counts: list[tuple] = field(default_factory=list)        # (step, stage, cohort, rows, cols)
    order: list[str] = field(default_factory=list)           # features in dictionary order

    def act(self, names, action: str) -> None:
        for n in names:
            if n not in self.order:
                self.order.append(n)
            self.actions[n] = action

    def flag(self, names, stage: str) -> None:
        for n in names:
            if n not in self.drop:
                self.drop[n] = stage
        self.act(names, f"dropped: {stage}")

    @property
    def drop_list_path(self) -> str:
        return f"{self.root}/drop_list"

    def scaled_path(self, cohort: str) -> str:
        return f"{self.root}/scaled/{cohort}"


    @property
    def model_path(self) -> str:
        return f"{self.root}/model"

    def count(self, stage: str, rows: dict[str, int], columns: int) -> None:
        step = len({c[1] for c in self.counts})
        self.counts += [(step, stage, cohort, rows[cohort], columns) for cohort in PROFILED]


def _watched(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """The same rows, counted by cohort when they are next written."""
    seen = Observation(name)
    return df.observe(seen, *[F.count_if(F.col("cohort") == c).alias(c) for c in PROFILED]), seen


def _features(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("cohort", LABEL)]


def _wide_by_cohort(long: DataFrame, value: str) -> dict[str, dict[str, float]]:
    """``{cohort: {feature: value}}`` from a per-(cohort, feature) table."""
    out: dict[str, dict[str, float]] = {}
    for r in long.collect():
        out.setdefault(r["cohort"], {})[r["feature"]] = r[value]
    return out


def learn(spark: SparkSession, data_dir: str, row_threshold: float = 0.25,
          missing_threshold: float = 0.6, cardinality_limit: int = 40,
          corr_threshold: float = 0.85) -> Learned:
    """Run the learning stages and write the scaled cohorts and the drop list."""
    fd = common.dictionary(spark, data_dir)
    learned = Learned(work_path(spark, "prepared"))
    learned.act(fd.features, "kept")
    both = common.cohorts(spark, data_dir, PROFILED, fd.features, nulled=False, fd=fd)
    both, loaded = _watched(both, "loaded")
    both = null_unknowns(both, fd)
    learned.act([f for f in fd.features if fd.codes(f)], "unknown codes nulled")

    kept, left = _watched(missing.kept_rows(both, fd.features, row_threshold), "kept")
    path = f"{learned.root}/kept"
    kept.write.mode("overwrite").parquet(path)
    kept = spark.read.parquet(path)
    rows = left.get
    learned.count("loaded", loaded.get, len(fd.features))
    learned.count("sparse rows dropped", rows, len(fd.features))

    rates = missing.column_null_rates(kept, [f for f in fd.features if f != KEY])
    by = _wide_by_cohort(rates, "null_rate")
    high = [f for f in fd.features if f != KEY and all(
        round(by.get(c, {}).get(f) or 0.0, 3) > missing_threshold for c in PROFILED)]
    learned.flag(high, "high missing")
    fine = [f for f, _ in selection.pair_by_stem(fd.features) if f not in learned.drop]
    learned.flag(fine, "redundant")
    cur = kept.drop(*[f for f in learned.drop if f != KEY])
    learned.count("sparse columns dropped", rows, len(_features(cur)))

    cur = encoded(cur)
    learned.act([c for c in RECODED if c in cur.columns], "recoded to number")
    learned.act([c for c in LOG_SCALED if c in cur.columns], "log scaled")
    split = [f for f in list(MIXED_RULES) + list(MIXED_DATES) if f in fd and f not in learned.drop]
    learned.act(split, "split into parts")
    learned.act([c for c in cur.columns if c not in fd and c != "cohort"], "derived by split")

    feats = [c for c in _features(cur) if c != KEY]
    vc = prof.value_counts(cur, feats, as_text=True)
    nd = vc.groupBy("cohort", "feature").agg(
        (F.count("value") + F.max(F.col("value").isNull().cast("int"))).alias("n_distinct"))
    nd_by = _wide_by_cohort(nd, "n_distinct")
    wide = [f for f in feats if any((nd_by.get(c, {}).get(f) or 0) > cardinality_limit
                                    for c in PROFILED)]
    # The key is unique per person, so its distinct count is the row count.
    if any(n > cardinality_limit for n in rows.values()):
        wide = [KEY] + wide
    learned.flag(wide, "high cardinality")
    learned.flag(selection.text_columns(cur, exclude=("cohort",)), "text")
    cur = cur.drop(*[f for f in learned.drop if f in cur.columns and f != KEY])
    learned.count("wide and text columns dropped", rows, len(_features(cur)))

    numeric = [f for f in fd.of_kind("numeric") if f in cur.columns and f != KEY]
    cur = common.as_doubles(cur, numeric)
    fences = fitted.fit_fences(cur.filter(F.col("cohort") == BASE), numeric)
    cur = fitted.clip(cur, fences)
    learned.act(numeric, "clipped to fences")
    feats = [c for c in _features(cur) if c != KEY]
    flags = {}
    for c in PROFILED:
        part = cur.filter(F.col("cohort") == c)
        fl = collinear_flags(abs_correlation_pairs(part, feats), feats, corr_threshold)
        flags[c] = {r["feature"] for r in fl.filter("flagged").collect()}
    learned.flag([f for f in feats if all(f in flags[c] for c in PROFILED)], "collinear")
    cur = cur.drop(*[f for f in learned.drop if f in cur.columns and f != KEY])
    learned.count("collinear columns dropped", rows, len(_features(cur)))

    feats = [c for c in _features(cur) if c != KEY]
    base = cur.filter(F.col("cohort") == BASE)
    num = [f for f in feats if f in numeric]
    other = [f for f in feats if f not in numeric]
    fills = fitted.fit_medians(base, num).unionByName(
        fitted.fit_modes(base, other).select("feature", F.col("fill").cast("double")))
    filled = fitted.fill_nulls(common.as_doubles(base, feats), fills)
    model = CleaningModel.of(fd, feats, fences, fills, fitted.fit_scaler(filled, feats))
    model.write().overwrite().save(learned.model_path)
    learned.act(feats, "imputed and scaled")
    for c in PROFILED:
        model.transform(kept.filter(F.col("cohort") == c).drop("cohort")).write.mode("overwrite").parquet(
            learned.scaled_path(c))
    drop_list = spark.createDataFrame([(f,) for f in sorted(learned.drop)], "feature string")
    drop_list.coalesce(1).write.mode("overwrite").option("header", True).csv(
        learned.drop_list_path)
    return learned


def prepare_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the drop list, clean population and customers, write both scaled
    tables and the sorted list; returns the list with the stage behind each entry."""
    learned = learn(spark, data_dir)
    listed = spark.read.option("header", True).csv(learned.drop_list_path)
    reasons = spark.createDataFrame(sorted(learned.drop.items()), "feature string, stage string")
    return listed.join(reasons, "feature", "left").orderBy("feature")


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature (derived ones last) with whether it was dropped and its last action."""
    learned = learn(spark, data_dir)
    rows = [(i + 1, f, f in learned.drop, learned.drop.get(f), learned.actions.get(f))
            for i, f in enumerate(learned.order)]
    return spark.createDataFrame(
        rows, "position int, feature string, dropped boolean, stage string, last_action string")


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and feature columns of each cohort after each stage of learning."""
    learned = learn(spark, data_dir)
    return spark.createDataFrame(
        learned.counts, "step int, stage string, cohort string, rows bigint, columns int")


def read_drop_list(spark: SparkSession, path: str) -> list[str]:
    """The saved drop list: one feature per line under a ``feature`` header."""
    return [r["feature"] for r in spark.read.option("header", True).csv(path).collect()]


def clean(df: DataFrame, model: CleaningModel, fd: FeatureDictionary, drop: list[str],
          clean_rows: bool = True, row_threshold: float = 0.25) -> DataFrame:
    """Clean one cohort with a stored model and drop list.

    With ``clean_rows``, persons with too many nulls go first; the listed
    features and the key don't count.
    """
    if clean_rows:
        counted = [c for c in df.columns if c in fd and c != KEY and c not in drop]
        df = missing.kept_rows(null_unknowns(df, fd), counted, row_threshold)
    return model.transform(df)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both campaign cohorts cleaned by the model learned on population and
    customers, read back from storage: labelled rows lose sparse persons, every
    campaign recipient (latest version) is kept."""
    fd = common.dictionary(spark, data_dir)
    learned = learn(spark, data_dir)
    drop = read_drop_list(spark, learned.drop_list_path)
    train = common.cohort(spark, data_dir, "mailout_train", fd.features + [LABEL],
                          nulled=False, fd=fd)
    test = common.cohort(spark, data_dir, "mailout_test", fd.features, nulled=False, fd=fd)
    model = CleaningModel.load(learned.model_path)
    a = clean(train, model, fd, drop, clean_rows=True)
    b = clean(test, model, fd, drop, clean_rows=False)
    out = a.select(F.lit("mailout_train").alias("cohort"), *a.columns).unionByName(
        b.select(F.lit("mailout_test").alias("cohort"), *b.columns), allowMissingColumns=True)
    path = work_path(spark, "cleaned-campaign")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
