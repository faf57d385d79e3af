"""Response-model jobs: fit, compare, tune, evaluate, explain and score.

Rows are the labelled campaign records (copies once); features are the 44
mail-activity, vehicle-share and cell-score codes plus the saver score, with
unknown codes nulled, then mode-imputed and standardised on the rows being
fitted.  The holdout third comes from a seeded hash of the person key, so the
same persons are held out on every run and after any recomputation.

Ranking quality is the exact ROC AUC (tied scores count one half), computed
as a distributed aggregation over the scored rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import classify, response, tuning
from ..session import work_path
from ..sources.runs import RunStore
from ..sources.tables import KEY, LABEL
from . import common

FEATURES = common.MODEL_FEATURES
LABELLED = "mailout_train"
CAMPAIGN = "mailout_test"
HOLDOUT = "holdout"
WEIGHT = "weight"
FOLD = "fold"
# Budgets of the parameter search: how many trials get how many trees, judged on how many folds.
SEARCH = (tuning.Rung(300, 1, 1), tuning.Rung(24, 5, 2), tuning.Rung(4, 20, 5))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled persons: key, label, holdout flag and nulled features."""
    df = common.cohort(spark, data_dir, LABELLED, [LABEL] + FEATURES)
    return df.select(KEY, F.col(LABEL).cast("int").alias(LABEL),
                     response.holdout_flag(F.col(KEY)).alias(HOLDOUT), *FEATURES)


@dataclass
class Prepared:
    train: DataFrame      # key, label, weight, features vector (persisted)
    holdout: DataFrame    # key, label, features vector (persisted)
    rows: int

    def release(self) -> None:
        self.train.unpersist()
        self.holdout.unpersist()


def split_prepared(spark: SparkSession, data_dir: str) -> Prepared:
    """Prepare features on the training part and apply them to both parts.

    Class weights are learned from the training part (one row per class,
    broadcast).  Both parts are persisted because several fits read them.
    """
    data = labelled(spark, data_dir)
    train = data.filter(~F.col(HOLDOUT))
    hold = data.filter(F.col(HOLDOUT))
    _, (tr, ho) = classify.prepared(FEATURES, train, train, hold)
    tr = response.with_class_weights(tr, LABEL, WEIGHT)
    tr = classify.gathered(tr.select(KEY, LABEL, WEIGHT, classify.VECTOR))
    ho = classify.gathered(ho.select(KEY, LABEL, classify.VECTOR))
    return Prepared(tr, ho, tr.count())


def holdout_auc(model, holdout: DataFrame) -> float | None:
    scored = classify.with_score(model.transform(holdout))
    return response.roc_auc(scored, classify.SCORE, LABEL).first()["auc"]


def _report(spark: SparkSession, name: str, p: Prepared, model, extra: dict | None = None
            ) -> DataFrame:
    auc = holdout_auc(model, p.holdout)
    rows = p.holdout.count()
    cols = {"model": name, "holdout_rows": rows, "auc": auc, **(extra or {})}
    schema = "model string, holdout_rows bigint, auc double" + "".join(
        f", {k} int" for k in (extra or {}))
    return spark.createDataFrame([tuple(cols.values())], schema)


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC of an L2 (C = 1) logistic response model."""
    p = split_prepared(spark, data_dir)
    model = classify.logistic(LABEL, p.rows).fit(p.train)
    out = _report(spark, "logistic", p, model)
    p.release()
    return out


def bagging_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC of ten bootstrap full-depth trees, probabilities averaged."""
    p = split_prepared(spark, data_dir)
    model = classify.bagging(LABEL).fit(p.train)
    out = _report(spark, "bagging", p, model)
    p.release()
    return out


def fit_boosted(p: Prepared, trees: int = 100, **params):
    return classify.boosted(LABEL, WEIGHT, trees=trees, **params).fit(p.train)


def boosted_model(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Holdout AUC of class-weighted boosted trees."""
    p = split_prepared(spark, data_dir)
    model = fit_boosted(p, trees)
    out = _report(spark, "boosted", p, model, {"trees": model.getNumTrees})
    p.release()
    return out


def with_folds(df: DataFrame, folds: int) -> DataFrame:
    """Attach stratified, key-ordered folds (one row per person in ``df``)."""
    return response.stratified_folds(df, KEY, LABEL, folds)


def compare_models(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Mean and spread of the fold AUCs of the three untuned models on all labelled rows."""
    data = labelled(spark, data_dir)
    _, (prepared,) = classify.prepared(FEATURES, data, data)
    cv_data = classify.gathered(with_folds(prepared.select(KEY, LABEL, classify.VECTOR), folds))
    rows = cv_data.count()
    fold_rows = rows * (folds - 1) // folds
    estimators = {
        "logistic": classify.logistic(LABEL, fold_rows),
        "bagging": classify.bagging(LABEL),
        "boosted": classify.boosted(LABEL),
    }
    out = []
    for name, est in estimators.items():
        mean, std = classify.cross_validate(est, cv_data, LABEL, FOLD, folds)
        out.append((name, folds, rows, float(mean[0]), float(std[0])))
    cv_data.unpersist()
    return spark.createDataFrame(
        out, "model string, folds int, rows bigint, mean_auc double, std_auc double")


def parameter_search(spark: SparkSession, data_dir: str, trials: int = 300, folds: int = 5,
                     rungs: Sequence[tuning.Rung] = SEARCH, seed: int = 2020, root: str | None = None) -> DataFrame:
    """Search boosted-tree parameters by successive halving; one row per trial.

    Trials are seeded random draws from the search ranges.  All of them start on
    a small budget of trees and folds, and the best go on to larger ones; the
    folds are the same for all.  ``rung`` is the last budget a trial got and
    ``cv_auc`` its mean AUC there.  Finished fits are logged below ``root`` (by
    default the checkpoint folder) under a name made from the search and its
    rows, so a search that was stopped goes on where it ended.
    """
    p = split_prepared(spark, data_dir)
    mark = p.train.agg(F.sum(F.xxhash64(KEY, LABEL, F.col(classify.VECTOR).cast("string")) % (1 << 40))).first()[0]
    key = f"{mark}/{p.rows}/{trials}/{folds}/{list(rungs)}/{seed}"
    log = tuning.TrialLog(spark, f"{root}/{hashlib.sha1(key.encode()).hexdigest()[:12]}" if root
                          else work_path(spark, "trials", key))
    cv_data = classify.gathered(with_folds(p.train, folds))
    fold_rows = p.rows * (folds - 1) // folds

    def judge(drawn: Sequence[classify.Trial], rung: tuning.Rung) -> list[tuple[float, float]]:
        gbt = classify.boosted(LABEL, WEIGHT, trees=rung.trees)
        return list(zip(*classify.cross_validate(gbt, cv_data, LABEL, FOLD, folds,
                                                 classify.param_maps(gbt, drawn, fold_rows), judged=rung.folds),
                        strict=True))

    drawn = classify.sample_trials(trials, seed)
    found = tuning.successive_halving(drawn, rungs, judge, log)
    cv_data.unpersist()
    p.release()
    rows = []
    for t in drawn:
        rung, mean, std = found[t.trial]
        g = t.gbt_params(fold_rows)
        rows.append((t.trial, rung, mean, std, rungs[rung].trees, t.learning_rate, t.num_leaves, t.min_data_in_leaf,
                     t.max_bin, t.feature_fraction, g["maxDepth"], g["minInstancesPerNode"]))
    return spark.createDataFrame(
        rows, "trial int, rung int, cv_auc double, cv_auc_std double, trees int, learning_rate double, "
              "num_leaves int, min_data_in_leaf int, max_bin int, feature_fraction double, "
              "max_depth int, min_instances_per_node int")


def best_trials(found: DataFrame) -> DataFrame:
    """Trials from the best to the worst: the furthest first, then by AUC, then by number."""
    return found.orderBy(F.col("rung").desc(), F.col("cv_auc").desc_nulls_last(), F.col("trial"))


def trial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tuning trial with its cross-validated AUC and parameters."""
    return parameter_search(spark, data_dir)


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best trial of the parameter search."""
    return best_trials(parameter_search(spark, data_dir)).limit(1)


def evaluate_holdout(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Holdout AUC of the boosted model and its mean CV AUC on the training part."""
    p = split_prepared(spark, data_dir)
    model = fit_boosted(p)
    hold = holdout_auc(model, p.holdout)
    cv_data = classify.gathered(with_folds(p.train, folds))
    mean, _ = classify.cross_validate(classify.boosted(LABEL, WEIGHT), cv_data, LABEL, FOLD,
                                      folds)
    cv_data.unpersist()
    p.release()
    return spark.createDataFrame([(hold, float(mean[0]))], "holdout_auc double, cv_auc double")


def top_importances(spark: SparkSession, data_dir: str, top_n: int = 30) -> DataFrame:
    """The features used in most splits of the boosted model, with gain shares."""
    p = split_prepared(spark, data_dir)
    model = fit_boosted(p)
    counts = classify.split_counts(spark, model, work_path(spark, "boosted-model"), FEATURES)
    counts = counts.filter("splits > 0").orderBy(F.col("splits").desc(), F.col("importance").desc(), "feature")
    rows = counts.limit(top_n).collect()
    p.release()
    return spark.createDataFrame(
        [(i + 1, r.feature, r.splits, r.importance) for i, r in enumerate(rows)],
        "rank int, feature string, splits bigint, importance double")


def score_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-model response probability of every labelled person.

    The model is fitted on the training part only, so holdout scores are
    out-of-sample.
    """
    p = split_prepared(spark, data_dir)
    model = fit_boosted(p)
    both = p.train.select(KEY, classify.VECTOR).unionByName(p.holdout.select(KEY, classify.VECTOR))
    scored = classify.with_score(model.transform(both)).select(KEY, classify.SCORE)
    path = work_path(spark, "labelled-scores")
    scored.write.mode("overwrite").parquet(path)
    p.release()
    return spark.read.parquet(path)


def score_deciles(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Lift table of the boosted model on the holdout third.

    The unlabelled campaign records cannot show whether high scores respond,
    so the model is fitted on the training part and the labelled holdout
    persons are scored out of sample, cut into ``bands`` equal-count bands by
    descending score, and each band's response rate is compared with the
    overall rate.
    """
    p = split_prepared(spark, data_dir)
    model = fit_boosted(p)
    scored = classify.with_score(model.transform(p.holdout)).select(KEY, LABEL, classify.SCORE)
    path = work_path(spark, "holdout-scores")
    scored.write.mode("overwrite").parquet(path)
    p.release()
    return response.score_bands(spark.read.parquet(path), classify.SCORE, LABEL, bands)


# -- campaign scoring ---------------------------------------------------------

def fit_campaign_model(spark: SparkSession, data_dir: str, trees: int = 100) -> PipelineModel:
    """Preparation and class-weighted boosted trees as one pipeline.

    Fitted on the training part of the labelled persons, so the holdout third
    can judge the ranking.
    """
    train = labelled(spark, data_dir).filter(~F.col(HOLDOUT))
    train = response.with_class_weights(train, LABEL, WEIGHT)
    pipe = classify.pipeline(FEATURES, classify.boosted(LABEL, WEIGHT, trees=trees))
    train = classify.gathered(train)
    model = pipe.fit(train)
    train.unpersist()
    return model


def campaign_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each campaign recipient, unknown codes nulled.

    Sparse records are kept: imputation fills them so every recipient gets a score.
    """
    return common.cohort(spark, data_dir, CAMPAIGN, FEATURES)


def write_scores(scores: DataFrame, path: str) -> None:
    """CSV export with header ``person_id,response``."""
    (scores.select(KEY, F.col(classify.SCORE).alias(LABEL))
     .write.mode("overwrite").option("header", True).csv(path))


def scored_campaign(spark: SparkSession, data_dir: str, model: PipelineModel) -> DataFrame:
    """One score per recipient; each score is computed beside its person's key."""
    records = campaign_records(spark, data_dir)
    return classify.with_score(model.transform(records)).select(KEY, classify.SCORE)


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every campaign recipient beside its id and export the pairs as CSV."""
    model = fit_campaign_model(spark, data_dir)
    out_dir = work_path(spark, "campaign-scores")
    scores = scored_campaign(spark, data_dir, model)
    write_scores(scores, f"{out_dir}/csv")
    return spark.read.option("header", True).schema(f"{KEY} bigint, score double").csv(
        f"{out_dir}/csv")


def campaign_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the campaign records, fit the response model, store it, reload it
    and export one score per recipient."""
    model = fit_campaign_model(spark, data_dir)
    out_dir = work_path(spark, "campaign-ranking")
    model.write().overwrite().save(f"{out_dir}/model")
    reloaded = PipelineModel.load(f"{out_dir}/model")
    scores = scored_campaign(spark, data_dir, reloaded)
    scores.write.mode("overwrite").parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    write_scores(scores, f"{out_dir}/csv")
    return scores


# -- run store ------------------------------------------------------------------

def run_store(spark: SparkSession, data_dir: str, run_name: str = "boosted-search",
              root: str | None = None) -> DataFrame:
    """Tune, fit the best parameters, store the run, reload it and compare.

    Returns one row per stored part with the rows written, the rows read back
    and whether the reloaded copy is identical (for the model: identical
    holdout scores).
    """
    root = root or work_path(spark, "runs")
    trials = classify.persist(parameter_search(spark, data_dir))
    best_row = best_trials(trials).first()
    t = classify.Trial(best_row.trial, best_row.learning_rate, best_row.num_leaves,
                       best_row.min_data_in_leaf, best_row.max_bin, best_row.feature_fraction)
    data = labelled(spark, data_dir)
    train = response.with_class_weights(data.filter(~F.col(HOLDOUT)), LABEL, WEIGHT)
    rows = train.count()
    model = classify.pipeline(
        FEATURES, classify.boosted(LABEL, WEIGHT, **t.gbt_params(rows))).fit(train)
    hold = data.filter(F.col(HOLDOUT))
    preds = classify.with_score(model.transform(hold)).select(KEY, LABEL, classify.SCORE)
    best = {**asdict(t), "cv_auc": best_row.cv_auc}
    store = RunStore(spark, root)
    store.save(run_name, model, trials, best, preds)

    run = store.load(run_name)
    again = classify.with_score(run.model.transform(hold)).select(
        KEY, F.col(classify.SCORE).alias("_again"))
    model_same = run.predictions.join(again, KEY, "full").agg(
        F.count(F.when(~F.col(classify.SCORE).eqNullSafe(F.col("_again")), 1))).first()[0] == 0
    stored_preds = spark.read.parquet(f"{root}/predictions").filter(F.col("run_name") == run_name)
    out = [
        ("predictions", preds.count(), run.predictions.count(),
         run.predictions.exceptAll(preds).count() == 0 and stored_preds.count() == preds.count()),
        ("trials", trials.count(), run.trials.count(),
         run.trials.exceptAll(trials).count() == 0),
        ("best", len(best), len(run.best),
         run.best == {k: str(v) for k, v in best.items()}),
        ("model", len(model.stages), len(run.model.stages), model_same),
    ]
    trials.unpersist()
    return spark.createDataFrame(
        [(run_name, *r) for r in out],
        "run_name string, part string, rows_saved bigint, rows_loaded bigint, identical boolean")
