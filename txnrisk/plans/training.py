"""Training jobs: time holdout run, contiguous k-fold run, parameter search, and studies of the model.

Prepared inputs are cached once and reused by every boosting round; only trees,
learning curves (one row per round) and metrics reach the driver.  Models that
do not depend on each other are fitted side by side, since one fit of moderate
size leaves most of a cluster idle between its many short jobs.  A holdout run
stores everything a later scoring job needs: the model, the round to keep, the
input encoding and the category dictionary.  Runs of many fits store each one when
it ends, so a run that was stopped loses only the fits under way.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import (HOLDOUT_VALID_FRACTION, ID_COL, LABEL_COL, N_FOLDS, NEGATIVE_SAMPLE_SEED, TIME_COL,
                             V1_CATEGORICAL_COLS)
from txnrisk.model import boosting
from txnrisk.model.inputs import InputEncoding, encode_inputs, fit_encoding, max_categories
from txnrisk.operators import metrics, positions
from txnrisk.operators.basic import best_trials
from txnrisk.operators.joins import fill_template
from txnrisk.operators.predictions import average_fold_scores
from txnrisk.plans import features as feature_plans
from txnrisk.session import materialize
from txnrisk.sources import sinks
from txnrisk.sources.tables import submission_template

KEEP = [ID_COL, TIME_COL, LABEL_COL]
SIDE_BY_SIDE = 4
ROWS_WORTH_A_TASK = 2000
CURVE_SCHEMA = "round int, train_auc double, valid_auc double, is_best boolean"


def side_by_side(spark: SparkSession, task: Callable, items: Sequence) -> list:
    """Results of ``task`` for each item, a few at a time."""
    with ThreadPool(min(SIDE_BY_SIDE, max(1, len(items)))) as pool:
        return pool.map(inheritable_thread_target(spark)(task), items, chunksize=1)


@dataclass
class Trained:
    """A model fitted on one part of a feature table and stopped by another."""
    fitted: boosting.Fitted
    encoding: InputEncoding

    def score(self, rows: DataFrame, keep: Sequence[str], out_col: str = "prediction") -> DataFrame:
        inputs = encode_inputs(rows, self.encoding, keep=list(keep))
        return boosting.score(self.fitted.model, inputs, self.fitted.best_round, keep=list(keep), out_col=out_col)


def train_parts(fit_part: DataFrame, valid: DataFrame, params: boosting.BoostParams, categorical: Sequence[str] = (),
                with_train_auc: bool = True) -> Trained:
    """Fit on one table of features with labels, and choose the round on another.

    Every round reads the inputs once per tree level, so they are stored in
    partitions of the size that Spark's adaptive execution advises, or in more
    if that leaves cores idle.
    """
    encoding = fit_encoding(fit_part, categorical=list(categorical))
    inputs = [_spread(materialize(encode_inputs(part, encoding, keep=KEEP).hint("rebalance", ID_COL))).persist()
              for part in (fit_part, valid)]
    fitted = boosting.fit_until_patience(*inputs, params, max_bins=max_categories(encoding), with_train_auc=with_train_auc)
    for part in inputs:
        part.unpersist()
    return Trained(fitted, encoding)


def _spread(stored: DataFrame) -> DataFrame:
    """A stored table dealt to all cores, unless its partitions would become tiny."""
    wanted = min(stored.sparkSession.sparkContext.defaultParallelism, stored.count() // ROWS_WORTH_A_TASK)
    return stored.repartition(wanted, ID_COL) if wanted > stored.rdd.getNumPartitions() else stored


def _split_holdout(train: DataFrame, valid_fraction: float):
    parts = positions.holdout_split(train, valid_fraction)
    return parts.where(F.col("part") == "train").drop("part"), parts.where(F.col("part") == "valid").drop("part")


def write_submission(template: DataFrame, scores: DataFrame, out_dir: str) -> DataFrame:
    """Fill the template with one score per key and write it as CSV with a header; returns the written rows.

    A key with several scored rows gets their mean.
    """
    one_each = scores.groupBy(ID_COL).agg(F.avg("prediction").alias("prediction"))
    path = sinks.write_table(fill_template(template, one_each), f"{out_dir}/submission", fmt="csv")
    return template.sparkSession.read.csv(path, header=True, schema="TransactionID long, isFraud double")


def write_reports(scored: DataFrame, out_dir: str) -> None:
    """Classification report, threshold curves and score histogram of labelled predictions."""
    for name, report in (("classification", metrics.confusion_report), ("threshold_curves", metrics.threshold_curves),
                         ("score_distribution", metrics.score_distribution)):
        sinks.write_table(report(scored, score_col="prediction"), f"{out_dir}/{name}")


def _curve_rows(fitted: boosting.Fitted) -> list[tuple]:
    return [(r, train, valid, r == fitted.best_round) for r, train, valid in fitted.curve]


@dataclass
class HoldoutRun:
    """Outputs of a holdout run, as stored under its run folder."""
    run_dir: str
    model: GBTClassificationModel
    encoding: InputEncoding
    dictionary: DataFrame
    best_round: int
    train_rows: int
    valid_rows: int
    train_auc: float | None
    valid_auc: float | None
    curve: DataFrame
    valid_predictions: DataFrame
    test_predictions: DataFrame
    submission: DataFrame

    def trained(self) -> Trained:
        return Trained(boosting.Fitted(self.model, self.best_round, []), self.encoding)


def run_holdout(spark: SparkSession, data_dir: str, run_dir: str, params: boosting.BoostParams | None = None,
                valid_fraction: float = HOLDOUT_VALID_FRACTION, negative_fraction: float = 1.0,
                seed: int = NEGATIVE_SAMPLE_SEED) -> HoldoutRun:
    """Fit one model on the time holdout of feature set v1 and store model, scores, reports and metrics."""
    params = params or boosting.BoostParams()
    fs = feature_plans.build_features_v1(spark, data_dir, f"{run_dir}/features")
    fit_part, valid = _split_holdout(fs.tables["train"], valid_fraction)
    trained = train_parts(positions.downsample_negatives(fit_part, negative_fraction, seed), valid, params,
                          V1_CATEGORICAL_COLS)
    fitted = trained.fitted
    model_path = f"{run_dir}/model/{sinks.new_version_name()}"
    fitted.model.write().save(model_path)
    enc_path = sinks.write_table(trained.encoding.to_frame(spark), f"{run_dir}/encoding")
    curve_path = sinks.write_table(spark.createDataFrame(_curve_rows(fitted), CURVE_SCHEMA), f"{run_dir}/learning_curve")
    valid_path = sinks.write_table(trained.score(valid, KEEP), f"{run_dir}/valid_predictions", fmt="csv")
    test_path = sinks.write_table(trained.score(fs.tables["test"], KEEP[:2]), f"{run_dir}/test_predictions", fmt="csv")
    test = spark.read.csv(test_path, header=True, schema="TransactionID long, TransactionDT long, prediction double")
    write_submission(submission_template(spark, data_dir), test, run_dir)
    train_auc, valid_auc = fitted.at_best()
    meta = {"model": model_path, "encoding": enc_path, "dictionary": fs.dictionary_path, "curve": curve_path,
            "valid_predictions": valid_path, "test_predictions": test_path,
            "submission": sinks.latest_version(spark, f"{run_dir}/submission"), "best_round": fitted.best_round,
            "train_rows": fit_part.count(), "valid_rows": valid.count(), "train_auc": train_auc, "valid_auc": valid_auc,
            "params": params.as_dict()}
    write_reports(_holdout_predictions(spark, valid_path), f"{run_dir}/reports")
    sinks.write_table(spark.createDataFrame([(json.dumps(meta),)], "meta string"), f"{run_dir}/run")
    return load_holdout(spark, run_dir)


def _holdout_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, header=True, schema="TransactionID long, TransactionDT long, isFraud int, prediction double")


def load_holdout(spark: SparkSession, run_dir: str) -> HoldoutRun:
    """Load a stored holdout run (model, encoding, dictionary, scores, metrics)."""
    meta = json.loads(sinks.read_table(spark, f"{run_dir}/run").first()["meta"])
    return HoldoutRun(
        run_dir=run_dir, model=GBTClassificationModel.load(meta["model"]),
        encoding=InputEncoding.from_frame(spark.read.parquet(meta["encoding"])),
        dictionary=spark.read.parquet(meta["dictionary"]), best_round=meta["best_round"],
        train_rows=meta["train_rows"], valid_rows=meta["valid_rows"], train_auc=meta["train_auc"],
        valid_auc=meta["valid_auc"], curve=spark.read.parquet(meta["curve"]),
        valid_predictions=_holdout_predictions(spark, meta["valid_predictions"]),
        test_predictions=spark.read.csv(meta["test_predictions"], header=True,
                                        schema="TransactionID long, TransactionDT long, prediction double"),
        submission=spark.read.csv(meta["submission"], header=True, schema="TransactionID long, isFraud double"))


def holdout(spark: SparkSession, data_dir: str, run_dir: str, params: boosting.BoostParams | None = None,
            **kwargs) -> HoldoutRun:
    """The stored holdout run under ``run_dir``, fitting it first when none has completed."""
    if sinks.latest_version(spark, f"{run_dir}/run") is None:
        return run_holdout(spark, data_dir, run_dir, params, **kwargs)
    return load_holdout(spark, run_dir)


def score_saved(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Score every distinct test transaction with a stored holdout run, in this or a new session.

    Features are rebuilt from the raw test table with the stored dictionary, so
    unseen categories get -1 and missing ones -2 (unless train had them).  The
    scored table is written under the run folder; the written rows are returned.
    """
    run = load_holdout(spark, run_dir)
    encoded, _ = feature_plans.v1_frames(spark, data_dir, run.dictionary)
    path = sinks.write_table(run.trained().score(encoded["test"], KEEP[:2]), f"{run_dir}/rescored_test")
    return spark.read.parquet(path)


@dataclass
class KFoldRun:
    predictions: DataFrame   # kind, TransactionID, TransactionDT, fold, prediction
    metrics: DataFrame       # fold, valid_rows, best_round, valid_auc, train_auc
    curves: DataFrame        # fold, round, train_auc, valid_auc, is_best
    submission: DataFrame


def _curve(rows: DataFrame) -> list[tuple]:
    return [tuple(row) for row in rows.orderBy("round").collect()]


def _fold(spark: SparkSession, fold_dir: str, fold: int, k: int, folds: DataFrame, test: DataFrame,
          params: boosting.BoostParams) -> dict[str, DataFrame]:
    """The stored results of one fold's model; it is fitted unless an earlier call has stored all of them.

    ``curve`` is written last and tells that the rest is there.
    """
    if sinks.latest_version(spark, f"{fold_dir}/curve") is None:
        held = folds.where(F.col("fold") == fold)
        trained = train_parts(folds.where(F.col("fold") != fold).drop("fold"), held.drop("fold"), params)
        # a row's in-fold score comes from the last model that trained on it
        last = {k - 1: F.col("fold") < k - 1, k - 2: F.col("fold") == k - 1}.get(fold, F.lit(False))
        trained.fitted.model.write().save(f"{fold_dir}/model/{sinks.new_version_name()}")
        sinks.write_table(trained.encoding.to_frame(spark), f"{fold_dir}/encoding")
        sinks.write_table(trained.score(held, [*KEEP, "fold"]), f"{fold_dir}/held")
        sinks.write_table(trained.score(folds.where(last), [LABEL_COL]), f"{fold_dir}/in_fold")
        sinks.write_table(trained.score(test, ["record", *KEEP[:2]], "score").withColumn("model", F.lit(fold)),
                          f"{fold_dir}/test")
        sinks.write_table(spark.createDataFrame(_curve_rows(trained.fitted), CURVE_SCHEMA), f"{fold_dir}/curve")
    return {name: sinks.read_table(spark, f"{fold_dir}/{name}") for name in ("held", "in_fold", "test", "curve")}


def run_kfold(spark: SparkSession, data_dir: str, run_dir: str, params: boosting.BoostParams | None = None,
              k: int = N_FOLDS) -> KFoldRun:
    """k models on contiguous time folds of feature set v0: out-of-fold, in-fold and averaged test scores.

    The folds and each fold's model, scores and curve are stored as soon as
    they are done, and a later call with the same ``run_dir`` continues from there.

    A key with two identity records has two feature rows; each keeps its own
    predictions, and the submission takes their mean.
    """
    params = params or boosting.BoostParams(rounds=5000, patience=200)
    if any(sinks.latest_version(spark, f"{run_dir}/{name}") is None for name in ("folds", "test_rows")):
        tables = feature_plans.build_features_v0(spark, data_dir, f"{run_dir}/features").tables
        sinks.write_table(positions.contiguous_folds(tables["train"], k), f"{run_dir}/folds")
        sinks.write_table(tables["test"].withColumn("record", F.monotonically_increasing_id()), f"{run_dir}/test_rows")
    folds, test = (sinks.read_table(spark, f"{run_dir}/{name}") for name in ("folds", "test_rows"))

    done = side_by_side(spark, lambda fold: _fold(spark, f"{run_dir}/fold_{fold}", fold, k, folds, test, params), range(k))
    held, in_fold, test_scores = ([fold[name] for fold in done] for name in ("held", "in_fold", "test"))
    curves = [(f, *row) for f, fold in enumerate(done) for row in _curve(fold["curve"])]
    held_out = reduce(DataFrame.unionByName, held)
    averaged = average_fold_scores(reduce(DataFrame.unionByName, test_scores), id_col="record")
    tested = test.select("record", *KEEP[:2]).join(averaged, "record").drop("record")
    rows = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    summary = [(f, rows.get(f, 0), number, valid_auc, None) for f, number, _, valid_auc, best in curves if best]
    summary.append((-1, sum(rows.values()), None, metrics.auc_value(held_out, LABEL_COL, "prediction"),
                    metrics.auc_value(reduce(DataFrame.unionByName, in_fold), LABEL_COL, "prediction")))
    none = F.lit(None).cast("int")
    predictions = (held_out.select(F.lit("oof").alias("kind"), *KEEP[:2], F.col("fold").cast("int"), "prediction", LABEL_COL)
                   .unionByName(tested.select(F.lit("test").alias("kind"), *KEEP[:2], none.alias("fold"), "prediction",
                                              none.alias(LABEL_COL))))
    sinks.write_table(predictions, f"{run_dir}/predictions")
    for kind, name in (("oof", "train"), ("test", "test")):
        sinks.write_table(predictions.where(F.col("kind") == kind).select(TIME_COL, ID_COL, "prediction"),
                          f"{run_dir}/{name}_predictions", fmt="csv")
    write_submission(submission_template(spark, data_dir), tested, run_dir)
    sinks.write_table(spark.createDataFrame(curves, f"fold int, {CURVE_SCHEMA}"), f"{run_dir}/learning_curves")
    write_reports(held_out, f"{run_dir}/reports")
    sinks.write_table(spark.createDataFrame(summary, "fold int, valid_rows long, best_round int, valid_auc double, "
                                                     "train_auc double"), f"{run_dir}/metrics")
    return load_kfold(spark, run_dir)


def load_kfold(spark: SparkSession, run_dir: str) -> KFoldRun:
    return KFoldRun(predictions=sinks.read_table(spark, f"{run_dir}/predictions"),
                    metrics=sinks.read_table(spark, f"{run_dir}/metrics"),
                    curves=sinks.read_table(spark, f"{run_dir}/learning_curves"),
                    submission=sinks.read_table(spark, f"{run_dir}/submission", fmt="csv",
                                                schema="TransactionID long, isFraud double"))


def kfold(spark: SparkSession, data_dir: str, run_dir: str, params: boosting.BoostParams | None = None,
          k: int = N_FOLDS) -> KFoldRun:
    """The stored k-fold run under ``run_dir``, fitting it first when none has completed."""
    if sinks.latest_version(spark, f"{run_dir}/metrics") is None:
        return run_kfold(spark, data_dir, run_dir, params, k)
    return load_kfold(spark, run_dir)


SEARCH_SPACE = {
    # name: (low, high, kind) of the six searched parameters
    "learning_rate": (0.01, 0.5, "log"),
    "max_depth": (1, 30, "int"),
    "num_leaves": (2, 100, "int"),
    "min_data_in_leaf": (10, 1000, "int"),
    "feature_fraction": (0.1, 1.0, "uniform"),
    "subsample": (0.1, 1.0, "uniform"),
}


def draw_parameters(trials: int, seed: int) -> list[dict]:
    """Seeded random draws from the search space, one dict per trial (driver-side, tiny)."""
    rng = random.Random(seed)
    draw = {"log": lambda low, high: math.exp(rng.uniform(math.log(low), math.log(high))), "int": rng.randint,
            "uniform": rng.uniform}
    return [{name: draw[kind](low, high) for name, (low, high, kind) in SEARCH_SPACE.items()} for _ in range(trials)]


def _holdout_parts(spark: SparkSession, data_dir: str, run_dir: str) -> list[DataFrame]:
    """Fit and validation part of the v1 features, stored once for many fits and later calls."""
    if any(sinks.latest_version(spark, f"{run_dir}/{name}") is None for name in ("fit_part", "valid_part")):
        train = feature_plans.build_features_v1(spark, data_dir, f"{run_dir}/features").tables["train"]
        for name, part in zip(("fit_part", "valid_part"), _split_holdout(train, HOLDOUT_VALID_FRACTION)):
            sinks.write_table(part, f"{run_dir}/{name}")
    return [sinks.read_table(spark, f"{run_dir}/{name}") for name in ("fit_part", "valid_part")]


def parameter_search(spark: SparkSession, data_dir: str, run_dir: str, trials: int = 500, seed: int = 11,
                     base: boosting.BoostParams | None = None) -> DataFrame:
    """Seeded random search over six parameters by validation AUC; one row per trial with the running best.

    Each trial is stored under its number when it ends.  A later call with the
    same ``run_dir`` and ``seed`` takes the stored trials as they are and goes on with the rest,
    also when it asks for more of them.
    """
    fit_part, valid = _holdout_parts(spark, data_dir, run_dir)
    drawn = draw_parameters(trials, seed)

    def trial(number: int) -> float | None:
        def outcome() -> DataFrame:
            params = replace(base or boosting.BoostParams(), **drawn[number - 1])
            fitted = train_parts(fit_part, valid, params, V1_CATEGORICAL_COLS, with_train_auc=False).fitted
            return spark.createDataFrame([(fitted.best_round, fitted.at_best()[1])], "best_round int, valid_auc double")

        return sinks.once(spark, f"{run_dir}/trial/{seed}-{number}", outcome).first()["valid_auc"]

    rows, best = [], None
    for number, auc in enumerate(side_by_side(spark, trial, range(1, trials + 1)), start=1):
        best = max((a for a in (best, auc) if a is not None), default=None)
        rows.append((number, *drawn[number - 1].values(), auc, best))
    trials_df = spark.createDataFrame(rows, "trial int, learning_rate double, max_depth int, num_leaves int, "
                                            "min_data_in_leaf int, feature_fraction double, subsample double, "
                                            "valid_auc double, best_so_far double")
    sinks.write_table(trials_df, f"{run_dir}/trials")
    sinks.write_table(best_trials(trials_df, "valid_auc", 1), f"{run_dir}/best_parameters")
    return trials_df


def sampling_study(spark: SparkSession, data_dir: str, run_dir: str, fractions=None,
                   params: boosting.BoostParams | None = None, seed: int = NEGATIVE_SAMPLE_SEED) -> DataFrame:
    """Validation AUC after down-sampling the fit part's negatives, per fraction.

    The negatives get one random order, and each fraction takes them from its
    start, so a sample contains all smaller ones.  Each fraction's result is
    stored when it ends, and a later call with the same ``run_dir`` goes on with the rest.
    """
    params = params or boosting.BoostParams(learning_rate=0.05, rounds=1000, patience=100)
    fit_part, valid = _holdout_parts(spark, data_dir, run_dir)
    ordered = sinks.once(spark, f"{run_dir}/ordered", lambda: positions.order_negatives(fit_part, seed))

    def study(fraction: float) -> tuple:
        def outcome() -> DataFrame:
            sample = positions.first_of_order(ordered, fraction)
            fitted = train_parts(sample, valid, params, V1_CATEGORICAL_COLS).fitted
            return spark.createDataFrame([(fraction, sample.count(), *fitted.at_best())],
                                         "perc double, sample_rows long, train_auc double, valid_auc double")

        return tuple(sinks.once(spark, f"{run_dir}/fraction/{fraction:.6f}", outcome).first())

    rows = side_by_side(spark, study, fractions or [p * 0.05 for p in range(1, 20)])
    out = spark.createDataFrame(rows, "perc double, sample_rows long, train_auc double, valid_auc double")
    sinks.write_table(out, f"{run_dir}/sampling_study")
    sinks.write_table(best_trials(out, "valid_auc", 5, tie_col="perc"), f"{run_dir}/best_fractions")
    return out


def walk_forward(spark: SparkSession, data_dir: str, run_dir: str, params: boosting.BoostParams | None = None,
                 k: int = N_FOLDS) -> DataFrame:
    """Score each fold after the first with a model that saw earlier folds only; the category codes too are theirs."""
    folds = materialize(positions.contiguous_folds(feature_plans.v1_base(spark, data_dir)["train"], k))

    def forward(fold: int) -> DataFrame:
        past, now = folds.where(F.col("fold") < fold).drop("fold"), folds.where(F.col("fold") == fold)
        dictionary = materialize(feature_plans.ordinal_fit(past, V1_CATEGORICAL_COLS))
        coded, next_fold = (materialize(feature_plans.ordinal_encode(rows, dictionary, V1_CATEGORICAL_COLS, stored=True))
                            for rows in (past, now))
        trained = train_parts(*_split_holdout(coded, HOLDOUT_VALID_FRACTION), params or boosting.BoostParams(),
                              V1_CATEGORICAL_COLS)
        return materialize(trained.score(next_fold, [*KEEP, "fold"]))

    scored = reduce(DataFrame.unionByName, side_by_side(spark, forward, range(1, k)))
    path = sinks.write_table(scored, f"{run_dir}/predictions")
    scored = spark.read.parquet(path)
    sinks.write_table(metrics.roc_auc(scored, score_col="prediction", by=["fold"]), f"{run_dir}/fold_auc")
    return scored


def permutation_importance(valid: DataFrame, trained: Trained, seed: int = 5) -> DataFrame:
    """How much validation AUC is lost when the values of one feature are exchanged among the rows at random.

    Rows are numbered twice, in order of key and in order of a seeded hash of
    the key and the feature; each row takes the value of the row that has its
    number in the other order.
    """
    spark = valid.sparkSession
    base = materialize(positions.with_position(valid, [ID_COL]).drop("n"))
    names = trained.encoding.features
    valid_auc = metrics.auc_value(trained.score(base, [LABEL_COL]), LABEL_COL, "prediction")

    def without(feature: str) -> tuple:
        mixed = base.select(F.xxhash64(F.lit(seed), F.lit(feature), ID_COL).alias("at"), F.col(feature).alias("value"), ID_COL)
        mixed = positions.with_position(mixed, ["at", ID_COL]).select("pos", "value")
        changed = base.join(mixed, "pos").withColumn(feature, F.col("value"))
        auc = metrics.auc_value(trained.score(changed, [LABEL_COL]), LABEL_COL, "prediction")
        return feature, valid_auc, auc, None if auc is None else valid_auc - auc

    rows = sorted(side_by_side(spark, without, names), key=lambda row: (-(row[3] or 0.0), row[0]))
    return spark.createDataFrame([(*row, rank) for rank, row in enumerate(rows, start=1)],
                                 "feature string, valid_auc double, shuffled_auc double, importance double, rank int")
