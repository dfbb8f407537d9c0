"""Time-ordered positions, holdout and fold splits, sampling, and the studies built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import HOLDOUT_VALID_FRACTION, ID_COL, LABEL_COL, N_FOLDS, NEGATIVE_SAMPLE_SEED, TIME_COL
from txnrisk.operators import positions
from txnrisk.operators.joins import has_match
from txnrisk.queries.tables import volume_by_time
from txnrisk.session import job_dir
from txnrisk.sources.sinks import write_table
from txnrisk.sources.tables import read_raw, transactions


def _labelled(spark, data_dir):
    return transactions(spark, data_dir, "train", TIME_COL, LABEL_COL)


def time_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based position of each train transaction in (time, key) order, and the count."""
    tx = transactions(spark, data_dir, "train", TIME_COL)
    return positions.with_position(tx)


def first_rows_by_time(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The first n train transactions in time order, flagged when the full identity table has their key."""
    tx = transactions(spark, data_dir, "train", TIME_COL, "TransactionAmt", LABEL_COL)
    first = tx.orderBy(TIME_COL, ID_COL).limit(n)
    return has_match(first, read_raw(spark, data_dir, "train_identity"), ID_COL, "has_identity", left_rows_bound=n)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit part ('train') and the last 26 percent in time order ('valid')."""
    return positions.holdout_split(_labelled(spark, data_dir), HOLDOUT_VALID_FRACTION)


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous time folds of the labelled transactions."""
    return positions.contiguous_folds(_labelled(spark, data_dir), N_FOLDS)


def split_balance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate before and after each of 100 candidate time cuts."""
    curve = positions.split_balance_curve(_labelled(spark, data_dir), 100)
    return curve.select("step", "perc", "idx", "train", "valid", "diff")


def time_split_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five time cuts where the fraud rates before and after are closest.

    The study also stores, beside its result, the rows per time value of each
    split, which shows the periods train and test cover.
    """
    out_dir = job_dir(spark, "time_split_study", data_dir)
    best = positions.best_splits(positions.split_balance_curve(_labelled(spark, data_dir), 100), 5)
    write_table(volume_by_time(spark, data_dir), f"{out_dir}/volume_by_time")
    path = write_table(best, f"{out_dir}/best_cuts")
    return spark.read.parquet(path)


def _fit_part(spark, data_dir):
    return (positions.holdout_split(_labelled(spark, data_dir), HOLDOUT_VALID_FRACTION)
            .where(F.col("part") == "train").drop("part"))


def downsample_negatives(spark: SparkSession, data_dir: str, fraction: float = 1.0,
                         seed: int = NEGATIVE_SAMPLE_SEED) -> DataFrame:
    """Every positive of the fit part plus an exact-size seeded sample of its negatives."""
    return positions.downsample_negatives(_fit_part(spark, data_dir), fraction, seed)


def sampling_sweep_sizes(spark: SparkSession, data_dir: str, steps: int = 19) -> DataFrame:
    """Exact training-sample sizes for negative fractions 0.05, 0.10, ... of the fit part."""
    counts = _fit_part(spark, data_dir).agg(
        F.count(F.when(F.col(LABEL_COL) == 1, True)).alias("positives"),
        F.count(F.when(F.col(LABEL_COL) == 0, True)).alias("N"))
    percs = F.explode(F.array(*[F.lit(p * 0.05) for p in range(1, steps + 1)])).alias("perc")
    rows = counts.select(percs, "positives", "N")
    negatives = F.bround(F.col("perc") * F.col("N").cast("double"), 0).cast("long")
    return rows.select("perc", "positives", negatives.alias("negatives"),
                       (F.col("positives") + negatives).alias("sample_rows"))


def _part_summary(df: DataFrame, key: str, parts: list) -> DataFrame:
    """One row for each of ``parts``, also for those without rows."""
    listed = df.sparkSession.createDataFrame([(part,) for part in parts], f"{key} {df.schema[key].dataType.simpleString()}")
    found = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(LABEL_COL) == 1, True)).alias("frauds"),
        F.min(TIME_COL).alias("first_dt"), F.max(TIME_COL).alias("last_dt"))
    return (listed.join(F.broadcast(found), key, "left").na.fill(0, ["rows", "frauds"])
            .select(key, "rows", "frauds", F.when(F.col("rows") > 0, F.col("frauds") / F.col("rows")).alias("fraud_rate"),
                    "first_dt", "last_dt"))


def holdout_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, frauds, fraud rate and time range of the fit and validation parts."""
    return _part_summary(holdout_split(spark, data_dir), "part", ["train", "valid"])


def label_rate_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, frauds, fraud rate and time range of each contiguous fold."""
    return _part_summary(contiguous_folds(spark, data_dir), "fold", list(range(N_FOLDS)))
