"""Jobs describing the raw tables: shapes, null shares, fingerprints, duplicates, time coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import BASE_NUMERIC_COLS, ID_COL, QUARTILE_COLS, RAW_CATEGORICAL_COLS, TIME_COL
from txnrisk.operators import profile, quality, sketches
from txnrisk.sources.tables import RAW_TABLES, SPLITS, identity, read_raw, stored_table, transactions


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every raw table as stored."""
    return _union(profile.table_shape(read_raw(spark, data_dir, t), t) for t in RAW_TABLES)


def column_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULL values in every column of every raw table."""
    return _union(profile.null_fractions(read_raw(spark, data_dir, t), t) for t in RAW_TABLES)


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-insensitive content fingerprint and row count of every raw table."""
    return _union(quality.table_fingerprint(stored_table(spark, data_dir, t), t) for t in RAW_TABLES)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact null shares and approximate distinct counts of the largest raw table."""
    return sketches.approx_column_profile(read_raw(spark, data_dir, "train_transaction"))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction keys delivered more than once per split, with copies and distinct versions."""
    return _union(quality.duplicate_keys(read_raw(spark, data_dir, f"{s}_transaction"))
                  .select(F.lit(s).alias("split"), ID_COL, "copies", "versions") for s in SPLITS)


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions keyed after a transaction with a later event time, per split."""
    return _union(quality.late_arrivals(transactions(spark, data_dir, s, TIME_COL))
                  .select(F.lit(s).alias("split"), "*") for s in SPLITS)


def identity_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity keys with two or more distinct records and the columns that differ."""
    return _union(quality.conflicting_records(identity(spark, data_dir, s))
                  .select(F.lit(s).alias("split"), ID_COL, "records", "differing_columns") for s in SPLITS)


def identity_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How transactions and identity records match per split."""
    return _union(quality.identity_coverage(transactions(spark, data_dir, s, ID_COL), identity(spark, data_dir, s))
                  .select(F.lit(s).alias("split"), "*") for s in SPLITS)


def volume_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct transactions per time value in each split."""
    return _union(profile.volume_by_time(transactions(spark, data_dir, s, TIME_COL), TIME_COL, s) for s in SPLITS)


def split_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time range, size, day count and fraud count of each split."""
    frames = []
    for s in SPLITS:
        tx = transactions(spark, data_dir, s, TIME_COL, *(["isFraud"] if s == "train" else []))
        frauds = F.count(F.when(F.col("isFraud") == 1, True)) if s == "train" else F.lit(None)
        frames.append(tx.agg(F.min(TIME_COL).alias("first_dt"), F.max(TIME_COL).alias("last_dt"),
                             F.count(F.lit(1)).alias("transactions"),
                             F.countDistinct(F.floor(F.col(TIME_COL) / 86400)).alias("days"),
                             frauds.cast("long").alias("frauds"))
                      .select(F.lit(s).alias("split"), "*"))
    return _union(frames)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per value of the raw categorical columns of train, most frequent first."""
    return profile.value_counts(transactions(spark, data_dir, "train", *RAW_CATEGORICAL_COLS), RAW_CATEGORICAL_COLS)


def base_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and interpolated quartiles of the numeric base columns."""
    return profile.numeric_summary(transactions(spark, data_dir, "train", *BASE_NUMERIC_COLS), BASE_NUMERIC_COLS)


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles with a guaranteed rank error of key numeric columns of train."""
    return sketches.approx_quartiles(transactions(spark, data_dir, "train", *QUARTILE_COLS), QUARTILE_COLS)


def approx_top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards holding at least one percent of train transactions."""
    return sketches.heavy_hitters(transactions(spark, data_dir, "train", "card1"), "card1", 0.01)
