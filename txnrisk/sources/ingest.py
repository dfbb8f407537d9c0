"""Batch ingestion of raw deliveries into clean tables partitioned by split.

Rows are read with the declared schema, checked, and either quarantined
(with their split) or written; a key delivered again is written once.  Every
run writes new table versions, so a rerun after a stop replaces what readers
see and never mixes with a half-written earlier attempt.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import ID_COL, LABEL_COL, TIME_COL
from txnrisk.operators.basic import union_rows
from txnrisk.operators.quality import identity_coverage
from txnrisk.session import materialize
from txnrisk.sources.sinks import write_table
from txnrisk.sources.tables import SPLITS, read_raw

BROADCAST_KEYS = 1_000_000


def transaction_problems(df: DataFrame, labelled: bool) -> F.Column:
    """True for a row that cannot be ingested: missing key, time or amount, negative amount, bad label."""
    bad = (F.col(ID_COL).isNull() | F.col(TIME_COL).isNull() | F.col("TransactionAmt").isNull()
           | (F.col("TransactionAmt") < 0))
    if labelled:
        bad = bad | ~F.coalesce(F.col(LABEL_COL).isin(0, 1), F.lit(False))
    return F.coalesce(bad, F.lit(True))


def ingest_transactions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean train and test transaction tables; returns read, invalid, repeated and written counts per split."""
    frames = []
    for split in SPLITS:
        raw = read_raw(spark, data_dir, f"{split}_transaction")
        if LABEL_COL not in raw.columns:
            raw = raw.withColumn(LABEL_COL, F.lit(None).cast("int"))
        frames.append(raw.select(F.lit(split).alias("split"), "*",
                                 transaction_problems(raw, split == "train").alias("__bad")))
    rows = reduce(union_rows, frames)  # a column that only one split has is null in the other
    write_table(rows.where("__bad").drop("__bad"), f"{out_dir}/quarantine", partition_by="split")
    valid = rows.where(~F.col("__bad")).drop("__bad")
    copies = materialize(valid.groupBy("split", ID_COL).agg((F.count(F.lit(1)) - 1).alias("copies")).where("copies > 0"))
    clean_path = write_table(_one_each(valid, copies.select("split", ID_COL)), f"{out_dir}/transactions", partition_by="split")
    repeated = copies.groupBy("split").agg(F.sum("copies").alias("rows_repeated"))
    written = spark.read.schema(valid.schema).parquet(clean_path).groupBy("split").agg(F.count(F.lit(1)).alias("rows_written"))
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows_read"),
                                       F.count(F.when(F.col("__bad"), True)).alias("rows_invalid"))
    return _for_each_split(spark, counts, repeated, written).select(
        "split", "rows_read", "rows_invalid", "rows_repeated", "rows_written")


def _one_each(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """One row for each key, given the (stored) keys that have several.

    Only rows with such a key are shuffled, unless these keys are too many to broadcast.
    """
    if repeated.count() > BROADCAST_KEYS:
        return rows.dropDuplicates(repeated.columns)
    keys = F.broadcast(repeated)
    several = rows.join(keys, repeated.columns, "left_semi").dropDuplicates(repeated.columns)
    return rows.join(keys, repeated.columns, "left_anti").unionByName(several)


def _for_each_split(spark: SparkSession, *counts: DataFrame) -> DataFrame:
    """The counts side by side, with one row for each split, 0 where it has none."""
    out = spark.createDataFrame([(split,) for split in SPLITS], "split string")
    for table in counts:
        out = out.join(table, "split", "left")
    return out.na.fill(0)


def ingest_identity(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Clean identity tables: keyless records quarantined, exact copies written once.

    Also reports keys with two or more distinct records (all kept) and records
    whose key is absent from the split's transaction table.
    """
    frames = []
    for split in SPLITS:
        raw = read_raw(spark, data_dir, f"{split}_identity")
        frames.append(raw.select(F.lit(split).alias("split"), "*"))
    rows = reduce(union_rows, frames)  # a column that only one split has is null in the other
    write_table(rows.where(F.col(ID_COL).isNull()), f"{out_dir}/identity_quarantine", partition_by="split")
    keyed = rows.where(F.col(ID_COL).isNotNull())
    clean_path = write_table(keyed.distinct(), f"{out_dir}/identity", partition_by="split")
    clean = spark.read.schema(keyed.schema).parquet(clean_path)
    coverage = reduce(DataFrame.unionByName, [
        identity_coverage(read_raw(spark, data_dir, f"{split}_transaction").select(ID_COL).where(F.col(ID_COL).isNotNull()),
                          clean.where(F.col("split") == split).drop("split"))
        .select(F.lit(split).alias("split"), "orphan_records", "conflicting_keys") for split in SPLITS])
    copies = keyed.groupBy(*keyed.columns).agg((F.count(F.lit(1)) - 1).alias("copies"))
    repeated = copies.groupBy("split").agg(F.sum("copies").alias("rows_repeated"))
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows_read"),
                                       F.count(F.when(F.col(ID_COL).isNull(), True)).alias("rows_invalid"))
    written = clean.groupBy("split").agg(F.count(F.lit(1)).alias("rows_written"))
    return _for_each_split(spark, counts, repeated, written, coverage).select(
        "split", "rows_read", "rows_invalid", "rows_repeated", "rows_written", "conflicting_keys", "orphan_records")
