"""Ingestion and incremental-maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import ID_COL, TIME_COL
from txnrisk.plans import upsert
from txnrisk.session import job_dir
from txnrisk.sources import ingest
from txnrisk.sources.tables import read_raw


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine, de-duplicate and write the transaction tables by split; returns counts."""
    return ingest.ingest_transactions(spark, data_dir, job_dir(spark, "ingest", data_dir))


def ingest_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine keyless identity records, write distinct records by split; returns counts."""
    return ingest.ingest_identity(spark, data_dir, job_dir(spark, "ingest", data_dir))


def card_stats_upsert(spark: SparkSession, data_dir: str, batches: int = 8) -> DataFrame:
    """Per-card statistics maintained by merging batches of whole days.

    The event days are cut into ``batches`` contiguous ranges, merged newest
    first (any order gives the same table); the first and last also take all
    days beyond.  The newest is merged a second time, which changes nothing.
    """
    table_dir = job_dir(spark, "card_stats", data_dir)
    raw = read_raw(spark, data_dir, "train_transaction").select(ID_COL, TIME_COL, "TransactionAmt", "card1")
    low, high = raw.agg(F.min(TIME_COL), F.max(TIME_COL)).first()
    first, last = (low or 0) // upsert.DAY, (high or 0) // upsert.DAY
    width = -(-(last - first + 1) // batches)
    starts = [upsert.FIRST_DAY, *range(first + width, last + 1, width)]
    ranges = list(zip(starts, [*(start - 1 for start in starts[1:]), upsert.LAST_DAY]))
    for days in [*reversed(ranges), ranges[-1]]:
        upsert.merge_days(spark, table_dir, raw, *days)
    return upsert.card_table(spark, table_dir)
