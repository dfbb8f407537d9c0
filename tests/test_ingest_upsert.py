"""Reruns replace outputs, and merging days into the card table is order-free and idempotent."""

import tempfile

import pytest
from pyspark.sql import functions as F

from txnrisk.plans import upsert
from txnrisk.sources import ingest
from txnrisk.sources.sinks import latest_version, read_table
from txnrisk.sources.tables import read_raw


def _by_card(df):
    return {r["card1"]: tuple(r) for r in df.collect()}


def _same_tables(a, b):
    ra, rb = _by_card(a), _by_card(b)
    assert ra.keys() == rb.keys()
    for k in ra:
        for x, y in zip(ra[k], rb[k]):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9, abs=1e-9)


def test_ingest_rerun_replaces_output(spark, data_root):
    data_dir = str(data_root / "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["split"]: tuple(r) for r in ingest.ingest_transactions(spark, data_dir, out).collect()}
    v1 = latest_version(spark, f"{out}/transactions")
    second = {r["split"]: tuple(r) for r in ingest.ingest_transactions(spark, data_dir, out).collect()}
    v2 = latest_version(spark, f"{out}/transactions")
    assert first == second and v1 != v2
    clean = read_table(spark, f"{out}/transactions")
    assert clean.count() == clean.select("split", "TransactionID").distinct().count()
    for split, row in second.items():
        assert row[1] == row[2] + row[3] + row[4]


@pytest.fixture(scope="module")
def deliveries(spark, data_root):
    return read_raw(spark, str(data_root / "odd"), "train_transaction").select("TransactionID", "TransactionDT",
                                                                              "TransactionAmt", "card1")


def _recomputed(rows):
    return (rows.dropDuplicates(["TransactionID"]).where(F.col("card1").isNotNull()).groupBy("card1")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("TransactionAmt").alias("amount_sum"),
                 F.avg("TransactionAmt").alias("amount_mean"), F.stddev_samp("TransactionAmt").alias("amount_std"),
                 F.max("TransactionDT").alias("last_dt")))


def test_upsert_any_order_and_remerge(spark, deliveries):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for first, last in [(90, upsert.LAST_DAY), (upsert.FIRST_DAY, 40), (41, 89), (41, 89), (60, 70)]:
        upsert.merge_days(spark, table, deliveries, first, last)
    _same_tables(upsert.card_table(spark, table), _recomputed(deliveries))


def test_upsert_takes_late_and_corrected_rows(spark, deliveries):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    early = deliveries.where("TransactionID % 10 <> 3")
    upsert.merge_days(spark, table, early)
    _same_tables(upsert.card_table(spark, table), _recomputed(early))
    upsert.merge_days(spark, table, deliveries, 0, 100)
    later = deliveries.where(f"TransactionID % 10 <> 3 or TransactionDT < {101 * 86400}")
    _same_tables(upsert.card_table(spark, table), _recomputed(later))


def test_upsert_interrupted_between_its_writes(spark, deliveries, monkeypatch):
    """A stop after the new states are stored, but before they are listed, leaves the table as it was."""
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    upsert.merge_days(spark, table, deliveries, last_day=50)
    before = upsert.card_table(spark, table).collect()
    write = upsert.write_table

    def stop(df, path, **kwargs):
        if path.endswith("parts"):
            raise KeyboardInterrupt
        return write(df, path, **kwargs)

    monkeypatch.setattr(upsert, "write_table", stop)
    with pytest.raises(KeyboardInterrupt):
        upsert.merge_days(spark, table, deliveries)
    assert sorted(upsert.card_table(spark, table).collect()) == sorted(before)
    monkeypatch.undo()
    upsert.merge_days(spark, table, deliveries)
    _same_tables(upsert.card_table(spark, table), _recomputed(deliveries))


def test_empty_split_is_listed(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("train_transaction", "test_transaction", "train_identity", "test_identity"):
        rows = spark.read.parquet(str(data_root / "odd" / f"{name}.parquet"))
        (rows.limit(0) if name.startswith("test") else rows).write.parquet(f"{folder}/{name}.parquet")
    for job in (ingest.ingest_transactions, ingest.ingest_identity):
        rows = {r["split"]: r for r in job(spark, folder, f"{folder}/out").collect()}
        assert set(rows) == {"train", "test"} and rows["test"]["rows_read"] == rows["test"]["rows_written"] == 0


def test_only_keys_delivered_again_are_shuffled(spark, monkeypatch):
    on = ["split", "TransactionID"]
    rows = spark.createDataFrame([(split, i % 90, "x" * (i % 7)) for split in ("train", "test") for i in range(100)],
                                 "split string, TransactionID long, ProductCD string").repartition(5)
    rows = rows.withColumn("place", F.spark_partition_id()).localCheckpoint()
    repeated = rows.groupBy(*on).count().where("count > 1").select(*on)
    kept = ingest._one_each(rows, repeated)
    assert kept.count() == kept.select(*on).distinct().count() == 180
    moved = kept.where("TransactionID >= 10").where(F.col("place") != F.spark_partition_id())
    assert moved.count() == 0
    monkeypatch.setattr(ingest, "BROADCAST_KEYS", 0)  # too many keys to broadcast
    assert sorted(r[:2] for r in ingest._one_each(rows, repeated).collect()) == sorted(r[:2] for r in kept.collect())
