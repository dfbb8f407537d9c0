"""Readers apply declared schemas and treat empty fields, NA and NaN as missing; sinks keep versions."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from txnrisk.sources import sinks
from txnrisk.sources.tables import read_raw, with_declared_types


def test_csv_reader_missing_tokens(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # made-up submission rows for the test: an empty field, an NA token and a NaN
    (folder / "sample_submission.csv").write_text("TransactionID,isFraud\n1,0.5\n2,\n3,NA\n4,NaN\n")
    rows = sorted(tuple(r) for r in read_raw(spark, str(folder), "sample_submission", fmt="csv").collect())
    assert rows == [(1, 0.5), (2, None), (3, None), (4, None)]


def test_parquet_reader_declared_schema(spark, data_root):
    df = read_raw(spark, str(data_root / "sf0.001"), "test_transaction")
    assert dict(df.dtypes)["TransactionID"] == "bigint" and "isFraud" not in df.columns
    assert dict(df.dtypes)["card1"] == "bigint" and dict(df.dtypes)["card2"] == "double"


def test_csv_columns_match_by_name_and_others_pass(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (folder / "sample_submission.csv").write_text("V13,isFraud,TransactionID\nx,0.5,1\n")
    df = read_raw(spark, str(folder), "sample_submission", fmt="csv")
    assert df.columns == ["TransactionID", "isFraud", "V13"] and tuple(df.first()) == (1, 0.5, "x")


def test_missing_declared_column_is_an_error(spark):
    with pytest.raises(ValueError, match="isFraud"):
        with_declared_types(spark.createDataFrame([(1,)], "TransactionID long"), "sample_submission")


def test_versions_newest_completed_wins(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    sinks.write_table(spark.createDataFrame([(1,)], "x int"), table)
    sinks.write_table(spark.createDataFrame([(2,)], "x int"), table)
    assert [r["x"] for r in sinks.read_table(spark, table).collect()] == [2]


@pytest.fixture
def altered(spark, data_root):
    """A function that copies the smallest raw tables with some of them changed."""

    def copy(**changes):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for name in ("train_transaction", "test_transaction", "train_identity", "test_identity", "sample_submission"):
            df = spark.read.parquet(str(data_root / "sf0.001" / f"{name}.parquet"))
            changes.get(name, lambda table: table)(df).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return copy


def test_fingerprint_tells_nan_from_null(spark, altered):
    from txnrisk.queries.tables import table_fingerprint

    def first_score(value):
        changed = F.when(F.col("TransactionID") == first, F.lit(value).cast("double")).otherwise(F.col("isFraud"))
        return altered(sample_submission=lambda df: df.withColumn("isFraud", changed))

    first = spark.read.parquet(f"{altered()}/sample_submission.parquet").agg(F.min("TransactionID")).first()[0]
    prints = [{r["table_name"]: r["fingerprint"] for r in table_fingerprint(spark, first_score(v)).collect()}
              for v in (None, float("nan"))]
    assert {name for name in prints[0] if prints[0][name] != prints[1][name]} == {"sample_submission"}


def test_a_column_of_one_split_or_of_both_tables_passes(spark, altered):
    from txnrisk.plans.features import joined_split
    from txnrisk.sources import ingest

    def more(df):
        return df.withColumn("channel", F.lit("web"))

    folder, out = altered(train_transaction=more, train_identity=more), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert ingest.ingest_transactions(spark, folder, out).where("rows_written > 0").count() == 2
    assert ingest.ingest_identity(spark, folder, out).where("rows_written > 0").count() == 2
    assert {"channel", "identity_channel"} <= set(joined_split(spark, folder, "train").columns)
