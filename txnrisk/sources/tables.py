"""Declared schemas and readers for the raw card-payment tables.

Columns are matched by name.  Declared ones get their declared type and must be
there; any other column passes through as it is stored.  Floating NaN becomes
NULL (missing means NULL everywhere in this library).  Readers prune nothing:
Catalyst pushes the caller's projections and filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.columns import ID_COL, TIME_COL

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _fields(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


def _transaction_spec(with_label: bool):
    spec = [(ID_COL, _L)]
    if with_label:
        spec.append(("isFraud", _I))
    spec += [(TIME_COL, _L), ("TransactionAmt", _D), ("ProductCD", _S), ("card1", _L),
             ("card2", _D), ("card3", _D), ("card4", _S), ("card5", _D), ("card6", _S),
             ("addr1", _D), ("addr2", _D), ("dist1", _D), ("dist2", _D),
             ("P_emaildomain", _S), ("R_emaildomain", _S)]
    spec += [(f"C{i}", _D) for i in range(1, 15)]
    spec += [(f"D{i}", _D) for i in range(1, 16)]
    spec += [(f"M{i}", _S) for i in range(1, 10)]
    spec += [(f"V{i}", _D) for i in range(1, 13)]
    return spec


_IDENTITY_STRING_IDS = {12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38}


def _identity_spec():
    spec = [(ID_COL, _L)]
    spec += [(f"id_{i:02d}", _S if i in _IDENTITY_STRING_IDS else _D) for i in range(1, 39)]
    spec += [("DeviceType", _S), ("DeviceInfo", _S)]
    return spec


TRAIN_TRANSACTION_SCHEMA = _fields(_transaction_spec(True))
TEST_TRANSACTION_SCHEMA = _fields(_transaction_spec(False))
IDENTITY_SCHEMA = _fields(_identity_spec())
SUBMISSION_SCHEMA = _fields([(ID_COL, _L), ("isFraud", _D)])

SCHEMAS = {
    "train_transaction": TRAIN_TRANSACTION_SCHEMA,
    "test_transaction": TEST_TRANSACTION_SCHEMA,
    "train_identity": IDENTITY_SCHEMA,
    "test_identity": IDENTITY_SCHEMA,
    "sample_submission": SUBMISSION_SCHEMA,
}

RAW_TABLES = ("train_transaction", "test_transaction", "train_identity", "test_identity", "sample_submission")
SPLITS = ("train", "test")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every float column, in one projection."""
    float_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not float_cols:
        return df
    return df.select([
        F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)).alias(c) if c in float_cols else F.col(c)
        for c in df.columns
    ])


def with_declared_types(df: DataFrame, name: str) -> DataFrame:
    """Declared columns first, in their declared order and type, then all others."""
    schema = SCHEMAS[name]
    missing = [c for c in schema.names if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    declared = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    return nan_to_null(df.select(*declared, *[F.col(f"`{c}`") for c in df.columns if c not in schema.names]))


def read_raw(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table as stored (repeated rows kept), see :func:`with_declared_types`.

    In CSV, empty fields and ``NA`` are missing, and columns that are not
    declared are text.
    """
    if fmt == "csv":
        df = spark.read.option("header", True).csv(f"{data_dir.rstrip('/')}/{name}.csv")
        df = df.select([F.when(~F.col(f"`{c}`").isin("NA", ""), F.col(f"`{c}`")).alias(c) for c in df.columns])
    else:
        df = spark.read.parquet(table_path(data_dir, name))
    return with_declared_types(df, name)


def stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table exactly as stored, with its NaN values."""
    return spark.read.parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str, split: str, *cols: str) -> DataFrame:
    """Distinct transactions of one split, optionally only the key and the given columns.

    Rows sharing a key are identical re-deliveries (the tables promise it, and
    ``duplicate_transactions`` reports any key whose copies differ), so the
    distinct rows of a projection that includes the key are one row per key.
    Projecting first keeps the scan and the shuffle as narrow as the job needs,
    and rows are dealt out by key, so that the join that usually follows needs
    no second shuffle.  Whole rows (no columns named) keep the first row per key
    instead, which sorts on the key alone rather than hashing every column.
    """
    df = read_raw(spark, data_dir, f"{split}_transaction")
    if not cols:
        return df.dropDuplicates([ID_COL])
    return df.select(*dict.fromkeys([ID_COL, *cols])).repartition(ID_COL).distinct()


def identity(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Distinct identity records of one split (exact copies once, nulls equal).

    A key can still carry two different records; both are kept.
    """
    return read_raw(spark, data_dir, f"{split}_identity").where(F.col(ID_COL).isNotNull()).repartition(ID_COL).distinct()


def submission_template(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "sample_submission")
