"""Data-quality checks on raw deliveries: re-sent rows, late arrivals, conflicting records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import ID_COL, TIME_COL
from txnrisk.operators.positions import running_totals


def duplicate_keys(raw: DataFrame, id_col: str = ID_COL) -> DataFrame:
    """Keys found in more than one row: copies (rows) and versions (distinct rows, nulls equal).

    Rows are compared through a 128-bit digest of all their values and null
    flags, so the one shuffle on the key moves three numbers per row instead of
    the whole row.
    """
    h1, h2 = _row_hashes(raw)
    keyed = raw.where(F.col(id_col).isNotNull()).select(id_col, h1.alias("__h1"), h2.alias("__h2"))
    return (keyed.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("__h1", "__h2").alias("versions"))
            .where(F.col("copies") > 1))


def late_arrivals(transactions: DataFrame, id_col: str = ID_COL, time_col: str = TIME_COL) -> DataFrame:
    """Rows keyed after a row with a later time: the latest time among smaller keys and the delay.

    The running maximum over key order is computed with range partitions and
    per-partition offsets, so no task sees more than one partition of keys.
    """
    rt = running_totals(transactions.select(id_col, time_col), [id_col], {time_col: "max"})
    late = rt.where(F.col(f"{time_col}_before") > F.col(time_col))
    return late.select(id_col, time_col, F.col(f"{time_col}_before").alias("max_earlier_dt"),
                       (F.col(f"{time_col}_before") - F.col(time_col)).alias("delay"))


def conflicting_records(records: DataFrame, id_col: str = ID_COL) -> DataFrame:
    """Keys carrying two or more distinct records, and the columns whose values differ.

    ``records`` must already hold distinct rows.  A column differs when its
    values are not all equal (NULL against a value differs); that is decided
    from min, max and non-null counts in the same aggregate, so the check costs
    one shuffle on the key whatever the width.  Names are sorted in binary order.
    """
    cols = sorted(c for c in records.columns if c != id_col)
    flags = []
    for i, c in enumerate(cols):
        x = F.col(c)
        differs = ((F.min(x) != F.max(x)) | ((F.count(x) > 0) & (F.count(x) < F.count(F.lit(1)))))
        flags.append(F.coalesce(differs, F.lit(False)).alias(f"__d{i}"))
    agg = records.groupBy(id_col).agg(F.count(F.lit(1)).alias("records"), *flags).where(F.col("records") > 1)
    names = F.array(*[F.when(F.col(f"__d{i}"), F.lit(c)) for i, c in enumerate(cols)])
    return agg.select(id_col, "records", F.filter(names, lambda x: x.isNotNull()).alias("differing_columns"))


def identity_coverage(transactions: DataFrame, records: DataFrame, id_col: str = ID_COL) -> DataFrame:
    """How distinct transactions and distinct identity records match on the key.

    transactions, with_identity, joined_rows (left-join rows), orphan_records
    (records without a transaction) and conflicting_keys (keys with two or more
    records), from one full outer join of the key sets and one aggregate.
    """
    tx = transactions.select(id_col).distinct().withColumn("__tx", F.lit(True))
    rec = records.groupBy(id_col).agg(F.count(F.lit(1)).alias("__k"))
    both = tx.join(rec, id_col, "full_outer")
    in_tx = F.coalesce(F.col("__tx"), F.lit(False))
    k = F.coalesce(F.col("__k"), F.lit(0))
    return both.agg(
        F.count(F.when(in_tx, True)).alias("transactions"),
        F.count(F.when(in_tx & (k > 0), True)).alias("with_identity"),
        F.sum(F.when(in_tx, F.greatest(k, F.lit(1))).otherwise(0)).cast("long").alias("joined_rows"),
        F.sum(F.when(~in_tx, k).otherwise(0)).cast("long").alias("orphan_records"),
        F.count(F.when(k >= 2, True)).alias("conflicting_keys"))


def _row_hashes(df: DataFrame, cols: Sequence[str] | None = None):
    """Two differently seeded 64-bit hashes over every value followed by its null flag."""
    cols = list(cols or df.columns)
    inputs = []
    for c in cols:
        inputs += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(F.lit("row-digest-1"), *inputs), F.xxhash64(F.lit("row-digest-2"), *inputs)


def row_digest_parts(df: DataFrame, cols: Sequence[str] | None = None) -> list:
    """Four 32-bit slices of a 128-bit row digest that tells NULL from '' and 0 and keeps positions.

    Two differently seeded 64-bit xxhash values run over every value followed
    by its null flag, so a NULL never hashes like a value and (a, NULL) never
    like (NULL, a).  Hashing stays in generated code; no row is rendered as text.
    """
    h1, h2 = _row_hashes(df, cols)
    mask = F.lit(0xFFFFFFFF)
    return [F.shiftrightunsigned(h1, 32), h1.bitwiseAND(mask), F.shiftrightunsigned(h2, 32), h2.bitwiseAND(mask)]


def table_fingerprint(df: DataFrame, name: str) -> DataFrame:
    """Order-insensitive digest of a table's multiset of rows, plus its row count.

    Each row's 128-bit digest is cut into four 32-bit slices and each slice is
    summed exactly (decimal) over all rows; the sums and the count are hashed
    into the fingerprint.  Sums do not depend on row order or partitioning, and
    a repeated row contributes once per copy.
    """
    slices = [s.cast("decimal(20,0)") for s in row_digest_parts(df)]
    agg = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.sum(s).alias(f"s{i}") for i, s in enumerate(slices)])
    text = F.concat_ws(":", F.col("row_count").cast("string"),
                       *[F.coalesce(F.col(f"s{i}").cast("string"), F.lit("0")) for i in range(4)])
    return agg.select(F.lit(name).alias("table_name"), "row_count", F.sha2(text, 256).alias("fingerprint"))
