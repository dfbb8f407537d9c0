"""Joins of transactions with identity records, templates and scores.

Identity tables grow with the transaction tables, so nothing here forces a
broadcast: adaptive execution chooses one at run time from measured sizes and
otherwise shuffles both sides on the key (hash partitioning on a near-unique
key, hence even).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import ID_COL
from txnrisk.session import materialize


def enrich(transactions: DataFrame, identity: DataFrame, on: str = ID_COL,
           flag_col: str | None = None) -> DataFrame:
    """Left join of transactions to identity records on the key.

    A transaction without a record keeps one row with NULL identity columns; a
    key with k records gives k rows; records without a transaction vanish.
    ``flag_col`` adds a boolean telling whether a record matched.  An identity
    column whose name a transaction column has gets the prefix ``identity_``.
    """
    right = identity.withColumnsRenamed({c: f"identity_{c}" for c in identity.columns if c != on and c in transactions.columns})
    if flag_col:
        right = right.withColumn(flag_col, F.lit(True))
    out = transactions.join(right, on=on, how="left")
    if flag_col:
        out = out.withColumn(flag_col, F.coalesce(F.col(flag_col), F.lit(False)))
    return out


def has_match(left: DataFrame, right: DataFrame, on: str = ID_COL, flag_col: str = "has_identity",
              left_rows_bound: int | None = None) -> DataFrame:
    """Flag each left row whose key appears in ``right`` (one output row per left row).

    When the left side is known to hold at most ``left_rows_bound`` rows (a
    top-n result, say), it is checkpointed once and its keys are broadcast into
    a semi-join over ``right``, so only matching keys leave the large side
    instead of all of them.
    """
    keys = right.select(on).where(F.col(on).isNotNull())
    if left_rows_bound is not None:
        left = materialize(left)
        keys = keys.join(F.broadcast(left.select(on)), on=on, how="left_semi")
    keys = keys.distinct().withColumn(flag_col, F.lit(True))
    return (left.join(keys, on=on, how="left")
            .withColumn(flag_col, F.coalesce(F.col(flag_col), F.lit(False))))


def fill_template(template: DataFrame, scores: DataFrame, on: str = ID_COL, target: str = "isFraud",
                  score_col: str = "prediction") -> DataFrame:
    """Overwrite the template's target column with scores matched by key.

    Template rows keep their key; a key without a score gets NULL.  Nothing is
    aligned by position.
    """
    s = scores.select(on, F.col(score_col).cast("double").alias(target))
    return template.drop(target).join(s, on=on, how="left").select(*template.columns)
