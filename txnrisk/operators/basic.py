"""Small row and column operators used by the jobs: class filters, unions, ranking of trials."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import LABEL_COL


def filter_class(df: DataFrame, value: int, label_col: str = LABEL_COL) -> DataFrame:
    """Rows labelled ``value``; NULL and other labels match neither class."""
    return df.where(F.col(label_col) == value)


def drop_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the listed columns that exist; absent names are ignored."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present)


def union_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Append rows by column name, keeping duplicates."""
    return a.unionByName(b, allowMissingColumns=True)


def best_trials(trials: DataFrame, metric: str, k: int, tie_col: str = "trial") -> DataFrame:
    """The k rows with the highest ``metric`` (missing last, ties by ``tie_col``), ranked 1..k."""
    order = [F.desc_nulls_last(metric), F.asc(tie_col)]
    top = trials.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *trials.columns)
