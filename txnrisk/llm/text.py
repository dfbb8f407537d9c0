"""Text expressions and helpers that the operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = "\t\n\x0b\x0c\r "
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_of(column: str | Column = "text") -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only.

    ``lower`` is much faster than ``translate`` and agrees with it unless the
    text holds a capital letter outside ASCII.
    """
    other_capitals = text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]]")
    return F.when(other_capitals, F.translate(text, UPPER, UPPER.lower())).otherwise(F.lower(text))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def in_groups(batch: pa.RecordBatch, column: str, size: int):
    """Slices of a batch whose values have about ``size`` bytes together, unless a single one is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
    group = np.cumsum(sizes) // size
    starts = np.flatnonzero(np.diff(group, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def join_uneven(rows: DataFrame, keys: DataFrame, on: list[str], times: str, total: int, how: str = "inner",
                most: int = 100_000) -> DataFrame:
    """Join ``rows`` to ``keys``, which has each key once, where single keys may hold a large share of the rows.

    ``times`` is the column of ``keys`` that says how many of the ``total`` rows have the
    key.  Those with more than one in ``most`` are fewer than ``most``, so they are
    broadcast and their rows stay where they are.  Only the others meet by key.
    """
    frequent = F.col(times) * most > total
    often = F.broadcast(keys.where(frequent))
    rest = rows.join(often.select(*on), on, "left_anti").join(keys.where(~frequent), on, how)
    return rows.join(often, on).unionByName(rest).drop(times)
