"""How far the distribution of each column moved between two tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.columns import ID_COL, TIME_COL
from txnrisk.operators.positions import running_totals
from txnrisk.operators.profile import as_number, count_values
from txnrisk.session import materialize

LEAST_SHARE = 0.0001
DRIFTED = 0.1


def _value_counts(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Rows of each value of each column, as a number or as text; both are null where the value is missing."""
    values = {c: as_number(c) if isinstance(df.schema[c].dataType, T.NumericType) else F.col(c).cast("string") for c in cols}
    return count_values(df, values).withColumnRenamed("n", name)


def _deciles(counts: DataFrame) -> DataFrame:
    """For each column of numbers, the smallest values that at least 1 to 9 tenths of its rows do not exceed."""
    totals = running_totals(counts.where("number is not null").select("column_name", "number", "before"),
                            ["number", "column_name"], {"before": "sum"}, by=["column_name"])
    reached = 10 * (F.col("before_before") + F.col("before"))
    cuts = [F.min(F.when(reached >= k * F.col("before_total"), F.col("number"))).alias(f"d{k}") for k in range(1, 10)]
    return totals.groupBy("column_name").agg(*cuts).select("column_name", F.array(*[f"d{k}" for k in range(1, 10)]).alias("cuts"))


def population_stability(before: DataFrame, after: DataFrame, exclude=(ID_COL, TIME_COL)) -> DataFrame:
    """``column_name``, ``psi`` and ``drifted`` of each column that both tables have.

    Numbers fall into the tenths of ``before``, text into one bin per value,
    and missing values into a bin of their own.  The index sums
    ``(q - p) * ln(q / p)`` over the bins, with shares of at least 0.0001; it is
    null if a table has no rows.
    """
    cols = [c for c in before.columns if c in after.columns and c not in exclude]
    counts = _value_counts(before, cols, "before").join(
        _value_counts(after, cols, "after").select(*[F.col(c).alias(f"other_{c}") for c in ("column_name", "number", "text")], "after"),
        reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in ("column_name", "number", "text")]),
        "full")
    # stored, since the deciles are found in several passes
    counts = materialize(counts.select(*[F.coalesce(c, f"other_{c}").alias(c) for c in ("column_name", "number", "text")],
                                       *[F.coalesce(c, F.lit(0)).alias(c) for c in ("before", "after")]))
    # one row for each column, hence the broadcasts
    binned = counts.join(F.broadcast(_deciles(counts.where("before > 0"))), "column_name", "left")
    tenth = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda cut: cut < F.col("number")))
    bins = (binned.groupBy("column_name", "text", F.when(F.col("number").isNotNull(), tenth).alias("tenth"))
            .agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    rows = bins.groupBy("column_name").agg(F.sum("before").alias("all_before"), F.sum("after").alias("all_after"))
    p, q = (F.greatest(F.col(c) / F.nullif(f"all_{c}", F.lit(0)), F.lit(LEAST_SHARE)) for c in ("before", "after"))
    enough = (F.col("all_before") > 0) & (F.col("all_after") > 0)
    psi = (bins.join(F.broadcast(rows), "column_name").groupBy("column_name")
           .agg(F.sum(F.when(enough, (q - p) * F.log(q / p))).alias("psi")))
    listed = before.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return listed.join(F.broadcast(psi), "column_name", "left").select(
        "column_name", "psi", (F.col("psi") > DRIFTED).alias("drifted"))
