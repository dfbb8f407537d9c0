"""How busy a key was before each of its rows, over several windows of event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import ID_COL, TIME_COL

DAY = 86400


def recent_activity(df: DataFrame, key: str = "card1", value: str = "TransactionAmt", days: Sequence[int] = (1, 7, 30),
                    id_col: str = ID_COL, time_col: str = TIME_COL) -> DataFrame:
    """``id_col``, and the ``{key}_count_{d}d`` and ``{key}_amount_{d}d`` of the same key's rows in the ``d`` days before.

    Rows at the same second do not count, one exactly ``d`` days earlier does.
    A missing value counts as a row and adds nothing; a row without a key has no
    activity.

    Time is cut into stretches as long as the longest window, and every row
    also serves as history of the next stretch.  So a busy key is spread over
    as many groups as it has stretches.  A window is the difference of two
    running sums, which costs the same however many rows it holds; amounts are
    summed as decimals, so that the difference is exact.
    """
    length = max(days) * DAY
    amount = F.coalesce(F.nanvl(F.col(value).cast("double"), F.lit(0.0)), F.lit(0.0)).cast("decimal(28,9)")
    own = F.floor(F.col(time_col) / length)
    rows = df.select(F.col(id_col), F.col(key).alias("key"), F.col(time_col).cast("long").alias("time"), amount.alias("amount"),
                     F.posexplode(F.array(own, own + 1)).alias("history", "stretch"))
    group = Window.partitionBy("key", "stretch").orderBy("time")

    def before(seconds):
        frame = group.rangeBetween(Window.unboundedPreceding, -seconds - 1)
        total = F.coalesce(F.sum("amount").over(frame), F.lit(0).cast("decimal(38,9)"))
        return F.struct(F.count(F.lit(1)).over(frame).alias("n"), total.alias("total"))

    summed = rows.select("*", before(0).alias("now"), *[before(d * DAY).alias(f"d{d}") for d in days])
    known = F.col("key").isNotNull()
    out = []
    for d in days:
        out += [F.when(known, F.col("now.n") - F.col(f"d{d}.n")).otherwise(0).cast("long").alias(f"{key}_count_{d}d"),
                F.when(known, F.col("now.total") - F.col(f"d{d}.total")).otherwise(0).cast("double")
                .alias(f"{key}_amount_{d}d")]
    return summed.where("history = 0").select(id_col, *out)
