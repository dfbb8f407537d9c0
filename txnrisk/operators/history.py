"""What was known about a key at a point in time, from labels that become known with a delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import LABEL_COL, TIME_COL

STRETCH = 3600


def label_history(asked: DataFrame, labelled: DataFrame, key: str, delay: int, time_col: str = TIME_COL,
                  label_col: str = LABEL_COL) -> DataFrame:
    """``asked`` with ``{key}_known``, ``{key}_frauds`` and ``{key}_fraud_rate``.

    They count the rows of ``labelled`` with the same key that are at least
    ``delay`` seconds older.  Without a key all three are null; without history
    the counts are 0 and the rate is null.

    Rows are first counted per key and second.  The running counts are then
    taken within each hour and over the hours of a key, so no task holds more
    rows of a key than an hour has seconds or the data have hours, even if the
    key holds a third of all rows.
    """
    cut = F.col(time_col) - delay
    counted = labelled.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key"), F.col(time_col).alias("time")).agg(
        F.count(F.lit(1)).alias("known"), F.count(F.when(F.col(label_col) == 1, True)).alias("frauds"))
    zero = F.lit(0).cast("long")
    questions = (asked.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), cut.alias("time")).distinct()
                 .select("*", zero.alias("known"), zero.alias("frauds"), F.lit(True).alias("asked")))
    points = (counted.withColumn("asked", F.lit(False)).unionByName(questions)
              .withColumn("stretch", F.floor(F.col("time") / STRETCH)))

    stretches = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("key", "stretch").orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    names = ("known", "frauds")
    before = (points.groupBy("key", "stretch").agg(*[F.sum(c).alias(c) for c in names])
              .select("key", "stretch", *[F.coalesce(F.sum(c).over(stretches), zero).alias(f"{c}_before") for c in names]))
    answers = (points.select("key", "stretch", "time", "asked", *[F.sum(c).over(within).alias(c) for c in names])
               .where("asked").join(before, ["key", "stretch"])
               .select(F.col("key").alias(key), F.col("time").alias("__cut"),
                       *[(F.col(c) + F.col(f"{c}_before")).alias(f"{key}_{c}") for c in names]))
    rate = F.when(F.col(f"{key}_known") > 0, F.col(f"{key}_frauds") / F.col(f"{key}_known"))
    return (asked.withColumn("__cut", cut).join(answers, [key, "__cut"], "left")
            .select(*asked.columns, f"{key}_known", f"{key}_frauds", rate.alias(f"{key}_fraud_rate")))
