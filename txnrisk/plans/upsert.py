"""A per-card statistics table maintained by merging ranges of whole days.

The table keeps one state per card and day: transactions, amount sum and mean,
the sum of squared deviations from the mean, and the last time.  Merging a
range of days writes the states of those days as a new part and replaces
whatever the table held for them, so late rows, corrections and repeated merges
all end in the statistics of a full recomputation.  A list of parts, each with
the days it answers for, is the only thing that readers look at; writing its
next version is the one step that makes a merge visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.columns import ID_COL, TIME_COL
from txnrisk.sources.sinks import latest_version, write_table

DAY = 86400
FIRST_DAY, LAST_DAY = -(10 ** 12), 10 ** 12
TABLE_SCHEMA = ("card1 long, transactions long, amount_sum double, amount_mean double, amount_std double, "
                "last_dt long")


def _parts(spark: SparkSession, table_dir: str) -> list[tuple[str, int, int]]:
    """Path, first and last day of each part of the current table."""
    path = latest_version(spark, f"{table_dir}/parts")
    return [tuple(row) for row in spark.read.parquet(path).collect()] if path else []


def _day_states(rows: DataFrame) -> DataFrame:
    day = F.floor(F.col(TIME_COL) / DAY).cast("long")
    return (rows.where(F.col("card1").isNotNull()).groupBy("card1", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("TransactionAmt").alias("amounts"),
                 F.sum("TransactionAmt").alias("total"), F.avg("TransactionAmt").alias("mean"),
                 (F.var_pop("TransactionAmt") * F.count("TransactionAmt")).alias("m2"), F.max(TIME_COL).alias("last_dt")))


def merge_days(spark: SparkSession, table_dir: str, transactions: DataFrame, first_day: int = FIRST_DAY,
               last_day: int = LAST_DAY) -> None:
    """Replace the days from ``first_day`` to ``last_day`` by what ``transactions`` holds for them.

    The range is a filter on the event time itself, which reaches the scan.
    Re-delivered rows (same key) count once.
    """
    time = F.col(TIME_COL)
    rows = transactions.where((time >= first_day * DAY) & (time < (last_day + 1) * DAY)).dropDuplicates([ID_COL])
    path = write_table(_day_states(rows), f"{table_dir}/states")
    parts = [(path, first_day, last_day)]
    for old, first, last in _parts(spark, table_dir):
        parts += [(old, a, b) for a, b in ((first, min(last, first_day - 1)), (max(first, last_day + 1), last)) if a <= b]
    write_table(spark.createDataFrame(parts, "path string, first_day long, last_day long").coalesce(1), f"{table_dir}/parts")


def card_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: transactions, amount sum, mean and sample deviation, and last time of each card.

    A card has one state per day, however many transactions it has; they are
    merged in the order of days by the pairwise formula for variances.
    """
    states = None
    for path, first, last in _parts(spark, table_dir):
        part = spark.read.parquet(path).where(F.col("day").between(first, last))
        states = part if states is None else states.unionByName(part)
    if states is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    start = F.struct(F.lit(0).cast("long").alias("amounts"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def merge(a, b):
        n, delta = a["amounts"] + b["amounts"], b["mean"] - a["mean"]
        return F.when(b["amounts"] == 0, a).otherwise(F.struct(
            n.alias("amounts"), (a["mean"] + delta * b["amounts"] / n).alias("mean"),
            (a["m2"] + b["m2"] + delta * delta * a["amounts"] * b["amounts"] / n).alias("m2")))

    cards = states.groupBy("card1").agg(
        F.sum("n").alias("transactions"), F.sum("total").alias("amount_sum"), F.max("last_dt").alias("last_dt"),
        F.sort_array(F.collect_list(F.struct("day", "amounts", "mean", "m2"))).alias("days"))
    cards = cards.withColumn("all", F.aggregate("days", start, merge))
    std = F.when(F.col("all.amounts") > 1, F.sqrt(F.col("all.m2") / (F.col("all.amounts") - 1)))
    return cards.select("card1", "transactions", "amount_sum",
                        F.when(F.col("all.amounts") > 0, F.col("all.mean")).alias("amount_mean"), std.alias("amount_std"),
                        "last_dt")
