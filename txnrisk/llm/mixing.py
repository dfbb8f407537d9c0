"""Mix the sources of a corpus to target weights by repeating or leaving out whole documents.

The number of copies of a document is the value at which a Poisson
distribution, whose mean is the repetition rate of its source, passes a number
drawn from the hash of its id.  Each row decides for itself, so a source that
holds a third of all rows needs no group of its own, and a rerun draws the
same copies.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import materialize

BROADCAST_SOURCES = 10_000


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5) -> DataFrame:
    """``source`` and ``rate``: how often its documents appear on average so that it gets its share of the text.

    ``weights`` (``source``, ``weight``) gives the shares, in any unit; sources
    that it does not name get none.  Without it, a source of ``n`` characters
    weighs ``n ** power``, which lifts small sources.  The total length of the
    corpus stays the same on average.  Rows without a source form one.
    """
    size = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        size = size.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        weights = weights.select(F.col("source").alias("named"), "weight")
        size = size.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").na.fill(0.0, ["weight"])
    total = size.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    share = F.coalesce(F.col("weight") / F.nullif("all_weight", F.lit(0.0)), F.lit(0.0))
    return size.join(F.broadcast(total)).select("source", (share * F.col("all_size") / F.col("size")).alias("rate"))


def poisson_steps(rate: float) -> np.ndarray:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies, up to where they reach 1 in double precision."""
    if rate <= 0:
        return np.ones(0)
    counts = np.arange(int(rate + 12 * np.sqrt(rate) + 24))
    log_factorial = np.concatenate([[0.0], np.cumsum(np.log(counts[1:]))])
    return np.cumsum(np.exp(counts * np.log(rate) - rate - log_factorial))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """``row`` (the document with all its columns) and ``copy`` (from 1), in random order over all partitions.

    Documents of a source without a rate do not appear.  Rows that repeat a
    ``doc_id`` are each given the same number of copies.  The rates are
    broadcast if there are at most ``BROADCAST_SOURCES``, so texts need not move
    to meet the rate of their source; beyond that Spark joins by source.
    """

    @F.pandas_udf("array<double>")
    def steps(rate: pd.Series) -> pd.Series:
        return rate.map(poisson_steps)

    rates = materialize(rates.where("rate > 0").select(F.col("source").alias("from"), steps("rate").alias("steps")))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id"), 11) / F.lit(float(1 << 53))
    drawn = (docs.select(F.struct("*").alias("row"))
             .join(rates, F.col("row.source").eqNullSafe(F.col("from")))
             .select("row", draw.alias("draw"), "steps")
             .select("row", F.size(F.filter("steps", lambda step: step <= F.col("draw"))).alias("copies")))
    copies = drawn.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "copy")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").drop("place")
