"""Bounded-error summaries for very large tables, each one pass with small state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import LABEL_COL
from txnrisk.session import materialize


def approx_column_profile(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact null share and HyperLogLog++ distinct estimate for every column, in one pass.

    Columns are unpivoted into ``(column_name, value)`` pairs and aggregated
    per column, so each task keeps one sketch per column (a single row holding
    one sketch per column would need a buffer with tens of thousands of
    fields).  With a relative standard deviation of 1 percent, a 5 percent
    error is five standard deviations away; an all-null column estimates to
    exactly 0.
    """
    from txnrisk.operators.profile import as_text

    cols = df.columns
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value"))
                                for c in cols])).alias("kv")
    per_col = (df.select(pairs).select("kv.column_name", "kv.value")
               .groupBy("column_name")
               .agg(F.count(F.lit(1)).alias("__rows"),
                    F.count(F.when(F.col("value").isNull(), True)).alias("__nulls"),
                    F.approx_count_distinct("value", rsd).alias("approx_distinct")))
    return per_col.select(
        "column_name", F.when(F.col("__rows") > 0, F.col("__nulls") / F.col("__rows")).alias("null_fraction"),
        F.col("approx_distinct").cast("long").alias("approx_distinct"))


def approx_quartiles(df: DataFrame, cols: Sequence[str], rank_error: float = 0.001) -> DataFrame:
    """Quartiles whose rank is within ``rank_error * count`` of the target, per column.

    Greenwald-Khanna summaries via ``percentile_approx``; accuracy is set to
    four times the required 1 / rank_error.  Exact non-null counts.
    """
    accuracy = int(4 / rank_error)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    agg = df.agg(*aggs)
    rows = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("count"),
                                       F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
                                       F.col(f"q{i}")[2].alias("q75")) for i, c in enumerate(cols)]))
    return agg.select(rows)


def heavy_hitters(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows (NULL ignored), with counts and shares.

    Counts combine map-side, so even a key with a third of all rows costs one
    partial row per task; the counts are exact, which meets any error bound.
    The per-key counts (NULL key included) are checkpointed once, the row
    total is summed from them, so the data is read once; only the total
    reaches the driver.
    """
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("approx_count")))
    n = counts.agg(F.sum("approx_count")).first()[0] or 0
    return counts.where(F.col(key).isNotNull() & (F.col("approx_count") >= F.lit(float(min_share) * n))).select(
        key, F.col("approx_count").cast("long").alias("approx_count"),
        (F.col("approx_count") / F.lit(float(n) if n else None)).alias("share"))


def approx_roc_auc(df: DataFrame, label_col: str = LABEL_COL, score_col: str = "score",
                   by: Sequence[str] = (), buckets: int = 4000, rel_error: float = 2.5e-5) -> DataFrame:
    """ROC AUC with bounded error from a fixed number of score buckets.

    Bucket bounds are approximate quantiles of the negatives' scores, so each
    bucket holds about 1 / buckets of them; pairs inside one bucket count one
    half, which bounds the error by about half the largest bucket share.  Only
    ``buckets`` bounds reach the driver, and the per-bucket table (at most
    buckets rows per group) is all that is ranked.
    """
    from pyspark.ml.feature import Bucketizer

    by = list(by)
    data = (df.where(F.col(label_col).isin(0, 1) & F.col(score_col).isNotNull())
            .select(*by, F.col(score_col).cast("double").alias("__s"), F.col(label_col).alias("__y")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = data.where(F.col("__y") == 0).approxQuantile("__s", probs, rel_error) if buckets > 1 else []
    splits = sorted({float("-inf"), float("inf"), *bounds})
    bucketed = Bucketizer(splits=splits, inputCol="__s", outputCol="__b").transform(data)
    per_bucket = (bucketed.groupBy(*by, "__b")
                  .agg(F.sum("__y").cast("long").alias("pos"), F.sum(1 - F.col("__y")).cast("long").alias("neg")))
    from pyspark.sql import Window
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy("__b")
    below = F.coalesce(F.sum("neg").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = per_bucket.select(*by, "pos", "neg", below.alias("neg_below"))
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("__num"),
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__num") / (F.col("positives") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"), auc.alias("auc"))
