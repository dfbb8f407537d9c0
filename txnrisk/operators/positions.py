"""Exact global positions in a total order, and the time splits built on them.

``Window.orderBy`` without a partition runs in a single task.  Instead,
:func:`with_position` range-partitions the rows on the order key (Spark samples
the key to choose balanced bounds, so a run of equal times is split by the
tie-breaking key), sorts each partition locally and numbers rows inside it,
then adds each partition's offset taken from a table of per-partition counts.
That table has one row per partition, so broadcasting it is bounded by the
partition count, not the data.  Positions are exact whatever the bounds.

The numbered table is checkpointed once (to the session's checkpoint folder)
before counting: the range partitioner samples with a seed tied to the plan
instance, so two evaluations could pick different bounds, and the counts must
describe the very partitions that were numbered.  The checkpoint also cuts the
lineage, so a lost executor re-reads rows instead of re-sorting them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.columns import ID_COL, LABEL_COL, TIME_COL
from txnrisk.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_position(df: DataFrame, order: Sequence[str] = (TIME_COL, ID_COL), pos_col: str = "pos",
                  n_col: str = "n", num_partitions: int | None = None) -> DataFrame:
    """Append the 0-based position of each row in ``order`` and the row count.

    The order should be total (end with a unique key); rows equal in every
    order column receive distinct positions in an unspecified order.
    """
    order = list(order)
    parts = _partitions(df, num_partitions)
    tagged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("__rid", F.monotonically_increasing_id()))
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.select("*", F.shiftright("__rid", _LOCAL_BITS).alias("__part"),
                           F.col("__rid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("__local"))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part",
                            F.coalesce(F.sum("__cnt").over(before), F.lit(0)).alias("__offset"),
                            F.sum("__cnt").over(Window.partitionBy()).alias(n_col))
    out = tagged.join(F.broadcast(offsets), on="__part", how="inner")
    return out.select(*[F.col(c) for c in df.columns],
                      (F.col("__offset") + F.col("__local")).cast("long").alias(pos_col),
                      F.col(n_col).cast("long").alias(n_col))


def holdout_part(pos: Column, n: Column, valid_fraction: float = 0.26) -> Column:
    """'train' for positions below floor((1 - valid_fraction) * n), else 'valid' (double arithmetic)."""
    cut = F.floor(F.lit(1.0 - float(valid_fraction)) * n.cast("double"))
    return F.when(pos < cut, F.lit("train")).otherwise(F.lit("valid"))


def holdout_split(df: DataFrame, valid_fraction: float = 0.26, order: Sequence[str] = (TIME_COL, ID_COL),
                  part_col: str = "part") -> DataFrame:
    """Time holdout: the first floor((1 - fraction) * n) rows fit ('train'), the rest validate.

    The cut is by rows, so one time value can fall on both sides.
    """
    pos = with_position(df, order)
    return pos.withColumn(part_col, holdout_part(F.col("pos"), F.col("n"), valid_fraction)).drop("pos", "n")


def fold_of(pos: Column, n: Column, k: int) -> Column:
    """Contiguous fold of a position: the first n mod k folds hold one extra row."""
    q = F.floor(n / F.lit(k)).cast("long")
    r = (n % F.lit(k)).cast("long")
    big = r * (q + 1)
    return (F.when(pos < big, F.floor(pos / (q + 1)))
            .when(q > 0, r + F.floor((pos - big) / F.when(q > 0, q)))
            ).cast("int")


def contiguous_folds(df: DataFrame, k: int = 5, order: Sequence[str] = (TIME_COL, ID_COL),
                     fold_col: str = "fold") -> DataFrame:
    """Assign k consecutive blocks in time order, fold 0 first; no shuffling of rows."""
    pos = with_position(df, order)
    return pos.withColumn(fold_col, fold_of(F.col("pos"), F.col("n"), k)).drop("pos", "n")


def split_balance_curve(df: DataFrame, steps: int = 100, label_col: str = LABEL_COL,
                        order: Sequence[str] = (TIME_COL, ID_COL)) -> DataFrame:
    """Label rate before and after each of ``steps`` candidate cuts.

    Step s cuts at idx = floor(s * (1 / steps) * n) in double precision.  Rows
    are counted by the last cut at or before them; a running sum over these
    ``steps`` rows then gives every cut.
    """
    pos = with_position(df.select(*order, label_col), order)
    unit = 1.0 / steps if steps != 100 else 0.01

    def cut(step):
        return F.floor(step.cast("double") * F.lit(unit) * F.col("n").cast("double"))

    near = F.least(F.floor(F.col("pos") / (F.lit(unit) * F.col("n"))), F.lit(steps - 1))
    last = (F.when(cut(near) > F.col("pos"), near - 1)
            .when((near + 1 < steps) & (cut(near + 1) <= F.col("pos")), near + 1).otherwise(near))
    found = pos.select("n", label_col, last.cast("int").alias("last")).groupBy("last").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(label_col).alias("found"))
    listed = df.sparkSession.range(steps).select(F.col("id").cast("int").alias("step"))
    every = Window.orderBy("step")
    per_step = listed.join(F.broadcast(found), F.col("step") == F.col("last"), "left").select(
        "step", F.coalesce(F.sum("rows").over(Window.partitionBy()), F.lit(0)).alias("n"),
        F.sum("found").over(Window.partitionBy()).alias("frauds"),
        F.coalesce(F.sum("found").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("train_frauds"))
    perc = F.col("step").cast("double") * F.lit(unit)
    idx_col = F.floor(perc * F.col("n").cast("double")).cast("long")
    out = per_step.select(
        F.col("step").cast("int").alias("step"), perc.alias("perc"), idx_col.alias("idx"),
        F.col("n"), F.col("frauds"), F.col("train_frauds"))
    train = F.when(F.col("idx") > 0, F.col("train_frauds") / F.col("idx"))
    valid = F.when(F.col("n") - F.col("idx") > 0,
                   (F.col("frauds") - F.col("train_frauds")) / (F.col("n") - F.col("idx")))
    out = out.select("step", "perc", "idx", train.alias("train"), valid.alias("valid"),
                     (F.col("n") - F.col("idx")).alias("valid_rows"))
    return out.select("step", "perc", "idx", "train", "valid",
                      F.abs(F.col("train") - F.col("valid")).alias("diff"), "valid_rows")


def best_splits(curve: DataFrame, k: int = 5) -> DataFrame:
    """The k cuts with the smallest gap; a missing gap sorts last, ties by step."""
    top = curve.orderBy(F.asc_nulls_last("diff"), F.asc("step")).limit(k)
    w = Window.orderBy(F.asc_nulls_last("diff"), F.asc("step"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "step", "perc", "train", "valid", "diff",
                      F.col("idx").alias("train_rows"), "valid_rows")


def sample_order(df: DataFrame, seed: int, id_col: str = ID_COL) -> DataFrame:
    """Append ``sample_rank``, the place of each row in a seeded random order, and ``sample_of``, the number of rows.

    The order goes by a seeded 64-bit hash of the key (ties by key), so the
    same seed and input give the same ranks under any partitioning, and the
    hash spreads rows evenly across range partitions.
    """
    ranked = with_position(df.withColumn("__h", F.xxhash64(F.lit(int(seed)), F.col(id_col))), ["__h", id_col],
                           pos_col="sample_rank", n_col="sample_of")
    return ranked.drop("__h")


def first_of_order(ranked: DataFrame, fraction: float) -> DataFrame:
    """The first round-half-even(fraction * n) rows of a :func:`sample_order`; a larger fraction contains a smaller one.

    Rows without a rank stay.
    """
    size = F.bround(F.lit(float(fraction)) * F.col("sample_of").cast("double"), 0)
    return ranked.where(F.col("sample_rank").isNull() | (F.col("sample_rank") < size)).drop("sample_rank", "sample_of")


def sample_exact(df: DataFrame, fraction: float, seed: int, id_col: str = ID_COL) -> DataFrame:
    """Exactly round-half-even(fraction * n) rows, chosen without replacement."""
    return first_of_order(sample_order(df, seed, id_col), fraction)


def order_negatives(fit: DataFrame, seed: int = 1234, label_col: str = LABEL_COL, id_col: str = ID_COL) -> DataFrame:
    """All positives, and the negatives in a :func:`sample_order`, from which samples of any size can be taken.

    Rows whose label is neither 0 nor 1 belong to neither class and are dropped.
    """
    ordered = sample_order(fit.where(F.col(label_col) == 0), seed, id_col)
    return fit.where(F.col(label_col) == 1).unionByName(ordered, allowMissingColumns=True)


def downsample_negatives(fit: DataFrame, fraction: float = 1.0, seed: int = 1234,
                         label_col: str = LABEL_COL, id_col: str = ID_COL) -> DataFrame:
    """Every positive plus an exact-size seeded sample of the negatives.

    Rows whose label is neither 0 nor 1 belong to neither class and are dropped.
    Scores of a model fitted on the sample are not recalibrated.
    """
    if fraction >= 1.0:
        return fit.where(F.col(label_col).isin(0, 1))
    return first_of_order(order_negatives(fit, seed, label_col, id_col), fraction)


def running_totals(df: DataFrame, order: Sequence[str], values: dict[str, str], by: Sequence[str] = (),
                   num_partitions: int | None = None) -> DataFrame:
    """Aggregate of each value over the rows strictly before each row, within ``by`` groups.

    ``values`` maps a column to ``"sum"`` or ``"max"``; the result adds
    ``{col}_before`` (0 or NULL when nothing precedes) and ``{col}_total`` (over
    the whole group).  ``order`` must be total within a group.  Rows are range
    partitioned on ``order`` and checkpointed once, the aggregate within each
    partition runs as a window over (partition, group), and each partition
    gets the aggregate of all earlier partitions from a table with one row per
    partition and group, so ``by`` should have few distinct values.
    """
    order, by = list(order), list(by)
    parts = _partitions(df, num_partitions)
    tagged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("__part", F.shiftright(F.monotonically_increasing_id(), _LOCAL_BITS)))
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)

    fn = {"sum": F.sum, "max": F.max}
    part_tot = tagged.groupBy("__part", *by).agg(*[fn[how](c).alias(f"__p_{c}") for c, how in values.items()])
    earlier = (Window.partitionBy(*by).orderBy("__part") if by else Window.orderBy("__part"))
    whole = Window.partitionBy(*by) if by else Window.partitionBy()
    offsets = part_tot.select(
        "__part", *by,
        *[fn[how](f"__p_{c}").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__o_{c}")
          for c, how in values.items()],
        *[fn[how](f"__p_{c}").over(whole).alias(f"{c}_total") for c, how in values.items()])

    local_w = Window.partitionBy("__part", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select("*", *[fn[how](c).over(local_w).alias(f"__l_{c}") for c, how in values.items()])
    joined = local.join(F.broadcast(offsets), on=["__part", *by], how="inner")
    before = []
    for c, how in values.items():
        lo, off = F.col(f"__l_{c}"), F.col(f"__o_{c}")
        if how == "sum":
            before.append((F.coalesce(lo, F.lit(0)) + F.coalesce(off, F.lit(0))).alias(f"{c}_before"))
        else:
            before.append(F.greatest(lo, off).alias(f"{c}_before"))
    return joined.select(*[F.col(c) for c in df.columns], *before,
                         *[F.col(f"{c}_total") for c in values])
