"""Numeric columns that repeat what another column already tells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.columns import PROTECTED_COLS

SUMS = ("n", "a", "b", "aa", "bb", "ab")
UNSURE = 1e-9     # a spread this small beside the values themselves may be rounding
PAIRS_A_PASS = 100


def _finite(c: str):
    x = F.col(f"`{c}`").cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def _pair_sums(values: DataFrame, width: int) -> DataFrame:
    """Count, sums, sums of squares and sum of products of each pair of columns, over the rows that have both.

    ``values`` has one array column.  Each task adds up its rows as matrix
    products and hands on one row per pair.
    """
    left, right = np.triu_indices(width, 1)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((4, width, width))
        for batch in batches:
            if len(batch):
                x = np.array(batch["x"].tolist(), dtype=float)
                there = (~np.isnan(x)).astype(float)
                x = np.nan_to_num(x)
                total += there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x
        n, one, two, both = total
        yield pd.DataFrame({"i": left, "j": right, "n": n[left, right], "a": one[left, right], "b": one[right, left],
                            "aa": two[left, right], "bb": two[right, left], "ab": both[left, right]})

    schema = "i int, j int, " + ", ".join(f"{name} double" for name in SUMS)
    return values.mapInPandas(add, schema).groupBy("i", "j").agg(*[F.sum(name).alias(name) for name in SUMS])


def correlations(df: DataFrame, cols: Sequence[str], min_rows: int = 100) -> tuple[dict[str, int], dict[tuple[str, str], float]]:
    """Missing values of each column, and Pearson's r of each pair over the rows where both are finite.

    A pair with fewer than ``min_rows`` such rows, or with a column that is
    constant there, has none.  Values are centred and scaled first, which keeps
    the sums exact enough; where a column hardly varies within a pair, a
    second pass takes its extremes and Spark's own covariance.
    """
    stats = df.agg(F.count(F.lit(1)), *[F.struct(F.count(x), F.avg(x), F.stddev_pop(x), F.min(x) == F.max(x)).alias(f"s{i}")
                                        for i, x in enumerate(map(_finite, cols))]).first()
    total, stats = stats[0], dict(zip(cols, stats[1:]))
    missing = {c: total - s[0] for c, s in stats.items()}
    varied = [c for c in cols if stats[c][3] is False]
    if len(varied) < 2:
        return missing, {}
    scaled = [(_finite(c) - stats[c][1]) / (stats[c][2] or 1.0) for c in varied]
    found, unsure = {}, []
    for i, j, n, a, b, aa, bb, ab in _pair_sums(df.select(F.array(*scaled).alias("x")), len(varied)).collect():
        if n < min_rows:
            continue
        spread_a, spread_b = aa - a * a / n, bb - b * b / n
        if spread_a <= UNSURE * aa or spread_b <= UNSURE * bb:
            unsure.append((varied[i], varied[j]))
        else:
            found[varied[i], varied[j]] = (ab - a * b / n) / (spread_a * spread_b) ** 0.5
    for at in range(0, len(unsure), PAIRS_A_PASS):
        pairs = unsure[at:at + PAIRS_A_PASS]
        for pair, (varies, together, a, b) in zip(pairs, df.agg(*map(_spread, pairs)).first()):
            if varies and a and b:
                found[pair] = together / (a * b)
    return missing, found


def _spread(pair: tuple[str, str]):
    """Whether both columns vary over the rows that have both, with their covariance and deviations there."""
    a, b = map(_finite, pair)
    a, b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    return F.struct((F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), F.covar_pop(a, b), F.stddev_pop(a), F.stddev_pop(b))


def redundant_columns(df: DataFrame, limit: float = 0.9, exclude: Sequence[str] = PROTECTED_COLS) -> DataFrame:
    """For each numeric column whether it is kept, or else the kept column that covers it and their correlation.

    Columns are taken by rising number of missing values, then by name.  One is
    redundant if its correlation with a column kept before it is beyond
    ``limit`` in either direction.  Only one number per pair of columns reaches
    the driver.
    """
    cols = [f.name for f in df.schema if isinstance(f.dataType, T.NumericType) and f.name not in exclude]
    missing, found = correlations(df, cols)
    found |= {(b, a): r for (a, b), r in found.items()}
    kept, rows = [], []
    for c in sorted(cols, key=lambda c: (missing[c], c.encode())):
        r, cover = max(((found[c, k], k) for k in kept if (c, k) in found), key=lambda rk: abs(rk[0]), default=(0.0, None))
        if abs(r) > limit:
            rows.append((c, False, cover, float(r)))
        else:
            kept.append(c)
            rows.append((c, True, None, None))
    return df.sparkSession.createDataFrame(rows, "column_name string, kept boolean, covered_by string, correlation double")
