"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

TABLES = ("train_transaction", "test_transaction", "train_identity", "test_identity", "sample_submission")


def duckdb_rows(data_dir: Path, sql: str):
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, places) + 0.0
    if isinstance(v, bool):
        return v
    if hasattr(v, "__int__") and not isinstance(v, (str, bytes)) and type(v).__name__ == "Decimal":
        return round(float(v), places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _int_float(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def multiset(rows, places=6):
    return Counter(tuple(_norm(_int_float(v), places) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _exact(v):
    v = _int_float(v)
    if isinstance(v, float) and not math.isfinite(v):
        return _norm(v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    return v


def assert_same(spark_df, data_dir: Path, sql: str, places=6):
    """Same columns, and the same rows up to order and floating-point rounding."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = spark_df.collect()
    a = sorted((tuple(_exact(v) for v in r) for r in got), key=lambda r: repr(tuple(_norm(v, 3) for v in r)))
    b = sorted((tuple(_exact(v) for v in r) for r in expected), key=lambda r: repr(tuple(_norm(v, 3) for v in r)))
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    if all(_close(x, y) for x, y in zip(a, b)):
        return
    ma, mb = multiset(got, places), multiset(expected, places)
    only_spark = list((ma - mb).items())[:5]
    only_sql = list((mb - ma).items())[:5]
    raise AssertionError(f"only in Spark {only_spark}; only in SQL {only_sql}")
