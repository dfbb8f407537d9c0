"""Approximate summaries stay within their stated bounds of the exact answers."""

from pyspark.sql import functions as F

from txnrisk.columns import QUARTILE_COLS
from txnrisk.operators import sketches
from txnrisk.sources.tables import transactions


def test_approx_quartiles_rank_error(spark, data_root):
    tx = transactions(spark, str(data_root / "sf0.01"), "train")
    got = {r["column_name"]: r for r in sketches.approx_quartiles(tx, QUARTILE_COLS).collect()}
    for c in QUARTILE_COLS:
        values = sorted(r[0] for r in tx.where(F.col(c).isNotNull()).select(c).collect())
        n = len(values)
        assert got[c]["count"] == n
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[c][key]
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            target = p * n
            assert below - 0.001 * n - 1 <= target <= upto + 0.001 * n + 1


def test_heavy_hitters_bounds(spark, data_root):
    tx = transactions(spark, str(data_root / "sf0.01"), "train")
    n = tx.count()
    exact = {r["card1"]: r["count"] for r in tx.where(F.col("card1").isNotNull()).groupBy("card1").count().collect()}
    got = {r["card1"]: r["approx_count"] for r in sketches.heavy_hitters(tx, "card1", 0.01).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)
