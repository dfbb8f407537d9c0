"""Fraud rings, label history, redundant columns and payment bursts against plain Python over small made-up tables."""

import random
import tempfile
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from txnrisk.operators.history import label_history
from txnrisk.operators.redundancy import redundant_columns
from txnrisk.operators.rings import fraud_rings


def test_rings_connect_cards_through_others(spark):
    paid = [(1, 1, 10, 5.0, 7.0), (2, 1, 20, 5.0, None), (3, 1, 20, 6.0, 1.0), (4, 1, 30, 6.0, 2.0), (5, 0, 40, 5.0, 9.0),
            (6, 1, 50, None, 9.0), (7, 1, 60, 5.0, 9.0), (8, 1, 10, None, 0.5), (9, 1, None, 5.0, 1.0), (10, 1, 70, 8.0, 1.0)]
    seen = [(1, "a"), (2, "a"), (3, "b"), (4, "b"), (4, "c"), (5, "a"), (6, "a"), (7, "A"), (9, "a"), (10, None), (10, "a")]
    frauds = spark.createDataFrame(paid, "TransactionID long, isFraud int, card1 long, addr1 double, TransactionAmt double")
    devices = spark.createDataFrame(seen, "TransactionID long, DeviceInfo string")
    rows = sorted(map(tuple, fraud_rings(frauds, devices).collect()))
    assert rows == [(card, 10, 3, 5, 10.5) for card in (10, 20, 30)]
    assert fraud_rings(frauds.limit(0), devices).count() == 0


def test_label_history_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([0, 3599, 3600, rng.randint(0, 20000)]), rng.choice(["x", "x", "X", None, f"k{i % 9}"]),
             rng.choice([0, 0, 1, None])) for i in range(500)]
    df = spark.createDataFrame(rows, "TransactionID long, TransactionDT long, key string, isFraud int")
    found = {r["TransactionID"]: r for r in label_history(df.drop("isFraud"), df, "key", 3600).collect()}
    assert len(found) == len(rows)
    for i, t, key, _ in rows:
        past = [label for _, u, k, label in rows if k == key and u <= t - 3600]
        known, frauds = (None, None) if key is None else (len(past), past.count(1))
        assert (found[i]["key_known"], found[i]["key_frauds"]) == (known, frauds)
        assert found[i]["key_fraud_rate"] == (frauds / known if known else None)


def test_redundant_columns_match_pandas(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=600)
    table = pd.DataFrame({
        "base": base, "shifted": 1e9 - 3 * base, "near": base + rng.normal(size=600) / 4, "other": rng.normal(size=600),
        "constant": 7.3, "rare": np.where(np.arange(600) < 99, base, np.nan),
        # constant wherever "late" is there, though it varies elsewhere
        "early": np.where(np.arange(600) < 300, base, 0.1), "late": np.where(np.arange(600) < 300, np.nan, base),
        "endless": np.where(np.arange(600) % 9 == 0, np.inf, base)})
    rows = redundant_columns(spark.createDataFrame(table).repartition(3)).collect()
    numbers = table.replace([np.inf], np.nan)
    r = numbers.corr(min_periods=100)
    r.loc["early", "late"] = r.loc["late", "early"] = np.nan
    kept = []
    assert [row["column_name"] for row in rows] == sorted(table, key=lambda c: (numbers[c].isna().sum(), c))
    for row in rows:
        strong = r.loc[row["column_name"], kept].dropna()
        strong = strong[strong.abs() > 0.9]
        assert row["kept"] == strong.empty
        if strong.empty:
            kept.append(row["column_name"])
        else:
            assert row["covered_by"] == strong.abs().idxmax()
            assert row["correlation"] == pytest.approx(strong[row["covered_by"]], abs=1e-9)
    assert {"base", "constant", "rare", "other", "early"} <= set(kept) and "shifted" not in kept
    assert all(row["kept"] for row in redundant_columns(spark.createDataFrame(table).limit(0)).collect())
