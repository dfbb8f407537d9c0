"""Edge cases of the operators on small frames built here, checked against hand-worked values
or brute-force computations."""

import itertools
import math
import random

import pytest

from txnrisk.functions.scalar import domain_first, domain_rest
from txnrisk.operators import  joins, positions, predictions, quality


def rows(df, order=None):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_split_domain(spark):
    df = spark.createDataFrame([("a.co.uk",), ("a",), ("a..b",), (None,), ("Ab.x ",), ("",)], "d string")
    got = [tuple(r) for r in df.select(domain_first("d"), domain_rest("d")).collect()]
    assert got == [("a", "co.uk"), ("a", ""), ("a", ".b"), (None, None), ("Ab", "x "), ("", "")]


def test_enrich_multiplies_and_keeps_unmatched(spark):
    left = spark.createDataFrame([(1,), (2,)], "TransactionID long")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z")], "TransactionID long, d string")
    out = joins.enrich(left, right, flag_col="has_identity")
    assert sorted(r["TransactionID"] for r in out.collect()) == [1, 1, 2]


def test_fill_template_by_key(spark):
    template = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.5)], "TransactionID long, isFraud double")
    scores = spark.createDataFrame([(3, 0.9), (1, 0.1)], "TransactionID long, prediction double")
    out = joins.fill_template(template, scores)
    assert rows(out, ["TransactionID"]) == [(1, 0.1), (2, None), (3, 0.9)]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_positions_exact_under_any_partitioning(spark, parts):
    data = [(i, random.Random(i).randint(0, 20)) for i in range(200)]
    df = spark.createDataFrame(data, "TransactionID long, TransactionDT long").repartition(parts)
    got = {r["TransactionID"]: r["pos"] for r in positions.with_position(df, num_partitions=parts).collect()}
    expect = {k: i for i, (k, _) in enumerate(sorted(data, key=lambda x: (x[1], x[0])))}
    assert got == expect


def test_holdout_and_fold_sizes(spark):
    df = spark.createDataFrame([(i, i // 3, 0) for i in range(10)], "TransactionID long, TransactionDT long, isFraud int")
    parts = rows(positions.holdout_split(df, 0.26).groupBy("part").count(), ["part"])
    assert parts == [("train", 7), ("valid", 3)]
    df13 = spark.createDataFrame([(i, i, 0) for i in range(13)], "TransactionID long, TransactionDT long, isFraud int")
    sizes = rows(positions.contiguous_folds(df13, 5).groupBy("fold").count(), ["fold"])
    assert sizes == [(0, 3), (1, 3), (2, 3), (3, 2), (4, 2)]


def test_split_curve_cut_and_empty_prefix(spark):
    df = spark.createDataFrame([(i, i, 1 if i % 7 == 0 else 0) for i in range(1500)],
                               "TransactionID long, TransactionDT long, isFraud int")
    curve = {r["step"]: r for r in positions.split_balance_curve(df).collect()}
    assert curve[29]["idx"] == 434
    assert curve[0]["train"] is None and curve[0]["diff"] is None
    brute = sum(1 for i in range(434) if i % 7 == 0) / 434
    assert curve[29]["train"] == pytest.approx(brute)
    best = rows(positions.best_splits(positions.split_balance_curve(df), 100).select("step"))
    assert best[-1] == (0,)


def test_downsample_exact_and_keeps_positives(spark):
    data = [(i, i, 1) for i in range(3)] + [(10 + i, i, 0) for i in range(10)] + [(99, 5, None)]
    df = spark.createDataFrame(data, "TransactionID long, TransactionDT long, isFraud int")
    out = positions.downsample_negatives(df, 0.25, 1234)
    labels = sorted(r["isFraud"] for r in out.collect())
    assert labels == [0, 0, 1, 1, 1]
    again = positions.downsample_negatives(df.repartition(3), 0.25, 1234)
    assert sorted(r["TransactionID"] for r in out.collect()) == sorted(r["TransactionID"] for r in again.collect())


def _brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_in_fold_scores_pick_last_training_model(spark):
    data = [(k, f, m, float(10 * f + m)) for k, f in enumerate(range(5)) for m in range(5)]
    df = spark.createDataFrame(data, "TransactionID long, fold int, model int, score double")
    got = {r["fold"]: r["model"] for r in predictions.in_fold_scores(df).collect()}
    assert got == {0: 4, 1: 4, 2: 4, 3: 4, 4: 3}


def test_late_arrivals_against_brute_force(spark):
    rng = random.Random(3)
    data = [(i, rng.randint(0, 50)) for i in range(120)]
    df = spark.createDataFrame(data, "TransactionID long, TransactionDT long").repartition(4)
    got = {r["TransactionID"]: r["max_earlier_dt"] for r in quality.late_arrivals(df).collect()}
    expect = {}
    for i, (k, t) in enumerate(data):
        earlier = max((tt for kk, tt in data[:i]), default=None)
        if earlier is not None and earlier > t:
            expect[k] = earlier
    assert got == expect


def test_conflicting_records_and_fingerprint_laws(spark):
    # made-up identity records for the test: key 1 has two versions differing in b and c
    recs = spark.createDataFrame([(1, "x", None, 2.0), (1, "x", "y", 3.0), (2, "z", None, None)],
                                 "TransactionID long, a string, b string, c double")
    out = quality.conflicting_records(recs).collect()
    assert [(r["TransactionID"], r["records"], r["differing_columns"]) for r in out] == [(1, 2, ["b", "c"])]
    a = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    fp = quality.table_fingerprint(a, "t").first()["fingerprint"]
    assert quality.table_fingerprint(a.repartition(3).orderBy("y"), "t").first()["fingerprint"] == fp
    swapped = spark.createDataFrame([(None, "a"), ("a", None), (None, "a")], "x string, y string")
    assert quality.table_fingerprint(swapped, "t").first()["fingerprint"] != fp
    fewer = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert quality.table_fingerprint(fewer, "t").first()["fingerprint"] != fp
    empty_text = spark.createDataFrame([("a", ""), (None, "a"), ("a", None)], "x string, y string")
    assert quality.table_fingerprint(empty_text, "t").first()["fingerprint"] != fp


def test_basic_helpers(spark):
    from txnrisk.operators import basic
    trials = spark.createDataFrame([(1, 0.7), (2, None), (3, 0.8), (4, 0.8)], "trial int, valid_auc double")
    assert rows(basic.best_trials(trials, "valid_auc", 3).select("rank", "trial")) == [(1, 3), (2, 4), (3, 1)]
    df = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "TransactionID long, isFraud int")
    assert basic.filter_class(df, 1).count() == 1 and basic.filter_class(df, 0).count() == 1
    assert basic.drop_present(df, ["isFraud", "absent"]).columns == ["TransactionID"]
    assert basic.union_rows(df, df).count() == 6
