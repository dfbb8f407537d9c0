"""Card activity and distribution shift against plain Python over small made-up tables."""

import math
import random
from collections import Counter

import pytest

from txnrisk.operators.drift import population_stability
from txnrisk.operators.velocity import DAY, recent_activity


def test_recent_activity_matches_brute_force(spark):
    rng = random.Random(3)
    times = [rng.choice([0, DAY, 5 * DAY, 30 * DAY, 31 * DAY, rng.randint(0, 100 * DAY)]) for _ in range(400)]
    rows = [(i, t, rng.choice([7, 7, 7, 8, None]), rng.choice([1.5, 0.1, float("nan"), None, 99.950001]))
            for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "TransactionID long, TransactionDT long, card1 long, TransactionAmt double")
    found = {r["TransactionID"]: r for r in recent_activity(df).collect()}
    assert len(found) == len(rows)
    for i, t, card, _ in rows:
        for d in (1, 7, 30):
            near = [a for _, u, c, a in rows if c == card and card is not None and t - d * DAY <= u < t]
            assert found[i][f"card1_count_{d}d"] == len(near)
            total = sum(a for a in near if a is not None and not math.isnan(a))
            assert found[i][f"card1_amount_{d}d"] == pytest.approx(total, abs=1e-6)


def _psi(before, after):
    numbers = sorted(v for v in before if isinstance(v, float))
    cuts = [numbers[math.ceil(k * len(numbers) / 10) - 1] for k in range(1, 10)] if numbers else []

    def bins(values):
        return Counter(sum(c < v for c in cuts) if isinstance(v, float) else ("text", v) for v in values)

    p, q = bins(before), bins(after)
    share = [(max(p[b] / len(before), 1e-4), max(q[b] / len(after), 1e-4)) for b in p | q]
    return sum((y - x) * math.log(y / x) for x, y in share)


def test_stability_index_matches_brute_force(spark):
    rng = random.Random(4)
    schema = "TransactionID long, number double, text string, gone double, extra int"

    def table(shift, n):
        return [(i, rng.choice([None, float("nan"), round(rng.gauss(shift, 1), 1)]), rng.choice(["a", "A", "", None, f"t{shift}"]),
                 None, 1) for i in range(n)]

    before, after = table(0, 500), table(1, 300)
    rows = {r["column_name"]: r for r in population_stability(spark.createDataFrame(before, schema),
                                                              spark.createDataFrame(after, schema).drop("extra")).collect()}
    assert set(rows) == {"number", "text", "gone"}
    for at, name in ((1, "number"), (2, "text"), (3, "gone")):
        values = [[None if r[at] is None or r[at] != r[at] else r[at] for r in t] for t in (before, after)]
        assert rows[name]["psi"] == pytest.approx(_psi(*values), abs=1e-9)
        assert rows[name]["drifted"] == (rows[name]["psi"] > 0.1)
    empty = population_stability(spark.createDataFrame(before, schema), spark.createDataFrame([], schema))
    assert all(r["psi"] is None and r["drifted"] is None for r in empty.collect())
