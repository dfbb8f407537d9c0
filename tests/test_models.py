"""Model invariants on the smallest tables with a few boosting rounds."""

import random
import tempfile

import pytest
from txnrisk.plans import training
from txnrisk.plans.features import build_features_v0


def test_parameter_draws_in_range_and_reproducible():
    draws = training.draw_parameters(50, seed=11)
    assert draws == training.draw_parameters(50, seed=11)
    for p in draws:
        for name, (lo, hi, _) in training.SEARCH_SPACE.items():
            assert lo <= p[name] <= hi


@pytest.fixture
def stopping_fits(monkeypatch):
    """Lets a number of fits end and stops all others; returns a function that sets the number and lists what was fitted."""
    fit, left, fitted = training.train_parts, [0], []

    def train_parts(fit_part, valid, params, *args, **kwargs):
        if not left[0]:
            raise RuntimeError("stopped for the test")
        left[0] -= 1
        fitted.append(params)
        return fit(fit_part, valid, params, *args, **kwargs)

    def allow(number):
        left[0] = number
        fitted.clear()
        return fitted

    monkeypatch.setattr(training, "train_parts", train_parts)
    monkeypatch.setattr(training, "SIDE_BY_SIDE", 1)
    return allow


def test_conflicting_identities_keep_their_own_scores_and_share_a_submission_row(spark):
    scores = spark.createDataFrame([(1, 0.2), (1, 0.6), (2, 0.5)], "TransactionID long, prediction double")
    template = spark.createDataFrame([(1, 0.5), (2, 0.5), (3, 0.5)], "TransactionID long, isFraud double")
    filled = training.write_submission(template, scores, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert {r["TransactionID"]: r["isFraud"] for r in filled} == {1: pytest.approx(0.4), 2: 0.5, 3: None}
