"""Documents to learn from: bounded samples, which leave out labels held out for tests; and a calibration line."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.text import text_of
from txnrisk.session import materialize


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents, by the hash of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled documents, picked by hash.

    The ids of the sample are bounded by ``max_rows``, hence the broadcast.
    """
    chosen = (labels.where(~held_out() & F.col(label).isin(0, 1))
              .select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    return materialize(_with_text(docs, chosen).select("doc_id", "text", "label"))


def _with_text(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents that a bounded table names in ``id``."""
    texts = docs.select("doc_id", text_of().alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))


def fit_logistic(x: np.ndarray, y: np.ndarray, times: np.ndarray | None = None, ridge: float = 1e-2) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on one variable, by Newton's method; each row counts ``times``."""
    times = np.ones(len(x)) if times is None else times
    design = np.stack([np.ones(len(x)), x], axis=1)
    share = (times @ y + 0.5) / (times.sum() + 1)
    weights = np.array([np.log(share / (1 - share)), 0.0])
    for _ in range(50 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (times * (y - p)) - ridge * weights
        curve = (design * (times * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])
