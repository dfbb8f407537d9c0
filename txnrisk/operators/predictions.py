"""Combining per-model scores: fold averages, in-fold scores, submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import ID_COL


def average_fold_scores(scores: DataFrame, id_col: str = ID_COL, model_col: str = "model",
                        score_col: str = "score", out_col: str = "prediction") -> DataFrame:
    """Equal-weight mean of the models' scores per key, from long-form ``(key, model, score)`` rows."""
    return scores.groupBy(id_col).agg(F.avg(score_col).alias(out_col))


def in_fold_scores(scores: DataFrame, id_col: str = ID_COL, fold_col: str = "fold", model_col: str = "model",
                   score_col: str = "score") -> DataFrame:
    """Score each row with the last model that trained on it.

    Model m trained on every fold except m, so a row of fold f is scored by the
    highest-numbered model other than f.  Input is long-form
    ``(key, fold, model, score)``; one output row per key.
    """
    trained = scores.where(F.col(model_col) != F.col(fold_col))
    return (trained.groupBy(id_col, fold_col)
            .agg(F.max_by(F.struct(F.col(model_col), F.col(score_col)), F.col(model_col)).alias("__last"))
            .select(id_col, F.col(fold_col).cast("int").alias(fold_col),
                    F.col("__last")[model_col].cast("int").alias("model"),
                    F.col("__last")[score_col].alias("in_fold_score")))
