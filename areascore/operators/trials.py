"""Summaries of logged hyperparameter search trials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, when

from areascore.functions.arithmetic import array_mean
from areascore.operators.joins import lookup_join

COMPLETE = "COMPLETE"
# Highest trial number included in a study's final table.
LAST_FINAL_TRIAL = 50
TIE_TOLERANCE = 1e-12


def with_mean_scores(trials: DataFrame) -> DataFrame:
    """Add mean train and validation scores, and the gap between them, for completed trials."""
    is_complete = col("trial_state") == COMPLETE
    return trials.select(
        "*",
        when(is_complete, array_mean("train_scores")).alias("avg_train"),
        when(is_complete, array_mean("valid_scores")).alias("avg_valid"),
    ).selectExpr("*", "avg_train - avg_valid AS overfitting_gap")


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Return the trial with the highest ``avg_valid`` per study, with a ``candidates`` count.

    Near ties are broken by lowest trial number, then lowest ID. Uses two aggregations instead of
    a window so that a very large study is still distributed across tasks.
    """
    candidates = trials.where("avg_valid IS NOT NULL")
    study_stats = candidates.groupBy("study_name").agg(
        F.max("avg_valid").alias("highest"), count("*").alias("candidates")
    )
    earliest_trial = min_by(struct(*trials.columns), struct("trial_number", "trial_id"))
    return (
        lookup_join(candidates, study_stats, "study_name", study_stats.count())
        .where(col("avg_valid") >= col("highest") - TIE_TOLERANCE)
        .groupBy("study_name", "candidates")
        .agg(earliest_trial.alias("best"))
        .select("best.*", "candidates")
    )
