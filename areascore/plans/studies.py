"""Jobs that process the trial log of previous hyperparameter searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from areascore.operators.trials import (
    LAST_FINAL_TRIAL,
    select_best_trials,
    with_mean_scores,
)
from areascore.plans.run import Run
from areascore.sources.keyed_table import KeyedTable

HYPERPARAMETERS = (
    "iterations",
    "tree_depth",
    "learning_rate",
    "random_strength",
    "bagging_temperature",
    "border_count",
)


def _score_trials(trials_df: DataFrame) -> DataFrame:
    return with_mean_scores(trials_df.dropDuplicates(["trial_id"]))


def merge_trials(target_table: KeyedTable, trials_df: DataFrame) -> None:
    """Upsert trials that are missing from the target table or whose state has changed."""
    updates_df = _score_trials(trials_df)
    if target_table.latest_version() is not None:
        updates_df = updates_df.join(
            target_table.read(), ["trial_id", "trial_state"], "left_anti"
        )
    target_table.upsert(updates_df)


def final_study_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    up_to_trials: Sequence[int] = (25, LAST_FINAL_TRIAL, LAST_FINAL_TRIAL),
) -> DataFrame:
    """Merge each study's first trials into the final trials table and export it as CSV.

    Runs one merge per trial number cutoff in ``up_to_trials``. Merges are idempotent.
    """
    run = Run(spark, input_dir, output_dir)
    target_table = KeyedTable(spark, run.path("final_trials"), "trial_id")
    for cutoff in up_to_trials:
        merge_trials(
            target_table,
            run.inputs.read("search_trials").where(col("trial_number") <= cutoff),
        )
    merged_df = target_table.read()
    run.write_csv("final_trials_csv", merged_df)
    return merged_df.select(
        "trial_id",
        "study_name",
        "trial_number",
        "trial_state",
        "avg_train",
        "avg_valid",
        "overfitting_gap",
    )


def best_trial_per_study(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the hyperparameters with the best mean validation score in each study."""
    run = Run(spark, input_dir, output_dir)
    trial_cols = ("study_name", "trial_id", "trial_number", "avg_valid")
    best_df = select_best_trials(
        _score_trials(run.inputs.read("search_trials")).select(
            *trial_cols, *HYPERPARAMETERS
        )
    )
    return run.write(
        "best_settings_per_study",
        best_df.select(*trial_cols, "candidates", *HYPERPARAMETERS),
    )
