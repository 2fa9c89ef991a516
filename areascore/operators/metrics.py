"""Classification metrics. Inputs have a true ``label`` and a ``predicted`` class or ``probs``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, posexplode

from areascore.operators.ordering import with_running_totals

METRICS = ("precision", "recall", "f1")


def confusion_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count rows (``n``) per group, true class and predicted class, for the metrics below."""
    return df.groupBy(*group_cols, "label", "predicted").agg(count("*").alias("n"))


def accuracy(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute accuracy, balanced accuracy over the classes present, and mean absolute error."""
    class_stats = df.groupBy(*group_cols, "label").agg(
        expr("count(*) AS support"),
        expr("count_if(predicted = label) AS correct"),
        expr("sum(abs(predicted - label)) AS error"),
    )
    return class_stats.groupBy(*group_cols).agg(
        expr("sum(support) AS n"),
        expr("sum(correct) / sum(support) AS accuracy"),
        # Sum in sorted order so identical predictions give identical floating-point scores.
        expr(
            """aggregate(sort_array(collect_list(correct / support)), 0D, (a, b) -> a + b)
            / nullif(count(*), 0) AS balanced_accuracy"""
        ),
        expr("sum(error) / sum(support) AS mean_abs_error"),
    )


def class_metrics(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute per-class precision, recall and F1 from confusion counts; 0 on zero division."""
    stacked = counts.selectExpr(
        *group_cols,
        """stack(2, label, n, 0L, if(predicted = label, n, 0L), predicted, 0L, n, 0L)
            AS (class_code, support, predicted_rows, correct_rows)""",
    )
    totals = stacked.groupBy(*group_cols, "class_code").agg(
        *(
            F.sum(name).alias(name)
            for name in ("support", "predicted_rows", "correct_rows")
        )
    )
    return totals.selectExpr(
        "*",
        "correct_rows / greatest(predicted_rows, 1) AS precision",
        "correct_rows / greatest(support, 1) AS recall",
        "2 * correct_rows / greatest(predicted_rows + support, 1) AS f1",
    )


def report(df: DataFrame, *group_cols: str) -> DataFrame:
    """Build a classification report: per-class metrics, macro and weighted averages, and accuracy.

    Each row is a weighted mean over classes that occur. Accuracy is recall weighted by support.
    """
    report_rows = class_metrics(
        confusion_counts(df, *group_cols), *group_cols
    ).selectExpr(
        *group_cols,
        "support",
        """stack(4,
            string(class_code), 1L, precision, recall, f1,
            'macro avg', 1L, precision, recall, f1,
            'weighted avg', support, precision, recall, f1,
            'accuracy', support, recall, recall, recall
        ) AS (item, weight, precision, recall, f1)""",
    )
    return report_rows.groupBy(*group_cols, "item").agg(
        *(expr(f"sum(weight * {name}) / sum(weight) AS {name}") for name in METRICS),
        F.sum("support").alias("support"),
    )


def explode_one_vs_rest(df: DataFrame) -> DataFrame:
    """Explode each row per ``class_code``, with its ``probability`` and a ``positive`` flag."""
    exploded = df.select(
        "label", posexplode("probs").alias("class_code", "probability")
    )
    return exploded.selectExpr(
        "class_code", "probability", "label = class_code AS positive"
    )


def probability_counts(df: DataFrame) -> DataFrame:
    """Count rows (``n``) and ``positives`` per class and distinct probability."""
    return (
        explode_one_vs_rest(df)
        .groupBy("class_code", "probability")
        .agg(count("*").alias("n"), count_if("positive").alias("positives"))
    )


def threshold_sweep(df: DataFrame) -> DataFrame:
    """Return probability counts with ``flagged`` and ``true_positives`` at or above each value."""
    sweep = with_running_totals(
        probability_counts(df), ["class_code"], desc("probability"), ["n", "positives"]
    )
    return sweep.withColumnsRenamed(
        {"running_n": "flagged", "running_positives": "true_positives"}
    )


def ranking_metrics(df: DataFrame) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC, average precision and Brier score of each class."""
    concordant_pairs = "double(n - positives) * (true_positives - positives / 2)"
    squared_error = (
        "positives * pow(1 - probability, 2) + (n - positives) * pow(probability, 2)"
    )
    return (
        threshold_sweep(df)
        .groupBy("class_code")
        .agg(
            expr("sum(positives) AS positives"),
            expr("sum(n - positives) AS negatives"),
            expr(f"sum({concordant_pairs}) AS outranked"),
            expr("sum(positives * (true_positives / flagged)) AS precisions"),
            expr(f"sum({squared_error}) / sum(n) AS brier"),
        )
        .selectExpr(
            "class_code",
            "positives",
            "negatives",
            "try_divide(outranked, double(positives) * negatives) AS roc_auc",
            "try_divide(precisions, positives) AS average_precision",
            "brier",
        )
    )
