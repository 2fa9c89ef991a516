"""Reports that evaluate the input class probabilities against observed conditions."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, struct, trunc, try_divide

from areascore import datasets
from areascore.frames import create_local_df
from areascore.functions.arithmetic import utc_date
from areascore.functions.conditions import CLASSES, label_to_class, likeliest
from areascore.functions.recodes import urbanicity
from areascore.operators import metrics
from areascore.operators.joins import merge_join
from areascore.operators.spatial import ShapeIndex
from areascore.sources.storage import materialize
from areascore.sources.tables import Tables


def _with_predicted_class(scores_df: DataFrame) -> DataFrame:
    return scores_df.withColumn("predicted", likeliest("probs")).drop("probs")


def accuracy_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute accuracy and balanced accuracy for the train and test splits."""
    predictions_df = _with_predicted_class(
        datasets.load_labelled_scores(Tables(spark, input_dir))
    )
    split_df = predictions_df.selectExpr(
        "*", "if(in_training, 'train', 'test') AS split"
    )
    return metrics.accuracy(split_df, "split").drop("mean_abs_error")


def confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count holdout properties for all 36 pairs of true and predicted class."""
    counts_df = metrics.confusion_counts(
        _with_predicted_class(datasets.load_holdout_scores(Tables(spark, input_dir)))
    )
    class_pairs_df = create_local_df(
        spark, product(CLASSES, CLASSES), "label int, predicted int"
    )
    return (
        class_pairs_df.join(counts_df, ["label", "predicted"], "left")
        .selectExpr(
            "label AS true_class", "predicted AS predicted_class", "coalesce(n, 0) AS n"
        )
        .withColumn(
            "share_of_true",
            try_divide("n", F.sum("n").over(Window.partitionBy("true_class"))),
        )
    )


def classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute holdout precision, recall and F1 per class, plus their averages and accuracy."""
    return metrics.report(
        _with_predicted_class(datasets.load_holdout_scores(Tables(spark, input_dir)))
    )


def class_ranking_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute one-vs-rest ROC AUC, average precision and Brier score on the holdout set."""
    metrics_df = metrics.ranking_metrics(
        datasets.load_holdout_scores(Tables(spark, input_dir))
    )
    classes_df = create_local_df(spark, zip(CLASSES), "class_code int")
    return classes_df.join(metrics_df, "class_code", "left").fillna(
        0, ["positives", "negatives"]
    )


def precision_recall_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-class precision and recall on the training set at each distinct probability."""
    return metrics.threshold_sweep(
        datasets.load_training_scores(Tables(spark, input_dir))
    ).selectExpr(
        "class_code",
        "probability AS threshold",
        "flagged",
        "true_positives",
        "true_positives / flagged AS precision",
        "try_divide(true_positives, total_positives) AS recall",
    )


def reliability_bins(spark: SparkSession, input_dir: str, bins: int = 10) -> DataFrame:
    """Compare mean holdout probability with observed frequency in equal-width bins per class."""
    bin_no = expr(f"int(least(floor({bins} * probability), {bins - 1})) AS bin_no")
    return (
        metrics.explode_one_vs_rest(
            datasets.load_holdout_scores(Tables(spark, input_dir))
        )
        .groupBy("class_code", bin_no)
        .agg(
            expr("count(*) AS n"),
            expr("count_if(positive) AS positives"),
            expr("avg(probability) AS mean_probability"),
            expr("count_if(positive) / count(*) AS observed_share"),
        )
    )


def accuracy_by_urbanicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute holdout accuracy metrics by urbanicity (urban, suburban, rural or unknown)."""
    tables = Tables(spark, input_dir)
    holdout_df = _with_predicted_class(
        tables.read("model_scores").where("NOT in_training")
    )
    properties_df = merge_join(
        datasets.labels(tables, "lon", "lat"), holdout_df, "propid"
    )
    properties_df = materialize(
        properties_df.select("propid", "label", "predicted", "lon", "lat"), "held-out"
    )
    enriched_df = ShapeIndex.build(datasets.load_ruca_layer(tables)).attach_first(
        properties_df, "propid", tables.points()
    )
    urbanicity_col = expr(urbanicity("ruca2010", otherwise="'Unknown'"))
    return metrics.accuracy(
        enriched_df.withColumn("urbanicity", urbanicity_col), "urbanicity"
    )


def prediction_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest predictions for unlabelled properties against their first later label, by month."""
    tables = Tables(spark, input_dir)
    first_labels_df = (
        tables.read("property_updates")
        .withColumn("label", label_to_class("condition_cat"))
        .where("NOT is_deleted AND changed_at IS NOT NULL AND label IS NOT NULL")
        .groupBy("propid")
        .agg(F.min(struct("changed_at", "update_id", "label")).alias("report"))
        .select("propid", "report.*")
    )
    unlabelled_df = tables.properties(where=isnull("condition_cat")).select("propid")
    predictions_df = merge_join(
        unlabelled_df, _with_predicted_class(tables.read("model_scores")), "propid"
    )
    return (
        merge_join(first_labels_df, predictions_df, "propid")
        .groupBy(trunc(utc_date("changed_at"), "month").alias("change_month"))
        .agg(
            expr("count(*) AS n"),
            expr("count_if(predicted = label) / count(*) AS accuracy"),
            expr("count_if(abs(predicted - label) <= 1) / count(*) AS within_one"),
            expr("avg(predicted - label) AS mean_error"),
        )
    )
