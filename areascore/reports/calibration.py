"""Reports that calibrate the input class probabilities and derive predictions from them."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, isnull

from areascore import datasets
from areascore.frames import create_local_df
from areascore.functions import conditions
from areascore.functions.conditions import CLASSES
from areascore.operators import metrics
from areascore.operators.class_mix import estimate_class_priors
from areascore.operators.isotonic import Curves
from areascore.operators.joins import merge_join
from areascore.operators.scoring import COMPLETED_COLUMNS, with_completed_condition
from areascore.operators.thresholds import (
    BEST_THRESHOLDS,
    best_thresholds,
    nearly_best_thresholds,
)
from areascore.plans.run import Run
from areascore.sources.storage import materialize, scratch_folder
from areascore.sources.tables import Tables

# Round calibrated probabilities to this many decimals before thresholding, so that values that
# differ only by floating-point error fall on the same side of the threshold.
THRESHOLD_DECIMALS = 9
STAGES = ("raw", "calibrated", "thresholded")


def best_f1_thresholds(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find and save the threshold that maximizes each class's F1 on the training set."""
    run = Run(spark, input_dir, output_dir)
    threshold_rows = best_thresholds(datasets.load_training_scores(run.inputs))
    run.write_json(
        "delivered_scores/thresholds",
        {row.class_code: row.threshold for row in threshold_rows},
    )
    return create_local_df(spark, threshold_rows, BEST_THRESHOLDS)


def approx_f1_thresholds(
    spark: SparkSession, input_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Find thresholds with an F1 within ``tolerance`` of the best, without sorting the training set."""
    thresholds_df = nearly_best_thresholds(
        datasets.load_training_scores(Tables(spark, input_dir)), tolerance
    )
    return thresholds_df.select("class_code", "positives", "threshold", "f1")


def threshold_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each scored record's class under the best F1 thresholds, and its argmax class."""
    tables = Tables(spark, input_dir)
    thresholds = [
        row.threshold for row in best_thresholds(datasets.load_training_scores(tables))
    ]
    return tables.read("model_scores").select(
        "propid",
        conditions.classes_passed("probs", thresholds).alias("classes_passed"),
        conditions.argmax_with_thresholds("probs", thresholds).alias("predicted"),
        conditions.likeliest("probs").alias("likeliest"),
    )


def isotonic_calibration_curves(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each class's isotonic curve, and evaluate it at every training probability."""
    run = Run(spark, input_dir, output_dir)
    counts_df = materialize(
        metrics.probability_counts(datasets.load_training_scores(run.inputs)), "counts"
    )
    curves = Curves.fit(counts_df, run.path("delivered_scores/curves"))
    fitted_df = curves.with_values(counts_df, {"fitted": ("class_code", "probability")})
    return fitted_df.withColumnRenamed("probability", "raw_probability")


def calibrated_probabilities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each scored record's probabilities and argmax class after isotonic calibration."""
    tables = Tables(spark, input_dir)
    calibrated_df = datasets.fit_score_calibration(tables).calibrate(
        tables.read("model_scores")
    )
    return calibrated_df.select(
        "propid", *conditions.probability_columns("probs"), "predicted"
    )


def calibration_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare per-class holdout metrics: raw, calibrated, and calibrated with tuned thresholds."""
    scores_df = datasets.load_labelled_scores(Tables(spark, input_dir))
    counts_df = metrics.probability_counts(scores_df.where("in_training"))
    curves = Curves.fit(counts_df, scratch_folder(spark, "curves"))
    rounded_probs_sql = ", ".join(
        f"round(probs[{code}], {THRESHOLD_DECIMALS})" for code in CLASSES
    )
    calibrated_df = curves.calibrate(
        scores_df.withColumn("raw", conditions.likeliest("probs"))
    ).selectExpr(
        "label",
        "in_training",
        "raw",
        "predicted AS calibrated",
        f"array({rounded_probs_sql}) AS probs",
    )
    calibrated_df = materialize(calibrated_df, "calibrated")

    thresholds = [
        row.threshold for row in best_thresholds(calibrated_df.where("in_training"))
    ]
    predictions_df = (
        calibrated_df.where("NOT in_training")
        .withColumn(
            "thresholded", conditions.argmax_with_thresholds("probs", thresholds)
        )
        .unpivot("label", list(STAGES), "stage", "predicted")
    )
    zero_counts_df = create_local_df(
        spark,
        ((stage, code, code, 0) for stage, code in product(STAGES, CLASSES)),
        "stage string, label int, predicted int, n bigint",
    )
    return metrics.class_metrics(
        metrics.confusion_counts(predictions_df, "stage").union(zero_counts_df), "stage"
    )


def complete_from_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute missing property conditions with the argmax class from ``model_scores``."""
    tables = Tables(spark, input_dir)
    predictions_df = tables.read("model_scores").select(
        "propid", conditions.likeliest("probs").alias("predicted")
    )
    properties_df = tables.properties("condition_cat", "lat", "lon")
    return with_completed_condition(
        merge_join(properties_df, predictions_df, "propid", "left")
    ).select("propid", "condition_cat", *COMPLETED_COLUMNS, "lat", "lon")


def unlabelled_class_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the class distribution of unlabelled properties by maximum likelihood.

    A model fitted with balanced class weights overstates rare classes, so its mean probabilities
    are a biased estimate of that distribution. They are included for comparison.
    """
    tables = Tables(spark, input_dir)
    unlabelled_df = tables.properties(where=isnull("condition_cat")).select("propid")
    scores_df = merge_join(tables.read("model_scores"), unlabelled_df, "propid")
    probs_df = materialize(
        scores_df.select(*conditions.probability_columns("probs")), "unlabelled"
    )
    row_count, *mean_probs = probs_df.select(
        count("*"), *map(avg, probs_df.columns)
    ).first()
    priors = estimate_class_priors(probs_df) if row_count else []
    return create_local_df(
        spark,
        (
            (code, row_count, mean_probs[code], prior)
            for code, prior in enumerate(priors)
        ),
        "class_code int, n bigint, mean_probability double, estimated_share double",
    )
