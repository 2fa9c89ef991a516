"""Reproducible samples, splits, folds and class weights for the labelled properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from areascore import datasets
from areascore.operators import sampling
from areascore.sources.storage import materialize
from areascore.sources.tables import Tables


def _materialize_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return materialize(datasets.labels(Tables(spark, input_dir)), "labels")


def exact_fraction_sample(
    spark: SparkSession, input_dir: str, share: float = 0.8, seed: int = sampling.SEED
) -> DataFrame:
    """Randomly flag an exact fraction of the properties with a non-null condition."""
    labelled = Tables(spark, input_dir).properties(
        "fips", "condition_cat", where=isnotnull("condition_cat")
    )
    df = materialize(labelled, "labelled")
    return df.withColumn("sampled", sampling.in_sample(df, "propid", share, seed))


def stratified_split(
    spark: SparkSession,
    input_dir: str,
    test_share: float = 0.2,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Split the labelled properties into train and test sets with the same class proportions."""
    df = _materialize_labels(spark, input_dir)
    is_test = sampling.in_holdout(df, "propid", "label", test_share, seed)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def stratified_folds(
    spark: SparkSession, input_dir: str, folds: int = 3, seed: int = sampling.SEED
) -> DataFrame:
    """Assign the labelled properties to stratified cross-validation folds of equal size."""
    df = _materialize_labels(spark, input_dir)
    return df.withColumn(
        "fold", sampling.fold_number(df, "propid", "label", folds, seed)
    )


def balanced_class_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weight each labelled property so that every class has the same total weight."""
    df = datasets.labels(Tables(spark, input_dir))
    return sampling.with_balanced_weights(df, sampling.class_counts(df))
