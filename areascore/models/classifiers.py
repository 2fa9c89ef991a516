"""Common interface for fitting, saving and loading condition classifiers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from areascore.frames import union_by_name
from areascore.models.binned_forest import MOST_BINS, MOST_DEPTH, BinnedFold
from areascore.models.boosting import Boosted, BoostingSettings, boost
from areascore.models.encoding import Encoding
from areascore.models.forest import Forest, ForestLearner, ForestSettings
from areascore.operators.features import FeatureSet
from areascore.operators.isotonic import Curves
from areascore.session import run_concurrently
from areascore.sources.storage import exists, read_json, write_json, write_table

LEARNERS = ("forest", "boosting")
# Minimum row count at which it is worth binning once for all forests in a hyperparameter search.
BINNING_THRESHOLD_ROWS = 100_000


class Classifier(Protocol):
    """Interface that the jobs require of a fitted model."""

    @property
    def features(self) -> FeatureSet:
        """The feature columns required by ``predict``."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probs`` (the six class probabilities) and ``predicted`` (the most likely class)."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model-specific files; callers should use ``save_classifier``."""


FitFn = Callable[[Mapping[str, float]], Classifier]
ValidateFn = Callable[[Mapping[str, float]], DataFrame]


@dataclass(frozen=True)
class Calibrated:
    """A classifier with isotonic calibration applied to its probabilities.

    ``base_id`` is the ID of the base model, as returned by ``read_model_id``.
    """

    base: Classifier
    curves: Curves
    base_id: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Calibrated:
        return cls(
            load_classifier(spark, f"{folder}/base"),
            Curves.load(spark, f"{folder}/curves"),
            read_json(spark, f"{folder}/base_id.json"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        save_classifier(spark, self.base, f"{folder}/base")
        write_table(self.curves.steps, f"{folder}/curves")
        write_json(spark, f"{folder}/base_id.json", self.base_id)

    @property
    def features(self) -> FeatureSet:
        return self.base.features

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.curves.calibrate(self.base.predict(rows))


_MODEL_TYPES = {cls.__name__: cls for cls in (Forest, Boosted, Calibrated)}


def save_classifier(spark: SparkSession, model: Classifier, folder: str) -> None:
    """Save a model with its type and feature names, overwriting any existing model."""
    model.save(spark, folder)
    metadata = {"kind": type(model).__name__, "features": model.features.names}
    write_json(spark, f"{folder}/model.json", metadata | {"id": uuid.uuid4().hex})


def read_model_id(spark: SparkSession, folder: str) -> str:
    """Return the saved model's unique ID, which is regenerated on every save."""
    return read_json(spark, f"{folder}/model.json")["id"]


def load_classifier(spark: SparkSession, folder: str) -> Classifier:
    """Load a model written by ``save_classifier``, dispatching on its saved type."""
    if not exists(spark, f"{folder}/model.json"):
        raise FileNotFoundError(f"no model is stored in {folder}")
    return _MODEL_TYPES[read_json(spark, f"{folder}/model.json")["kind"]].load(
        spark, folder
    )


def prepare_learner(
    learner: str,
    train: DataFrame,
    features: FeatureSet | Encoding,
    validation: DataFrame | None = None,
) -> FitFn:
    """Return a function that fits the learner with the given hyperparameters.

    ``validation`` is used only by boosting, for early stopping.
    """
    if learner == "forest":
        forest_learner = ForestLearner(train, features)
        return lambda settings: forest_learner.fit(ForestSettings(**settings))
    if learner == "boosting":
        return lambda settings: boost(
            train, features, BoostingSettings(**settings), validation
        )[0]
    raise ValueError(
        f"unknown learner {learner!r}; choose one of {', '.join(LEARNERS)}"
    )


def prepare_folds(
    learner: str, df: DataFrame, features: FeatureSet, folds: Sequence[int]
) -> list[FitFn]:
    """Call ``prepare_learner`` per held-out ``fold``, fitting all encodings in one aggregation."""
    holdout_masks = [col("fold") == fold for fold in folds]
    encodings = Encoding.fit_each(df, features, [~mask for mask in holdout_masks])
    prepare_fns = (
        partial(prepare_learner, learner, df.where(~mask), encoding, df.where(mask))
        for mask, encoding in zip(holdout_masks, encodings, strict=True)
    )
    return run_concurrently(df.sparkSession, *prepare_fns)


def prepare_validation(
    learner: str,
    df: DataFrame,
    features: FeatureSet,
    folds: Sequence[int],
    upper_bounds: Mapping[str, float],
) -> list[ValidateFn]:
    """Return one function per ``fold`` that trains on the other folds and predicts all rows.

    Each function accepts hyperparameters up to ``upper_bounds`` and returns ``held_out``, ``label``
    and ``predicted``. Spark ML converts and bins the data again for every forest, so large inputs
    use ``BinnedFold`` instead.
    """
    fold_dfs = [df.withColumn("held_out", col("fold") == fold) for fold in folds]
    if (
        learner == "forest"
        and upper_bounds["bins"] <= MOST_BINS
        and upper_bounds["max_depth"] <= MOST_DEPTH
        and df.count() >= BINNING_THRESHOLD_ROWS
    ):
        encodings = Encoding.fit_each(
            df, features, [col("fold") != fold for fold in folds]
        )
        prepare_fns = (
            partial(BinnedFold, *pair) for pair in zip(fold_dfs, encodings, strict=True)
        )
        return [
            lambda settings, binned=binned: binned.predictions(
                ForestSettings(**settings)
            )
            for binned in run_concurrently(df.sparkSession, *prepare_fns)
        ]
    return [
        lambda settings, fit=fit, fold_df=fold_df: fit(settings).predict(fold_df)
        for fit, fold_df in zip(
            prepare_folds(learner, df, features, folds), fold_dfs, strict=True
        )
    ]


def predict_out_of_fold(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Add out-of-fold forest predictions, or nulls if there are fewer than two folds."""
    folds = sorted(fold for (fold,) in df.select("fold").distinct().collect())
    if len(folds) < 2:
        return df.selectExpr(
            "*", "NULL::array<double> AS probs", "NULL::int AS predicted"
        )
    fit_fns = prepare_folds("forest", df, features, folds)
    forests = run_concurrently(df.sparkSession, *(partial(fit, {}) for fit in fit_fns))
    return union_by_name(
        forest.predict(df.where(col("fold") == fold))
        for fold, forest in zip(folds, forests, strict=True)
    )
