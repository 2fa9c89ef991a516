"""Test the classifiers on synthetic data whose labels follow a known rule."""

from __future__ import annotations

import json
import re

import numpy as np
import pytest

from areascore.frames import create_local_df
from areascore.models.boosted_trees import BoostedTrees, find_best_round
from areascore.models.classifiers import (
    load_classifier,
    predict_out_of_fold,
    prepare_learner,
    save_classifier,
)
from areascore.operators import joins
from areascore.operators.features import FeatureSet, feature_columns
from areascore.sources.schemas import SchemaError
from areascore.sources.storage import write_table
from tests.support import assert_same_rows, mean_recall

FEATURES = FeatureSet(["roof"], ["age", "noise"])
ROW_SCHEMA = "propid bigint, label int, roof string, age float, noise float"
FAST_HYPERPARAMETERS = {
    "forest": {"num_trees": 10, "max_depth": 5, "feature_share": 1.0},
    "boosting": {"num_trees": 6, "max_depth": 3, "learning_rate": 0.5},
}


def _make_homes_df(spark, num_rows, seed, label_noise_rate=0.0):
    """Generate homes labelled 5 for slate roofs, else 1-3 by age. 1 is rare; 0 and 4 never occur."""
    rng = np.random.default_rng(seed)
    rows = []
    for propid in range(num_rows):
        roof = rng.choice(
            ["slate", "tin", "nan", f"note {propid}"], p=[0.2, 0.5, 0.2, 0.1]
        )
        age = rng.uniform(0, 100)
        label = 5 if roof == "slate" else 1 + (age < 90) + (age < 50)
        if rng.random() < label_noise_rate:
            label = rng.choice([1, 2, 3, 5])
        rows.append((propid, int(label), str(roof), age, rng.random()))
    return create_local_df(spark, rows, ROW_SCHEMA)


@pytest.fixture(scope="module", params=list(FAST_HYPERPARAMETERS))
def model(spark, request):
    return prepare_learner(request.param, _make_homes_df(spark, 1500, 1), FEATURES)(
        FAST_HYPERPARAMETERS[request.param]
    )


def test_holdout_predictions_are_accurate_with_valid_probabilities(spark, model):
    predictions_pdf = model.predict(_make_homes_df(spark, 500, 2)).toPandas()
    probs = np.stack(predictions_pdf.probs)
    assert mean_recall(predictions_pdf) > 0.9
    assert probs.shape[1] == 6 and probs.min() >= 0
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert list(predictions_pdf.predicted) == list(probs.argmax(axis=1))


def test_predict_handles_nulls_and_unseen_categories(spark, model):
    edge_cases = [
        (1, 0, "slate", None, None),
        (2, 0, "thatch", 10.0, 0.5),
        (3, 0, None, 1e30, -1.0),
    ]
    predictions = model.predict(
        create_local_df(spark, edge_cases, ROW_SCHEMA)
    ).collect()
    assert [row.predicted for row in predictions] == [5, 3, 1]


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    save_classifier(spark, model, str(tmp_path))
    loaded_model = load_classifier(spark, str(tmp_path))
    homes_df = _make_homes_df(spark, 100, 3)
    assert loaded_model.features.names == model.features.names
    assert_same_rows(loaded_model.predict(homes_df), model.predict(homes_df))


@pytest.mark.parametrize("broadcast_rows", [1000, 100])
@pytest.mark.parametrize("learner", FAST_HYPERPARAMETERS)
def test_model_learns_from_rare_categories(spark, monkeypatch, learner, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    common = [(2 + category % 2, category) for category in range(50)] * 40
    rare = [((0, 1, 4, 5)[category % 4], category) for category in range(50, 200)] * 10
    homes = [
        (n, label, str(category), n % 7, 0.5)
        for n, (label, category) in enumerate(common + rare)
    ]
    homes_df = create_local_df(spark, homes, ROW_SCHEMA)
    model = prepare_learner(learner, homes_df, FEATURES)(
        FAST_HYPERPARAMETERS[learner] | {"max_depth": 5}
    )
    assert mean_recall(model.predict(homes_df).toPandas()) > 0.98


@pytest.mark.parametrize("learner", FAST_HYPERPARAMETERS)
def test_fit_rejects_empty_training_set(spark, learner):
    with pytest.raises(ValueError, match="no training rows"):
        prepare_learner(learner, _make_homes_df(spark, 0, 1), FEATURES)({})


def test_out_of_fold_predictions_are_null_for_single_fold(spark):
    homes_df = _make_homes_df(spark, 20, 1).selectExpr("*", "2 AS fold")
    assert {
        row.predicted for row in predict_out_of_fold(homes_df, FEATURES).collect()
    } == {None}


@pytest.mark.parametrize(
    ("losses", "best"),
    [([3, 2, 2, 2, 1], 2), ([3, 2, 2, 1, 5], 4), ([1], 1), ([3, 2, 1], 3)],
)
def test_early_stopping_requires_strict_improvement_within_patience(losses, best):
    assert find_best_round(losses, patience=2) == best


def test_predict_raises_on_missing_feature_column(spark):
    leaf = {"leaf": [0.0] * 6}
    model = BoostedTrees(
        [[{"feature": "moat", "border": 1, "yes_node": 1, "no_node": 1}, leaf]]
    )
    with pytest.raises(SchemaError, match="moat"):
        model.predict(_make_homes_df(spark, 1, 1))
