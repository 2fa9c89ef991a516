"""Check the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from areascore.frames import create_local_df
from areascore.functions.projections import CRS_REGISTRY
from areascore.operators import scoring
from areascore.reports import (
    areas,
    calibration,
    evaluation,
    geography,
    neighbourhoods,
    quality,
    samples,
)
from areascore.sources.storage import materialize
from areascore.sources.tables import Tables


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(report) -> str:
        report(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def _count(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "report",
    [
        quality.model_features,
        geography.nearest_tract_fallback,
        evaluation.confusion_matrix,
        areas.score_census_correlations,
        neighbourhoods.neighbour_smoothed_scores,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(plan_of, report):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan_of(report)
    )


def test_small_layer_join_avoids_reshuffling_points(plan_of):
    plan = plan_of(geography.hex_within_join)
    assert _count(plan, "Exchange") == 1
    assert (
        "ReadSchema: struct<propid:bigint,lat:double,lon:double,condition_cat:string>"
        in plan
    )


def test_large_layer_join_uses_one_salted_shuffle_per_side(plan_of, large_layers):
    plan = plan_of(areas.completion_effect_by_cell)
    assert len(re.findall(r"hashpartitioning\(_tile#\d+L, _slice#\d+, ", plan)) == 2
    assert not re.search(r"hashpartitioning\([^)]*area_id", plan)


def test_wide_rows_are_shuffled_once(plan_of):
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput.*", plan_of(quality.model_features), re.M
    )
    assert sum(exchange.count("#") > 6 for exchange in exchanges) == 1


def test_label_filter_is_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [In(condition_cat" in plan_of(
        evaluation.classification_report
    )


def test_stratified_split_avoids_shuffle_and_sort(plan_of):
    plan = plan_of(samples.stratified_split)
    assert _count(plan, "Exchange") == _count(plan, "Sort") == 0


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(areas.worst_tracts_per_state)
    )


def test_scores_are_semi_joined_to_small_batch_before_shuffle(plan_of):
    def score_batch(spark, input_dir):
        homes_df = materialize(
            create_local_df(spark, [(1, None)], "propid long, observed int"), "homes"
        )
        return scoring.with_condition_score_for_batch(
            homes_df, Tables(spark, input_dir).read("model_scores")
        )

    join_subtree = (
        plan_of(score_batch)
        .partition("BroadcastHashJoin LeftSemi")[2]
        .partition("\n\n")[0]
    )
    assert "Scan parquet" in join_subtree and " Exchange" not in join_subtree


def test_all_six_classes_are_calibrated_in_one_call(plan_of):
    assert plan_of(calibration.calibrated_probabilities).count("interpolate(") == 1


def test_datum_shift_evaluates_common_subexpressions_once(spark, capsys):
    points_df = spark.range(10).selectExpr("rand(1) AS lon", "rand(2) AS lat")
    CRS_REGISTRY["EPSG:4267"].with_xy(points_df).explain("codegen")
    assert capsys.readouterr().out.count("Math.hypot(") == 1
