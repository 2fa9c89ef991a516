"""Test the training jobs on the sample tables. Each job reuses the previous job's stored output."""

from __future__ import annotations

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from areascore.functions import h3, hexagons
from areascore.functions.conditions import LABELS
from areascore.plans import (
    end_to_end,
    preparation,
    publishing,
    publishing_sql,
)
from areascore.plans.preparation_sql import ASSEMBLE_WIDE_TABLE, USABLE_ROWS
from areascore.plans.run import Settings
from areascore.reports import quality_sql
from areascore.sources.schemas import SchemaError
from tests.support import assert_same_rows, run_sql, sample_dir

# Use coarse cells to keep the country-wide grid, and therefore the GeoJSON output, small.
SETTINGS = Settings(store_steps=True, cell_edge_km=26.1037, h3_resolution=4)
PROBABILITY_COLUMNS = [f"p{code}" for code in range(6)]


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("run")


@pytest.fixture(scope="module")
def job(spark, output):
    def run_job(job_fn, settings=SETTINGS, **options):
        return job_fn(spark, sample_dir("sf0.01"), str(output), settings, **options)

    return run_job


@pytest.fixture(scope="module")
def usable():
    return run_sql(sample_dir("sf0.01"), USABLE_ROWS)


def _read_json(output, name):
    return json.loads((output / f"{name}.json").read_text())


def _read_csv(folder):
    return pd.concat(map(pd.read_csv, folder.glob("*.csv")))


def _assert_valid_probabilities(predictions, *, check_argmax=True):
    probs = predictions[PROBABILITY_COLUMNS].to_numpy()
    assert probs.min() >= 0
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    if check_argmax:
        assert list(predictions.predicted) == list(probs.argmax(axis=1))


def test_wide_table_from_materialized_steps_matches_sql(job):
    wide_df = job(preparation.assemble_wide_table)
    assert_same_rows(wide_df, run_sql(sample_dir("sf0.01"), ASSEMBLE_WIDE_TABLE))


def test_prepare_training_splits_stratifies_and_writes_reports(job, output, usable):
    splits_df = job(preparation.prepare_training_splits)
    assert_same_rows(splits_df.drop("split"), usable)

    sampled = splits_df.where("split != 'unused'").toPandas()
    is_test = sampled.split == "test"
    assert len(sampled) == round(0.8 * len(usable)) and is_test.sum() == math.ceil(
        len(sampled) / 5
    )
    for _, stratum in is_test.groupby(sampled.label):
        assert abs(stratum.sum() - is_test.mean() * len(stratum)) < 1

    (summary,) = run_sql(
        sample_dir("sf0.01"), quality_sql.DATA_REDUCTION_SUMMARY
    ).to_pylist()
    assert _read_json(output, "reports/data_reduction") == summary
    assert len(_read_csv(output / "labelled_csv")) == summary["labelled_rows"]
    assert [len(names) for names in _read_json(output, "variables").values()] == [9, 15]


def test_area_scoring_reuses_imputed_conditions_for_all_layers(job, output):
    job(end_to_end.run_stages, stop_after="complete")
    stage_metadata = _read_json(output, "stages/complete")
    scores_df = job(publishing.score_completed_areas)
    assert _read_json(output, "stages/complete") == stage_metadata
    zip_areas_sql = (
        f"SELECT zcta AS area_id, n, n_missing FROM ({publishing_sql.SCORE_ZIP_AREAS})"
    )
    expected = run_sql(sample_dir("sf0.01"), zip_areas_sql)
    for model in ("raw", "calibrated", "saved"):
        zip_scores_df = scores_df.where(f"model = '{model}' AND layer = 'zip_areas'")
        assert_same_rows(zip_scores_df.select(expected.column_names), expected)
    assert scores_df.select("model", "layer").distinct().count() == 9


@pytest.mark.parametrize("use_h3", [False, True])
def test_end_to_end_skips_completed_stages_and_scores_all_properties(
    spark, job, output, use_h3
):
    job(end_to_end.run_stages, stop_after="fit")
    stage_metadata = _read_json(output, "stages/fit")
    scores = job(end_to_end.run_end_to_end, replace(SETTINGS, use_h3=use_h3)).toPandas()
    assert _read_json(output, "stages/fit") == stage_metadata

    properties = run_sql(
        sample_dir("sf0.01"), "SELECT DISTINCT * FROM property_records"
    ).to_pandas()
    properties = properties[
        properties.lon.between(-99, -96) & properties.lat.between(35, 37)
    ]
    count_columns = [f"n_{label.lower()}" for label in LABELS]
    points_df = spark.createDataFrame(
        properties[["lon", "lat", "condition_cat"]].fillna("none")
    )
    if use_h3:
        resolution = SETTINGS.h3_resolution
        point_cells = h3.with_h3_id(
            h3.with_cell_coords(points_df, resolution), resolution
        )
        point_cells = point_cells.withColumnRenamed("h3id", "cell_id").toPandas()
    else:
        point_cells = hexagons.with_cell(points_df, SETTINGS.cell_edge_km)
        point_cells = point_cells.select("*", hexagons.cell_id()).toPandas()
    observed = pd.crosstab(point_cells.cell_id, point_cells.condition_cat)
    for model, cells in scores.sort_values("cell_id").groupby("model"):
        assert dict(zip(cells.cell_id, cells.n, strict=True)) == dict(
            observed.sum(axis=1)
        )
        predicted = cells[count_columns].to_numpy() - observed[list(LABELS)].to_numpy()
        assert predicted.min() >= 0 and list(predicted.sum(axis=1)) == list(
            cells.n_missing
        )
        unrounded_scores = cells[count_columns] @ np.arange(1, 7) / cells.n
        np.testing.assert_allclose(cells.score, unrounded_scores, atol=5e-4)
        files = (output / f"scores/grid/geojson/model={model}").glob("part-*")
        features = [
            json.loads(line) for file in files for line in file.read_text().splitlines()
        ]
        assert (
            sum(f["properties"]["n"] is not None for f in features)
            == len(cells)
            < len(features)
        )
