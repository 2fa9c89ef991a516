"""Test completed-table scoring and the pre-publication disclosure audit on handcrafted records."""

from __future__ import annotations

import pytest
from areascore.frames import create_local_df
from areascore.plans.disclosure import disclosure_audit
from areascore.plans.publishing import score_completed_tables
from areascore.sources.schemas import SchemaError
from tests.support import box, write_tables

METRES_PER_DEGREE = 111_319.49
LAYERS = {
    "acs_tracts": [
        {"geoid": "west", "geom": [[box(0, 0, 4, 1)]]},
        {"geoid": "east", "geom": [[box(4, 0, 8, 1)]]},
    ],
    "zip_areas": [{"zcta": "001", "geom": [[box(0, 0, 2.5 * METRES_PER_DEGREE, 1e5)]]}],
    "hex_cells": [{"h3id": "cell", "resolution": 6, "geom": [[box(4.5, 0, 5.5, 1)]]}],
}


def test_scores_are_aggregated_by_model_and_area(spark, tmp_path):
    homes = [
        (1, 1.0, "Good"),
        (2, 2.0, None),
        (3, 3.0, "Odd"),
        (4, 4.0, "Poor"),
        (5, None, None),
    ]
    rows = [
        (model, propid, lon, 0.5, observed, observed or predicted)
        for model, predicted in (("raw", "Poor"), ("saved", "Excellent"))
        for propid, lon, observed in [*homes, homes[0]]
    ]
    schema = "propid long, lon double, lat double, condition_cat string, condition_complete string"
    completed_df = create_local_df(spark, rows, f"model string, {schema}")
    completed_df.where("model = 'raw'").write.partitionBy("model").parquet(
        f"{tmp_path}/own"
    )
    completed_df.where("model = 'saved'").drop("model").write.parquet(
        f"{tmp_path}/saved"
    )
    completed_df.drop("lat").write.parquet(f"{tmp_path}/broken")
    input_dir = write_tables(tmp_path / "in", **LAYERS)
    output_dir = tmp_path / "out"

    with pytest.raises(SchemaError, match="lat"):
        score_completed_tables(
            spark, input_dir, str(output_dir), completed=f"{tmp_path}/broken"
        )
    assert not output_dir.exists()
    completed_paths = f"{tmp_path}/own,{tmp_path}/saved"
    scores = score_completed_tables(
        spark, input_dir, str(output_dir), completed=completed_paths
    ).collect()
    assert {
        (r.model, r.area_id): (r.n, r.n_poor, r.n_missing, r.score) for r in scores
    } == {
        ("raw", "west"): (3, 1, 1, 2.333),
        ("raw", "001"): (2, 1, 1, 3.5),
        ("saved", "west"): (3, 0, 1, 3.667),
        ("saved", "001"): (2, 0, 1, 5.5),
        **{
            (model, area): (None,) * 4
            for model in ("raw", "saved")
            for area in ("east", "cell")
        },
    }
    assert len(list(output_dir.glob("scores/completed/*/geojson/model=*"))) == 6


def test_disclosure_audit_flags_singleton_homogeneity_and_differencing_risks(
    spark, tmp_path
):
    labels = {1: "Good", 2: "Poor", 3: "Fair", 5: "Average", 6: "Average", 7: None}
    homes = [
        {"propid": n, "lon": n, "lat": 0.5, "condition_cat": x}
        for n, x in labels.items()
    ]
    scores = [{"propid": 7, "in_training": False, "probs": [0, 0, 0, 1, 0, 0]}]
    input_dir = write_tables(
        tmp_path, property_records=homes * 2, model_scores=scores, **LAYERS
    )
    assert sorted(disclosure_audit(spark, input_dir).collect()) == [
        ("acs_tracts", "east", 5, "Average", 3, "uniform"),
        ("acs_tracts", "east", 6, "Average", 3, "uniform"),
        ("acs_tracts", "west", 3, "Fair", 3, "difference"),
        ("hex_cells", "cell", 5, "Average", 1, "alone"),
    ]


def test_scoring_counts_distinct_ratings_per_home_and_handles_empty_input(
    spark, tmp_path
):
    ratings = [
        (1, None, None),
        (2, None, "Poor"),
        (2, None, "Good"),
        (2, None, "Good"),
        (3, "", ""),
    ]
    schema = "propid long, condition_cat string, condition_complete string"
    completed_df = create_local_df(spark, ratings, schema).selectExpr(
        "*", "1D AS lon", "0.5D AS lat"
    )
    completed_df.write.parquet(f"{tmp_path}/odd")
    completed_df.limit(0).write.parquet(f"{tmp_path}/empty")
    input_dir = write_tables(tmp_path / "in", **LAYERS)
    scores_df = score_completed_tables(spark, input_dir, completed=f"{tmp_path}/odd")
    west_df = scores_df.where("area_id = 'west'").select(
        "n", "n_poor", "n_good", "n_missing", "score"
    )
    assert west_df.collect() == [(4, 1, 1, 3, 2.333)]
    assert (
        score_completed_tables(spark, input_dir, completed=f"{tmp_path}/empty").count()
        == 0
    )
