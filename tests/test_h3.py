"""Check that H3 cells match published examples and tile the whole globe."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from areascore.frames import create_local_df
from areascore.functions import h3
from areascore.operators.grids import cover_with_h3, spans_by_row
from areascore.plans.grids import build_h3_grid
from areascore.reports.areas import h3_cell_scores
from areascore.sources.schemas import TABLES
from tests.support import box, write_tables

# Widely published (latitude, longitude, H3 id) examples. The last two lie in a pentagon base cell.
PUBLISHED_CELLS = [
    (37.3615593, -122.0553238, "85283473fffffff"),
    (37.775938728915946, -122.41795063018799, "8928308280fffff"),
    (40.689167, -74.044444, "8a2a1072b59ffff"),
    (52.516262, 13.377704, "881f1d4887fffff"),
    (0.0, 0.0, "8075fffffffffff"),
    (0.0, 0.0, "8f754e64992d6d8"),
]


def _with_h3_ids(points_df, resolution):
    return h3.with_h3_id(h3.with_cell_coords(points_df, resolution), resolution)


@pytest.fixture(scope="module")
def globe(spark):
    world_outline_df = create_local_df(
        spark, [("01", [[box(-180, -90, 180, 90)]])], TABLES["state_outlines"]
    )
    return cover_with_h3(world_outline_df, 2).collect()


@pytest.mark.parametrize(("lat", "lon", "h3id"), PUBLISHED_CELLS)
def test_ids_match_published_examples(spark, lat, lon, h3id):
    point_df = create_local_df(spark, [(lat, lon)], "lat double, lon double")
    assert _with_h3_ids(point_df, int(h3id[1], 16)).first().h3id == h3id


def test_centre_and_boundary_match_published_example(spark):
    point_df = create_local_df(
        spark, [(40.689167, -74.044444)], "lat double, lon double"
    )
    cell = h3.with_boundary(
        h3.with_centre(_with_h3_ids(point_df, 10).drop("lat", "lon"), 10), 10
    ).first()
    assert (cell.lat, cell.lon) == pytest.approx(
        (40.6894218437, -74.0444313999), abs=1e-9
    )
    expected = [
        (-74.044151762, 40.690058601),
        (-74.045061792, 40.689907695),
        (-74.045341418, 40.689270936),
        (-74.044711031, 40.688785091),
        (-74.043801021, 40.688935993),
        (-74.043521377, 40.689572744),
    ]
    np.testing.assert_allclose(
        cell.geom[0][0], [*expected, expected[0]], atol=1e-8, rtol=0
    )


def test_every_base_cell_lies_on_its_home_face():
    home_faces = [int(face) for face in h3._HOME_FACES.split()]
    cell_face_pairs = {
        (cell, face)
        for face, i, j, _, cell, _ in h3._build_base_cells()
        if max(i + j, j - 2 * i, i - 2 * j) <= 2
    }
    assert len(home_faces) == 122 and set(enumerate(home_faces)) <= cell_face_pairs


def test_global_grid_has_expected_cell_count_and_twelve_pentagons(globe):
    assert len({cell.h3id for cell in globe}) == len(globe) == 2 + 120 * 7**2
    assert Counter(len(cell.geom[0][0]) - 1 for cell in globe) == {
        5: 12,
        6: len(globe) - 12,
    }
    child_counts = Counter(int(cell.h3id, 16) >> 45 & 127 for cell in globe)
    pentagons = [4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117]
    assert child_counts == {
        base: 41 if base in pentagons else 49 for base in range(122)
    }


def test_every_edge_is_shared_with_exactly_one_neighbour(globe):
    rings = (
        [(round(v.x, 6), round(v.y, 6)) for v in cell.geom[0][0]] for cell in globe
    )
    edge_counts = Counter(edge for ring in rings for edge in pairwise(ring))
    assert all(
        count == edge_counts[end, start] == 1
        for (start, end), count in edge_counts.items()
    )


def test_points_near_vertices_map_to_containing_cell_on_every_face(spark, globe):
    points = [
        (
            cell.h3id,
            0.8 * v.x + 0.2 * cell.centre_lon,
            0.8 * v.y + 0.2 * cell.centre_lat,
        )
        for cell in globe
        for v in cell.geom[0][0]
        if abs(v.x - cell.centre_lon) < 20
    ]
    actual_df = _with_h3_ids(
        create_local_df(spark, points, "expected string, lon double, lat double"), 2
    )
    assert actual_df.where("NOT h3id <=> expected").count() == 0


def test_state_grid_contains_exactly_the_cells_centred_on_land(spark, tmp_path):
    geom_with_hole = [[box(-98, 35, -97, 36), box(-97.7, 35.3, -97.3, 35.7)]]
    territory = {"statefp": "72", "geom": [[box(0, 0, 1, 1)]]}
    outlines = [{"statefp": "40", "geom": geom_with_hole}, territory]
    grid_df = build_h3_grid(spark, write_tables(tmp_path, state_outlines=outlines))

    mesh_df = spark.range(300**2).selectExpr(
        "-98.2 + id % 300 / 200 AS lon", "34.8 + id div 300 / 200 AS lat"
    )
    candidates = h3.with_centre(
        _with_h3_ids(mesh_df, 6).drop("lon", "lat").distinct(), 6
    ).collect()
    expected = {
        c.h3id
        for c in candidates
        if 0.2 <= max(abs(c.lon + 97.5), abs(c.lat - 35.5)) <= 0.5
    }
    assert sorted(cell.h3id for cell in grid_df.collect()) == sorted(expected)


def test_diagonal_strip_is_fully_covered_using_narrow_row_spans(spark, globe):
    ring = [
        {"x": x, "y": y}
        for x, y in [(-60, -60), (-55, -60), (65, 60), (60, 60), (-60, -60)]
    ]
    strip_df = create_local_df(spark, [("01", [[ring]])], TABLES["state_outlines"])
    expected = (
        c
        for c in globe
        if abs(c.centre_lat) <= 60 and 0 <= c.centre_lon - c.centre_lat <= 5
    )
    assert {c.h3id for c in cover_with_h3(strip_df, 2).collect()} == {
        c.h3id for c in expected
    }
    widths = [span.east - span.west for span in spans_by_row(strip_df, 1.0).collect()]
    assert sorted(widths) == pytest.approx([5.5] * 2 + [6] * 119)


def test_cell_scores_deduplicate_homes_and_exclude_invalid_coordinates(spark, tmp_path):
    location = {"lat": 37.3615593, "lon": -122.0553238}
    input_dir = write_tables(
        tmp_path,
        property_records=[
            *[{"propid": 1, "condition_cat": "Good", **location}] * 2,
            {"propid": 2, **location},
            {"propid": 3, "condition_cat": "Good", "lat": 95.0, "lon": 0.0},
            {"propid": 4, "condition_cat": "Good"},
        ],
        model_scores=[{"propid": 2, "in_training": False, "probs": [0, 1, 0, 0, 0, 0]}],
    )
    scores_df = h3_cell_scores(spark, input_dir, 5).select(
        "h3id", "n", "n_missing", col("score")
    )
    assert scores_df.collect() == [("85283473fffffff", 2, 1, 3.5)]
