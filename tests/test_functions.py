from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql.functions import array

from areascore.frames import create_local_df
from areascore.functions import conditions, geometry, hexagons, projections
from areascore.functions.arithmetic import rounded_ratio
from areascore.reports.geography import reproject_to_layer_system
from areascore.sources.schemas import GEOMETRY
from tests.support import box, write_tables

CLARKE_1866 = projections.Datum(6378206.4, 1 / 294.9786982)


def _project_point(spark, crs, lon, lat):
    row = crs.with_xy(
        create_local_df(spark, [(lon, lat)], "lon double, lat double")
    ).first()
    return row.x, row.y


def test_rounded_ratio_rounds_half_to_even(spark):
    pairs = [(a, b) for a in range(0, 4001, 37) for b in (1, 3, 16, 80, 2000)] + [
        (5, 0),
        (3, 2000),
    ]
    ratios_df = create_local_df(spark, pairs, "a bigint, b bigint").select(
        rounded_ratio("a", "b", 3)
    )
    precision = Decimal("0.001")
    assert [row[0] for row in ratios_df.collect()] == [
        float((Decimal(a) / b).quantize(precision, ROUND_HALF_EVEN)) if b else None
        for a, b in pairs
    ]


@pytest.mark.parametrize(
    ("probs", "decision"),
    [
        ([0.1, 0.3, 0.3, 0.1, 0.1, 0.1], 1),
        ([0.0, 0.45, 0.15, 0.2, 0.2, 0.0], 3),
        ([0.0, 0.0, 0.5, 0.2, 0.3, 0.0], 2),
    ],
)
def test_argmax_prefers_classes_meeting_threshold_and_lowest_index_on_ties(
    spark, probs, decision
):
    probs_df = create_local_df(spark, [(probs,)], "probs array<double>")
    thresholds = [0.5, 0.5, 0.5, 0.2, 0.2, 0.5]
    assert (
        probs_df.select(conditions.argmax_with_thresholds("probs", thresholds)).first()[
            0
        ]
        == decision
    )


@pytest.mark.parametrize("resolution", [4, 6, 8])
def test_hex_cells_have_equal_areas_and_contain_their_centres(spark, resolution):
    grid = hexagons.HexGrid(hexagons.edge_km(resolution))
    lon, lat = grid.centre()
    cells_df = create_local_df(
        spark, [(0, 0), (-200, 150), (40, -7)], "q int, r int"
    ).select(
        array("q", "r").alias("cell"),
        array(array(grid.ring())).alias("geom"),
        lon.alias("lon"),
        lat.alias("lat"),
    )
    actual_df = hexagons.with_cell(cells_df, grid.edge).withColumn(
        "area", geometry.area_km2("geom")
    )
    for cell in actual_df.collect():
        assert [cell.q, cell.r] == cell.cell
        assert cell.area == pytest.approx(36.129 * 7 ** (6 - resolution), rel=1e-4)
    assert grid.resolution == resolution


def test_swap_axes(spark):
    shapes_df = create_local_df(spark, [([[box(1, 2, 3, 4)]],)], f"geom {GEOMETRY}")
    assert shapes_df.select(geometry.swap_axes("geom")).first()[0][0][0][:2] == [
        (2, 1),
        (2, 3),
    ]


def test_projections_match_published_examples(spark):
    albers = projections.CoordinateSystem(
        CLARKE_1866, projections.Albers((29.5, 45.5), -96, 23)
    )
    assert _project_point(spark, albers, -75.0, 35.0) == pytest.approx(
        (1885472.7, 1535925.0), abs=0.1
    )
    utm = projections.CoordinateSystem(CLARKE_1866, projections.Utm(18))
    assert _project_point(spark, utm, -73.5, 40.5) == pytest.approx(
        (627106.5, 4484124.4), abs=0.1
    )


def test_datum_shift_matches_published_north_sea_example(spark):
    european_1950 = projections.Datum(6378388.0, 1 / 297, (-84.87, -96.49, -116.95))
    lon = 2 + 7 / 60 + 46.38 / 3600
    lat = 53 + 48 / 60 + 33.82 / 3600
    expected = 2 + 7 / 60 + 51.477 / 3600, 53 + 48 / 60 + 36.565 / 3600
    shifted = _project_point(
        spark, projections.CoordinateSystem(european_1950), lon, lat
    )
    assert shifted == pytest.approx(expected, abs=3e-7)


def test_points_are_reprojected_to_layer_crs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        property_records=[
            {"propid": 1, "lon": -96.0, "lat": 23.0},
            {"propid": 2, "lon": -96.0},
            {"propid": 3, "lon": 23.0, "lat": -96.0},
        ],
        zip_areas=[{"zcta": "000001", "geom": [[box(-10, -10, 10, 10)]]}],
    )
    (tmp_path / "zip_areas.crs").write_text("EPSG:5070\n")
    origin, *invalid_points = sorted(
        reproject_to_layer_system(spark, input_dir).collect()
    )
    assert origin[1:] == ("EPSG:5070", 0, pytest.approx(0, abs=1e-6), "000001")
    assert [row[2:] for row in invalid_points] == [(None, None, None)] * 2

    (tmp_path / "zip_areas.crs").write_text("EPSG:5069")
    shifted = min(reproject_to_layer_system(spark, input_dir).collect())
    assert shifted.area_id is None and 10 < abs(complex(shifted.x, shifted.y)) < 200

    (tmp_path / "zip_areas.crs").write_text("EPSG:1")
    with pytest.raises(ValueError, match="unknown coordinate system"):
        reproject_to_layer_system(spark, input_dir)
