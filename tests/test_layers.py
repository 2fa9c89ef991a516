"""Check that imported layers preserve their CRS and that spatial joins use it."""

from __future__ import annotations

import json

import pytest

from areascore.frames import create_local_df
from areascore.functions.projections import get_crs_code, crs_from_definition
from areascore.plans import layers, publishing
from areascore.plans.exchange import import_table
from areascore.sources.tables import Tables
from tests.support import box, write_tables

# Lambert conformal conic example from Snyder's Map Projections, with a false origin and 0.5 m units.
LAMBERT = {
    "crs": "LOCAL:1",
    "projection": "lambert",
    "semi_major": 6378206.4,
    "inverse_flattening": 294.9786982,
    **dict.fromkeys(["shift_x", "shift_y", "shift_z"], 0.0),
    **{"lon_origin": -96.0, "lat_origin": 23.0, "parallel_1": 33.0, "parallel_2": 45.0},
    **{"false_easting": 1000.0, "false_northing": 2000.0, "unit_metres": 0.5},
}
X = (1894410.9 + 1000) * 2
Y = (1564649.5 + 2000) * 2
HOME = {"propid": 1, "lon": -75.0, "lat": 35.0, "condition_cat": "Good"}


def _write_layer_file(path, bbox, crs=None):
    geometry = {
        "type": "Polygon",
        "coordinates": [[[v["x"], v["y"]] for v in box(*bbox)]],
    }
    feature = {"type": "Feature", "properties": {"zcta": "007"}, "geometry": geometry}
    crs_member = {"crs": {"type": "name", "properties": {"name": crs}}} if crs else {}
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": [feature], **crs_member})
    )
    return str(path)


@pytest.fixture
def folder(tmp_path):
    tables = {
        "property_records": [HOME, HOME],
        "coordinate_systems": [LAMBERT],
        "model_scores": [],
    }
    return write_tables(tmp_path / "in", **tables)


def test_custom_crs_matches_published_example_and_applies_datum_shift(spark):
    point_df = create_local_df(spark, [(-75.0, 35.0)], "lon double, lat double")
    crs = crs_from_definition(LAMBERT)
    actual = point_df.select(
        *crs.projection(crs.datum, point_df.lon, point_df.lat)
    ).first()
    assert tuple(actual) == pytest.approx((X, Y), abs=0.2)
    shifted_crs = crs_from_definition(
        LAMBERT | {"projection": "geographic", "shift_y": 111.3195}
    )
    origin_df = create_local_df(spark, [(0.0, 0.0)], "lon double, lat double")
    assert shifted_crs.with_xy(origin_df).first()[2:] == pytest.approx(
        (0.001, 0), abs=1e-9
    )


def test_zip_areas_from_geojson_without_crs_default_to_degrees(spark, folder, tmp_path):
    source = _write_layer_file(tmp_path / "zip.json", (34, -76, 36, -74))
    import_table(spark, folder, "zip_areas", source, "geojson", latitude_first=True)
    assert publishing.score_zip_areas(spark, folder).select("n", "score").collect() == [
        (1, 5.0)
    ]


def test_reimport_overwrites_geometries_and_crs_unless_crs_is_unknown(
    spark, folder, tmp_path
):
    def import_and_get_coverage(bbox, declared_crs=None, **options):
        source = _write_layer_file(tmp_path / "layer.json", bbox, declared_crs)
        options |= {"source": source, "name": "areas", "id_property": "zcta"}
        layer = layers.import_layer(spark, folder, str(tmp_path), **options)
        return layers.shape_coverage(Tables(spark, folder), [layer]).collect()

    enclosing_bbox = (X - 999, Y - 999, X + 999, Y + 999)
    touching_bbox = (-75, 34, -74, 36)
    assert import_and_get_coverage(touching_bbox) == [
        ("007", "EPSG:4326", *touching_bbox, 1)
    ]
    assert import_and_get_coverage(touching_bbox, "urn:ogc:def:crs:EPSG::3857") == [
        ("007", "EPSG:3857", *touching_bbox, 0)
    ]
    assert import_and_get_coverage(enclosing_bbox, crs="LOCAL:1") == [
        ("007", "LOCAL:1", *enclosing_bbox, 1)
    ]
    with pytest.raises(ValueError, match="unknown coordinate system"):
        import_and_get_coverage(touching_bbox, "LOCAL:2")
    assert get_crs_code(spark.read.parquet(str(tmp_path / "layers/areas"))) == "LOCAL:1"


def test_publishing_rejects_unsupported_crs_before_writing_output(
    spark, folder, tmp_path
):
    source = _write_layer_file(tmp_path / "zip.json", (0, 0, 1, 1), "EPSG:5070")
    import_table(spark, folder, "zip_areas", source, "geojson")
    with pytest.raises(ValueError, match="EPSG:5070"):
        publishing.score_zip_areas(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
