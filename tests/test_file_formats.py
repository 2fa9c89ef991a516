"""Round-trip tests for file readers and writers."""

from __future__ import annotations

import json
import random

import pytest

from areascore.frames import create_local_df
from areascore.plans.exchange import import_table
from areascore.session import overriding
from areascore.sources import bundles, geojson, schemas
from areascore.sources.commuting_codes import load_commuting_codes
from areascore.sources.csv_files import read_csv, write_csv
from areascore.sources.tables import Tables
from tests.support import assert_same_rows, box, sample_dir

LAYER_SCHEMA = f"name string, size double, geom {schemas.GEOMETRY}"


@pytest.fixture
def odd_layer(spark):
    shapes = [
        (
            '007 "é"\n',
            0.1 + 0.2,
            [[box(-97.1, 1 / 3, 2e-310, 1e22), box(-9, 2, -8, 3)[::-1]]],
        ),
        ("", None, [[box(0, 0, 1, 1)[::-1]], [box(5, 5, 9, 9), box(6, 6, 7, 7)]]),
    ]
    return create_local_df(spark, shapes, LAYER_SCHEMA)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Synthetic text, deliberately malformed for this test.
    tokens = [
        '"',
        '""',
        "\\",
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "\0",
        "﻿",
        "😀",
        "a",
    ]
    rng = random.Random(4)

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 5)))

    rows = [(generate_text(), n, generate_text()) for n in range(3000)] + [
        ("first", -1, "last"),
        (None, -2, None),
    ]
    df = create_local_df(spark, rows, "first string, id int, last string")
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), df.schema), df)


def test_csv_lines_import_splits_one_file_across_tasks(spark, tmp_path):
    rows = [(f"{n:011}", f"a,{n}", n / 2) for n in range(500)]
    source = tmp_path / "codes.csv"
    source.write_text(
        "geoid,ruca,ruca2010\n" + "".join(f'{a},"{b}",{c}\n' for a, b, c in rows)
    )
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        imported_df = import_table(
            spark, str(tmp_path), "ruca_codes", str(source), "csv-lines"
        )
    assert len(imported_df.inputFiles()) > 4
    assert sorted(imported_df.collect()) == rows


def test_csv_lines_mode_rejects_multiline_records(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path), "id string, note string", lines=True).collect()


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("ruca,geoid,ruca2010\n1,2,3\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_commuting_codes(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_commuting_codes_preserve_ids_as_strings(spark, tmp_path, line_end):
    rows = [
        "01001020100,1.0,1",
        "01001020100,1.0,1",
        "1001020200,,1.1",
        "01001020300,x,99",
    ]
    lines = ["GEOID,RUCA,RUCA2010", *rows]
    (tmp_path / "codes.csv").write_bytes((line_end.join(lines) + line_end).encode())
    assert sorted(load_commuting_codes(spark, str(tmp_path)).collect()) == [
        ("01001020100", "1.0", 1.0, "Urban", True),
        ("01001020300", "x", None, None, True),
        ("1001020200", None, 1.1, None, False),
    ]


@pytest.mark.parametrize("mode", bundles.MODES)
def test_bundles_join_features_and_targets_by_id(spark, tmp_path, mode):
    rows = [
        (1, "train", 3, "None", 1.5),
        (2, "test", 0, "", None),
        (3, "train", 5, None, 2.0),
    ]
    schema = "propid bigint, split string, label int, roof string, tax double"
    bundles.write_bundle(create_local_df(spark, rows, schema), str(tmp_path), mode)
    feature_schema = "propid bigint, roof string, tax double"
    loaded_df = bundles.load_bundle(spark, str(tmp_path), mode, feature_schema)
    assert sorted(loaded_df.collect()) == [
        (*row[:3], row[3] or "nan", row[4]) for row in rows
    ]


def test_unknown_bundle_mode_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown mode"):
        bundles.load_bundle(spark, str(tmp_path), "pickle", "propid bigint")


def test_feature_collection_round_trip_preserves_geometries(
    spark, tmp_path, odd_layer, monkeypatch
):
    monkeypatch.setattr(geojson, "VERTICES_PER_COLLECTION", 1)
    geojson.write_feature_collections(odd_layer, str(tmp_path))
    assert [
        len(json.loads(f.read_text())["features"]) for f in tmp_path.glob("part-*")
    ] == [1, 1]
    loaded_df = geojson.read_layer(spark, str(tmp_path), "name string, size double")
    assert {row.geometry_type for row in loaded_df.collect()} == {
        "Polygon",
        "MultiPolygon",
    }
    assert sorted(loaded_df.drop("geometry_type").collect()) == sorted(
        odd_layer.collect()
    )


def test_feature_lines_normalize_winding_order_and_preserve_nulls(
    spark, tmp_path, odd_layer
):
    geojson.write_feature_lines(odd_layer.where("name = ''"), str(tmp_path))
    (line,) = spark.read.text(str(tmp_path)).first()
    assert json.loads(line)["properties"] == {"name": "", "size": None}
    loaded_row = geojson.read_layer(
        spark, str(tmp_path), "name string", lines=True
    ).first()
    expected_geom = [[box(0, 0, 1, 1)], [box(5, 5, 9, 9), box(6, 6, 7, 7)[::-1]]]
    assert loaded_row.asDict(recursive=True)["geom"] == expected_geom


def test_load_block_groups_renames_geoid_to_geoid12(spark, tmp_path):
    block_groups_df = Tables(spark, sample_dir("sf0.001")).read("acs_block_groups")
    geojson.write_feature_collections(block_groups_df, str(tmp_path))
    loaded_df = geojson.load_block_groups(spark, str(tmp_path)).drop("geometry_type")
    expected_df = block_groups_df.selectExpr(
        "geoid AS geoid12", *schemas.BLOCK_GROUP_METRICS, "geom"
    )
    assert_same_rows(loaded_df, expected_df)
