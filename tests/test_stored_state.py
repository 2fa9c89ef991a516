"""Test that stored tables and stage metadata stay correct across reruns, failures and replays."""

from __future__ import annotations

import json
import logging
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from areascore.frames import create_local_df
from areascore.plans import preparation, publishing, publishing_sql
from areascore.plans.run import Run, Settings, stage
from areascore.reports import quality
from areascore.session import run_concurrently, overriding
from areascore.sources import storage
from areascore.sources.csv_files import read_csv
from areascore.sources.geojson import read_layer
from areascore.sources.schemas import SchemaError
from areascore.sources.tables import Tables
from tests.support import assert_same_rows, box, run_sql, write_tables


class Stopped(Exception):
    pass


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def write_scratch_file():
        return storage.materialize(spark.range(3), "test").inputFiles()[0]

    unscoped_file = write_scratch_file()
    with storage.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert root.removeprefix("file:") in unscoped_file and storage.exists(
        spark, unscoped_file
    )
    assert not any(storage.exists(spark, file) for file in scoped_files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_completed_stages_are_skipped_until_dependencies_change(spark, tmp_path):
    calls = []
    input_dir = write_tables(tmp_path / "in", ruca_codes=[])

    @stage(reads=["ruca_codes"], settings=["seed"])
    def first(run):
        calls.append("first")

    @stage(needs=[first])
    def second(run):
        calls.append("second")
        if run.settings.use_h3:
            raise Stopped

    def run_stage(target, force=False, **overrides):
        calls.clear()
        Run(spark, input_dir, str(tmp_path), Settings(**overrides)).finish(
            target, again=force
        )
        return calls

    assert run_stage(second) == ["first", "second"]
    assert run_stage(second, trials=5) == []
    assert run_stage(first, force=True) == ["first"]
    assert run_stage(second) == ["second"]
    with pytest.raises(Stopped):
        run_stage(second, force=True, use_h3=True)
    assert run_stage(second) == ["second"]
    assert run_stage(second, seed=1) == ["first", "second"]
    write_tables(tmp_path / "in", ruca_codes=[{"geoid": "01001020100"}])
    assert run_stage(second, seed=1) == ["first", "second"]


def test_cleaning_is_idempotent_and_writes_dated_reports(spark, odd_dir, tmp_path):
    for _ in range(2):
        cleaned_df = preparation.profile_and_clean_properties(
            spark, odd_dir, str(tmp_path)
        )
    assert (
        cleaned_df.count()
        == pq.read_metadata(f"{odd_dir}/property_records.parquet").num_rows
    )
    latest_dir = max((tmp_path / "reports").iterdir())
    for report in (quality.numeric_profile, quality.category_frequencies):
        expected_df = report(spark, odd_dir)
        stored_df = read_csv(
            spark,
            f"{latest_dir}/{report.__name__}",
            expected_df.schema,
            missing_words=(),
        )
        assert_same_rows(stored_df, expected_df)


def test_missing_columns_are_skipped_by_profiling_and_fail_validation(
    spark, tmp_path, caplog
):
    input_dir = write_tables(tmp_path, state_outlines=[])
    records_df = create_local_df(spark, [("1", 2.5)], "propid string, taxamt double")
    records_df.write.parquet(f"{input_dir}/property_records.parquet")
    with caplog.at_level(logging.WARNING):
        (profile,) = quality.numeric_profile(spark, input_dir).collect()
        assert profile.variable == "taxamt"
        assert quality.category_frequencies(spark, input_dir).count() == 0
    assert "yearbuilt" in caplog.text and "rooftype_cat" in caplog.text
    with pytest.raises(
        SchemaError, match="propid is string, not bigint; fips is absent"
    ):
        preparation.validate_property_records(spark, input_dir)


def test_job_fails_only_when_required_column_is_missing(spark, tmp_path):
    tracts = [{"geoid": "1", "geom": [[box(0, 0, 2, 2)]]}]
    input_dir = write_tables(tmp_path, acs_tracts=tracts, model_scores=[])

    def score_tract(coordinate_ddl):
        schema = f"propid bigint, condition_cat string, {coordinate_ddl}"
        records_df = create_local_df(spark, [(1, "Good", 1.0, 1.0)], schema)
        storage.write_table(records_df, f"{input_dir}/property_records.parquet")
        return publishing.score_census_tracts(spark, input_dir).first().score

    assert score_tract("lat double, lon double") == 5
    with pytest.raises(AnalysisException, match="lon"):
        score_tract("latitude double, longitude double")
    with pytest.raises(SchemaError, match="lacks the columns fips, lat, lon, taxamt"):
        Tables(spark, input_dir).properties()


def test_rerun_removes_stale_partitions_under_dynamic_overwrite(spark, tmp_path):
    states = [{"statefp": "01", "geom": [[box(0, 0, 2, 2)]]}]
    with overriding(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for point in ({}, {"lon": 1.0, "lat": 1.0}):
            records = [{"propid": 1, "fips": "01001", **point}]
            input_dir = write_tables(
                tmp_path / "in", property_records=records, state_outlines=states
            )
            assert (
                preparation.validate_property_records(
                    spark, input_dir, str(tmp_path)
                ).count()
                == 1
            )


def test_settings_reject_h3_resolution_without_boundary_support():
    with pytest.raises(ValueError, match="even resolution"):
        Settings(h3_resolution=7)


def test_geojson_export_has_raw_scores_and_counterclockwise_rings(spark, odd_dir):
    scores = run_sql(odd_dir, publishing_sql.SCORE_HEX_CELLS).to_pylist()
    expected = {row["h3id"]: row for row in scores if row.pop("model") == "raw"}
    exported = publishing.geojson_score_export(spark, odd_dir).collect()
    assert len(exported) == len(expected)
    for h3id, n, score, feature_json in exported:
        feature = json.loads(feature_json)
        assert feature["properties"] == expected[h3id]
        assert (n, score) == (expected[h3id]["n"], expected[h3id]["score"])
        x, y = map(int, h3id.split()[1:])
        ring = [[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]
        assert feature["geometry"] == {"type": "Polygon", "coordinates": [ring]}


def test_zip_areas_use_metres_in_parquet_and_degrees_in_geojson(
    spark, odd_dir, tmp_path
):
    publishing.score_zip_areas(spark, odd_dir, str(tmp_path))
    parquet_df = spark.read.parquet(str(tmp_path / "scores/zip_areas/table"))
    geojson_df = read_layer(
        spark, f"{tmp_path}/scores/zip_areas/geojson", "zcta string", lines=True
    )
    vertex_metres, vertex_degrees = (
        min(df.collect()).geom[0][0][2] for df in (parquet_df, geojson_df)
    )
    assert vertex_metres == (2e5, 2e5)
    assert tuple(vertex_degrees) == pytest.approx((1.796631, 1.796336), abs=1e-6)
