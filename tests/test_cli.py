from __future__ import annotations

import json

import pytest

from areascore import cli
from tests.support import write_tables


@pytest.fixture
def run(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


def test_job_reads_config_file_with_cli_overrides(spark, run, odd_dir, tmp_path):
    config_path = tmp_path / "run.json"
    config_path.write_text(
        json.dumps({"input": odd_dir, "output": "unused", "cell_edge_km": 26.1})
    )
    run("build_hex_grid", "--config", config_path, "--output", tmp_path)
    assert spark.read.parquet(str(tmp_path / "hex_grid")).first().resolution == 4


def test_report_is_printed_and_written(spark, run, odd_dir, tmp_path, capsys):
    run("reliability_bins", "--input", odd_dir, "--output", tmp_path, "--bins", 1)
    assert "observed_share" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "reports/reliability_bins")).count() == 6


def test_stream_processes_available_data_and_terminates(run, odd_dir, tmp_path, capsys):
    feed_dir = write_tables(
        tmp_path / "feed", property_records=[{"propid": 1, "lon": 0.0, "lat": 0.0}]
    )
    run(
        "stream_cell_scores",
        "--input",
        odd_dir,
        "--feed",
        feed_dir,
        "--output",
        tmp_path,
    )
    assert "0:0" in capsys.readouterr().out


def test_import_table_renames_source_columns_to_match_schema(spark, run, tmp_path):
    (tmp_path / "codes.csv").write_text("TRACT,RUCA,RUCA2010\n01001020100,1.0,1\n")
    options = ["--format", "csv", "--input", tmp_path, "--rename", "geoid=TRACT"]
    run("import_table", "ruca_codes", tmp_path / "codes.csv", *options)
    assert (
        spark.read.parquet(str(tmp_path / "ruca_codes.parquet")).first().geoid
        == "01001020100"
    )


@pytest.mark.parametrize(
    "words", [["numeric_profile"], ["run_end_to_end", "--input", "in"]]
)
def test_missing_directory_arguments_are_usage_errors(words):
    with pytest.raises(SystemExit):
        cli.parse_arguments(words)


def test_help_includes_command_descriptions():
    assert "resampling interval" in " ".join(cli.build_parser().format_help().split())
