"""Test that larger inputs increase partition count, not size, without affecting results."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from areascore.operators import joins, spatial
from areascore.plans import preparation, preparation_sql
from areascore.plans.run import Settings
from areascore.reports import quality, quality_sql
from areascore.sources import storage
from areascore.sources.tables import Tables
from tests.support import assert_same_rows, run_sql, sample_dir, write_tables

MAX_ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", MAX_ROWS_PER_TASK, raising=False)
    monkeypatch.setattr(spatial, "POINTS_PER_TASK", MAX_ROWS_PER_TASK)


def _max_partition_rows(df) -> int:
    return (
        df.withColumn("task", spark_partition_id()).toPandas().task.value_counts().max()
    )


def test_wide_rows_are_shuffled_once_and_sorted_only_in_small_partitions(spark, capsys):
    folder = sample_dir("sf0.001")
    features_df = quality.model_features(spark, folder)
    features_df.explain("formatted")
    plan = capsys.readouterr().out
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.M)
    assert sum(exchange.count("#") > 6 for exchange in exchanges) == 1
    assert "partial_first(fips" not in plan
    assert _max_partition_rows(features_df) < 2 * MAX_ROWS_PER_TASK
    assert_same_rows(features_df, run_sql(folder, quality_sql.MODEL_FEATURES))


def test_shuffle_join_with_large_layers_bounds_partition_size(spark, large_layers):
    folder = sample_dir("sf0.001")
    features_df = quality.model_features(spark, folder)
    assert _max_partition_rows(features_df) < 2 * MAX_ROWS_PER_TASK
    assert_same_rows(features_df, run_sql(folder, quality_sql.MODEL_FEATURES))


def test_hot_keys_are_deduplicated_before_shuffle(spark, tmp_path, capsys):
    ids = [*range(1000), *range(10), *[7, None] * 500]
    records = [{"propid": propid, "fips": str(propid)} for propid in ids]
    properties_df = Tables(
        spark, write_tables(tmp_path, property_records=records)
    ).properties("fips")
    properties_df.explain()
    assert "partial_first(fips" in capsys.readouterr().out
    assert _max_partition_rows(properties_df) < MAX_ROWS_PER_TASK
    rows = properties_df.collect()
    assert len(rows) == 1001 and dict(rows) == {propid: str(propid) for propid in ids}


def _max_file_rows(folder) -> int:
    return max(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_enrichment_from_large_layers_bounds_partition_size(
    spark, tmp_path, large_layers
):
    folder = sample_dir("sf0.001")
    enriched_df = preparation.enrich_properties(spark, folder, str(tmp_path))
    assert _max_file_rows(tmp_path / "enriched") < 4 * MAX_ROWS_PER_TASK
    assert_same_rows(enriched_df, run_sql(folder, preparation_sql.ENRICH_PROPERTIES))


def test_concurrent_partition_writers_avoid_sort(spark, tmp_path):
    spark.sql(f"""CREATE TABLE by_model (id bigint, model bigint) USING parquet
        PARTITIONED BY (model) LOCATION '{tmp_path}'""")
    explain_sql = "EXPLAIN INSERT INTO by_model SELECT id, id % 2 FROM range(10)"
    with storage.concurrent_partition_writers(spark):
        assert "Sort [" not in spark.sql(explain_sql).first().plan
    assert "Sort [" in spark.sql(explain_sql).first().plan


def test_join_of_materialized_steps_bounds_partition_size(spark, tmp_path):
    folder = sample_dir("sf0.001")
    wide_df = preparation.assemble_wide_table(
        spark, folder, str(tmp_path), Settings(store_steps=True)
    )
    assert _max_file_rows(tmp_path / preparation.WIDE) < 2 * MAX_ROWS_PER_TASK
    assert_same_rows(wide_df, run_sql(folder, preparation_sql.ASSEMBLE_WIDE_TABLE))
