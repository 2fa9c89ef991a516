"""Test that every job and report with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from areascore import plans, reports
from tests.support import assert_same_rows, run_sql, sample_dir


def _find_query_sql_pairs():
    """Yield each query function with the same-named constant from its sibling ``_sql`` module."""
    for package in (plans, reports):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            if module.name.endswith("_sql"):
                query_module = importlib.import_module(module.name.removesuffix("_sql"))
                for name, statement in vars(
                    importlib.import_module(module.name)
                ).items():
                    if (
                        name.isupper()
                        and not name.startswith("_")
                        and hasattr(query_module, name.lower())
                    ):
                        yield getattr(query_module, name.lower()), statement


CASES = {
    query.__name__: (query, statement) for query, statement in _find_query_sql_pairs()
}


def _assert_query_matches_sql(spark, name, folder):
    query, statement = CASES[name]
    assert_same_rows(query(spark, folder), run_sql(folder, statement))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_sample_tables(spark, name):
    _assert_query_matches_sql(spark, name, sample_dir("sf0.01"))


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    _assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "assemble_wide_table",
        "enrich_properties",
        "score_hex_cells",
        "score_zip_areas",
        "nearest_tract_fallback",
        "poor_condition_regions",
    ],
)
def test_matches_sql_with_salted_shuffle_joins(spark, odd_dir, large_layers, name):
    _assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", ["prediction_backtest"])
def test_matches_sql_in_non_utc_time_zone(spark, odd_dir, name):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        _assert_query_matches_sql(spark, name, odd_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
