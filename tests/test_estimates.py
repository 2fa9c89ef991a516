"""Check fits and approximations against brute-force results, within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from areascore import datasets_sql
from areascore.frames import create_local_df
from areascore.operators.class_mix import estimate_class_priors
from areascore.reports import areas, areas_sql, calibration, calibration_sql, quality
from tests.support import run_sql, sample_dir


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def _query_to_pandas(folder, query):
    return run_sql(folder, f"{datasets_sql.DATASET_CTES} {query}").to_pandas()


def _assert_max_likelihood_priors(probs, priors):
    assert min(priors) >= 0 and sum(priors) == pytest.approx(1, abs=1e-9)
    em_priors = np.full(6, 1 / 6)
    for _ in range(3000):
        em_priors *= (probs / (probs @ em_priors)[:, None]).mean(axis=0)
    assert np.log(probs @ priors).mean() >= np.log(probs @ em_priors).mean() - 1e-6


def test_class_priors_maximize_likelihood_for_unlabelled_homes(spark, folder):
    unlabelled_query = (
        "SELECT probs FROM homes WHERE condition_cat IS NULL AND probs IS NOT NULL"
    )
    probs = np.stack(_query_to_pandas(folder, unlabelled_query).probs)
    priors_pdf = calibration.unlabelled_class_shares(spark, folder).toPandas()
    assert list(priors_pdf.n) == [len(probs)] * 6
    np.testing.assert_allclose(priors_pdf.mean_probability, probs.mean(axis=0))
    _assert_max_likelihood_priors(probs, priors_pdf.estimated_share.to_numpy())


@pytest.mark.parametrize(
    "probs",
    [
        [[1 / 6] * 6],
        [[0.1, 0.5, 0.1, 0.1, 0.1, 0.1]],
        [[0, 0, 0.5, 0.5, 0, 0]] * 3 + [[0, 0, 0, 0, 0, 1]],
        [[0, 1, 0, 0, 0, 0]] * 5000 + [[1, 0, 0, 0, 0, 0]],
    ],
    ids=["flat", "one row", "twin classes", "one certain outlier"],
)
def test_class_priors_maximize_likelihood_for_degenerate_inputs(spark, probs):
    probs_df = create_local_df(
        spark, probs, ", ".join(f"p{code} double" for code in range(6))
    )
    _assert_max_likelihood_priors(np.array(probs), estimate_class_priors(probs_df))


def test_approx_f1_thresholds_are_near_optimal(spark, folder):
    training_pdf = _query_to_pandas(folder, "SELECT label, probs FROM training")
    optimal_pdf = (
        run_sql(folder, calibration_sql.BEST_F1_THRESHOLDS)
        .to_pandas()
        .set_index("class_code")
    )
    actual = calibration.approx_f1_thresholds(spark, folder).collect()
    assert sorted(row.class_code for row in actual) == list(range(6))
    for code, positive_count, threshold, f1 in actual:
        y_pred = np.stack(training_pdf.probs)[:, code] >= threshold
        y_true = training_pdf.label == code
        assert positive_count == y_true.sum() and 0 <= threshold <= 1
        assert f1 == pytest.approx(
            2 * (y_pred & y_true).sum() / (y_pred.sum() + positive_count)
        )
        assert f1 >= optimal_pdf.f1[code] - 0.005


def test_approx_county_quantiles_are_within_rank_error(spark, folder):
    records_pdf = _query_to_pandas(folder, "SELECT * FROM property_records").fillna(
        {"fips": "none"}
    )
    actual = quality.approx_numeric_quantiles(spark, folder).fillna("none").collect()
    records_by_county = dict(list(records_pdf.groupby("fips")))
    non_null_counts = records_pdf.groupby("fips")[list(quality.CHECKED_COLUMNS)].count()
    assert len(actual) == 7 * (non_null_counts > 0).to_numpy().sum()
    for fips, column, percentile, n, estimate in actual:
        values = records_by_county[fips][column].dropna()
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        assert n == len(values) and min_rank <= max_rank
        assert (
            min_rank - 0.001 * n - 1 <= n * percentile / 100 <= max_rank + 0.001 * n + 1
        )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_table = run_sql(
        folder,
        """SELECT area[1], area[2], count(*), count(DISTINCT propid),
            count(DISTINCT (lat, lon)) FILTER (lat + lon IS NOT NULL)
        FROM (SELECT *, unnest([('county', fips), ('state', fips[:2]), ('country', 'all')]) AS area
              FROM property_records) GROUP BY area""",
    )
    expected = {
        (level, area): counts
        for level, area, *counts in zip(*exact_table.to_pydict().values())
    }
    actual = quality.approx_distinct_locations(spark, folder).collect()
    assert len(actual) == len(expected)
    for level, area, row_count, *estimates in actual:
        assert row_count == expected[level, area][0]
        assert estimates == pytest.approx(expected[level, area][1:], rel=0.05, abs=3)


def test_bootstrap_intervals_are_deterministic_and_close_to_normal_approximation(
    spark, folder
):
    intervals_df = areas.bootstrap_tract_intervals(spark, folder)
    actual_pdf = intervals_df.toPandas().set_index("geoid").sort_index()
    rerun_df = areas.bootstrap_tract_intervals(spark, folder)
    rerun_pdf = rerun_df.toPandas().set_index("geoid").sort_index()
    assert actual_pdf.equals(rerun_pdf)

    exact_table = run_sql(folder, areas_sql.TRACT_WORTH_SPREAD)
    exact_pdf = exact_table.to_pandas().set_index("geoid").sort_index()
    np.testing.assert_allclose(actual_pdf[["n", "score"]], exact_pdf[["n", "score"]])
    assert (
        actual_pdf.low.between(exact_pdf.worst, actual_pdf.high).all()
        and (actual_pdf.high <= exact_pdf.best).all()
    )
    std_error = exact_pdf.standard_error
    within_tolerance = (
        (actual_pdf.low - exact_pdf.score + 1.96 * std_error).abs() <= std_error
    ) & ((actual_pdf.high - exact_pdf.score - 1.96 * std_error).abs() <= std_error)
    assert within_tolerance[exact_pdf.n >= 100].all()
