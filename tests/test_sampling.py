from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import desc, lit, xxhash64

from areascore.operators import sampling
from areascore.operators.ordering import with_running_totals
from areascore.reports import samples
from tests.support import run_sql, sample_dir


def _create_labelled_df(spark, sizes):
    labels = [label for label, size in enumerate(sizes) for _ in range(size)]
    return spark.createDataFrame(list(enumerate(labels)), "propid bigint, label int")


def _assert_uniform_sampling(is_selected, group_keys, fraction, tolerance):
    for _, group in is_selected.groupby(group_keys, dropna=False):
        if len(group) >= 100:
            assert abs(group.mean() - fraction) <= tolerance / math.sqrt(len(group))


@pytest.mark.parametrize("sizes", [[], [1], [1, 1, 1, 1], [2, 0, 5, 1, 333, 58]])
def test_sample_holdout_and_folds_have_exact_sizes(spark, sizes):
    df = _create_labelled_df(spark, sizes)
    n = sum(sizes)
    assignments = df.select(
        "label",
        sampling.in_sample(df, "propid", 0.8).alias("sampled"),
        sampling.in_holdout(df, "propid", "label", 0.2).alias("held"),
        sampling.fold_number(df, "propid", "label", 3).alias("fold"),
    ).toPandas()
    assert assignments.sampled.sum() == round(0.8 * n)
    assert assignments.held.sum() == math.ceil(n / 5)
    for group in [assignments, *(group for _, group in assignments.groupby("label"))]:
        assert abs(group.held.sum() * n - assignments.held.sum() * len(group)) < max(
            n, 1
        )
        fold_sizes = [(group.fold == fold).sum() for fold in range(3)]
        assert max(fold_sizes) - min(fold_sizes) <= 1 and sum(fold_sizes) == len(group)


def test_multi_pass_sampling_selects_smallest_hashes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BITS_PER_PASS", 3)
    df = spark.range(5000).repartition(7)
    sampled_df = df.where(sampling.in_sample(df, "id", 0.37))
    expected_df = df.orderBy(xxhash64(lit("sample:133"), "id")).limit(1850)
    assert sorted(sampled_df.collect()) == sorted(expected_df.collect())
    other_seed_df = df.where(sampling.in_sample(df, "id", 0.37, seed=1))
    assert sorted(other_seed_df.collect()) != sorted(sampled_df.collect())


def test_random_partners_are_one_to_one_without_self_pairs(spark):
    pairs = sampling.with_random_partner(spark.range(500), "id").collect()
    assert sorted(row.id for row in pairs) == sorted(row.partner.id for row in pairs)
    assert len({row.id - row.partner.id for row in pairs}) > 200
    assert all(row.id != row.partner.id for row in pairs)


def test_running_totals_continue_across_range_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr("id", "int(id >= 2000) AS grp", "1 AS one")
    totals = with_running_totals(df, ["grp"], desc("id"), ["one"]).collect()
    assert len(totals) == 3000
    for row in totals:
        assert row.running_one == (3000 if row.grp else 2000) - row.id
        assert row.total_one == (1000 if row.grp else 2000)


def test_reports_sample_labelled_properties_uniformly(spark):
    input_dir = sample_dir("sf0.01")
    labelled_sql = (
        "SELECT DISTINCT propid FROM property_records WHERE condition_cat IS NOT NULL"
    )
    sample = samples.exact_fraction_sample(spark, input_dir).toPandas()
    assert sorted(sample.propid) == sorted(
        run_sql(input_dir, labelled_sql)["propid"].to_pylist()
    )
    assert sample.sampled.sum() == round(0.8 * len(sample))
    for group_keys in (sample.fips, sample.condition_cat, sample.propid // 2000):
        _assert_uniform_sampling(sample.sampled, group_keys, 0.8, 2.5)

    split = samples.stratified_split(spark, input_dir).toPandas()
    _assert_uniform_sampling(split.split == "test", split.propid // 2000, 0.2, 2.5)
    folds = samples.stratified_folds(spark, input_dir).toPandas()
    for fold in range(3):
        _assert_uniform_sampling(folds.fold == fold, folds.propid // 2000, 1 / 3, 3)
