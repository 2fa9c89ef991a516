"""Data-quality reports for the vendor's table and the features derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, posexplode

from areascore import datasets
from areascore.frames import create_local_df
from areascore.functions.arithmetic import percent
from areascore.functions.conditions import label_to_score
from areascore.functions.ranges import CHECKED_COLUMNS
from areascore.functions.recodes import MISSING_CATEGORY
from areascore.operators import features, profiling
from areascore.operators.features import FeatureSet
from areascore.plans.preparation import VARIABLES, load_feature_set
from areascore.plans.run import Run
from areascore.sources.schemas import CATEGORY_COLUMNS, NUMERIC_COLUMNS
from areascore.sources.tables import Tables

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def numeric_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean, range and null counts of each raw numeric property column."""
    records = Tables(spark, input_dir).read_present("property_records")
    return profiling.profile_numbers(records, NUMERIC_COLUMNS)


def category_frequencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the occurrences of each exact value in the raw categorical property columns."""
    records = Tables(spark, input_dir).read_present("property_records")
    return profiling.profile_categories(records, CATEGORY_COLUMNS)


def range_rule_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the values each range rule removes per county, to find sources of sentinel values."""
    return profiling.audit_ranges(
        Tables(spark, input_dir).read("property_records"), "fips"
    )


def county_label_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return valid, missing and unrecognized label counts and the mean score per county."""
    properties = Tables(spark, input_dir).properties(
        "fips", label_to_score("condition_cat").alias("worth")
    )
    return properties.groupBy("fips").agg(
        expr("count(*) AS n"),
        expr("count_if(worth > 0) AS n_observed"),
        expr("count_if(worth IS NULL) AS n_missing"),
        expr("count_if(worth = 0) AS n_other"),
        percent("count_if(worth IS NULL)", "count(*)").alias("missing_pct"),
        expr("avg(if(worth > 0, worth, NULL)) AS observed_score"),
    )


def approx_numeric_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate per-county percentiles of the range-checked columns, to help review the bounds."""
    records = Tables(spark, input_dir).read("property_records")
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    quantile_exprs = ", ".join(
        f"""struct('{name}' AS variable, count({name}) AS n,
            percentile_approx(double({name}), array({probabilities}), {QUANTILE_ACCURACY}) AS estimates)"""
        for name in CHECKED_COLUMNS
    )
    percentile = lit(list(PERCENTILES))[col("place")].alias("percentile_no")
    return (
        records.groupBy("fips")
        .agg(expr(f"array({quantile_exprs}) AS variables"))
        .select("fips", inline("variables"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .select("fips", "variable", percentile, "n", "estimate")
    )


def approx_distinct_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct property and point counts at county, state and country level.

    Fewer properties than rows indicates duplicate loads; fewer points than properties indicates
    shared geocodes. The table is scanned once, and the county HyperLogLog sketches are rolled up.
    """
    point_hash = "if(lat IS NULL OR lon IS NULL, NULL, xxhash64(lat + 0D, lon + 0D))"
    county_sketches = (
        Tables(spark, input_dir)
        .read("property_records")
        .groupBy("fips")
        .agg(
            expr("count(*) AS total_rows"),
            expr(f"hll_sketch_agg(propid, {SKETCH_BITS}) AS homes"),
            expr(f"hll_sketch_agg({point_hash}, {SKETCH_BITS}) AS points"),
        )
    )
    stack_expr = "stack(3, 'county', fips, 'state', left(fips, 2), 'country', 'all')"
    sketches_by_level = county_sketches.selectExpr(
        "*", f"{stack_expr} AS (area_level, area_id)"
    )
    return sketches_by_level.groupBy("area_level", "area_id").agg(
        expr("sum(total_rows) AS total_rows"),
        expr("hll_sketch_estimate(hll_union_agg(homes)) AS approx_homes"),
        expr("hll_sketch_estimate(hll_union_agg(points)) AS approx_points"),
    )


def model_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each property's observed condition and its 21 recoded model features."""
    wide_df = datasets.wide_table(Tables(spark, input_dir))
    columns = features.feature_columns(FeatureSet.of_table(wide_df))
    return wide_df.select("propid", "condition_cat", *columns)


def feature_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the features in a run's variable list with display names, missing and distinct counts.

    The variable list is written first if it does not yet exist in ``output_dir``.
    """
    run = Run(spark, input_dir, output_dir)
    wide_df = datasets.wide_table(run.inputs)
    if not run.has_json(VARIABLES):
        run.write_json(VARIABLES, features.list_variables(wide_df.columns))
    feature_set = load_feature_set(run)

    catalog_rows, stack_args = [], []
    for index, name in enumerate(feature_set.names):
        if name in feature_set.categorical:
            kind = "categorical"
            text_expr = f"nullif({name}, '{MISSING_CATEGORY}')"
            value_expr = "NULL"
        else:
            kind = "numeric"
            text_expr = "NULL"
            value_expr = name
        catalog_rows.append((name, index, kind, features.DISPLAY_NAMES.get(name, name)))
        stack_args.append(f"{index}, string({text_expr}), double({value_expr})")
    counts = (
        wide_df.select(*features.feature_columns(feature_set))
        .selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature_no, text, value)"
        )
        .groupBy("feature_no", "text", "value")
        .count()
        .groupBy("feature_no")
        .agg(
            expr("sum(if(text IS NULL AND value IS NULL, count, 0)) AS missing_rows"),
            expr("count(text) + count(value) AS distinct_values"),
        )
    )
    catalog = create_local_df(
        spark,
        catalog_rows,
        "feature string, feature_no int, kind string, display_name string",
    )
    catalog_with_counts = catalog.join(counts, "feature_no", "left").fillna(0)
    return catalog_with_counts.select(
        *catalog.columns, "missing_rows", "distinct_values"
    )


def data_reduction_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the labelled properties remaining after each training filter and in each split."""
    wide_df = datasets.wide_table(Tables(spark, input_dir), labelled_only=True)
    return features.reduction_summary(
        wide_df, FeatureSet.of_table(wide_df), features.SplitSettings()
    )


def unlabelled_feature_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure covariate shift in numeric features between labelled and unlabelled properties."""
    df = model_features(spark, input_dir)
    shift_stats = profiling.compare_labelled_to_unlabelled(
        df, FeatureSet.of_table(df).numeric
    )
    return shift_stats.withColumnRenamed("variable", "feature")
