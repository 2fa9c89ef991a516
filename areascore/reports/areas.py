"""Reports that compare observed and imputed property conditions across areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    expr,
    row_number,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from areascore import datasets
from areascore.frames import create_local_df
from areascore.functions import hexagons, recodes
from areascore.functions.conditions import CLASSES
from areascore.operators import scoring
from areascore.operators.bootstrap import with_score_interval
from areascore.operators.joins import merge_join
from areascore.operators.spatial import ShapeIndex, join_within
from areascore.sources.schemas import BLOCK_GROUP_METRICS
from areascore.sources.tables import Tables

RESOLUTIONS = range(4, 9)
# SQL expressions that derive the area ID at each census level from a block group GEOID.
CENSUS_LEVELS = {
    "block_group": "geoid",
    "tract": "left(geoid, 11)",
    "county": "left(geoid, 5)",
    "state": "left(geoid, 2)",
    "country": "'all'",
}


def _score() -> Column:
    return scoring.mean_condition_score().alias("score")


def _poor_condition_count() -> Column:
    return expr("n_unsound + n_poor AS n_bad")


def completion_effect_by_cell(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much imputation shifts each grid cell's score from its observed score."""
    tables = Tables(spark, input_dir)
    properties_df = datasets.load_rated_properties(tables).where("worth > 0")
    return (
        join_within(properties_df, tables.read("hex_cells"), density=tables.points())
        .groupBy("h3id")
        .agg(
            expr("count_if(NOT unlabelled) AS n_observed"),
            expr("count_if(unlabelled) AS n_predicted"),
            expr("avg(if(unlabelled, NULL, worth)) AS observed_score"),
            expr("avg(if(unlabelled, worth, NULL)) AS predicted_score"),
            expr("avg(worth) AS combined_score"),
        )
        .selectExpr("*", "combined_score - observed_score AS shift")
    )


def expected_cell_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each grid cell's expected score and standard error from class probabilities."""
    tables = Tables(spark, input_dir)

    def build_expectation_sql(term: str) -> str:
        weighted_sum = " + ".join(
            f"probs[{code}] * {term.format(worth=code + 1)}" for code in CLASSES
        )
        return (
            f"({weighted_sum}) / ({' + '.join(f'probs[{code}]' for code in CLASSES)})"
        )

    moments_df = (
        tables.read("model_scores")
        .selectExpr("*", build_expectation_sql("{worth}") + " AS mean")
        .selectExpr(
            "propid",
            "mean",
            build_expectation_sql("pow({worth} - mean, 2)") + " AS variance",
            build_expectation_sql("int({worth} <= 2)") + " AS bad",
        )
    )
    properties_df = (
        merge_join(
            datasets.load_observed_properties(tables), moments_df, "propid", "left"
        )
        .where("observed > 0 OR observed IS NULL AND mean IS NOT NULL")
        .selectExpr(
            "propid",
            "lon",
            "lat",
            "coalesce(observed, mean) AS mean",
            "if(observed IS NULL, variance, 0D) AS variance",
            "coalesce(int(observed <= 2), bad) AS bad",
        )
    )
    return (
        join_within(properties_df, tables.read("hex_cells"), density=tables.points())
        .groupBy("h3id")
        .agg(
            expr("count(*) AS n"),
            expr("avg(mean) AS expected_score"),
            expr("sqrt(sum(variance)) / count(*) AS standard_error"),
            expr("sum(bad) AS expected_bad"),
        )
    )


def multi_resolution_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hex grid scores at five resolutions in a single scan, for zoomable maps."""
    resolutions_sql = ", ".join(
        f"({level}, {hexagons.edge_km(level)!r}D)" for level in RESOLUTIONS
    )
    properties_df = (
        datasets.load_rated_properties(Tables(spark, input_dir))
        .where(hexagons.has_valid_coordinates())
        .selectExpr("*", f"inline(array({resolutions_sql})) AS (resolution, edge)")
    )
    counts_df = scoring.aggregate_by_area(
        hexagons.with_cell(properties_df, col("edge")), "resolution", "q", "r"
    )
    return counts_df.select(
        "resolution", hexagons.cell_id(), "n", "n_missing", _score()
    )


def h3_cell_scores(
    spark: SparkSession, input_dir: str, resolution: int = hexagons.STANDARD_RESOLUTION
) -> DataFrame:
    """Compute counts and a score for each non-empty H3 cell, for joining to other H3 data."""
    counts_df = scoring.aggregate_by_h3_cell(
        datasets.load_rated_properties(Tables(spark, input_dir)), resolution
    )
    return counts_df.select(
        "h3id", "n", *scoring.CATEGORY_COUNT_COLUMNS, scoring.rounded_score()
    )


def score_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up block group counts and scores to tract, county, state and country level."""
    tables = Tables(spark, input_dir)
    matched_df = (
        ShapeIndex.build(tables.read("acs_block_groups"))
        .matches(
            datasets.load_rated_properties(tables),
            borders=True,
            density=tables.points(),
        )
        .groupBy("propid", "worth", "unlabelled")
        .agg(F.min("area_id").alias("geoid"))
    )
    stack_args = ", ".join(
        f"'{level}', {area_expr}" for level, area_expr in CENSUS_LEVELS.items()
    )
    levels_df = scoring.aggregate_by_area(matched_df, "geoid").selectExpr(
        "*", f"stack({len(CENSUS_LEVELS)}, {stack_args}) AS (area_level, area_id)"
    )
    rollup_df = scoring.pool(levels_df, "area_level", "area_id")
    return rollup_df.select(
        "area_level", "area_id", "n", *scoring.CATEGORY_COUNT_COLUMNS, _score()
    )


def scores_by_urbanicity_and_poverty(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate observed and imputed conditions by urbanicity and 10-point tract poverty band."""
    tables = Tables(spark, input_dir)
    index = ShapeIndex.build(
        datasets.load_ruca_layer(tables), datasets.load_tract_layer(tables)
    )
    tract_ids_df = index.smallest_ids(
        datasets.load_observed_properties(tables), "propid", tables.points()
    )
    properties_df = merge_join(
        datasets.load_rated_properties(tables), tract_ids_df, "propid", "left"
    )
    counts_df = scoring.pool(
        index.with_attributes(
            scoring.aggregate_by_area(properties_df, "geoid10", "geoid11"),
            *index.layers,
        ),
        expr(recodes.urbanicity("ruca2010", otherwise="'Unknown'")).alias("urbanicity"),
        expr("10 * floor(poverty_pct / 10) AS poverty_band"),
    )
    return counts_df.select(
        "urbanicity", "poverty_band", "n", _poor_condition_count(), _score()
    )


def worst_tracts_per_state(
    spark: SparkSession, input_dir: str, top: int = 10, min_homes: int = 30
) -> DataFrame:
    """Return the tracts in each state with the highest share of unsound or poor properties."""
    tables = Tables(spark, input_dir)
    tracts_df = (
        datasets.count_conditions_by_area(tables, tables.read("acs_tracts"))
        .where(col("n") >= min_homes)
        .select(
            expr("left(geoid, 2) AS statefp"), "geoid", "n", _poor_condition_count()
        )
        .selectExpr("*", "n_bad / n AS bad_share")
    )
    rank_window = Window.partitionBy("statefp").orderBy(
        desc("bad_share"), desc("n"), "geoid"
    )
    return (
        tracts_df.withColumn("rank_no", row_number().over(rank_window))
        .where(col("rank_no") <= top)
        .select("statefp", "rank_no", "geoid", "n", "n_bad", "bad_share")
    )


def score_census_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate block group scores with income, home values and other census metrics."""
    tables = Tables(spark, input_dir)
    block_groups_df = tables.read("acs_block_groups")
    scores_df = datasets.count_conditions_by_area(tables, block_groups_df).select(
        "geoid", _score()
    )
    pairs_df = (
        block_groups_df.withColumn(
            "med_yr_built", expr(recodes.recode_column_sql("med_yr_built"))
        )
        .join(scores_df, "geoid")
        .unpivot("score", list(BLOCK_GROUP_METRICS), "variable", "value")
        .dropna()
    )
    has_variance = expr("min(value) < max(value) AND min(score) < max(score)")
    covariance = covar_pop("score", "value")
    stddev_product = stddev_pop("score") * stddev_pop("value")
    correlations_df = pairs_df.groupBy("variable").agg(
        count("*").alias("block_groups"),
        when(has_variance, try_divide(covariance, stddev_product)).alias("correlation"),
        when(has_variance, try_divide(covariance, var_pop("value"))).alias("slope"),
    )
    variables_df = create_local_df(spark, zip(BLOCK_GROUP_METRICS), "variable string")
    return variables_df.join(correlations_df, "variable", "left").fillna(
        {"block_groups": 0}
    )


def bootstrap_tract_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """A 95% resampling interval around each tract's score, to tell real differences from chance."""
    tables = Tables(spark, input_dir)
    tracts_df = with_score_interval(
        datasets.count_conditions_by_area(tables, tables.read("acs_tracts")), "geoid"
    )
    return tracts_df.select("geoid", col("rated").alias("n"), _score(), "low", "high")
