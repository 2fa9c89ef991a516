"""Clean property records and enrich them with census layer attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, first, min_by, struct, when

from areascore.functions.conditions import label_to_score
from areascore.functions.hexagons import has_valid_coordinates
from areascore.functions.ranges import RANGE_RULES, RangeRule
from areascore.operators.joins import repartition_by_keys, merge_join
from areascore.operators.spatial import ShapeIndex


def with_cleaned_numbers(
    records: DataFrame, rules: Sequence[RangeRule] = RANGE_RULES
) -> DataFrame:
    """Add a ``_cln`` column for each rule, preserving the raw columns."""
    return records.withColumns({rule.cleaned_column: rule.cleaned() for rule in rules})


def with_commuting_codes(tracts: DataFrame, codes: DataFrame) -> DataFrame:
    """Left join commuting codes to 2010 tracts on an exact string match of the tract ID.

    This runs at tract level, before the join to properties, so dense tracts cause no skew.
    """
    lookup = codes.selectExpr("geoid AS geoid10", "ruca2010").dropDuplicates(
        ["geoid10"]
    )
    return tracts.join(lookup, "geoid10", "left")


def join_enrichments(
    properties: DataFrame, enrichments: Sequence[DataFrame], tasks: int | None = None
) -> DataFrame:
    """Left join stored (propid, area ID, attributes) tables, using each property's lowest area ID.

    Columns that already exist are skipped. If ``tasks`` is set, each table is repartitioned into
    that many partitions first, so it is sorted only once.
    """
    wide_df = properties
    for enrichment in enrichments:
        area_id_col = enrichment.columns[1]
        new_columns = enrichment.drop(*wide_df.columns).columns
        first_match = min_by(struct(*new_columns), area_id_col).alias("area")
        deduped = (
            repartition_by_keys(enrichment, tasks, "propid")
            .groupBy("propid")
            .agg(first_match)
        )
        wide_df = merge_join(
            wide_df, deduped.select("propid", "area.*"), "propid", "left"
        )
    return wide_df


def with_validation_results(records: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Deduplicate records by ``propid`` and validate each property.

    Adds ``copies`` (the input row count) and ``verdict`` (the first failed check, or "ok").
    """
    value_cols = records.drop("propid").columns
    properties = records.groupBy("propid").agg(
        first(struct(*value_cols)).alias("record"), count("*").alias("copies")
    )
    joined = ShapeIndex.build(boundaries).attach_first(
        properties.select("propid", "record.*", "copies"), "propid", density=records
    )
    validation_status = (
        when(expr("lat IS NULL OR lon IS NULL"), "no_coordinates")
        .when(~has_valid_coordinates(), "bad_coordinates")
        .when(col(boundaries.columns[0]).isNull(), "outside_country")
        .when(label_to_score("condition_cat") == 0, "unknown_label")
        .otherwise("ok")
    )
    return joined.select(*records.columns, "copies", validation_status.alias("verdict"))
