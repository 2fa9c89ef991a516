"""Data preparation jobs that turn the raw vendor table into training splits."""

from __future__ import annotations

from dataclasses import fields
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from areascore import datasets
from areascore.frames import union_by_name
from areascore.functions.ranges import CLEANED_COLUMNS
from areascore.operators import enrichment, features, profiling
from areascore.operators.joins import deduplicate_by_key, get_partition_count
from areascore.plans.run import Run, Settings, stage
from areascore.session import run_concurrently
from areascore.sources.schemas import (
    BLOCK_GROUP_METRICS,
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
)
from areascore.sources.storage import concurrent_partition_writers, materialize

CLEANED = "cleaned_properties"
# Output table for each census layer, in the same order as ``datasets.build_census_index``.
ENRICHMENTS = {
    "ruca": "enriched/commuting_codes",
    "block_group": "enriched/block_groups",
    "tract": "enriched/tracts",
}
WIDE = "wide_table"
VARIABLES = "variables"
SPLITS = "splits"


def load_feature_set(run: Run) -> features.FeatureSet:
    """Load the model's feature set from the run's variable list."""
    return features.FeatureSet.from_variables(run.read_json(VARIABLES))


@stage(reads=["property_records"])
def clean(run: Run) -> None:
    """Write profiling reports under today's date, and all records with their cleaned columns."""
    raw = run.inputs.read_present("property_records")
    report_dir = f"reports/{datetime.now(UTC).date()}"
    missing_cols = sorted({*NUMERIC_COLUMNS, *CATEGORY_COLUMNS} - set(raw.columns))
    run.write_json(f"{report_dir}/skipped_variables", missing_cols)
    run_concurrently(
        run.spark,
        lambda: run.write(
            CLEANED,
            enrichment.with_cleaned_numbers(run.inputs.read("property_records")),
        ),
        lambda: run.write_csv(
            f"{report_dir}/numeric_profile",
            profiling.profile_numbers(raw, NUMERIC_COLUMNS),
        ),
        lambda: run.write_csv(
            f"{report_dir}/category_frequencies",
            profiling.profile_categories(raw, CATEGORY_COLUMNS),
        ),
    )


@stage(reads=datasets.WIDE_TABLE_INPUTS)
def enrich(run: Run) -> None:
    """Spatially join properties to all three layers at once and write one table per layer."""
    index = datasets.build_census_index(run.inputs)
    located = index.attach_all(
        run.inputs.properties("lon", "lat"), "propid", run.inputs.points()
    )
    located = materialize(located, "located")
    num_partitions = get_partition_count(located)

    def write_layer(name: str, layer: DataFrame) -> None:
        run.write(
            name, index.one_row_per_shape(located, "propid", layer, num_partitions)
        )

    tables = zip(ENRICHMENTS.values(), index.layers, strict=True)
    run_concurrently(
        run.spark, *(partial(write_layer, name, layer) for name, layer in tables)
    )


@stage(
    needs=lambda settings: [clean, enrich] if settings.store_steps else [],
    reads=datasets.WIDE_TABLE_INPUTS,
)
def assemble(run: Run) -> None:
    """Write the wide table and its variable list."""
    if run.settings.store_steps:
        cleaned, *tables = map(run.read, (CLEANED, *ENRICHMENTS.values()))
        num_partitions = get_partition_count(cleaned)
        wide = enrichment.join_enrichments(
            deduplicate_by_key(cleaned, "propid", num_partitions),
            tables,
            num_partitions,
        )
    else:
        wide = datasets.wide_table(run.inputs)
    run.write(WIDE, wide)
    run.write_json(VARIABLES, features.list_variables(wide.columns))


@stage(
    needs=[assemble], settings=[field.name for field in fields(features.SplitSettings)]
)
def split(run: Run) -> None:
    """Write the splits, a CSV of all labelled rows and the number of rows each filter drops."""
    variables = run.read_json(VARIABLES)
    feature_set = load_feature_set(run)
    labelled = (
        run.read(WIDE)
        .where("condition_cat IS NOT NULL")
        .select(*variables["categorical_vars"], *variables["numeric_vars"])
    )

    def write_splits() -> None:
        usable = materialize(
            features.filter_usable_rows(labelled, feature_set, run.settings), "usable"
        )
        with concurrent_partition_writers(run.spark):
            run.write(
                SPLITS,
                features.with_splits(usable, run.settings),
                partition_by=["split"],
            )

    def write_summary() -> None:
        summary = features.reduction_summary(labelled, feature_set, run.settings)
        run.write_json("reports/data_reduction", summary.first().asDict())

    run_concurrently(
        run.spark,
        write_splits,
        write_summary,
        lambda: run.write_csv("labelled_csv", labelled),
    )


def profile_and_clean_properties(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write dated profiles of the raw property table and a copy with range-cleaned columns."""
    run = Run(spark, input_dir, output_dir)
    run.finish(clean, again=True)
    return run.read(CLEANED).select("propid", *CLEANED_COLUMNS)


def enrich_properties(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each property's commuting code, block group metrics and tract poverty as three tables.

    A property on a boundary gets one row per shape it touches; an unmatched property gets a row
    of nulls. Returns the union of the three tables.
    """
    run = Run(spark, input_dir, output_dir)
    run.finish(enrich, again=True)
    tables = {layer: run.read(name) for layer, name in ENRICHMENTS.items()}
    combined = union_by_name(
        table.selectExpr("*", f"'{layer}' AS layer", f"{table.columns[1]} AS geoid")
        for layer, table in tables.items()
    )
    return combined.select(
        "layer", "propid", "geoid", "ruca2010", *features.AREA_METRICS
    )


def assemble_wide_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write one row per property with cleaned values and census metrics, plus the variable list.

    If several shapes in a layer cover a point, the one with the smallest ID is used.
    """
    run = Run(spark, input_dir, output_dir, settings)
    run.finish(assemble, again=True)
    return run.read(WIDE).select(
        "propid",
        "condition_cat",
        *CLEANED_COLUMNS,
        "geoid10",
        "ruca2010",
        "geoid12",
        *BLOCK_GROUP_METRICS,
        "geoid11",
        "poverty_pct",
    )


def prepare_training_splits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Export the labelled properties and write the usable ones as sampled train and test splits."""
    run = Run(spark, input_dir, output_dir, settings)
    run.finish(split, again=True)
    return run.read(SPLITS)


def validate_property_records(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming property records and quarantine those that cannot be scored."""
    run = Run(spark, input_dir, output_dir)
    run.inputs.require("property_records", "state_outlines")
    validated = enrichment.with_validation_results(
        run.inputs.read("property_records"), run.inputs.read("state_outlines")
    )
    # Accepted and quarantined rows are partitions of one write, so both are replaced together.
    tagged = validated.selectExpr(
        "*", "if(verdict = 'ok', 'accepted', 'quarantine') AS status"
    )
    written = run.write("validated_properties", tagged, partition_by=["status"])
    return written.select("propid", "copies", "verdict")
