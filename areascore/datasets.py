"""Derived datasets shared by multiple jobs and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from areascore.functions.conditions import LABELS, label_to_class, label_to_score
from areascore.operators import scoring
from areascore.operators.enrichment import with_cleaned_numbers, with_commuting_codes
from areascore.operators.isotonic import Curves
from areascore.operators.joins import merge_join
from areascore.operators.metrics import probability_counts
from areascore.operators.spatial import ShapeIndex, join_within
from areascore.sources.schemas import BLOCK_GROUP_METRICS
from areascore.sources.storage import scratch_folder
from areascore.sources.tables import Tables

WIDE_TABLE_INPUTS = (
    "property_records",
    "tracts_2010",
    "ruca_codes",
    "acs_block_groups",
    "acs_tracts",
)


def load_ruca_layer(tables: Tables) -> DataFrame:
    """Load the 2010 tracts with their RUCA commuting codes, keyed by ``geoid10``."""
    return with_commuting_codes(tables.read("tracts_2010"), tables.read("ruca_codes"))


def load_block_group_layer(tables: Tables) -> DataFrame:
    """Load the block groups with their income and housing metrics, keyed by ``geoid12``."""
    layer_df = tables.read("acs_block_groups")
    return layer_df.selectExpr("geoid AS geoid12", *BLOCK_GROUP_METRICS, "geom")


def load_tract_layer(tables: Tables) -> DataFrame:
    """Load the current tracts with their poverty rates, keyed by ``geoid11``."""
    return tables.read("acs_tracts").withColumnRenamed("geoid", "geoid11")


def load_published_layers(tables: Tables) -> dict[str, DataFrame]:
    """Load ``area_id`` and ``geom`` for each layer with published scores, keyed by table name."""
    layers = {
        name: tables.read(name) for name in ("acs_tracts", "zip_areas", "hex_cells")
    }
    return {
        name: df.select(df[0].alias("area_id"), "geom") for name, df in layers.items()
    }


def build_census_index(tables: Tables) -> ShapeIndex:
    """Build a spatial index over the 2010 tracts, block groups and current tracts."""
    return ShapeIndex.build(
        load_ruca_layer(tables),
        load_block_group_layer(tables),
        load_tract_layer(tables),
    )


def wide_table(tables: Tables, labelled_only: bool = False) -> DataFrame:
    """Return one row per property with its raw values, cleaned values and census metrics."""
    predicate = col("condition_cat").isNotNull() if labelled_only else None
    properties_df = with_cleaned_numbers(tables.properties(where=predicate))
    return build_census_index(tables).attach_first(
        properties_df, "propid", tables.points()
    )


def labels(tables: Tables, *columns: str) -> DataFrame:
    """Return the class code as ``label`` for each property with a valid observed condition."""
    label = label_to_class("condition_cat").alias("label")
    return tables.properties(label, *columns, where=col("condition_cat").isin(*LABELS))


def load_labelled_scores(tables: Tables) -> DataFrame:
    """Load the precomputed model scores for properties with a ground-truth ``label``."""
    return merge_join(tables.read("model_scores"), labels(tables), "propid")


def load_training_scores(tables: Tables) -> DataFrame:
    return load_labelled_scores(tables).where("in_training")


def load_holdout_scores(tables: Tables) -> DataFrame:
    return load_labelled_scores(tables).where("NOT in_training")


def fit_score_calibration(tables: Tables) -> Curves:
    """Fit isotonic calibration curves on the training split of the precomputed model scores."""
    counts_df = probability_counts(load_training_scores(tables))
    return Curves.fit(counts_df, scratch_folder(tables.spark, "curves"))


def load_observed_properties(tables: Tables) -> DataFrame:
    """Load each property's coordinates and ``observed`` condition score."""
    return tables.properties(
        "lon", "lat", label_to_score("condition_cat").alias("observed")
    )


def load_rated_properties(tables: Tables) -> DataFrame:
    """Load each property's coordinates, condition score (``worth``) and ``unlabelled`` flag.

    Missing conditions are imputed from the precomputed model scores.
    """
    return scoring.with_condition_score(
        load_observed_properties(tables), tables.read("model_scores")
    )


def count_conditions_by_area(tables: Tables, layer_df: DataFrame) -> DataFrame:
    """Count the rated properties strictly within each geometry of a layer, by condition."""
    joined_df = join_within(
        load_rated_properties(tables), layer_df, density=tables.points()
    )
    return scoring.aggregate_by_area(joined_df, layer_df.columns[0])
