"""Input table schemas. Geographic codes are always strings, to preserve leading zeros."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

# Nested as polygons, rings (exterior first, then holes) and vertices.
GEOMETRY = "array<array<array<struct<x:double,y:double>>>>"

NUMERIC_COLUMNS = (
    "lat",
    "lon",
    "taxamt",
    "numbldgs",
    "numunits_num",
    "yearbuilt",
    "renoyear",
    "numfloors_num",
    "numparksp",
    "livingarea_num",
    "totrooms",
    "bedrooms",
    "bathrooms",
)
CATEGORY_COLUMNS = (
    "basmnttype_cat",
    "condition_cat",
    "consttype_cat",
    "extcover_cat",
    "fueltype_cat",
    "heattype_cat",
    "rooftype_cat",
)
BLOCK_GROUP_METRICS = (
    "med_hh_inc",
    "med_yr_built",
    "med_home_val",
    "low_home_quart",
    "upp_home_quart",
    "home_owner_pct",
    "mobile_home_pct",
    "pop_dense",
)

_RECORD_SCHEMA = """
    fips string, lat double, lon double, taxamt double, numbldgs int, numunits_num int,
    yearbuilt int, renoyear int, numfloors_num double, numparksp int, livingarea_num double,
    totrooms int, bedrooms double, bathrooms double, condition_cat string, basmnttype_cat string,
    consttype_cat string, extcover_cat string, fueltype_cat string, heattype_cat string,
    rooftype_cat string"""

BLOCK_GROUP_ATTRIBUTES = (
    "geoid string, state_code string, county_code string, tract_code string, block_group string, "
    + ", ".join(f"{metric} double" for metric in BLOCK_GROUP_METRICS)
)

TABLES = {
    "property_records": f"propid bigint, {_RECORD_SCHEMA}",
    "property_updates": f"""
        update_id bigint, propid bigint, is_deleted boolean, changed_at timestamp,
        received_at timestamp, {_RECORD_SCHEMA}""",
    "tracts_2010": f"""
        geoid10 string, statefp10 string, countyfp10 string, tractce10 string, geom {GEOMETRY}""",
    "ruca_codes": "geoid string, ruca string, ruca2010 double",
    "acs_block_groups": f"{BLOCK_GROUP_ATTRIBUTES}, geom {GEOMETRY}",
    "acs_tracts": f"geoid string, poverty_pct double, geom {GEOMETRY}",
    "zip_areas": f"zcta string, geom {GEOMETRY}",
    "state_outlines": f"statefp string, geom {GEOMETRY}",
    "hex_cells": f"h3id string, resolution int, geom {GEOMETRY}",
    "planning_zones": f"zone_id bigint, crs string, geom {GEOMETRY}",
    "coordinate_systems": """
        crs string, projection string, semi_major double, inverse_flattening double,
        shift_x double, shift_y double, shift_z double, lon_origin double, lat_origin double,
        parallel_1 double, parallel_2 double, false_easting double, false_northing double,
        unit_metres double""",
    "model_scores": "propid bigint, in_training boolean, probs array<double>",
    "model_trees": """
        tree_id bigint,
        nodes array<struct<feature:string, border:double, category:string,
                           yes_node:int, no_node:int, leaf:array<double>>>""",
    "search_trials": """
        trial_id bigint, study_name string, trial_number int, trial_state string,
        started_at timestamp, finished_at timestamp, iterations int, tree_depth int,
        learning_rate double, random_strength double, bagging_temperature double,
        border_count int, train_scores array<double>, valid_scores array<double>""",
}

# The CRS of each layer whose source coordinates are not in degrees.
COORDINATE_SYSTEMS = {"zip_areas": "EPSG:3857"}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


@cache
def declared(table: str) -> StructType:
    return StructType.fromDDL(TABLES[table])


def require_columns(table: str, actual_schema: StructType) -> None:
    """Validate a schema, raising a SchemaError that lists all missing or mistyped columns."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in declared(table):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
