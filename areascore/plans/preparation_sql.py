"""DuckDB reference queries for the data preparation jobs."""

from areascore import datasets_sql as sql

PROFILE_AND_CLEAN_PROPERTIES = (
    f"SELECT propid, {sql.CLEANING_EXPRS} FROM property_records"
)


def _area_lookup_sql(layer: str, table: str, id_col: str) -> str:
    return f"""(
        SELECT '{layer}' AS layer, propid, area_id AS geoid
        FROM properties LEFT JOIN {sql.spatial_join_sql("properties", table, id_col)} USING (propid))"""


ENRICH_PROPERTIES = f"""{sql.DATASET_CTES}
SELECT layer, propid, geoid, ruca2010 FROM {_area_lookup_sql("ruca", "tracts_2010", "geoid10")}
LEFT JOIN (SELECT DISTINCT * FROM ruca_codes) USING (geoid)
UNION ALL BY NAME
SELECT layer, propid, geoid, {sql.BLOCK_GROUP_COLUMNS}
FROM {_area_lookup_sql("block_group", "acs_block_groups", "geoid")} LEFT JOIN acs_block_groups USING (geoid)
UNION ALL BY NAME
SELECT layer, propid, geoid, poverty_pct
FROM {_area_lookup_sql("tract", "acs_tracts", "geoid")} LEFT JOIN acs_tracts USING (geoid)"""

ASSEMBLE_WIDE_TABLE = f"""{sql.DATASET_CTES}
SELECT propid, condition_cat, {sql.CLEANED_COLUMNS}, geoid10, ruca2010, geoid12, {sql.BLOCK_GROUP_COLUMNS}, geoid11,
    poverty_pct
FROM wide"""

_FLOAT_CASTS = ", ".join(
    f"{name}::FLOAT AS {name}" for name in sql.names(sql.NUMERIC_FEATURES)
)

USABLE_ROWS = f"""{sql.DATASET_CTES}
SELECT propid, label, {sql.CATEGORICAL_FEATURES}, {_FLOAT_CASTS}
FROM features JOIN (
    SELECT propid, label FROM {sql.recode_features_sql("wide")}
    WHERE label IS NOT NULL AND list_count([{sql.NUMERIC_FEATURES}]) = 15
        AND list_count([{sql.CATEGORICAL_FEATURES}]) >= 2) USING (propid)"""

VALIDATE_PROPERTY_RECORDS = f"""{sql.DATASET_CTES}
SELECT propid, copies, CASE
    WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
    WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_coordinates'
    WHEN state IS NULL THEN 'outside_country'
    WHEN condition_cat IS NOT NULL AND label IS NULL THEN 'unknown_label'
    ELSE 'ok' END AS verdict
FROM properties
JOIN (SELECT propid, count(*) AS copies FROM property_records GROUP BY propid) USING (propid)
LEFT JOIN {sql.min_covering_area_sql("properties", "propid", "state_outlines", "statefp", "state")}
    USING (propid)"""
