"""DuckDB reference queries that recompute the maintenance jobs' results from scratch."""

from areascore import datasets_sql as sql

MERGE_PROPERTY_UPDATES = f"{sql.DATASET_CTES} SELECT * FROM merged"

INCREMENTAL_CELL_RESCORE = f"""{sql.DATASET_CTES},
merged_homes AS {sql.rated("merged")}
SELECT h3id, coalesce(n_before, 0) AS n_before, score_before, coalesce(n, 0) AS n, score
FROM (SELECT h3id, count(*) AS n_before, avg(worth) AS score_before
      FROM {sql.inside("homes", "hex_cells", "h3id")} GROUP BY h3id)
FULL JOIN (SELECT h3id, count(*) AS n, avg(worth) AS score
           FROM {sql.inside("merged_homes", "hex_cells", "h3id")} GROUP BY h3id) USING (h3id)"""

ENRICH_BLOCK_GROUPS_IN_PORTIONS = f"""{sql.DATASET_CTES}
SELECT propid, area_id AS geoid12, {sql.BLOCK_GROUP_COLUMNS}
FROM properties LEFT JOIN {sql.spatial_join_sql("properties", "acs_block_groups", "geoid")} USING (propid)
LEFT JOIN acs_block_groups ON geoid = area_id"""
