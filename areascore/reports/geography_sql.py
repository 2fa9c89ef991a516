"""The geography reports, in DuckDB SQL."""

from areascore import datasets_sql as sql

_CENSUS_IDS = {
    "tracts_2010": "geoid10",
    "acs_block_groups": "geoid",
    "acs_tracts": "geoid",
}

WEB_MERCATOR_POINTS = f"""{sql.DATASET_CTES}
SELECT propid, x, y FROM properties LEFT JOIN (
    SELECT propid, 6378137 * radians(lon) AS x, 6378137 * asinh(tan(radians(lat))) AS y
    FROM properties WHERE abs(lat) <= 85.06 AND abs(lon) <= 180) USING (propid)"""

HEX_WITHIN_JOIN = f"""{sql.DATASET_CTES}
SELECT propid, h3id, resolution, condition_cat
FROM {sql.inside("properties", "hex_cells", "h3id")} JOIN hex_cells USING (h3id)"""

HEX_CELL_ASSIGNMENT = f"""{sql.DATASET_CTES}
SELECT propid, q, r, cell_id
FROM properties LEFT JOIN {sql.assign_hex_cells_sql("properties")} USING (propid)"""

HEX_CELL_BOUNDARIES = f"""{sql.DATASET_CTES}
SELECT cell_id, vertex_no,
    degrees(s * (sqrt(3) * (q + r / 2) + cos(radians(30 + 60 * vertex_no))) / (0.8 * 6371)) AS lon,
    degrees(asin(greatest(-1, least(1,
        s * (1.5 * r + sin(radians(30 + 60 * vertex_no))) / (1.25 * 6371))))) AS lat
FROM (SELECT DISTINCT cell_id, q, r, s, unnest(range(7))::INT AS vertex_no
      FROM {sql.assign_hex_cells_sql("properties")})"""

_SHAPES = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, {id_column} AS area_id, geom FROM {layer}"
    for layer, id_column in {**_CENSUS_IDS, "hex_cells": "h3id"}.items()
)

POLYGON_LAYER_AUDIT = f"""
WITH rings AS (
    SELECT layer, area_id, unnest(polygon) AS ring, generate_subscripts(polygon, 1) > 1 AS is_hole
    FROM (SELECT layer, area_id, unnest(geom) AS polygon FROM ({_SHAPES})))
SELECT layer, area_id, (count(*) FILTER (NOT is_hole))::INT AS polygons,
    (count(*) FILTER (is_hole))::INT AS holes, sum(len(ring) - 1)::INT AS vertices,
    min(list_min([v.x FOR v IN ring])) AS min_lon, min(list_min([v.y FOR v IN ring])) AS min_lat,
    max(list_max([v.x FOR v IN ring])) AS max_lon, max(list_max([v.y FOR v IN ring])) AS max_lat,
    6371 * 6371 * sum(if(is_hole, -1, 1) * abs(list_sum([
        radians(e[2].x - e[1].x) * (sin(radians(e[1].y)) + sin(radians(e[2].y))) / 2
        FOR e IN list_zip(ring[:-2], ring[2:])]))) AS area_km2
FROM rings GROUP BY layer, area_id"""

_MATCHES = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, p.fips, p.lat + p.lon IS NOT NULL AS placed,
        count(area_id) AS shapes, bool_or(area_id[:5] = p.fips) AS at_home
    FROM properties p LEFT JOIN {sql.spatial_join_sql("properties", layer, id_column)} USING (propid)
    GROUP BY propid, p.fips, placed""" for layer, id_column in _CENSUS_IDS.items()
)

SPATIAL_MATCH_AUDIT = f"""{sql.DATASET_CTES}
SELECT layer, fips, count(*) AS n, count(*) FILTER (NOT placed) AS no_coordinates,
    count(*) FILTER (placed AND shapes = 0) AS unmatched,
    count(*) FILTER (shapes = 1) AS matched_once, count(*) FILTER (shapes > 1) AS matched_several,
    count(*) FILTER (NOT at_home) AS other_county
FROM ({_MATCHES}) GROUP BY layer, fips"""

NEAREST_TRACT_FALLBACK = f"""{sql.DATASET_CTES},
missed AS (
    SELECT * FROM properties ANTI JOIN {sql.spatial_join_sql("properties", "acs_tracts", "geoid")}
        USING (propid)
    WHERE lat IS NOT NULL AND lon IS NOT NULL),
pairs AS (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, least(1, greatest(0,
        ((lon - x1) * dx + (lat - y1) * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM missed JOIN {sql.edges("acs_tracts", "geoid")}
        ON lat BETWEEN least(y1, y2) - 0.03 AND greatest(y1, y2) + 0.03),
near AS (
    SELECT propid, area_id,
        min(sqrt((x1 + along * dx - lon) ** 2 + (y1 + along * dy - lat) ** 2)) AS distance
    FROM pairs GROUP BY propid, area_id HAVING distance <= 0.02
    QUALIFY distance <= min(distance) OVER (PARTITION BY propid) + 1e-12)
SELECT propid, geoid, distance_degrees, poverty_pct
FROM missed LEFT JOIN (
    SELECT propid, min(area_id) AS geoid, arg_min(distance, area_id) AS distance_degrees
    FROM near GROUP BY propid) USING (propid)
LEFT JOIN acs_tracts USING (geoid)"""

TRACT_VINTAGE_CROSSWALK = f"""{sql.DATASET_CTES}
SELECT geoid10, geoid11, count(*) AS n, n / sum(n) OVER (PARTITION BY geoid10) AS share_of_2010,
    n / sum(n) OVER (PARTITION BY geoid11) AS share_of_current
FROM wide WHERE geoid10 IS NOT NULL AND geoid11 IS NOT NULL GROUP BY geoid10, geoid11"""
