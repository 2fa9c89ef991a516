"""The neighbourhood reports, in DuckDB SQL."""

from areascore import datasets_sql as sql

_WITH_CELLS = f"""{sql.DATASET_CTES},
cells AS MATERIALIZED (
    SELECT h3id, count(propid) AS n, count(worth) AS rated, sum(worth) AS total,
        avg(worth) AS score
    FROM hex_cells LEFT JOIN {sql.inside("homes", "hex_cells", "h3id")} USING (h3id) GROUP BY h3id),
sides AS (
    SELECT area_id, list_sort([[x1, y1], [x2, y2]]) AS side FROM {sql.edges("hex_cells", "h3id")}),
links AS MATERIALIZED (
    SELECT DISTINCT a.area_id AS h3id, b.area_id AS neighbour
    FROM sides a JOIN sides b USING (side) WHERE a.area_id != b.area_id)"""

NEIGHBOUR_SMOOTHED_SCORES = f"""{_WITH_CELLS}
SELECT c.h3id, count(neighbour)::INT AS neighbours, c.n, c.score,
    (c.n + coalesce(sum(o.n), 0))::BIGINT AS pooled_n,
    (coalesce(c.total, 0) + coalesce(sum(o.total), 0))
        / nullif(c.rated + coalesce(sum(o.rated), 0), 0) AS pooled_score
FROM cells c LEFT JOIN links USING (h3id) LEFT JOIN cells o ON o.h3id = neighbour
GROUP BY c.h3id, c.n, c.score, c.total, c.rated"""

POOR_CONDITION_REGIONS = f"""{_WITH_CELLS},
low AS (SELECT * FROM cells WHERE score < 4),
reached AS (
    SELECT h3id, h3id AS origin FROM low
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (h3id)
    WHERE neighbour IN (SELECT h3id FROM low) AND origin < neighbour)
SELECT h3id, score, region_id, count(*) OVER region AS region_cells,
    (sum(n) OVER region)::BIGINT AS region_homes
FROM low JOIN (SELECT h3id, min(origin) AS region_id FROM reached GROUP BY h3id) USING (h3id)
WINDOW region AS (PARTITION BY region_id)"""

FILL_EMPTY_CELLS = f"""{_WITH_CELLS},
filled(h3id, round_no, filled_score) USING KEY (h3id) AS (
    SELECT h3id, 0, score FROM cells WHERE score IS NOT NULL
    UNION ALL
    SELECT neighbour, min(round_no) + 1, avg(filled_score) FROM filled JOIN links USING (h3id)
    WHERE neighbour NOT IN (SELECT h3id FROM recurring.filled) GROUP BY neighbour)
SELECT h3id, round_no, filled_score FROM cells LEFT JOIN filled USING (h3id)"""
