"""DuckDB reference query for the disclosure audit, comparing full lists of property IDs."""

from areascore import datasets_sql as sql


def _area_members_sql(points_table: str, layer: str, id_col: str) -> str:
    return f"""SELECT '{layer}' AS layer, {id_col} AS area_id, propid, condition_cat, worth
        FROM {sql.inside(points_table, layer, id_col)}"""


DISCLOSURE_AUDIT = f"""{sql.DATASET_CTES},
projected AS (
    SELECT * REPLACE (6378137 * radians(lon) AS lon, 6378137 * asinh(tan(radians(lat))) AS lat)
    FROM (SELECT * FROM homes WHERE abs(lat) <= 85.06 AND abs(lon) <= 180)),
members AS MATERIALIZED (
    {_area_members_sql("homes", "acs_tracts", "geoid")}
    UNION ALL {_area_members_sql("projected", "zip_areas", "zcta")}
    UNION ALL {_area_members_sql("homes", "hex_cells", "h3id")}),
areas AS MATERIALIZED (
    SELECT layer, area_id, count(*) AS n, list(propid ORDER BY propid) AS ids,
        count(DISTINCT coalesce(worth, 0)) AS labels
    FROM members GROUP BY layer, area_id),
differences AS (
    SELECT DISTINCT a.layer, a.area_id,
        [id FOR id IN a.ids IF NOT list_contains(b.ids, id)][1] AS propid, true AS remains
    FROM areas a JOIN areas b ON a.layer != b.layer AND a.n = b.n + 1
    WHERE list_has_all(a.ids, b.ids))
SELECT layer, area_id, propid, condition_cat, n,
    CASE WHEN n = 1 THEN 'alone' WHEN labels = 1 THEN 'uniform' WHEN remains THEN 'difference' END
        AS reason
FROM members JOIN areas USING (layer, area_id) LEFT JOIN differences USING (layer, area_id, propid)
WHERE reason IS NOT NULL AND list_contains({sql.LABELS}, condition_cat)"""
