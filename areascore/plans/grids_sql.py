"""DuckDB reference query for the equal-area grid covering the states."""

from areascore import datasets_sql as sql

BUILD_HEX_GRID = f"""
WITH states AS (
    SELECT * FROM state_outlines WHERE statefp IN (
        SELECT lpad(code::VARCHAR, 2, '0') FROM range(1, 57) codes(code)
        WHERE code NOT IN (3, 7, 14, 43, 52))),
boxes AS (
    SELECT 0.8 * 6371 * radians(min(x1)) / (sqrt(3) * 3.7291) AS west,
        0.8 * 6371 * radians(max(x1)) / (sqrt(3) * 3.7291) AS east,
        1.25 * 6371 * sin(radians(min(y1))) / (1.5 * 3.7291) AS south,
        1.25 * 6371 * sin(radians(max(y1))) / (1.5 * 3.7291) AS north
    FROM {sql.edges("states", "statefp")} GROUP BY area_id),
centres AS (
    SELECT DISTINCT q || ':' || r AS cell_id,
        degrees(sqrt(3) * 3.7291 * (q + r / 2) / (0.8 * 6371)) AS lon,
        degrees(asin(1.5 * 3.7291::DOUBLE * r / (1.25 * 6371))) AS lat
    FROM (SELECT r, unnest(range((west - r / 2)::INT - 1, (east - r / 2)::INT + 2)) AS q
          FROM (SELECT *, unnest(range(south::INT - 1, north::INT + 2)) AS r FROM boxes)))
SELECT cell_id, 6 AS resolution, min(area_id) AS statefp, lon AS centre_lon, lat AS centre_lat
FROM {sql.spatial_join_sql("centres", "states", "statefp")} GROUP BY cell_id, lon, lat"""
