"""DuckDB reference queries for the published area scores."""

from areascore import datasets_sql as sql

_CONDITION_CATEGORIES = (
    "unsound",
    "poor",
    "fair",
    "average",
    "good",
    "excellent",
    "missing",
)
_PERCENTAGES = ", ".join(
    f"{sql.round_half_even_sql(f'100 * n_{category}', 'n')} AS {category}_pct"
    for category in _CONDITION_CATEGORIES
)


def _scores(points_table: str, layer: str, id_col: str) -> str:
    return f"""(
        SELECT {id_col}, {sql.CONDITION_COUNT_EXPRS}, {_PERCENTAGES},
            {sql.round_half_even_sql("sum(worth)", "count(worth)")} AS score
        FROM {sql.inside(points_table, layer, id_col)} GROUP BY {id_col})"""


SCORE_HEX_CELLS = f"""{sql.DATASET_CTES},
calibrated_homes AS MATERIALIZED (
    SELECT propid, lon, lat, condition_cat, if(condition_cat IS NULL, predicted + 1, worth) AS worth
    FROM homes LEFT JOIN calibrated USING (propid)),
cells AS (SELECT h3id, resolution FROM hex_cells)
SELECT 'raw' AS model, * FROM cells LEFT JOIN {_scores("homes", "hex_cells", "h3id")} USING (h3id)
UNION ALL
SELECT 'calibrated', *
FROM cells LEFT JOIN {_scores("calibrated_homes", "hex_cells", "h3id")} USING (h3id)"""

SCORE_CENSUS_TRACTS = f"""{sql.DATASET_CTES}
SELECT * FROM (SELECT geoid FROM acs_tracts)
LEFT JOIN {_scores("homes", "acs_tracts", "geoid")} USING (geoid)"""

SCORE_ZIP_AREAS = f"""{sql.DATASET_CTES},
projected AS (
    SELECT * REPLACE (6378137 * radians(lon) AS lon, 6378137 * asinh(tan(radians(lat))) AS lat)
    FROM (SELECT * FROM homes WHERE abs(lat) <= 85.06 AND abs(lon) <= 180))
SELECT * FROM (SELECT zcta FROM zip_areas)
LEFT JOIN {_scores("projected", "zip_areas", "zcta")} USING (zcta)"""
