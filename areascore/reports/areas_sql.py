"""DuckDB SQL equivalents of the area reports."""

from areascore import datasets_sql as sql

COMPLETION_EFFECT_BY_CELL = f"""{sql.DATASET_CTES}
SELECT h3id, count(label) AS n_observed, count(*) - n_observed AS n_predicted,
    avg(label + 1) AS observed_score, avg(worth) FILTER (label IS NULL) AS predicted_score,
    avg(worth) AS combined_score, combined_score - observed_score AS shift
FROM {sql.inside("homes", "hex_cells", "h3id")} WHERE worth > 0 GROUP BY h3id"""

EXPECTED_CELL_SCORES = f"""{sql.DATASET_CTES},
chances AS (
    SELECT h3id, propid, if(label IS NULL, [p / list_sum(probs) FOR p IN probs],
        [(code = label)::DOUBLE FOR code IN range(6)]) AS probs
    FROM {sql.inside("homes", "hex_cells", "h3id")} WHERE worth > 0),
terms AS (
    SELECT *, sum(p * (class_code + 1)) OVER (PARTITION BY h3id, propid) AS mean
    FROM {sql.explode_by_class_sql("chances")})
SELECT h3id, count(DISTINCT propid) AS n, avg(mean) AS expected_score,
    sqrt(sum(p * (class_code + 1 - mean) ** 2)) / n AS standard_error,
    sum(p) FILTER (class_code < 2) AS expected_bad
FROM terms GROUP BY h3id"""

MULTI_RESOLUTION_SCORES = f"""{sql.DATASET_CTES},
zoomed AS (
    SELECT propid, lon, lat, condition_cat, worth, unnest([4, 5, 6, 7, 8]) AS resolution FROM homes)
SELECT resolution, cell_id, count(*) AS n, n - count(condition_cat) AS n_missing,
    avg(worth) AS score
FROM {sql.assign_hex_cells_sql("zoomed", "3.7291 * sqrt(7) ** (6 - resolution)")}
GROUP BY resolution, cell_id"""

SCORE_ROLLUP = f"""{sql.DATASET_CTES}
SELECT area_level, area_id, {sql.CONDITION_COUNT_EXPRS}, avg(worth) AS score
FROM (SELECT homes.*, unnest(['block_group', 'tract', 'county', 'state', 'country']) AS area_level,
          unnest([geoid12, geoid12[:11], geoid12[:5], geoid12[:2], 'all']) AS area_id
      FROM homes JOIN wide USING (propid) WHERE geoid12 IS NOT NULL)
GROUP BY area_level, area_id"""

SCORES_BY_URBANICITY_AND_POVERTY = f"""{sql.DATASET_CTES}
SELECT coalesce({sql.URBANICITY_EXPR}, 'Unknown') AS urbanicity,
    (10 * floor(poverty_pct / 10))::BIGINT AS poverty_band, count(*) AS n,
    count(*) FILTER (worth IN (1, 2)) AS n_bad, avg(worth) AS score
FROM homes JOIN wide USING (propid) GROUP BY urbanicity, poverty_band"""

WORST_TRACTS_PER_STATE = f"""{sql.DATASET_CTES}
SELECT geoid[:2] AS statefp,
    (row_number() OVER (PARTITION BY statefp ORDER BY bad_share DESC, n DESC, geoid))::INT rank_no,
    *
FROM (SELECT geoid, count(*) AS n, count(*) FILTER (worth IN (1, 2)) AS n_bad, n_bad / n bad_share
      FROM {sql.inside("homes", "acs_tracts", "geoid")} GROUP BY geoid HAVING n >= 30)
QUALIFY rank_no <= 10"""

SCORE_CENSUS_CORRELATIONS = f"""{sql.DATASET_CTES},
pairs AS (
    SELECT score, unnest({sql.names(sql.BLOCK_GROUP_COLUMNS)}) AS variable, unnest([{sql.BLOCK_GROUP_COLUMNS}]) AS value
    FROM acs_block_groups JOIN (
        SELECT geoid, avg(worth) AS score
        FROM {sql.inside("homes", "acs_block_groups", "geoid")} GROUP BY geoid) USING (geoid))
SELECT variable, count(value) AS block_groups,
    CASE WHEN least(count(DISTINCT score), count(DISTINCT value)) > 1
        THEN corr(score, value) END AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(score, value) END AS slope
FROM (SELECT unnest({sql.names(sql.BLOCK_GROUP_COLUMNS)}) AS variable)
LEFT JOIN (SELECT * FROM pairs WHERE score + value IS NOT NULL
               AND (variable != 'med_yr_built' OR value > 0)) USING (variable)
GROUP BY variable"""

TRACT_WORTH_SPREAD = f"""{sql.DATASET_CTES}
SELECT geoid, count(*) AS n, avg(worth) AS score, min(worth) AS worst, max(worth) AS best,
    stddev_pop(worth) / sqrt(n) AS standard_error
FROM {sql.inside("homes", "acs_tracts", "geoid")} WHERE worth IS NOT NULL GROUP BY geoid"""
