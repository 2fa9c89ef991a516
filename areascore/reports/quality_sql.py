"""The data-quality reports, in DuckDB SQL."""

from areascore import datasets_sql as sql


def _union_per_column(columns: str, template: str) -> str:
    return " UNION ALL ".join(template.format(name=name) for name in sql.names(columns))


NUMERIC_PROFILE = _union_per_column(
    """lat, lon, taxamt, numbldgs, numunits_num, yearbuilt, renoyear, numfloors_num, numparksp,
    livingarea_num, totrooms, bedrooms, bathrooms""",
    """SELECT '{name}' AS variable, avg({name}) AS mean_value, min({name})::DOUBLE AS min_value,
        max({name})::DOUBLE AS max_value, count(*) AS total_rows, count({name}) AS notnull_rows,
        total_rows - notnull_rows AS null_rows, 100 * null_rows / nullif(total_rows, 0) AS null_pct,
        variable NOT IN ('numunits_num', 'numfloors_num', 'livingarea_num') AS kept
    FROM property_records""",
)

CATEGORY_FREQUENCIES = _union_per_column(
    """basmnttype_cat, condition_cat, consttype_cat, extcover_cat, fueltype_cat, heattype_cat,
    rooftype_cat""",
    """SELECT '{name}' AS variable, {name} AS item, count(*) AS freq,
        100 * freq / sum(freq) OVER () AS pct
    FROM property_records GROUP BY item""",
)

RANGE_RULE_AUDIT = """
SELECT fips, rule[1] AS variable, count(*) - count(rule[2]) AS null_rows,
    count(*) FILTER (rule[2] < rule[3]) AS too_low, count(*) FILTER (rule[2] > rule[4]) AS too_high,
    count(rule[2]) - too_low - too_high AS kept_rows,
    100 * (too_low + too_high) / nullif(count(rule[2]), 0) AS removed_pct
FROM (SELECT fips, unnest([
          ('taxamt', taxamt, 10, 50000), ('yearbuilt', yearbuilt, 1600, 2024),
          ('renoyear', renoyear, 1800, 2024), ('numparksp', numparksp, NULL, 10),
          ('bedrooms', bedrooms, 0, 30), ('bathrooms', bathrooms, NULL, 20)]) AS rule
      FROM property_records)
GROUP BY fips, variable"""

COUNTY_LABEL_COVERAGE = f"""{sql.DATASET_CTES}
SELECT fips, count(*) AS n, count(label) AS n_observed, n - count(condition_cat) AS n_missing,
    n - n_observed - n_missing AS n_other, 100 * n_missing / n AS missing_pct,
    avg(label + 1) AS observed_score
FROM properties GROUP BY fips"""

MODEL_FEATURES = f"{sql.DATASET_CTES} SELECT * FROM features"

_FEATURES = f"{sql.CATEGORICAL_FEATURES}, {sql.NUMERIC_FEATURES}"
_VALUE_COUNTS = _union_per_column(
    _FEATURES,
    """SELECT '{name}' AS feature, count(*) - count(nullif({name}::VARCHAR, 'nan')) AS missing_rows,
        count(DISTINCT {name}) FILTER ({name}::VARCHAR != 'nan') AS distinct_values
    FROM features""",
)

FEATURE_CATALOG = f"""{sql.DATASET_CTES}
SELECT feature, list_position({sql.names(_FEATURES)}, feature) - 1 AS feature_no,
    if(feature_no < 6, 'categorical', 'numeric') AS kind,
    ['RUCA Classification', 'Basement', 'Construction', 'Exterior Cover', 'Heating', 'Roof',
     'Tax Amount', 'Year Built', 'Renovation Year', 'Parking Spaces', 'Bedrooms', 'Bathrooms',
     'Median Household Income', 'Median Year Built', 'Median Home Value', 'Lower Home Quartile',
     'Upper Home Quartile', 'Home Owners (%)', 'Mobile Homes (%)', 'Population Density',
     'Poverty (%)'][feature_no + 1] AS display_name,
    missing_rows, distinct_values
FROM ({_VALUE_COUNTS})"""

DATA_REDUCTION_SUMMARY = f"""{sql.DATASET_CTES}
SELECT count(*) AS labelled_rows, count(*) FILTER (numbers = 15) AS numeric_complete_rows,
    count(*) FILTER (numbers = 15 AND texts >= 2) AS reduced_rows,
    {sql.round_half_even_sql("100 * reduced_rows", "labelled_rows", 2)} AS reduced_pct,
    count(*) FILTER (numbers = 15 AND texts >= 2 AND label IS NULL) AS unmapped_rows,
    round(0.8 * (reduced_rows - unmapped_rows))::BIGINT AS sampled_rows,
    sampled_rows - (sampled_rows + 4) // 5 AS train_rows, (sampled_rows + 4) // 5 AS test_rows
FROM (SELECT label, list_count([{sql.NUMERIC_FEATURES}]) AS numbers,
          list_count([{sql.CATEGORICAL_FEATURES}]) AS texts
      FROM {sql.recode_features_sql("wide")} WHERE condition_cat IS NOT NULL)"""

_NUMBERS = _union_per_column(
    sql.NUMERIC_FEATURES,
    """SELECT '{name}' AS feature, {name} AS value,
        if(condition_cat IS NULL, NULL, {name}) AS labelled,
        if(condition_cat IS NULL, {name}, NULL) AS unlabelled
    FROM features""",
)

UNLABELLED_FEATURE_SHIFT = f"""{sql.DATASET_CTES}
SELECT feature, count(labelled) AS n_labelled, count(unlabelled) AS n_unlabelled,
    avg(labelled) AS mean_labelled, avg(unlabelled) AS mean_unlabelled,
    stddev_samp(labelled) AS sd_labelled, stddev_samp(unlabelled) AS sd_unlabelled,
    max(gap) AS max_cdf_gap
FROM (SELECT *, abs(count(labelled) OVER up_to / nullif(count(labelled) OVER whole, 0)
          - count(unlabelled) OVER up_to / nullif(count(unlabelled) OVER whole, 0)) AS gap
      FROM ({_NUMBERS})
      WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
GROUP BY feature"""
