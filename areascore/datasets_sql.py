"""DuckDB SQL reference implementations of the derived datasets, used by the ``*_sql`` modules.

These queries favour readability over performance and share no code or constants with the Spark
implementation, so tests can compare the two independently.
"""

from __future__ import annotations

LABELS = "['Unsound', 'Poor', 'Fair', 'Average', 'Good', 'Excellent']"
BLOCK_GROUP_COLUMNS = """med_hh_inc, med_yr_built, med_home_val, low_home_quart, upp_home_quart,
    home_owner_pct, mobile_home_pct, pop_dense"""
CLEANED_COLUMNS = "taxamt_cln, yearbuilt_cln, renoyear_cln, numparksp_cln, bedrooms_cln, bathrooms_cln"
CATEGORICAL_FEATURES = (
    "ruca2010, basmnttype_cat, consttype_cat, extcover_cat, heattype_cat, rooftype_cat"
)
NUMERIC_FEATURES = f"{CLEANED_COLUMNS}, {BLOCK_GROUP_COLUMNS}, poverty_pct"
PROBABILITY_EXPRS = ", ".join(f"probs[{code + 1}] AS p{code}" for code in range(6))

CLEANING_EXPRS = """
    CASE WHEN taxamt BETWEEN 10 AND 50000 THEN taxamt END AS taxamt_cln,
    CASE WHEN yearbuilt BETWEEN 1600 AND 2024 THEN yearbuilt END AS yearbuilt_cln,
    CASE WHEN renoyear BETWEEN 1800 AND 2024 THEN renoyear END AS renoyear_cln,
    CASE WHEN numparksp <= 10 THEN numparksp END AS numparksp_cln,
    CASE WHEN bedrooms BETWEEN 0 AND 30 THEN bedrooms END AS bedrooms_cln,
    CASE WHEN bathrooms <= 20 THEN bathrooms END AS bathrooms_cln"""

URBANICITY_EXPR = """CASE WHEN ruca2010 = 1 THEN 'Urban' WHEN ruca2010 IN (2, 3) THEN 'Suburban'
    WHEN ruca2010 BETWEEN 4 AND 10 AND ruca2010 = floor(ruca2010) THEN 'Rural' END"""

CONDITION_COUNT_EXPRS = """count(*) AS n,
    count(*) FILTER (worth = 1) AS n_unsound, count(*) FILTER (worth = 2) AS n_poor,
    count(*) FILTER (worth = 3) AS n_fair, count(*) FILTER (worth = 4) AS n_average,
    count(*) FILTER (worth = 5) AS n_good, count(*) FILTER (worth = 6) AS n_excellent,
    count(*) FILTER (condition_cat IS NULL) AS n_missing"""

IMPUTATION_EXPRS = f"""{LABELS}[predicted + 1] AS condition_pred,
    coalesce(condition_cat, condition_pred) AS condition_complete,
    list_position({LABELS}, condition_complete) - 1 AS condition_num"""


def round_half_even_sql(numerator: str, denominator: str, decimals: int = 3) -> str:
    scaled = f"({numerator} * {10**decimals} / nullif({denominator}, 0))"
    rounded = f"CASE WHEN {scaled} % 1 = 0.5 THEN 2 * round({scaled} / 2) ELSE round({scaled}) END"
    return f"{rounded} / {10**decimals}"


def edges(layer: str, area_col: str) -> str:
    return f"""(
        SELECT area_id, e[1].x AS x1, e[1].y AS y1, e[2].x AS x2, e[2].y AS y2
        FROM (SELECT area_id, unnest(list_zip(ring[:-2], ring[2:])) AS e
              FROM (SELECT {area_col} AS area_id, unnest(flatten(geom)) AS ring FROM {layer})))"""


def spatial_join_sql(points: str, layer: str, area_col: str) -> str:
    """Build SQL joining each point to every covering ``area_id``, with an ``on_border`` flag."""
    cross_product = "((x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1))"
    return f"""(
        SELECT * FROM {points} JOIN (
            SELECT lon, lat, area_id,
                bool_or({cross_product} = 0 AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border
            FROM (SELECT DISTINCT lon, lat FROM {points})
            JOIN (SELECT area_id, min(x1) AS west, max(x1) AS east, min(y1) south, max(y1) north
                  FROM {edges(layer, area_col)} GROUP BY area_id)
                ON lon BETWEEN west AND east AND lat BETWEEN south AND north
            JOIN {edges(layer, area_col)} USING (area_id)
            WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2)
            GROUP BY lon, lat, area_id
            HAVING on_border OR count(*) FILTER (
                (y1 > lat) != (y2 > lat) AND sign({cross_product}) = sign(y2 - y1)) % 2 = 1
        ) USING (lon, lat))"""


def inside(points: str, layer: str, area_col: str) -> str:
    """Build SQL for a point-in-polygon join that excludes boundary matches."""
    return f"(SELECT *, area_id AS {area_col} FROM {spatial_join_sql(points, layer, area_col)} WHERE NOT on_border)"


def min_covering_area_sql(
    points: str, key_col: str, layer: str, area_col: str, alias: str
) -> str:
    """Build SQL selecting each matched point's key and its lowest covering area ID as ``alias``."""
    return f"(SELECT {key_col}, min(area_id) AS {alias} FROM {spatial_join_sql(points, layer, area_col)} GROUP BY 1)"


def wide(records: str, key_col: str) -> str:
    """Build SQL enriching the records with cleaned numeric columns and census metrics."""
    return f"""(
        SELECT *, {CLEANING_EXPRS} FROM {records}
        LEFT JOIN {min_covering_area_sql(records, key_col, "tracts_2010", "geoid10", "geoid10")} USING ({key_col})
        LEFT JOIN {min_covering_area_sql(records, key_col, "acs_block_groups", "geoid", "geoid12")} USING ({key_col})
        LEFT JOIN {min_covering_area_sql(records, key_col, "acs_tracts", "geoid", "geoid11")} USING ({key_col})
        LEFT JOIN (SELECT DISTINCT geoid AS geoid10, ruca2010 FROM ruca_codes) USING (geoid10)
        LEFT JOIN (SELECT geoid AS geoid12, {BLOCK_GROUP_COLUMNS} FROM acs_block_groups) USING (geoid12)
        LEFT JOIN (SELECT geoid AS geoid11, poverty_pct FROM acs_tracts) USING (geoid11))"""


def recode_features_sql(wide_table: str) -> str:
    """Build SQL recoding the features, mapping vendor values to short names and keeping nulls."""
    return f"""(
        SELECT * REPLACE (
            {URBANICITY_EXPR} AS ruca2010,
            CASE WHEN med_yr_built > 0 THEN med_yr_built END AS med_yr_built,
            CASE basmnttype_cat
                WHEN 'Improved Basement' THEN 'Improved'
                WHEN 'Unspecified Basement' THEN 'Unspecified'
                WHEN 'Unfinished Basement' THEN 'Unfinished'
                WHEN 'No Basement' THEN 'No'
                WHEN 'Partial Basement' THEN 'Partial'
                WHEN 'Full Basement' THEN 'Full'
                WHEN 'Daylight, Full' THEN 'FullDaylight'
                WHEN 'Daylight, Partial' THEN 'PartialDaylight'
                ELSE basmnttype_cat END AS basmnttype_cat,
            CASE extcover_cat
                WHEN 'Siding (Alum/Vinyl)' THEN 'Siding'
                WHEN 'Siding Not (aluminum, vinyl, etc.) ' THEN 'SidingOthers'
                WHEN 'Tilt-up (pre-cast concrete)' THEN 'Tilt_up'
                WHEN 'Shingle (Not Wood)' THEN 'Shingle'
                ELSE extcover_cat END AS extcover_cat,
            CASE heattype_cat
                WHEN 'Forced air unit' THEN 'ForcedAirUnit'
                WHEN 'Wood Burning' THEN 'WoodBurning'
                ELSE heattype_cat END AS heattype_cat)
        FROM {wide_table})"""


def names(columns: str) -> list[str]:
    return [name.strip() for name in columns.split(",")]


def features(wide_table: str) -> str:
    categorical_exprs = ", ".join(
        f"coalesce({name}, 'nan') AS {name}" for name in names(CATEGORICAL_FEATURES)
    )
    numeric_exprs = ", ".join(
        f"{name}::DOUBLE AS {name}" for name in names(NUMERIC_FEATURES)
    )
    return f"(SELECT propid, condition_cat, {categorical_exprs}, {numeric_exprs} FROM {recode_features_sql(wide_table)})"


def leaf_values_sql(feature_table: str) -> str:
    """Build SQL returning the saved model's leaf ``value`` per property, tree and class."""

    def split_feature_sql(columns: str) -> str:
        when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in names(columns))
        return f"CASE node.feature {when_clauses} END"

    return f"""(
        WITH RECURSIVE tree_nodes AS (
            SELECT tree_id, unnest(range(len(nodes))) AS place, unnest(nodes) AS node
            FROM model_trees),
        walk AS (
            SELECT propid, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS place
            FROM {feature_table}
            UNION ALL
            SELECT propid, tree_id, CASE
                WHEN node.border IS NULL AND {split_feature_sql(CATEGORICAL_FEATURES)} = node.category
                    OR coalesce({split_feature_sql(NUMERIC_FEATURES)}, node.border) <= node.border
                THEN node.yes_node ELSE node.no_node END
            FROM walk JOIN tree_nodes USING (tree_id, place) JOIN {feature_table} USING (propid)
            WHERE node.leaf IS NULL)
        SELECT propid, tree_id, unnest(range(6)) AS class_code, unnest(node.leaf) AS value
        FROM walk JOIN tree_nodes USING (tree_id, place) WHERE node.leaf IS NOT NULL)"""


def saved_model_predictions_sql(feature_table: str) -> str:
    return f"""(
        SELECT propid, list(odds / total ORDER BY class_code) AS probs,
            first(class_code ORDER BY margin DESC, class_code) AS predicted
        FROM (SELECT propid, class_code, sum(value ORDER BY tree_id) AS margin, exp(margin) AS odds,
                  sum(odds) OVER (PARTITION BY propid) AS total
              FROM {leaf_values_sql(feature_table)} GROUP BY propid, class_code)
        GROUP BY propid)"""


def assign_hex_cells_sql(points: str, edge_km: str = "3.7291::DOUBLE") -> str:
    """Build SQL assigning each valid point to the nearest of 16 candidate hex cell centres."""
    return f"""(
        SELECT *, q || ':' || r AS cell_id
        FROM (SELECT *, (floor(x / (sqrt(3) * s) - r / 2) + unnest([-1, 0, 1, 2]))::INT AS q
              FROM (SELECT *, (floor(y / (1.5 * s)) + unnest([-1, 0, 1, 2]))::INT AS r
                    FROM (SELECT *, {edge_km} AS s, 0.8 * 6371 * radians(lon) AS x,
                              1.25 * 6371 * sin(radians(lat)) AS y
                          FROM {points} WHERE abs(lat) <= 90 AND abs(lon) <= 180)))
        QUALIFY row_number() OVER (PARTITION BY propid, s
            ORDER BY (x - sqrt(3) * s * (q + r / 2)) ** 2 + (y - 1.5 * s * r) ** 2, q, r) = 1)"""


def explode_by_class_sql(scores: str) -> str:
    """Build SQL exploding each row into one row per ``class_code`` with its probability ``p``."""
    return f"(SELECT *, unnest(range(6))::INT AS class_code, unnest(probs) AS p FROM {scores})"


def threshold_sweep_sql(scores: str) -> str:
    """Build SQL computing per-class counts at and above each distinct probability threshold."""
    return f"""(
        SELECT class_code, p, count(*) AS n, count(*) FILTER (label = class_code) AS hits,
            (sum(n) OVER from_the_top)::BIGINT AS flagged,
            (sum(hits) OVER from_the_top)::BIGINT AS true_positives,
            (sum(hits) OVER (PARTITION BY class_code))::BIGINT AS positives
        FROM {explode_by_class_sql(scores)} GROUP BY class_code, p
        WINDOW from_the_top AS (PARTITION BY class_code ORDER BY p DESC))"""


def rated(records: str) -> str:
    """Build SQL adding model scores and the observed or imputed condition score (``worth``)."""
    return f"""(
        SELECT *, CASE WHEN condition_cat IS NULL THEN likeliest + 1
            ELSE coalesce(list_position({LABELS}, condition_cat), 0) END AS worth
        FROM {records} LEFT JOIN scores USING (propid))"""


# The isotonic fit is the slope of the convex hull of the cumulative counts, traversed in
# descending order of probability.
DATASET_CTES = f"""
WITH RECURSIVE
properties AS (
    SELECT DISTINCT *, list_position({LABELS}, condition_cat) - 1 AS label FROM property_records),
updates AS (SELECT DISTINCT * FROM property_updates),
winners AS (
    SELECT * FROM updates WHERE changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY propid ORDER BY changed_at DESC, update_id DESC) = 1),
merged AS (
    SELECT propid, update_id AS last_update_id,
        * EXCLUDE (propid, update_id, is_deleted, changed_at, received_at)
    FROM winners WHERE NOT is_deleted
    UNION ALL BY NAME
    SELECT * EXCLUDE (label) FROM properties ANTI JOIN winners USING (propid)),
scores AS (SELECT *, list_position(probs, list_max(probs)) - 1 AS likeliest FROM model_scores),
homes AS {rated("properties")},
training AS (SELECT * FROM homes WHERE label IS NOT NULL AND in_training),
held_out AS (SELECT * FROM homes WHERE label IS NOT NULL AND NOT in_training),
wide AS {wide("properties", "propid")},
features AS MATERIALIZED {features("wide")},
training_sweep AS MATERIALIZED {threshold_sweep_sql("training")},
hull AS (
    SELECT DISTINCT class_code, 0::BIGINT AS flagged, 0::BIGINT AS true_positives,
        NULL::DOUBLE AS fitted
    FROM training_sweep
    UNION ALL
    SELECT class_code, s.flagged, s.true_positives,
        (s.true_positives - h.true_positives) / (s.flagged - h.flagged) AS slope
    FROM hull h JOIN training_sweep s USING (class_code) WHERE s.flagged > h.flagged
    QUALIFY row_number() OVER (PARTITION BY class_code ORDER BY slope DESC, s.flagged DESC) = 1),
curves AS MATERIALIZED (
    SELECT s.class_code, s.p, s.n, s.hits, h.fitted
    FROM training_sweep s
    ASOF JOIN hull h ON s.class_code = h.class_code AND s.flagged <= h.flagged),
curve_values AS (
    SELECT propid, list(coalesce(
        low.fitted + (high.fitted - low.fitted) * (s.p - low.p) / (high.p - low.p),
        low.fitted, high.fitted, 0) ORDER BY s.class_code) AS heights
    FROM {explode_by_class_sql("scores")} s
    ASOF LEFT JOIN curves low ON s.class_code = low.class_code AND s.p >= low.p
    ASOF LEFT JOIN curves high ON s.class_code = high.class_code AND s.p < high.p
    GROUP BY propid),
calibrated AS (
    SELECT propid, probs,
        list_position([p >= list_max(probs) - 1e-9 FOR p IN probs], true) - 1 AS predicted
    FROM (SELECT propid, [coalesce(h / nullif(list_sum(heights), 0), 1 / 6) FOR h IN heights] probs
          FROM curve_values))"""
