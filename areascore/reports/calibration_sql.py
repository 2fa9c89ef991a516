"""DuckDB SQL equivalents of the calibration reports."""

from areascore import datasets_sql as sql


def _best_thresholds_sql(relation: str) -> str:
    return f"""(
        SELECT class_code, p AS threshold, 2 * true_positives / (flagged + positives) AS f1,
            flagged, true_positives, positives
        FROM {sql.threshold_sweep_sql(relation)}
        QUALIFY row_number() OVER (PARTITION BY class_code ORDER BY f1 DESC, p) = 1)"""


def _threshold_predictions_sql(relation: str, training_relation: str) -> str:
    return f"""(
        SELECT propid, (count(*) FILTER (p >= threshold))::INT AS classes_passed,
            first(class_code ORDER BY p >= threshold DESC, p DESC, class_code) AS predicted
        FROM {sql.explode_by_class_sql(relation)} LEFT JOIN {_best_thresholds_sql(training_relation)} USING (class_code)
        GROUP BY propid)"""


BEST_F1_THRESHOLDS = (
    f"{sql.DATASET_CTES} SELECT * FROM {_best_thresholds_sql('training')}"
)

THRESHOLD_PREDICTIONS = f"""{sql.DATASET_CTES}
SELECT propid, classes_passed, predicted, likeliest
FROM {_threshold_predictions_sql("scores", "training")} JOIN scores USING (propid)"""

ISOTONIC_CALIBRATION_CURVES = f"""{sql.DATASET_CTES}
SELECT class_code, p AS raw_probability, n, hits AS positives, fitted FROM curves"""

CALIBRATED_PROBABILITIES = f"""{sql.DATASET_CTES}
SELECT propid, {sql.PROBABILITY_EXPRS}, predicted FROM calibrated"""

CALIBRATION_EFFECT = f"""{sql.DATASET_CTES},
rounded AS MATERIALIZED (SELECT propid, [round(p, 9) FOR p IN probs] AS probs FROM calibrated),
rounded_training AS (SELECT label, rounded.probs FROM training JOIN rounded USING (propid)),
stages AS (
    SELECT 'raw' AS stage, propid, likeliest AS predicted FROM scores
    UNION ALL SELECT 'calibrated', propid, predicted FROM calibrated
    UNION ALL SELECT 'thresholded', propid, predicted
    FROM {_threshold_predictions_sql("rounded", "rounded_training")})
SELECT stage, class_code, count(*) FILTER (label = class_code) AS support,
    count(*) FILTER (predicted = class_code) AS predicted_rows,
    count(*) FILTER (label = class_code AND predicted = class_code) AS correct_rows,
    coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS "precision",
    coalesce(correct_rows / nullif(support, 0), 0) AS recall,
    coalesce(2 * correct_rows / nullif(predicted_rows + support, 0), 0) AS f1
FROM (SELECT stage, unnest(range(6))::INT AS class_code
      FROM (SELECT unnest(['raw', 'calibrated', 'thresholded']) AS stage))
LEFT JOIN (SELECT * FROM stages JOIN held_out USING (propid)) USING (stage)
GROUP BY stage, class_code"""

COMPLETE_FROM_SCORES = f"""{sql.DATASET_CTES}
SELECT propid, condition_cat, {sql.IMPUTATION_EXPRS}, lat, lon
FROM (SELECT *, likeliest AS predicted FROM homes)"""
