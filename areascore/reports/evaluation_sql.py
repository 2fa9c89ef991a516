"""DuckDB SQL equivalents of the evaluation reports."""

from areascore import datasets_sql as sql


def _accuracy_sql(relation: str, group_col: str) -> str:
    return f"""(
        SELECT {group_col}, count(*) AS n, avg(hit) AS accuracy,
            sum(hit / support) / count(DISTINCT label) AS balanced_accuracy,
            avg(abs(likeliest - label)) AS mean_abs_error
        FROM (SELECT *, (likeliest = label)::INT AS hit,
                  count(*) OVER (PARTITION BY {group_col}, label) AS support
              FROM {relation})
        GROUP BY {group_col})"""


ACCURACY_SUMMARY = f"""{sql.DATASET_CTES},
splits AS (SELECT *, 'train' AS split FROM training UNION ALL SELECT *, 'test' FROM held_out)
SELECT * EXCLUDE (mean_abs_error) FROM {_accuracy_sql("splits", "split")}"""

ACCURACY_BY_URBANICITY = f"""{sql.DATASET_CTES},
placed AS (
    SELECT held_out.*, coalesce({sql.URBANICITY_EXPR}, 'Unknown') AS urbanicity
    FROM held_out JOIN wide USING (propid))
SELECT * FROM {_accuracy_sql("placed", "urbanicity")}"""

CONFUSION_MATRIX = f"""{sql.DATASET_CTES}
SELECT true_class, predicted_class, count(propid) AS n,
    n / nullif(sum(n) OVER (PARTITION BY true_class), 0) AS share_of_true
FROM (SELECT (pair // 6)::INT AS true_class, (pair % 6)::INT AS predicted_class
      FROM range(36) pairs(pair))
LEFT JOIN held_out ON label = true_class AND likeliest = predicted_class
GROUP BY true_class, predicted_class"""

CLASSIFICATION_REPORT = f"""{sql.DATASET_CTES},
classes AS (
    SELECT class_code::VARCHAR AS item, count(*) FILTER (label = class_code) AS support,
        count(*) FILTER (likeliest = class_code) AS chosen,
        count(*) FILTER (label = class_code AND likeliest = class_code) AS hits,
        coalesce(hits / nullif(chosen, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        2 * hits / (chosen + support) AS f
    FROM (SELECT * EXCLUDE (p) FROM {sql.explode_by_class_sql("held_out")})
    GROUP BY class_code HAVING chosen + support > 0),
lines AS (
    SELECT item, p AS "precision", r AS recall, f AS f1, support FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes
    UNION ALL SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f, support), sum(support) FROM classes
    UNION ALL SELECT 'accuracy', sum(hits) / sum(support) AS a, a, a, sum(support) FROM classes)
SELECT * REPLACE (support::BIGINT AS support) FROM lines WHERE support IS NOT NULL"""

CLASS_RANKING_QUALITY = f"""{sql.DATASET_CTES},
ranked AS (
    SELECT class_code, p, label = class_code AS hit,
        rank() OVER (PARTITION BY class_code ORDER BY p)
            + (count(*) OVER (PARTITION BY class_code, p) - 1) / 2 AS mid_rank,
        avg(hit::INT) OVER (PARTITION BY class_code ORDER BY p DESC) AS share_above
    FROM {sql.explode_by_class_sql("held_out")})
SELECT class_code::INT AS class_code, count(*) FILTER (hit) AS positives,
    count(*) FILTER (NOT hit) AS negatives,
    (sum(mid_rank) FILTER (hit) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS roc_auc,
    avg(share_above) FILTER (hit) AS average_precision, avg((p - hit::INT) ** 2) AS brier
FROM range(6) classes(class_code) LEFT JOIN ranked USING (class_code) GROUP BY class_code"""

PRECISION_RECALL_CURVES = f"""{sql.DATASET_CTES}
SELECT class_code, p AS threshold, flagged, true_positives, true_positives / flagged AS "precision",
    true_positives / nullif(positives, 0) AS recall
FROM training_sweep"""

RELIABILITY_BINS = f"""{sql.DATASET_CTES}
SELECT class_code, if(p = 1, 9, floor(10 * p))::INT AS bin_no, count(*) AS n,
    count(*) FILTER (label = class_code) AS positives, avg(p) AS mean_probability,
    positives / n AS observed_share
FROM {sql.explode_by_class_sql("held_out")} GROUP BY class_code, bin_no"""

PREDICTION_BACKTEST = f"""{sql.DATASET_CTES},
reports AS (
    SELECT propid, changed_at, list_position({sql.LABELS}, condition_cat) - 1 AS truth
    FROM updates WHERE NOT is_deleted AND changed_at IS NOT NULL AND truth IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY propid ORDER BY changed_at, update_id) = 1)
SELECT date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS change_month,
    count(*) AS n, avg((likeliest = truth)::INT) AS accuracy,
    avg((abs(likeliest - truth) <= 1)::INT) AS within_one, avg(likeliest - truth) AS mean_error
FROM homes JOIN reports USING (propid)
WHERE condition_cat IS NULL AND likeliest IS NOT NULL GROUP BY change_month"""
