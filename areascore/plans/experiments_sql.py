"""DuckDB reference query for the saved model's loss curve."""

from areascore import datasets_sql as sql

SAVED_MODEL_STOPPING_CURVE = f"""{sql.DATASET_CTES},
labelled AS MATERIALIZED (
    SELECT features.*, label FROM features JOIN properties USING (propid) WHERE label IS NOT NULL),
margins AS (
    SELECT propid, class_code, (row_number() OVER so_far)::INT AS trees_used,
        sum(value) OVER so_far AS margin
    FROM {sql.leaf_values_sql("labelled")}
    WINDOW so_far AS (PARTITION BY propid, class_code ORDER BY tree_id)),
row_losses AS (
    SELECT trees_used, label, ln(sum(exp(margin))) - sum(margin) FILTER (class_code = label) AS loss
    FROM margins JOIN labelled USING (propid) GROUP BY trees_used, label, propid),
losses AS (
    SELECT trees_used, avg(loss) AS loss
    FROM (SELECT trees_used, avg(loss) AS loss FROM row_losses GROUP BY trees_used, label)
    GROUP BY trees_used),
records AS (
    SELECT trees_used FROM losses QUALIFY loss < coalesce(min(loss) OVER (
        ORDER BY trees_used ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf')),
lasting_records AS (
    SELECT trees_used FROM records
    QUALIFY coalesce(lead(trees_used) OVER (ORDER BY trees_used) - trees_used > 50, true))
SELECT *, trees_used = (SELECT min(trees_used) FROM lasting_records) AS is_best FROM losses"""
