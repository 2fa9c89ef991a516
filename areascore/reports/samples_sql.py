"""The balanced class weights, in DuckDB SQL."""

from areascore import datasets_sql as sql

BALANCED_CLASS_WEIGHTS = f"""{sql.DATASET_CTES}
SELECT propid, label, count(*) OVER (PARTITION BY label) AS class_rows,
    count(*) OVER () / (count(DISTINCT label) OVER () * class_rows) AS weight
FROM properties WHERE label IS NOT NULL"""
