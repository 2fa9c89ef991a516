"""DuckDB reference query for imputation with a saved model."""

from areascore import datasets_sql as sql

COMPLETE_WITH_SAVED_MODEL = f"""{sql.DATASET_CTES}
SELECT propid, {sql.PROBABILITY_EXPRS}, {sql.IMPUTATION_EXPRS}
FROM features JOIN {sql.saved_model_predictions_sql("features")} USING (propid)"""
