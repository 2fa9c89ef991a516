"""DuckDB reference query for the CSV round trip of labelled records."""

from areascore import datasets_sql as sql

_TEXT_COLUMNS_SQL = ", ".join(
    f"""CASE WHEN {name} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
        THEN {name} END AS {name}"""
    for name in sql.names("""condition_cat, basmnttype_cat, consttype_cat, extcover_cat,
        fueltype_cat, heattype_cat, rooftype_cat""")
)

LABELLED_CSV_ROUND_TRIP = f"""
SELECT propid, taxamt, yearbuilt, bathrooms, {_TEXT_COLUMNS_SQL}
FROM (SELECT * FROM property_records WHERE condition_cat IS NOT NULL)"""
