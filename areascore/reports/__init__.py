"""Reports: functions that take a Spark session and an input directory and return a DataFrame.

Each report module has a companion ``*_sql`` module with equivalent DuckDB SQL queries.
"""
