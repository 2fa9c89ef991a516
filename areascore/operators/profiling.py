"""Column profiling. Each profile takes a single scan, regardless of the number of columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from areascore.functions.arithmetic import percent
from areascore.functions.ranges import RANGE_RULES
from areascore.operators.ordering import with_running_totals

log = logging.getLogger(__name__)

# Numeric columns with too many missing values to be useful.
SPARSE_COLUMNS = ("numunits_num", "numfloors_num", "livingarea_num")


def _existing_columns(df: DataFrame, variables: Sequence[str]) -> list[str]:
    columns = set(df.columns)
    if missing := [variable for variable in variables if variable not in columns]:
        log.warning("skipping variables that the table lacks: %s", ", ".join(missing))
    return [variable for variable in variables if variable in columns]


def unpivot_variables(
    df: DataFrame, variables: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to (variable, value) rows. Missing columns are logged and skipped."""
    present = _existing_columns(df, variables)
    if not present:
        template = df.selectExpr(
            *keep, "'' AS variable", f"cast(NULL AS {value_type}) AS value"
        )
        return template.where("false")
    typed = df.selectExpr(
        *keep, *(f"cast({name} AS {value_type}) AS {name}" for name in present)
    )
    return typed.unpivot(list(keep), present, "variable", "value")


def profile_numbers(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute mean, range and null counts per variable; ``kept`` is false for SPARSE_COLUMNS."""
    profile_exprs = ", ".join(
        f"""('{name}', avg({name}), double(min({name})), double(max({name})),
            count(*), count({name}))""" for name in _existing_columns(df, variables)
    )
    fields = """variable string, mean_value double, min_value double, max_value double,
        total_rows bigint, notnull_rows bigint"""
    return (
        df.selectExpr(
            f"inline(cast(array({profile_exprs}) AS array<struct<{fields}>>))"
        )
        .selectExpr("*", "total_rows - notnull_rows AS null_rows")
        .withColumn("null_pct", percent("null_rows", "total_rows"))
        .withColumn("kept", ~col("variable").isin(*SPARSE_COLUMNS))
    )


def profile_categories(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of each distinct value per variable, including null."""
    return (
        unpivot_variables(df, variables, "string")
        .groupBy("variable", col("value").alias("item"))
        .agg(count("*").alias("freq"))
        .withColumn("pct", percent("freq", str(df.count())))
    )


def audit_ranges(df: DataFrame, group_col: str) -> DataFrame:
    """Count the values that are null, too low, too high and kept, per group and range rule."""
    count_exprs = ", ".join(
        f"""struct('{rule.column}' AS variable, count(*) - count({rule.column}) AS null_rows,
            count_if({rule.too_low}) AS too_low, count_if({rule.too_high}) AS too_high,
            count_if(NOT {rule.broken}) AS kept_rows)"""
        for rule in RANGE_RULES
    )
    return (
        df.groupBy(group_col)
        .agg(expr(f"array({count_exprs}) AS rules"))
        .select(group_col, inline("rules"))
        .withColumn(
            "removed_pct",
            percent("too_low + too_high", "too_low + too_high + kept_rows"),
        )
    )


def compare_labelled_to_unlabelled(
    df: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Compute each variable's count, mean and standard deviation for labelled and unlabelled rows.

    ``max_cdf_gap`` is the exact Kolmogorov-Smirnov distance between the two distributions.
    """
    subsets = ("labelled", "unlabelled")
    flagged = df.withColumn("has_label", col("condition_cat").isNotNull())
    counts = (
        unpivot_variables(flagged, variables, "double", keep=["has_label"])
        .groupBy("variable", "value")
        .agg(
            expr("count(value) FILTER (WHERE has_label) AS labelled"),
            expr("count(value) FILTER (WHERE NOT has_label) AS unlabelled"),
        )
        .selectExpr("*", *(f"{subset} * value AS {subset}_sum" for subset in subsets))
    )
    value_cols = [*subsets, *(f"{subset}_sum" for subset in subsets)]
    ecdf = with_running_totals(
        counts, ["variable"], col("value"), value_cols
    ).selectExpr(
        "*",
        *(
            f"try_divide(total_{subset}_sum, total_{subset}) AS {subset}_mean"
            for subset in subsets
        ),
        *(
            f"try_divide(running_{subset}, total_{subset}) AS {subset}_share"
            for subset in subsets
        ),
    )
    stddev = "if(sum({0}) > 1, sqrt(sum({0} * pow(value - {0}_mean, 2)) / (sum({0}) - 1)), NULL)"
    return ecdf.groupBy("variable").agg(
        *(F.sum(subset).alias(f"n_{subset}") for subset in subsets),
        *(F.max(f"{subset}_mean").alias(f"mean_{subset}") for subset in subsets),
        *(expr(stddev.format(subset)).alias(f"sd_{subset}") for subset in subsets),
        expr("max(abs(labelled_share - unlabelled_share)) AS max_cdf_gap"),
    )
