"""Ratio, mean and date expressions that are independent of the session configuration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the ratio of two counts, rounded half to even, or null for a zero denominator.

    Integer arithmetic detects exact ties that floating-point division could miss.
    """
    scale = 10**decimals
    dividend = f"(({numerator}) * {scale}L)"
    divisor = f"({denominator})"
    quotient = f"({dividend} div {divisor})"
    rounds_up = f"2 * ({dividend} % {divisor}) + {quotient} % 2 > {divisor}"
    return expr(f"if({divisor} > 0, ({quotient} + int({rounds_up})) / {scale}D, NULL)")


def percent(numerator: str, denominator: str) -> Column:
    """Return an unrounded percentage, or null for a zero denominator."""
    return expr(f"try_divide(100D * ({numerator}), {denominator})")


def array_mean(values: str) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = f"array_compact({values})"
    return expr(
        f"try_divide(aggregate({non_null}, 0D, (total, v) -> total + v), size({non_null}))"
    )


def utc_date(timestamp: str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")
