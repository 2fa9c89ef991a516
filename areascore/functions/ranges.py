"""Range checks for numeric vendor columns. Out-of-range values are placeholders or typos."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class RangeRule:
    """Inclusive bounds for a column, with SQL predicates to check them. None means unbounded."""

    column: str
    lowest: float | None
    highest: float | None

    @property
    def cleaned_column(self) -> str:
        return f"{self.column}_cln"

    @property
    def too_low(self) -> str:
        return "false" if self.lowest is None else f"{self.column} < {self.lowest}"

    @property
    def too_high(self) -> str:
        return "false" if self.highest is None else f"{self.column} > {self.highest}"

    @property
    def broken(self) -> str:
        return f"({self.too_low} OR {self.too_high})"

    def cleaned(self) -> Column:
        """Replace out-of-range values with null, preserving the column's data type."""
        return expr(f"if({self.broken}, NULL, {self.column})")


# Valid range (inclusive) of each checked column.
RANGE_RULES = (
    RangeRule("taxamt", 10, 50000),
    RangeRule("yearbuilt", 1600, 2024),
    RangeRule("renoyear", 1800, 2024),
    RangeRule("numparksp", None, 10),
    RangeRule("bedrooms", 0, 30),
    RangeRule("bathrooms", None, 20),
)
CHECKED_COLUMNS = tuple(rule.column for rule in RANGE_RULES)
CLEANED_COLUMNS = tuple(rule.cleaned_column for rule in RANGE_RULES)
