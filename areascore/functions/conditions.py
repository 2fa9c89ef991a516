"""Label encoding for the six condition classes, and class prediction from probabilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr

# Condition labels ordered from worst to best. A label's index is its class code.
LABELS = ("Unsound", "Poor", "Fair", "Average", "Good", "Excellent")
CLASSES = range(len(LABELS))

_LABEL_ARRAY = "array(" + ", ".join(f"'{label}'" for label in LABELS) + ")"


def label_to_score(label_col: str) -> Column:
    """Map a label to its score: 1 to 6 for valid labels, 0 for other strings, null for null."""
    return expr(f"int(array_position({_LABEL_ARRAY}, {label_col}))")


def label_to_class(label_col: str) -> Column:
    """Map a label to its class code, or to null if there is no exact match."""
    when_clauses = " ".join(
        f"WHEN '{label}' THEN {code}" for code, label in enumerate(LABELS)
    )
    return expr(f"CASE {label_col} {when_clauses} END")


def class_to_label(code_col: str) -> Column:
    return expr(f"get({_LABEL_ARRAY}, {code_col})")


def likeliest(probs: str, tolerance: float = 0.0) -> Column:
    """Return the argmax class, breaking ties within ``tolerance`` by the lowest class code."""
    if not tolerance:
        return expr(f"int(array_position({probs}, array_max({probs})) - 1)")
    when_clauses = " ".join(
        f"WHEN {probs}[{code}] >= array_max({probs}) - {tolerance!r}D THEN {code}"
        for code in CLASSES
    )
    return expr(f"CASE {when_clauses} END")


def classes_passed(probs: str, thresholds: Sequence[float]) -> Column:
    """Count the classes whose probability meets their threshold."""
    indicators = [
        f"int({probs}[{code}] >= {threshold!r}D)"
        for code, threshold in enumerate(thresholds)
    ]
    return expr(" + ".join(["0", *indicators]))


def argmax_with_thresholds(probs: str, thresholds: Sequence[float]) -> Column:
    """Return the argmax of the classes that meet their threshold, or of all classes if none do."""
    if not thresholds:
        return likeliest(probs)
    masked_probs = ", ".join(
        f"if({probs}[{code}] >= {threshold!r}D, {probs}[{code}], NULL)"
        for code, threshold in enumerate(thresholds)
    )
    return coalesce(likeliest(f"array({masked_probs})"), likeliest(probs))


def normalize_probabilities(values: Sequence[str]) -> Column:
    """Return an array of the values divided by their sum, or a uniform distribution if it is 0."""
    total = f"({' + '.join(values)})"
    probs = (
        f"coalesce(try_divide({value}, {total}), 1D / {len(values)})"
        for value in values
    )
    return expr(f"array({', '.join(probs)})")


def probability_columns(probs: str) -> list[Column]:
    """Expand the probability array into columns p0 to p5."""
    return [expr(f"{probs}[{code}] AS p{code}") for code in CLASSES]
