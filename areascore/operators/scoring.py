"""Imputes missing home conditions and aggregates homes into per-area scores.

Scoring uses two small columns per home: the condition score ``worth`` (1 to 6 for the six labels,
0 for other text, null without a label) and ``unlabelled`` (no condition was observed).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, try_divide

from areascore.functions import h3
from areascore.functions.arithmetic import rounded_ratio
from areascore.functions.conditions import (
    LABELS,
    label_to_class,
    class_to_label,
    likeliest,
)
from areascore.operators.joins import merge_join

DECIMALS = 3
CONDITION_CATEGORIES = (*(label.lower() for label in LABELS), "missing")
CATEGORY_COUNT_COLUMNS = tuple(f"n_{category}" for category in CONDITION_CATEGORIES)
AGGREGATE_COLUMNS = ("n", *CATEGORY_COUNT_COLUMNS, "rated", "total_worth")
COMPLETED_COLUMNS = ("condition_pred", "condition_complete", "condition_num")


def with_completed_condition(homes: DataFrame) -> DataFrame:
    """Add COMPLETED_COLUMNS, preferring any non-null ``condition_cat`` over ``predicted``."""
    return (
        homes.withColumn("condition_pred", class_to_label("predicted"))
        .withColumn("condition_complete", coalesce("condition_cat", "condition_pred"))
        .withColumn("condition_num", label_to_class("condition_complete"))
    )


def with_condition_score(homes: DataFrame, scores: DataFrame) -> DataFrame:
    """Replace ``observed`` with ``worth`` and ``unlabelled``, imputing nulls from model scores."""
    predictions = scores.select("propid", likeliest("probs").alias("predicted"))
    return merge_join(homes, predictions, "propid", "left").selectExpr(
        *homes.drop("observed").columns,
        "coalesce(observed, predicted + 1) AS worth",
        "observed IS NULL AS unlabelled",
    )


def with_condition_score_for_batch(homes: DataFrame, scores: DataFrame) -> DataFrame:
    """Apply ``with_condition_score`` to a stored batch, pruning the scores before any shuffle."""
    unlabelled_ids = homes.where("observed IS NULL").select("propid")
    return with_condition_score(
        homes, scores.join(unlabelled_ids, "propid", "left_semi")
    )


def aggregate_by_area(homes: DataFrame, *area_cols: str | Column) -> DataFrame:
    """Compute AGGREGATE_COLUMNS per area. All are additive, so they can be rolled up by summing."""
    return homes.groupBy(*area_cols).agg(
        expr("count(*) AS n"),
        *(
            expr(f"count_if(worth = {code + 1}) AS n_{label.lower()}")
            for code, label in enumerate(LABELS)
        ),
        expr("count_if(unlabelled) AS n_missing"),
        expr("count(worth) AS rated"),
        expr("coalesce(sum(worth), 0) AS total_worth"),
    )


def pool(aggregates: DataFrame, *area_cols: str | Column) -> DataFrame:
    """Roll up aggregates to larger areas."""
    return aggregates.groupBy(*area_cols).agg(
        *(F.sum(name).alias(name) for name in AGGREGATE_COLUMNS)
    )


def aggregate_by_h3_cell(
    homes: DataFrame, resolution: int, *group_cols: str
) -> DataFrame:
    """Aggregate homes by ``h3id``. Ids are computed once per cell, not once per home."""
    cell_aggregates = aggregate_by_area(
        h3.with_cell_coords(homes, resolution), *group_cols, *h3.CELL_COORD_COLUMNS
    )
    return pool(h3.with_h3_id(cell_aggregates, resolution), *group_cols, "h3id")


def mean_condition_score() -> Column:
    """Return an aggregate's unrounded mean score, or null if no home has a label."""
    return try_divide("total_worth", "rated")


def rounded_score() -> Column:
    return rounded_ratio("total_worth", "rated", DECIMALS).alias("score")


def build_score_table(
    areas: DataFrame, aggregates: DataFrame, *join_keys: str
) -> DataFrame:
    """Return every area with its counts, percentages and score, all null if it has no homes."""
    return areas.join(aggregates, list(join_keys), "left").select(
        *areas.columns,
        "n",
        *CATEGORY_COUNT_COLUMNS,
        *(
            rounded_ratio(f"100 * n_{category}", "n", DECIMALS).alias(f"{category}_pct")
            for category in CONDITION_CATEGORIES
        ),
        rounded_score(),
    )
