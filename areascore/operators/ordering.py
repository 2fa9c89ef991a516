"""Running totals over groups of any size, without ever sorting a group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id, zeroifnull

from areascore.sources.storage import materialize

RANGE = "_range"


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive ``running_<name>`` and a per-group ``total_<name>`` for each value column.

    Intended for a few large groups, within which ``order_by`` must have no ties. Rows are range
    partitioned, and each partition is summed independently and offset by the sums of the preceding
    ones. The offsets take one row per shuffle partition plus one per group. The partitions are
    materialized, so both scans of them agree even if executors are lost in between.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_by).withColumn(
            RANGE, spark_partition_id()
        ),
        "ranges",
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*group_cols, RANGE)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *group_cols,
            RANGE,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, RANGE)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = (
        (zeroifnull(f"_before_{name}") + F.sum(name).over(running_window)).alias(
            f"running_{name}"
        )
        for name in value_cols
    )
    repartitioned = partitioned.repartitionById(
        max(len(partitioned.inputFiles()), 1), RANGE
    )
    return repartitioned.join(broadcast(offsets), [*group_cols, RANGE]).select(
        *df.columns, *running_totals, *(f"total_{name}" for name in value_cols)
    )
