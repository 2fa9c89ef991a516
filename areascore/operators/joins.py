"""Join and repartitioning helpers that handle data skew."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, ceil, col, pmod, row_number, xxhash64

from areascore.frames import get_shuffle_partitions, create_local_df

BROADCAST_ROWS = 1_000_000
SLICE = "_slice"
SMALLEST_SLICE = 10_000
SLICES_PER_PARTITION = 4
ROWS_PER_TASK = 100_000
# Rows sampled per task to detect hot keys whose duplicates would skew a partition.
DRAWS_PER_TASK = 100


def merge_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the input, on a key unique in each.

    Without the hint, Spark underestimates a projection of a wide table and broadcasts millions
    of rows.
    """
    return left.join(right.hint("merge"), key, how)


def get_partition_count(
    rows: DataFrame, rows_per_task: int | None = None
) -> int | None:
    """Return a partition count based on the row count, or None if the rows fit in one task.

    Spark would size partitions by compressed bytes, putting millions of rows in each.
    """
    tasks = math.ceil(rows.count() / (rows_per_task or ROWS_PER_TASK))
    return (
        max(tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if tasks > 1
        else None
    )


def repartition_by_keys(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions that AQE won't coalesce; no-op if None."""
    return rows.repartition(tasks, *keys) if tasks else rows


def deduplicate_by_key(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Deduplicate by ``key`` and partition the result by that key into ``tasks`` partitions.

    Plain ``dropDuplicates`` sorts every file split before the shuffle, even with few duplicates.
    Here only hot keys, with at least a quarter of a task's rows, are deduplicated before the
    shuffle. They are detected by sampling, which affects load balance but never the result.
    """
    if not tasks:
        return rows.dropDuplicates([key])
    sample = rows.select(xxhash64(key).alias("_hash")).sample(
        DRAWS_PER_TASK / ROWS_PER_TASK, 0
    )
    hot_keys = sample.groupBy("_hash").count().where(col("count") >= DRAWS_PER_TASK / 4)
    if hot_hashes := [row["_hash"] for row in hot_keys.collect()]:
        is_hot = xxhash64(key).isin(hot_hashes)
        rows = rows.where(~is_hot).union(rows.where(is_hot).dropDuplicates([key]))
    row_num = row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        repartition_by_keys(rows, tasks, key)
        .withColumn("_copy", row_num)
        .where("_copy = 1")
        .drop("_copy")
    )


def find_hot_keys(rows: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Return the keys that exceed one salt bucket, with the bucket count each needs (``_slices``).

    A bucket is a quarter of an average shuffle partition. Regardless of table size, fewer than
    four keys per partition can exceed it, so the result is always safe to broadcast.
    """
    target_buckets = SLICES_PER_PARTITION * (tasks or get_shuffle_partitions(rows))
    counts = rows.groupBy(col(key).alias("_hot_key")).count()
    bucket_size = counts.selectExpr(
        f"greatest(sum(count) / {target_buckets}, {SMALLEST_SLICE})"
    )
    salt_count = ceil(col("count") / bucket_size.scalar()).cast("int").alias("_slices")
    hot_keys = counts.select("_hot_key", salt_count).where("_slices > 1")
    return create_local_df(
        rows.sparkSession, hot_keys.collect(), hot_keys.schema.toDDL()
    )


def _with_salt_count(rows: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    joined = rows.join(
        broadcast(hot_keys), col(key).eqNullSafe(col("_hot_key")), "left"
    )
    return joined.selectExpr(*rows.columns, "coalesce(_slices, 1) AS _slices")


def with_salt(rows: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Add the salt column SLICE, hashed from the row's values so task retries are deterministic."""
    salt = pmod(xxhash64(*rows.columns), col("_slices")).cast("int")
    return _with_salt_count(rows, key, hot_keys).select(
        *rows.columns, salt.alias(SLICE)
    )


def salted_repartition(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """Repartition by ``key``, salting hot keys to spread them across several partitions."""
    if tasks == 1:
        return rows.coalesce(1)
    return (
        with_salt(rows, key, find_hot_keys(rows, key))
        .repartition(tasks, key, SLICE)
        .drop(SLICE)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle join on ``key`` and a new salt column, SLICE, that spreads hot keys across tasks.

    Only the lookup rows of hot keys are replicated, once per salt value. Skewed null keys are
    salted too.
    """
    replicated = _with_salt_count(lookup, key, hot_keys).selectExpr(
        *lookup.columns, f"explode(sequence(0, _slices - 1)) AS {SLICE}"
    )
    salted = repartition_by_keys(with_salt(rows, key, hot_keys), tasks, key, SLICE)
    return salted.join(
        repartition_by_keys(replicated, tasks, key, SLICE).hint("merge"),
        [key, SLICE],
        how,
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, max_lookup_rows: int
) -> DataFrame:
    """Join a narrow lookup of at most ``max_lookup_rows`` rows: broadcast if small, else salted."""
    if max_lookup_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key)
    return salted_join(rows, lookup, key, find_hot_keys(rows, key)).drop(SLICE)
