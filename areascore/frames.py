"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame (e.g. one row per class) that needs no Spark tasks to read."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_no_inline(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Like ``withColumns``, but prevent Spark from inlining large Column or SQL expressions.

    Predicate pushdown copies a column's expression into every filter pushed past it, and the copies
    multiply across chained transformations. Generator output is not inlined.
    """
    exprs = (F.expr(v) if isinstance(v, str) else v for v in columns.values())
    struct_col = struct(
        *(expr.alias(name) for expr, name in zip(exprs, columns, strict=True))
    )
    return rows.select(
        *(c for c in rows.columns if c not in columns), inline(array(struct_col))
    )


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Split the generated code into separate methods at this point, leaving the rows unchanged.

    Whole-stage codegen fuses operators into one method, which the JVM will not JIT-compile once it
    exceeds 8,000 bytes.
    """
    return rows.select(inline(array(struct("*"))))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
