"""Helpers for reading documents, checkpointing results and joining them back to the documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64, zeroifnull

from areascore.session import overriding
from areascore.sources.storage import compact_partitions, scratch_folder, write_table

# Composite key that identifies a document even when ids are null or duplicated.
KEY = ("doc_id", "text_hash")
BROADCAST_BYTES = 64 << 20
ROW_BYTES = 64
_STORING = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Text rows are large, and the JVM and Python worker both retain memory for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def _key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64(whole_text())}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the KEY columns and ``text``, replacing null text with an empty string."""
    key_columns = (column.alias(name) for name, column in _key_columns().items())
    return docs.select(*key_columns, whole_text().alias("text"))


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a table with settings that limit memory and disk usage, and return the stored rows."""
    with overriding(rows.sparkSession, _STORING):
        return write_table(compact_partitions(rows), path)


def checkpoint(rows: DataFrame, label: str) -> DataFrame:
    """Materialise rows in the shared checkpoint directory so they survive executor loss."""
    return store(rows, scratch_folder(rows.sparkSession, label))


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    how: str,
    on: Sequence[str] = KEY,
    extra_bytes: Column | None = None,
) -> DataFrame:
    """Join findings to documents with null-safe equality, appending them as a struct column.

    Findings estimated at BROADCAST_BYTES or less are broadcast to avoid shuffling document text.
    ``extra_bytes`` is the per-row size of the findings' variable-length fields.
    """
    findings = checkpoint(findings, "findings")
    row_bytes = lit(ROW_BYTES) if extra_bytes is None else ROW_BYTES + extra_bytes
    total_bytes = findings.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    struct_name = get_unused_column_name(docs, "finding")
    packed = findings.select(struct("*").alias(struct_name))
    join_conditions = [
        _key_columns()[key].eqNullSafe(col(struct_name)[key]) for key in on
    ]
    return docs.join(
        packed.hint("broadcast" if total_bytes <= BROADCAST_BYTES else "merge"),
        join_conditions,
        how,
    )
