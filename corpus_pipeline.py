"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Null
text is treated as empty, extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areascore.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    queries,
    toxicity,
)
from areascore.llm.corpus import checkpoint, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, regardless of ID, using a classifier chain fitted on labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.moderation_chain(spark, sf_dir), "toxic")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicate line only in its first document and drop documents emptied as a result.

    Rows with the same ID are treated as one document. Rows with a null ID are unchanged.
    """
    return line_dedup.drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster or duplicate ID, plus rows with no ID or no words."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the benchmark in ``sf_dir``, regardless of ID."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a sequence position to each chunk of each distinct row, including null-ID rows."""
    return queries.packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
