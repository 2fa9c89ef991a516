"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size, split

from areascore.llm import decontamination, license_scan, line_dedup, toxicity
from areascore.llm.corpus import read_table, whole_text
from areascore.llm.near_duplicates import find_near_duplicate_groups
from areascore.llm.ngram_model import NgramModel
from areascore.llm.packing import pack_pieces
from areascore.llm.pieces import split_into_pieces
from areascore.sources.storage import compact_partitions

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return every license text or notice found in the documents, with its coverage and span."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return compact_partitions(decontamination.compute_contamination(docs, benchmark))


def moderation_chain(spark: SparkSession, folder: str) -> toxicity.ClassifierChain:
    """Fit a classifier chain on the two labelled categories: spam (low quality), then toxic."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    category_labels = labels.selectExpr("doc_id", "1 - quality AS spam", "toxic")
    return toxicity.fit_chain(docs, category_labels, ["spam", "toxic"])


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return a toxicity flag and per-category probabilities for each document."""
    scores = toxicity.predict_probabilities(moderation_chain(spark, folder)).alias(
        "scores"
    )
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", scores)
        .selectExpr(
            "doc_id",
            "scores.toxic >= 0.5 AS toxic",
            "scores.toxic AS toxic_probability",
            "scores.spam AS spam_probability",
        )
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model fit on 6/7 of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = NgramModel.fit(docs.where(~held_out))
    train_tokens = lit(model.summary.train_tokens).cast("long")
    return compact_partitions(model.score(docs)).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens.alias("train_tokens"),
        "base_score",
        "score",
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's packed position and a checksum of its token ids.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = split_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_ID, wordwise=True
    )
    checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return compact_partitions(pack_pieces(checksums, SEQUENCE_TOKENS).drop("text_hash"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", whole_text().alias("text")
    )
    with_counts = docs.withColumn("n_lines", size(split("text", "\n")).cast("long"))
    deduped = line_dedup.apply_bitmaps(
        with_counts, line_dedup.build_keep_bitmaps(docs), count_as="n_dropped"
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
