"""Corpus-wide line deduplication using line hashes and per-document keep bitmaps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    array_repeat,
    col,
    collect_set,
    concat,
    flatten,
    length,
    size,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from areascore.llm.corpus import (
    KEY,
    checkpoint,
    join_findings,
    select_keyed_texts,
    get_unused_column_name,
)
from areascore.session import register_module_by_value

register_module_by_value(__name__)

_OCCURRENCE_SCHEMA = (
    "line_hash binary, doc_id long, text_hash long, n_lines int, position int"
)
_MARKED_SCHEMA = f"{_OCCURRENCE_SCHEMA}, keep boolean"


def _extract_line_occurrences(docs: pa.RecordBatch, min_chars: int) -> pa.Table:
    """Return one row per normalized line of at least ``min_chars``, with its 128-bit hash."""
    lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
    normalized = pc.ascii_trim_whitespace(lines.flatten())
    line_indices = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_chars)
    doc_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
    encoded = normalized.take(line_indices).cast(pa.large_binary()).to_pylist()
    return pa.table(
        {
            "line_hash": pa.array(map(xxhash.xxh3_128_digest, encoded), pa.binary()),
            "doc_id": docs["doc_id"].take(doc_indices),
            "text_hash": docs["text_hash"].take(doc_indices),
            "n_lines": pc.list_value_length(lines).take(doc_indices),
            "position": pa.array(
                line_indices - lines.offsets.to_numpy()[doc_indices], pa.int32()
            ),
        }
    )


def _mark_first_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a ``keep`` flag that is true for occurrences in the first document of each hash.

    The input must be sorted by line_hash and doc_id. The only state carried between batches is
    the last hash and its first doc_id.
    """
    prev_hash, prev_first_id = None, 0
    for batch in filter(len, batches):
        hashes = batch["line_hash"]
        doc_ids = batch["doc_id"].to_numpy()
        hash_changed = pc.not_equal(hashes[1:], hashes[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new_hash = np.concatenate([[hashes[0].as_py() != prev_hash], hash_changed])
        first_ids = np.concatenate([[prev_first_id], doc_ids[is_new_hash]])[
            np.cumsum(is_new_hash)
        ]
        prev_hash = hashes[-1].as_py()
        prev_first_id = first_ids[-1]
        yield batch.append_column("keep", pa.array(doc_ids == first_ids))


def _mark_within_batches(
    batches: Iterable[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        occurrences = _extract_line_occurrences(docs, min_chars)
        distinct = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([])
        ordered = distinct.sort_by(
            [("line_hash", "ascending"), ("doc_id", "ascending")]
        )
        yield from _mark_first_occurrences(ordered.to_batches())


def _run_lengths(dropped: Column, n_lines: Column) -> Column:
    shifted = transform(dropped, lambda position: position + 1)
    boundaries = concat(array_except(dropped, shifted), array_except(shifted, dropped))
    run_ends = array_append(sort_array(boundaries), n_lines)
    return array_compact(
        zip_with(run_ends, array_prepend(run_ends, 0), lambda a, b: a - b)
    )


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Build a bitmap of the lines to keep for each document that has lines to drop.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at
    least ``min_chars`` code points is kept only in the smallest doc_id that contains it, including
    any repeats there. Returns doc_id, text_hash, n_lines, n_dropped and ``keep_runs``, the
    run-length encoded bitmap: alternating counts of kept and dropped lines, starting with kept.

    Each batch is deduplicated locally first, so a very common line is shuffled for only one
    document per batch. The remaining occurrences are range-partitioned by hash, sorted by hash,
    document and position, and marked in a streaming pass.

    Rows that share a doc_id count as one document and get one bitmap per distinct text. Rows with
    a null doc_id are skipped. Null or empty text is treated as one empty line, long text is not
    truncated, other columns are ignored, and empty input produces no bitmaps.
    """
    texts = select_keyed_texts(docs).where("doc_id IS NOT NULL")
    marked = texts.mapInArrow(
        partial(_mark_within_batches, min_chars=min_chars), _MARKED_SCHEMA
    )
    locally_marked = checkpoint(marked, "lines")
    globally_marked = (
        locally_marked.where("keep")
        .drop("keep")
        .repartitionByRange("line_hash")
        .sortWithinPartitions("line_hash", "doc_id", "position")
        .mapInArrow(_mark_first_occurrences, _MARKED_SCHEMA)
    )
    duplicates = locally_marked.unionByName(globally_marked).where("NOT keep")
    dropped = duplicates.groupBy(*KEY, "n_lines").agg(
        collect_set("position").alias("dropped")
    )
    return dropped.select(
        *KEY,
        "n_lines",
        size("dropped").alias("n_dropped"),
        _run_lengths(col("dropped"), col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Return all rows of ``docs`` with ``text`` filtered to the lines its bitmap keeps.

    The resulting text may be empty. Rows without a bitmap are unchanged. If given, ``count_as``
    names an output column for the number of dropped lines.
    """
    joined = join_findings(docs, bitmaps, "left", extra_bytes=4 * size("keep_runs"))
    bitmap = col(joined.columns[-1])
    mask = flatten(
        transform(bitmap["keep_runs"], lambda n, i: array_repeat(i % 2 == 0, n))
    )
    kept_lines = zip_with(
        split("text", "\n"), mask, lambda line, keep: when(keep, line)
    )
    updates = {
        "text": when(bitmap.isNull(), col("text")).otherwise(
            array_join(kept_lines, "\n")
        )
    }
    if count_as:
        updates[count_as] = zeroifnull(bitmap["n_dropped"]).cast("long")
    return joined.withColumns(updates).drop(joined.columns[-1])


def drop_duplicate_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Drop the duplicate lines found by ``build_keep_bitmaps`` and update ``n_chars`` if present.

    A document is dropped entirely if lines were removed from it and only whitespace remains.
    """
    count_col = get_unused_column_name(docs, "n_dropped")
    deduped = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_chars), count_as=count_col
    )
    filtered = deduped.where((col(count_col) == 0) | col("text").rlike(r"\S")).drop(
        count_col
    )
    if "n_chars" not in docs.columns:
        return filtered
    return filtered.withColumn("n_chars", length("text").cast("long"))
