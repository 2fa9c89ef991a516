"""Detect licence texts and notices: find candidates by winnowing, verify by banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from areascore.llm.alignment import Alignment, align_in_band
from areascore.llm.corpus import select_keyed_texts
from areascore.llm.license_templates import TEMPLATES
from areascore.llm.tokens import RaggedArray, split_batches, split_terms
from areascore.session import register_module_by_value

register_module_by_value(__name__)

# Every run of GRAM_TERMS + WINDOW - 1 consecutive template terms contains at least one fingerprint.
GRAM_TERMS = 3
WINDOW = 4
# Maximum distance between an alignment and the diagonals of its fingerprint hits.
BAND_WIDTH = 16
# Templates shorter than this must match every term, since notices can differ by a single word.
NOTICE_TERMS = 20
# The index is shipped to every task, so larger template sets are rejected.
MAX_TEMPLATE_TERMS = 4_000_000

MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "license_id": pa.string(),
        "coverage": pa.float64(),
        "matched_terms": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "template_start": pa.int64(),
        "template_end": pa.int64(),
    }
)


def winnow(ngrams: np.ndarray) -> np.ndarray:
    """Return the positions of each window's rightmost minimum hash (Schleimer et al., 2003)."""
    windows = sliding_window_view(ngrams, min(WINDOW, len(ngrams)))
    offsets_from_right = windows[:, ::-1].argmin(axis=1)
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - offsets_from_right
    )


def _group_into_bands(diagonals: set[int], template_length: int) -> Iterator[range]:
    """Group nearby diagonals into bands, each too narrow to span two copies of the template."""
    padding = min(BAND_WIDTH, template_length // 4)
    first, *rest = sorted(diagonals)
    last = first
    for diagonal in rest:
        if diagonal - last > 2 * padding or diagonal - first > template_length // 2:
            yield range(first - padding, last + padding + 1)
            first = diagonal
        last = diagonal
    yield range(first - padding, last + padding + 1)


class TemplateIndex:
    """An inverted index from winnowed fingerprints to their templates and positions."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float):
        self.license_ids = [license_id for license_id, _ in templates]
        terms = split_terms(pa.array([text for _, text in templates], pa.string()))
        self.terms = terms.hashes
        self.sizes = terms.hashes.sizes()
        if (self.sizes < GRAM_TERMS).any() or self.sizes.sum() > MAX_TEMPLATE_TERMS:
            raise ValueError(
                f"templates need {GRAM_TERMS} terms each, and at most {MAX_TEMPLATE_TERMS} in all"
            )
        self.needed = np.where(self.sizes < NOTICE_TERMS, 1, min_coverage) * self.sizes
        ngrams = terms.shingles(GRAM_TERMS)
        postings = defaultdict(list)
        for template_idx in range(len(templates)):
            for position in winnow(ngrams.row(template_idx)).tolist():
                postings[ngrams.row(template_idx)[position]].append(
                    (template_idx, position)
                )
        self.fingerprints = pd.Index(np.array(list(postings), np.uint64))
        self.postings = list(postings.values())

    def matches(
        self, terms: np.ndarray, hits: np.ndarray
    ) -> list[tuple[int, Alignment]]:
        """Return the best non-overlapping matches as (template index, alignment), in text order.

        ``hits`` holds the fingerprint index at each position of the text, or -1 if there is none.
        """
        diagonals = defaultdict(set)
        for position in np.flatnonzero(hits >= 0).tolist():
            for template_idx, template_position in self.postings[hits[position]]:
                diagonals[template_idx].add(position - template_position)
        alignments = (
            (template_idx, align_in_band(self.terms.row(template_idx), terms, band))
            for template_idx, hit_diagonals in diagonals.items()
            for band in _group_into_bands(hit_diagonals, int(self.sizes[template_idx]))
        )
        candidates = [
            match for match in alignments if match[1].matched >= self.needed[match[0]]
        ]
        candidates.sort(
            key=lambda match: (-match[1].score, self.sizes[match[0]], match[0])
        )
        selected: list[tuple[int, Alignment]] = []
        for template_idx, alignment in candidates:
            insert_idx = bisect_left(
                selected, alignment.end, key=lambda match: match[1].start
            )
            if not insert_idx or selected[insert_idx - 1][1].end <= alignment.start:
                selected.insert(insert_idx, (template_idx, alignment))
        return selected


def _scan_batches(
    batches: Iterable[pa.RecordBatch], index: TemplateIndex
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        terms = split_terms(docs["text"])
        ngrams = terms.shingles(GRAM_TERMS)
        hits = RaggedArray(
            index.fingerprints.get_indexer(ngrams.values), ngrams.offsets
        )
        rows = [
            (
                docs["doc_id"][doc_idx].as_py(),
                index.license_ids[template_idx],
                alignment.matched / index.sizes[template_idx],
                alignment.matched,
                *terms.span(doc_idx, alignment.start, alignment.end),
                alignment.pattern_start,
                alignment.pattern_end,
            )
            for doc_idx in np.flatnonzero(hits.where(hits.values >= 0).sizes())
            for template_idx, alignment in index.matches(
                terms.hashes.row(doc_idx), hits.row(doc_idx)
            )
        ]
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=MATCH_SCHEMA
            )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return one MATCH_SCHEMA row per occurrence of a (license_id, text) template in a document.

    Matching ignores case, punctuation and line breaks, and tolerates word substitutions, insertions
    and deletions. ``coverage`` is the fraction of template terms matched: at least
    ``min_coverage``, or 1 for a short notice. ``start:end`` is the match's span in the text, in
    code points, and ``template_start:template_end`` is its span in the template, in terms. When
    matches overlap, the highest-scoring one is kept; ties go to the shorter template, then to the
    earlier one.

    No shuffle is needed. Rows are scanned independently, so duplicate rows produce duplicate
    matches and a null doc_id stays null. Documents without a match, including null and empty texts,
    produce no rows. Texts are never truncated, other columns are ignored, and empty input produces
    empty output.
    """
    scan = partial(_scan_batches, index=TemplateIndex(templates, min_coverage))
    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(scan, from_arrow_schema(MATCH_SCHEMA))
    )
