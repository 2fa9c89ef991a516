import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from areascore.llm.alignment import GAP, MATCH, MISMATCH, align_in_band
from areascore.llm.license_scan import WINDOW, scan_licenses, winnow
from areascore.llm.license_templates import TEMPLATES
from tests.llm.support import documents, collect_sorted, random_sentence

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14).map(np.array)
MIT = TEMPLATES[0][1]


def best_local_score(pattern, text, diagonals):
    scores = {}
    for i, j in np.ndindex(len(pattern), len(text)):
        if j - i in diagonals:
            substitution_score = MATCH if pattern[i] == text[j] else MISMATCH
            diagonal_score = scores.get((i - 1, j - 1), 0) + substitution_score
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) + GAP
            scores[i, j] = max(diagonal_score, gap_score, 0)
    return max(scores.values(), default=0)


@given(SEQUENCES, SEQUENCES, st.integers(-14, 6), st.integers(1, 28))
def test_banded_alignment_matches_reference_smith_waterman(
    pattern, text, min_diagonal, width
):
    band = range(min_diagonal, min_diagonal + width)
    result = align_in_band(pattern, text, band)
    assert result.score == best_local_score(pattern, text, band)
    spans = (
        pattern[result.pattern_start : result.pattern_end],
        text[result.start : result.end],
    )
    assert best_local_score(*spans, range(-14, 14)) >= result.score


@given(SEQUENCES)
def test_winnow_selects_fingerprint_in_every_window(ngram_hashes):
    selected_positions = set(winnow(ngram_hashes))
    for start in range(max(len(ngram_hashes) - WINDOW + 1, 1)):
        assert selected_positions & set(range(start, start + WINDOW))


def test_detects_each_template_with_correct_id_and_span(spark):
    prefix = f"😀 {random_sentence(1)}.\n"
    rows = [
        (n, f"{prefix}{text}\n{random_sentence(2)}")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    matches_df = scan_licenses(documents(spark, rows))
    assert collect_sorted(
        matches_df, "doc_id", "license_id", "coverage", "start", "end"
    ) == [
        (n, license_id, 1.0, len(prefix), len(prefix + text.rstrip("./")))
        for n, (license_id, text) in enumerate(TEMPLATES)
    ]


def test_reports_partial_coverage_for_edited_licenses(spark):
    words = MIT.upper().split()
    reworded = [
        *words[:20],
        "and",
        "friends",
        *words[20:50],
        "changed",
        *words[51:70],
        *words[73:],
    ]
    texts = ["\n * ".join(reworded), " ".join(words[:90]), " ".join(words[:30])]
    texts += ["Released under the Other License, and the MIT campus is nice."]
    edited, truncated = sorted(
        scan_licenses(documents(spark, enumerate(texts))).collect()
    )
    assert (edited.license_id, edited.matched_terms) == ("MIT", edited.template_end - 4)
    assert (truncated.doc_id, truncated.template_start, truncated.end) == (
        1,
        0,
        len(texts[1]),
    )
    assert 0.6 < truncated.coverage < 0.8 < edited.coverage < 1


def test_handles_edge_case_rows_and_multiple_notices_per_document(spark):
    notice = "All rights reserved. "
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (4, notice * 3),
    ]
    rows += [(5, f"{random_sentence(3, 100_000)} {notice}")]
    actual = collect_sorted(scan_licenses(documents(spark, rows)), "doc_id", "start")
    assert actual == [(None, 0), (3, 0), (3, 0), (4, 0), (4, 21), (4, 42), (5, 500_000)]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_too_short_to_fingerprint(spark):
    with pytest.raises(ValueError, match="3 terms each"):
        scan_licenses(documents(spark, []), [("MIT", "MIT License")])
