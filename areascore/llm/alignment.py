"""Banded Smith-Waterman local alignment of two token sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from areascore.session import register_module_by_value

register_module_by_value(__name__)

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class Alignment:
    """A local alignment of ``pattern[pattern_start:pattern_end]`` with ``text[start:end]``.

    ``matched`` is the number of matching tokens.
    """

    score: int
    matched: int
    start: int
    end: int
    pattern_start: int
    pattern_end: int


def align_in_band(pattern: np.ndarray, text: np.ndarray, diagonals: range) -> Alignment:
    """Return the best local alignment with text index - pattern index within ``diagonals``."""
    text_indices = np.arange(len(pattern))[:, None] + np.array(diagonals)
    is_match = (text.take(text_indices, mode="clip") == pattern[:, None]) & (
        text_indices >= 0
    )
    is_match &= text_indices < len(text)
    match_scores = np.where(is_match, np.int8(MATCH), np.int8(MISMATCH))
    # scores[i, d] is the best score of an alignment ending after pattern token i - 1 on diagonal d.
    scores = np.zeros((len(pattern) + 1, len(diagonals) + 1), np.int32)
    gap_penalties = GAP * np.arange(len(diagonals))
    for row, match_row in enumerate(match_scores):
        candidates = np.maximum(
            np.maximum(scores[row, :-1] + match_row, scores[row, 1:] + GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        )

    end_row, end_diag = divmod(int(scores.argmax()), scores.shape[1])
    row, diag, matched = end_row, end_diag, 0
    while scores[row, diag]:
        if scores[row, diag] == scores[row - 1, diag] + match_scores[row - 1, diag]:
            row, matched = row - 1, matched + int(is_match[row - 1, diag])
        elif scores[row, diag] == scores[row - 1, diag + 1] + GAP:
            row, diag = row - 1, diag + 1
        else:
            diag -= 1
    start = row + diagonals[diag]
    end = end_row + diagonals[end_diag]
    return Alignment(int(scores[end_row, end_diag]), matched, start, end, row, end_row)
