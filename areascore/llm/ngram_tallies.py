"""Cross-shard counts that combine the roots of a split word into one Kneser-Ney model.

Each context has two statistics: the number of distinct next words and the sum of their counts. The
roots of a word have disjoint sets of next words, so both can be summed exactly across shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from areascore.llm.ngram_blocks import WordIds
from areascore.llm.ngram_trie import dense_rank, dense_rank_pairs
from areascore.session import register_module_by_value

register_module_by_value(__name__)

WORD_COUNT_FIELDS = ("word", "followers", "total")


def sum_by_context(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum rows (word, previous word, *counts) by context; also return each column's context index."""
    unique_prev_words, prev_idx = dense_rank(rows[1])
    words, prev_idx, context_idx = dense_rank_pairs(rows[0], prev_idx)
    totals = (np.bincount(context_idx, row).astype(np.int64) for row in rows[2:])
    return np.stack([words, unique_prev_words[prev_idx], *totals]), context_idx


def count_continuations(words: np.ndarray, next_words: np.ndarray) -> np.ndarray:
    """Compute the WORD_COUNT_FIELDS rows from the last two words of distinct trigrams."""
    unique_words, word_idx = dense_rank(words)
    bigram_words, _, _ = dense_rank_pairs(word_idx, dense_rank(next_words)[1])
    return np.stack([unique_words, np.bincount(bigram_words), np.bincount(word_idx)])


class WordCounts:
    """Broadcast lookup table of continuation counts for split words, which have the lowest ids."""

    def __init__(self, word_counts: DataFrame):
        words, *counts = (
            column.to_numpy()
            for column in word_counts.select(*WORD_COUNT_FIELDS).toArrow()
        )
        table = np.zeros((2, words.max(initial=0) + 2), np.int64)
        table[:, words] = counts
        self._table = word_counts.sparkSession.sparkContext.broadcast(table)

    def of(self, words: np.ndarray) -> np.ndarray:
        """Return each word's counts, or zeros if the word is not split."""
        return self._table.value.take(words, axis=1, mode="clip")


class ContextCounts:
    """Lookup table of ``sum_by_context`` totals for a subset of contexts ending in a split word."""

    def __init__(self, rows: np.ndarray):
        self._words, self._earlier = (pd.Index(pd.unique(row)) for row in rows[:2])
        keys = pd.Index(self._key(*rows[:2]))
        is_first = ~keys.duplicated()
        self._keys = keys[is_first]
        self._table = np.pad(rows[2:, is_first], ((0, 0), (0, 1)))

    def _key(self, words: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
        return self._words.get_indexer(words) << 32 | self._earlier.get_indexer(
            prev_words
        )

    def of(self, words: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
        """Return each context's counts, or zeros if the context is not in the table."""
        return self._table[:, self._keys.get_indexer(self._key(words, prev_words))]


@dataclass(frozen=True)
class ShardCounts:
    """Counts aggregated across all shards, looked up by shard-local root id."""

    shard: int
    shards: int
    ids: WordIds
    words: WordCounts
    contexts: ContextCounts

    def _word(self, roots: np.ndarray) -> np.ndarray:
        return self.ids.word_of_root(roots * self.shards + self.shard)

    def of_roots(self, roots: np.ndarray) -> np.ndarray:
        return self.words.of(self._word(roots))

    def of_contexts(self, roots: np.ndarray, prev_words: np.ndarray) -> np.ndarray:
        return self.contexts.of(self._word(roots), prev_words)

    def of_bigrams(self, roots: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        return self.contexts.of(next_words, self._word(roots))
