"""Integer encoding of trigrams and block compression to reduce shuffle size.

One row per trigram would be several times larger than the text; blocks use about six bytes per
trigram.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import SparkContext

from areascore.llm.ngram_trie import dense_rank, dense_rank_pairs
from areascore.llm.tokens import (
    RaggedArray,
    mix64,
    sizes_to_offsets,
    split_words,
    iter_text_slices,
)
from areascore.session import register_module_by_value

register_module_by_value(__name__)

# ID and hash of the boundary token, which pads each text twice at the start and once at the end.
BOUNDARY = 0
_ESCAPE = (1 << 24) - 1


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash each text's words and append BOUNDARY. Hashes start at 2**62, far above any rank."""
    chunks = [
        split_words(texts[text_slice]).hashes for text_slice in iter_text_slices(texts)
    ]
    sizes = np.concatenate([chunk.sizes() for chunk in chunks])
    hashes = (np.concatenate([chunk.values for chunk in chunks]) >> 3 | 1 << 62).view(
        np.int64
    )
    return RaggedArray(
        np.insert(hashes, np.cumsum(sizes), BOUNDARY), sizes_to_offsets(sizes + 1)
    )


class WordIds:
    """Encodes frequent words by rank, which compresses well, and all other words by hash.

    Each word normally maps to one trie root. A word with at least ``root_tokens`` occurrences is
    split across several roots, selected by the next word, so that no word overloads a shard.
    """

    def __init__(
        self, sc: SparkContext, hashes: np.ndarray, counts: np.ndarray, root_tokens: int
    ):
        self._frequent_words = len(hashes)
        self._root_tokens = root_tokens
        self._ranks = sc.broadcast(pd.Index(hashes))
        self._counts = sc.broadcast(np.append(counts, 0))
        self._first_roots = sc.broadcast(sizes_to_offsets(counts // root_tokens + 1))

    def is_frequent(self, ids: np.ndarray) -> np.ndarray:
        return ids < self._frequent_words

    def frequent_count(self, ids: np.ndarray) -> np.ndarray:
        """Return the occurrence count of each frequent word, and 0 for all other words."""
        return self._counts.value.take(ids, mode="clip")

    def is_split(self, ids: np.ndarray) -> np.ndarray:
        return self.frequent_count(ids) >= self._root_tokens

    def word_of_root(self, roots: np.ndarray) -> np.ndarray:
        offsets = self._first_roots.value
        return np.where(
            roots < offsets[-1], np.searchsorted(offsets, roots, "right") - 1, roots
        )

    def roots(self, words: np.ndarray, next_words: np.ndarray) -> np.ndarray:
        """Return the trie root for each (word, next word) pair."""
        roots = words.copy()
        offsets = self._first_roots.value
        frequent_indices = np.flatnonzero(self.is_frequent(words))
        start = offsets[words[frequent_indices]]
        end = offsets[words[frequent_indices] + 1]
        salts = (mix64(next_words[frequent_indices].view(np.uint64)) >> 1).view(
            np.int64
        )
        roots[frequent_indices] = start + salts % (end - start)
        return roots

    def trigrams(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the trigram ending at each token from ``hash_words``.

        Returns the middle word's trie root and the IDs of the words before and after that word.
        """
        ranks = self._ranks.value.get_indexer(hashes)
        next_words = np.where(ranks < 0, hashes, ranks)
        words = np.roll(next_words, 1)
        prev_words = np.where(words == BOUNDARY, BOUNDARY, np.roll(next_words, 2))
        return self.roots(words, next_words), prev_words, next_words


def count_trigrams(
    roots: np.ndarray,
    prev_words: np.ndarray,
    next_words: np.ndarray,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return distinct trigrams sorted by root and next word, with their counts as a fourth row."""
    (root_ids, root_ranks), (prev_ids, prev_ranks) = dense_rank(roots), dense_rank(
        prev_words
    )
    next_ids, next_ranks = dense_rank(next_words)
    root_ranks, next_ranks, bigram_ranks = dense_rank_pairs(root_ranks, next_ranks)
    bigram_ranks, prev_ranks, trigram_ranks = dense_rank_pairs(bigram_ranks, prev_ranks)
    totals = np.bincount(trigram_ranks, counts).astype(np.int64)
    return np.stack(
        [
            root_ids[root_ranks[bigram_ranks]],
            prev_ids[prev_ranks],
            next_ids[next_ranks[bigram_ranks]],
            totals,
        ]
    )


def positions_by_key(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the indices of each distinct key, in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    boundaries = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1))
    return (order[start:end] for start, end in pairwise(boundaries))


def pack_block(rows: np.ndarray) -> bytes:
    """Compress rows of mostly small integers, storing the three low bytes as separate planes."""
    values = rows.view(np.uint64)
    clipped = np.minimum(values, _ESCAPE)
    planes = [
        (row >> shift).astype(np.uint8) for row in clipped for shift in (0, 8, 16)
    ]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = [
        compressor.compress(chunk.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for chunk in (
            np.array(rows.shape, np.int64),
            *planes,
            values[clipped == _ESCAPE],
        )
    ]
    return b"".join([*chunks, compressor.flush()])


def unpack_block(block: bytes) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(block)
    n_rows, n_cols = np.frombuffer(data, np.int64, 2)
    planes = np.frombuffer(data, np.uint8, n_rows * 3 * n_cols, 16).reshape(
        n_rows, 3, n_cols
    )
    rows = sum(planes[:, byte].astype(np.int64) << 8 * byte for byte in range(3))
    rows[rows == _ESCAPE] = np.frombuffer(data, np.int64, offset=16 + planes.size)
    return rows
