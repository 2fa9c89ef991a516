"""One shard of a trigram model: an Elias-Fano trie (Pibiri and Venturini, 2017) in one file.

Each root of the trie is the word immediately before the predicted word, so everything that
Kneser-Ney smoothing needs for a prediction is stored under one root::

    root -- next words (bigram probability, back-off weight of the next prediction)
         +- previous words (back-off weight) -- next words (trigram probability)

The last level encodes a word relative to its context, as its rank among the root's next words.
A root may hold only a subset of its word's next words; ``GlobalCounts`` then supplies the totals.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from areascore.llm.elias_fano import EliasFano, encode_sorted
from areascore.llm.tokens import sizes_to_offsets
from areascore.session import register_module_by_value

register_module_by_value(__name__)

CODEBOOK_SIZE = 256


def dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and zero-based dense ranks of non-negative integers."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        ranks, unique_values = pd.factorize(values, sort=True)
        return unique_values, ranks
    # Sorting values with their indices packed into the low bits is several times faster than argsort.
    packed = np.sort(values << index_bits | np.arange(len(values)))
    sorted_values = packed >> index_bits
    is_first = np.diff(sorted_values, prepend=-1) > 0
    ranks = np.empty_like(values)
    ranks[packed & ((1 << index_bits) - 1)] = np.cumsum(is_first) - 1
    return sorted_values.compress(is_first), ranks


def dense_rank_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply ``dense_rank`` to pairs of integers below 2**31, returning (major, minor, ranks)."""
    minor_bits = int(minor.max(initial=0)).bit_length()
    unique_pairs, ranks = dense_rank(major << minor_bits | minor)
    return unique_pairs >> minor_bits, unique_pairs & ((1 << minor_bits) - 1), ranks


def _quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return a uint64 array holding a codebook of log10 values, then one byte per probability.

    The range is split into equal-width bins, each represented by the mean of its values.
    """
    log_probs = np.log10(probabilities)
    codes = (log_probs * ((CODEBOOK_SIZE - 1) / log_probs.min(initial=-1e-9))).astype(
        np.uint8
    )
    codebook = np.bincount(codes, log_probs, CODEBOOK_SIZE) / np.maximum(
        np.bincount(codes, minlength=CODEBOOK_SIZE), 1
    )
    return np.concatenate(
        [codebook.view(np.uint64), np.pad(codes, (0, -len(codes) % 8)).view("u8")]
    )


class _QuantisedLogProbs:
    def __init__(self, words: np.ndarray):
        self.book = words[:CODEBOOK_SIZE].view(np.float64)
        self.codes = words[CODEBOOK_SIZE:].view(np.uint8)

    def at(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's log10 value, or 0 for a missing node (-1)."""
        return np.where(nodes < 0, 0.0, self.book[self.codes[nodes]])


def _encode_level(
    parents: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> list[np.ndarray]:
    """Encode nodes sorted by parent and id. Every parent must have at least one child.

    Each parent's child ids are offset by the preceding key, so all keys form a single increasing
    sequence.
    """
    pointers = sizes_to_offsets(np.bincount(parents))
    bases = sizes_to_offsets(ids[pointers[1:] - 1] + 1)
    keys = np.concatenate([[0], bases[parents] + ids + 1])
    return [encode_sorted(pointers), encode_sorted(keys), _quantise(values)]


class _TrieLevel:
    def __init__(self, sections: Iterator[np.ndarray]):
        self.pointers = EliasFano(next(sections))
        self.keys = EliasFano(next(sections))
        self.values = _QuantisedLogProbs(next(sections))

    def child(
        self, parents: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each parent's child with the given id and its sibling rank, or -1 if missing."""
        valid_idx = np.flatnonzero((parents >= 0) & (ids >= 0))
        query_parents, query_ids, inverse = dense_rank_pairs(
            parents[valid_idx], ids[valid_idx]
        )
        group_starts = np.flatnonzero(np.diff(query_parents, prepend=-1))
        unique_parents = query_parents[group_starts]
        counts = np.diff(group_starts, append=len(query_parents))
        start, end = self.pointers.at(unique_parents), self.pointers.at(
            unique_parents + 1
        )
        base, start, end = (
            np.repeat(x, counts) for x in (self.keys.at(start), start, end)
        )
        index, found = self.keys.successor(base + query_ids + 1, start + 1, end + 1)
        nodes, ranks = np.full((2, len(parents)), -1)
        nodes[valid_idx] = np.where(found, index - 1, -1)[inverse]
        ranks[valid_idx] = np.where(found, index - 1 - start, -1)[inverse]
        return nodes, ranks


class GlobalCounts(Protocol):
    """Cross-shard context counts as two rows: number of distinct next words and their total count.

    Both are 0 for a context whose next words are stored under a single root.
    """

    def of_roots(self, roots: np.ndarray) -> np.ndarray: ...

    def of_contexts(self, roots: np.ndarray, prev_words: np.ndarray) -> np.ndarray: ...

    def of_bigrams(self, roots: np.ndarray, next_words: np.ndarray) -> np.ndarray: ...


def compute_backoff_weights(
    distinct_counts: np.ndarray, totals: np.ndarray, discount: float
) -> np.ndarray:
    """Return each context's back-off weight, or 1 if it has no next words."""
    return np.where(totals > 0, discount * distinct_counts / np.maximum(totals, 1), 1.0)


def _interpolate(
    contexts: np.ndarray,
    counts: np.ndarray,
    global_totals: np.ndarray,
    lower_order_probs: np.ndarray,
    discount: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's interpolated probability and each context's back-off weight."""
    distinct_counts, totals = np.where(
        global_totals, global_totals, [np.bincount(contexts, n) for n in (None, counts)]
    )
    weights = compute_backoff_weights(distinct_counts, totals, discount)
    return (counts - discount) / totals[contexts] + weights[
        contexts
    ] * lower_order_probs, weights


def build_trie(
    trigrams: np.ndarray,
    unigram_fn: Callable[[np.ndarray], np.ndarray],
    global_counts: GlobalCounts,
    discount: float,
) -> np.ndarray:
    """Build a trie, serialised as uint64, from rows (root, previous word, next word, count).

    Duplicate trigrams are summed. ``unigram_fn`` maps words to their unigram probabilities.
    """
    roots, root_idx = dense_rank(trigrams[0])
    vocabulary, word_idx = dense_rank(trigrams[1:3].ravel())
    prev_idx, next_idx = word_idx.reshape(2, -1)
    *contexts, context_idx = dense_rank_pairs(root_idx, prev_idx)
    bigram_roots, next_words, bigram_idx = dense_rank_pairs(root_idx, next_idx)
    root_counts = sizes_to_offsets(np.bincount(root_idx, trigrams[3]).astype(np.int64))
    del root_idx, word_idx, prev_idx, next_idx
    context_idx, bigram_idx, trigram_idx = dense_rank_pairs(context_idx, bigram_idx)

    global_totals = global_counts.of_roots(roots)
    bigram_probabilities, root_weights = _interpolate(
        bigram_roots,
        np.bincount(bigram_idx),
        global_totals,
        unigram_fn(vocabulary)[next_words],
        discount,
    )
    global_totals = global_counts.of_contexts(
        roots[contexts[0]], vocabulary[contexts[1]]
    )
    trigram_probabilities, context_weights = _interpolate(
        context_idx,
        np.bincount(trigram_idx, trigrams[3]),
        global_totals,
        bigram_probabilities[bigram_idx],
        discount,
    )
    global_totals = global_counts.of_bigrams(
        roots[bigram_roots], vocabulary[next_words]
    )
    next_word_ranks = (
        np.arange(len(next_words))
        - sizes_to_offsets(np.bincount(bigram_roots))[bigram_roots]
    )
    sections = [
        *map(encode_sorted, (vocabulary, roots, root_counts)),
        _quantise(root_weights),
        _quantise(compute_backoff_weights(*global_totals, discount)),
        *_encode_level(bigram_roots, next_words, bigram_probabilities),
        *_encode_level(*contexts, context_weights),
        *_encode_level(context_idx, next_word_ranks[bigram_idx], trigram_probabilities),
    ]
    return np.concatenate(
        [np.array([len(sections), *map(len, sections)], np.uint64), *sections]
    )


def _resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return a URI's file system and path. Mounted files are memory-mapped, others read in full."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), rest
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def write_file(content: np.ndarray | bytes, uri: str) -> None:
    """Write to a temporary file and rename it, so failed or duplicate task attempts are safe."""
    file_system, path = _resolve_file_system(uri)
    folder, _, name = path.rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, path)


def read_file(uri: str) -> pa.Buffer:
    file_system, path = _resolve_file_system(uri)
    with file_system.open_input_file(path) as stream:
        return stream.read_buffer()


class Trie:
    """A trie file, opened for queries."""

    def __init__(self, uri: str):
        data = np.frombuffer(read_file(uri), np.uint64)
        header_size = int(data[0]) + 1
        sections = iter(
            np.split(data[header_size:], np.cumsum(data[1:header_size], dtype=np.int64))
        )
        self._vocabulary = pd.Index(EliasFano(next(sections)).decode())
        self._roots = pd.Index(EliasFano(next(sections)).decode())
        self._root_counts = np.diff(EliasFano(next(sections)).decode())
        self._root_weights, self._next_weights = (
            _QuantisedLogProbs(next(sections)) for _ in range(2)
        )
        self._bigrams, self._contexts, self._trigrams = (
            _TrieLevel(sections) for _ in range(3)
        )

    def look_up(
        self, roots: np.ndarray, prev_words: np.ndarray, next_words: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each next word's log10 probability, whether its bigram exists, and its root's count.

        For an unknown bigram, the caller must add the next word's unigram log10 probability.
        The last two outputs are log10 back-off weights: one for the context and one for the bigram
        as the next context. Each is 0 if it is missing from this shard.
        """
        root_idx = self._roots.get_indexer(roots)
        bigram_idx, rank = self._bigrams.child(
            root_idx, self._vocabulary.get_indexer(next_words)
        )
        context_idx, _ = self._contexts.child(
            root_idx, self._vocabulary.get_indexer(prev_words)
        )
        trigram_idx, _ = self._trigrams.child(context_idx, rank)
        lower_order_scores = np.where(
            bigram_idx < 0,
            self._root_weights.at(root_idx),
            self._bigrams.values.at(bigram_idx),
        )
        weights = self._contexts.values.at(context_idx)
        scores = np.where(
            trigram_idx < 0,
            weights + lower_order_scores,
            self._trigrams.values.at(trigram_idx),
        )
        counts = np.where(root_idx < 0, 0, self._root_counts[root_idx])
        return (
            scores,
            bigram_idx >= 0,
            counts,
            weights,
            self._next_weights.at(bigram_idx),
        )
