"""Texts as numpy arrays of hashed tokens, for use inside tasks."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areascore.session import register_module_by_value

register_module_by_value(__name__)

# So much text is tokenised at once; its arrays then stay in the processor's cache.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Cut an array into runs of whole texts of about ``slice_bytes``."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    cuts = np.flatnonzero(np.diff(starts // slice_bytes, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*cuts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[part] for part in iter_text_slices(batch["text"], slice_bytes)
        )


def map_slices(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply a function that gives one value per text to a slice at a time."""
    return pa.concat_arrays([function(texts[part]) for part in iter_text_slices(texts)])


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """For each value, its row's entry of ``per_row``."""
        return np.repeat(per_row, self.sizes())

    def row_numbers(self) -> np.ndarray:
        return self.spread(np.arange(len(self)))

    def where(self, keep: np.ndarray) -> RaggedArray:
        kept = np.flatnonzero(keep)
        return RaggedArray(self.values[kept], np.searchsorted(kept, self.offsets))

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        offsets = sizes_to_offsets(sizes)
        positions = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
        return RaggedArray(self.values[positions], offsets)

    def distinct(self) -> RaggedArray:
        """Each row sorted and without repeats."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        first = np.ones(len(values) + 1, bool)
        first[1:-1] = values[1:] != values[:-1]
        first[self.offsets] = True
        return RaggedArray(values, self.offsets).where(first[:-1])

    def to_arrow(self) -> pa.ListArray:
        """Rows of 64-bit hashes as ``array<long>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base``, as products of two short series, which vectorises."""
    fine = np.power(np.uint64(base), np.arange(512, dtype=np.uint64))
    coarse = np.power(np.uint64(base), np.arange(0, count, 512, dtype=np.uint64))
    return np.outer(coarse, fine).ravel()[:count]


class Tokens:
    """The tokens of some texts: runs of characters that ``fold`` maps to numbers other than 0.

    The texts are laid end to end, and running sums over their characters give a polynomial hash
    of any stretch by one subtraction.
    """

    def __init__(self, texts: pa.Array, fold: Callable[[str], int]):
        encoded = texts.cast(pa.large_binary()).to_pylist()
        decoded = [(text or b"").decode(errors="replace") + "\n" for text in encoded]
        self.points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
        present = [
            *range(128),
            *np.flatnonzero(np.bincount(self.points[self.points > 127])),
        ]
        table = np.zeros(present[-1] + 1, np.uint32)
        table[present] = [fold(chr(point)) for point in present]
        folded = table.take(self.points)
        edges = np.flatnonzero(np.diff(folded != 0, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_starts = sizes_to_offsets(np.array([len(text) for text in decoded]))
        self._sums = np.zeros(len(folded) + 1, np.uint64)
        np.cumsum(folded * _powers(_BASE, len(folded)), out=self._sums[1:])
        self._scales = _powers(_INVERSE_BASE, len(folded))[self.starts]
        offsets = np.searchsorted(self.starts, self.text_starts)
        self.hashes = RaggedArray(self.hashes_up_to(self.ends), offsets)

    def hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        """For each token, the hash of the characters from its start to the given end."""
        return mix64((self._sums[ends] - self._sums[self.starts]) * self._scales)

    def span(self, text: int, first: int, end: int) -> tuple[int, int]:
        """From which code point to which a text's tokens ``first:end`` reach."""
        token = self.hashes.offsets[text]
        origin = self.text_starts[text]
        return int(self.starts[token + first] - origin), int(
            self.ends[token + end - 1] - origin
        )

    def shingles(self, size: int) -> RaggedArray:
        """Hashes of all runs of ``size`` tokens, in order. Fewer tokens than that make one run."""
        hashes = self.hashes
        positions = np.arange(len(hashes.values))
        remaining = hashes.spread(hashes.offsets[1:]) - positions
        runs = np.zeros_like(hashes.values)
        for step in range(size):
            runs = runs * _BASE + np.roll(hashes.values, -step) * (remaining > step)
        whole = (remaining >= size) | (positions == hashes.spread(hashes.offsets[:-1]))
        return RaggedArray(mix64(runs), hashes.offsets).where(whole)


def _fold_word_character(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    return ord(character.lower() if character.isascii() else character) + 1


def _fold_term_character(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


def split_words(texts: pa.Array) -> Tokens:
    """Whatever stands between ASCII white space, with A-Z in lower case."""
    return Tokens(texts, _fold_word_character)


def split_terms(texts: pa.Array) -> Tokens:
    """Runs of letters, marks and digits of any script, in lower case."""
    return Tokens(texts, _fold_term_character)
