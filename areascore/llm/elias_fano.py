"""Elias-Fano encoding of sorted integers, with vectorised queries directly on the encoded data."""

from __future__ import annotations

import numpy as np

from areascore.llm.tokens import sizes_to_offsets
from areascore.session import register_module_by_value

register_module_by_value(__name__)

# Lookup table of set-bit positions for each byte value, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    ~(np.arange(256)[:, None] >> np.arange(8)) & 1, kind="stable"
).astype("u1")
# Maximum number of low bits that one 8-byte load can read at any bit offset within a byte.
_MAX_BIT_WIDTH = 57


class _BitSelector:
    """Finds the position of the n-th set bit in a byte array."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.before = sizes_to_offsets(np.bitwise_count(data))

    def position(self, ranks: np.ndarray) -> np.ndarray:
        byte_idx = np.searchsorted(self.before, ranks, "right") - 1
        return (
            8 * byte_idx
            + _SET_BIT_POSITIONS[self.data[byte_idx], ranks - self.before[byte_idx]]
        )


def encode_sorted(values: np.ndarray) -> np.ndarray:
    """Encode non-decreasing integers below 2**63 - 1 into 64-bit words.

    Each value takes 2 + log2(mean gap) bits. The low bits are stored verbatim. The high bits select
    a bucket, and each bucket is unary-encoded as a zero followed by a one for each of its values.
    """
    values = values.astype(np.int64)
    count = len(values)
    limit = int(values[-1]) + 1 if count else 0
    width = min((limit // max(count, 1) // 2).bit_length(), _MAX_BIT_WIDTH)
    low = np.zeros(count * width // 64 + 2, np.uint64)
    offsets = np.arange(count) * width
    bits = (values & ((1 << width) - 1)).view(np.uint64)
    shifts = (offsets & 63).view(np.uint64)
    np.add.at(low, offsets >> 6, bits << shifts)
    np.add.at(low, (offsets >> 6) + 1, bits >> 1 >> (63 - shifts))
    high = np.zeros(((count + (limit >> width) + 2) // 64 + 1) * 64, bool)
    high[(values >> width) + np.arange(1, count + 1)] = True
    header = np.array([count, limit, width, len(low)], np.uint64)
    return np.concatenate(
        [header, low, np.packbits(high, bitorder="little").view(np.uint64)]
    )


class EliasFano:
    """A view over the output of ``encode_sorted``, which may be backed by a memory-mapped file."""

    def __init__(self, words: np.ndarray):
        self._count, self._limit, self._width, n_low_words = words[:4].tolist()
        self._low_from_byte = np.ndarray(
            8 * n_low_words - 7, "<i8", words, 32, strides=1
        )
        high = words[4 + n_low_words :].view(np.uint8)
        self._ones = _BitSelector(high)
        self._zeros = _BitSelector(~high)

    def __len__(self) -> int:
        return self._count

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        offsets = indices * self._width
        return self._low_from_byte[offsets >> 3] >> (offsets & 7) & (
            (1 << self._width) - 1
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        buckets = self._ones.position(indices) - indices - 1
        return buckets << self._width | self._low_bits(indices)

    def decode(self) -> np.ndarray:
        return self.at(np.arange(self._count))

    def successor(
        self, targets: np.ndarray, start: np.ndarray | int, stop: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each target's lower-bound index in ``start:stop`` and an exact-match flag."""
        targets = np.minimum(targets, self._limit)
        buckets = targets >> self._width
        target_lows = targets & ((1 << self._width) - 1)
        first = (self._zeros.position(buckets) - buckets).clip(start, stop)
        end = (self._zeros.position(buckets + 1) - buckets - 1).clip(start, stop)
        # Binary search with decreasing power-of-two steps. Sorting the longest ranges first keeps
        # the active queries in a contiguous slice at each step.
        steps = np.frexp(end - first)[1].astype(np.int8)
        order = np.argsort(-steps, kind="stable")
        lower = first[order]
        upper = end[order] - 1
        search_keys = target_lows[order]
        for power in reversed(range(steps.max(initial=0))):
            active = slice(np.count_nonzero(steps > power))
            probes = np.minimum(lower[active] + ((1 << power) - 1), upper[active])
            lower[active] += (self._low_bits(probes) < search_keys[active]) * (
                probes + 1 - lower[active]
            )
        first[order] = lower
        return first, (first < end) & (self._low_bits(first) == target_lows)
