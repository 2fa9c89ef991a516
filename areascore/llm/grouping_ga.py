"""Grouping genetic algorithm operators for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to its bin. Bin ids are contiguous and start at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

from areascore.session import register_module_by_value

register_module_by_value(__name__)

UNPLACED = -1
MAX_INJECTED_BINS = 12
MAX_DISSOLVED_BINS = 6
# Items are placed longest first, after randomly perturbing each length by up to this fraction.
ORDER_NOISE = 0.3


class Island:
    """Evolves a population of packings of the same items."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = max(
            -(-lengths.sum() // capacity), (2 * lengths > capacity).sum()
        )

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Rank by bin count, then prefer uneven loads, as a near-empty bin is easier to remove."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Assign each UNPLACED item to the fullest bin it fits in, opening a new bin if needed."""
        items = np.flatnonzero(packing == UNPLACED)
        noisy_lengths = self.lengths[items] * self.random.uniform(
            1 - noise, 1 + noise, len(items)
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        loads = self.loads(packing)
        # Encode (remaining capacity, bin id) as one integer to keep sorted-list operations fast.
        stride = len(loads) + len(items)
        next_bin = len(loads)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bin_keys = np.sort(
            (self.capacity - loads[open_bins]) * stride + open_bins
        ).tolist()
        assigned_bins = []
        for scaled_length in (self.lengths[items] * stride).tolist():
            idx = bisect_left(bin_keys, scaled_length)
            if idx == len(bin_keys):
                bin_keys.append(self.capacity * stride + next_bin)
                next_bin += 1
            bin_key = bin_keys.pop(idx) - scaled_length
            assigned_bins.append(bin_key % stride)
            if bin_key >= stride:
                insort(bin_keys, bin_key)
        packing = packing.copy()
        packing[items] = assigned_bins
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def first_population(self, size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and randomised variants of it."""
        unplaced = np.full(len(self.lengths), UNPLACED)
        return [
            self.best_fit(unplaced, noise)
            for noise in np.linspace(0, ORDER_NOISE, size)
        ]

    def _some(self, bins: np.ndarray, max_samples: int) -> np.ndarray:
        return self.random.choice(bins, self.random.integers(1, max_samples + 1))

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject a random sample of the donor's well-filled bins, intact, into the recipient.

        Recipient bins containing an injected item are removed, leaving their other items UNPLACED.
        """
        loads = self.loads(donor)
        well_filled = np.flatnonzero(loads >= loads.mean())
        is_injected = np.isin(donor, self._some(well_filled, MAX_INJECTED_BINS))
        child = np.where(
            np.isin(recipient, recipient[is_injected]), UNPLACED, recipient
        )
        child[is_injected] = recipient.max() + 1 + donor[is_injected]
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items in the least-loaded bin and in a random sample of non-full bins."""
        loads = self.loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        if not len(open_bins):
            return packing
        removed_bins = [
            open_bins[loads[open_bins].argmin()],
            *self._some(open_bins, MAX_DISSOLVED_BINS),
        ]
        return np.where(np.isin(packing, removed_bins), UNPLACED, packing)

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Evolve and return the top ``size`` packings, best first. Stop early at the optimum."""
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_offspring):
            ranking = sorted(by_cost)[:size]
            if ranking[0][0] == self.fewest_bins:
                break
            by_cost = {cost: by_cost[cost] for cost in ranking}
            parent_ranks = self.random.integers(len(ranking), size=(2, 2)).min(axis=1)
            recipient, donor = (by_cost[ranking[rank]] for rank in parent_ranks)
            noise = self.random.uniform(0, ORDER_NOISE)
            child = self.best_fit(self.mutate(self.crossover(recipient, donor)), noise)
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]
