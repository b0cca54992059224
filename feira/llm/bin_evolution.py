"""One island of a grouping genetic algorithm for bin packing (Falkenauer, Journal of Heuristics 1996).

A packing maps each item to a bin index, numbered consecutively from 0. Genes are whole bins, not individual items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

# Sentinel bin index for a temporarily unassigned item.
_UNASSIGNED = -1

_INJECTED_BINS = 6
_DISSOLVED_BINS = 3

# Maximum relative noise added to lengths when sorting items for each initial packing except the first.
_JITTER = 0.1


class Island:
    """Evolves packings of items with the given ``lengths``. Results are deterministic for a given ``seed``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)

    def founders(self, size: int) -> list[np.ndarray]:
        """Return the initial population: the best-fit decreasing packing and randomized variants of it."""
        empty_packing = np.full(len(self.lengths), _UNASSIGNED)
        jitters = [
            0,
            *(
                self._random.uniform(-_JITTER, _JITTER, len(empty_packing))
                for _ in range(size - 1)
            ),
        ]
        return [
            self._best_fit(
                empty_packing, np.argsort(-self.lengths * (1 + jitter), kind="stable")
            )
            for jitter in jitters
        ]

    def evolve(
        self, packings: Sequence[np.ndarray], size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the fittest ``size`` packings, best first.

        Stops after ``num_offspring`` children, or earlier if the bin count reaches the lower bound.
        """
        population = sorted(
            ((self.cost(packing), packing) for packing in packings),
            key=lambda entry: entry[0],
        )[:size]
        min_bins = self.lower_bound()
        for _ in range(num_offspring):
            if population[0][0][0] <= min_bins:
                break
            # Choose each parent by binary tournament selection.
            receiver, donor = self._random.integers(len(population), size=(2, 2)).min(
                axis=1
            )
            child = self._repair(
                self._mutate(self.cross(population[receiver][1], population[donor][1]))
            )
            cost = self.cost(child)
            if all(cost != existing_cost for existing_cost, _ in population):
                insort(population, (cost, child), key=lambda entry: entry[0])
                del population[size:]
        return [packing for _, packing in population]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then full and nearly empty bins over many half-full ones."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def lower_bound(self) -> int:
        """Return a lower bound on the bin count (Martello and Toth, Discrete Applied Mathematics 1990)."""
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        cum_counts = np.cumsum(counts)
        cum_lengths = np.cumsum(counts * np.arange(self.capacity + 1))
        # An item that leaves at most ``slack`` free cannot share its bin with an item longer than ``slack``.
        slack = np.arange((self.capacity + 1) // 2)
        large_item_bins = cum_counts[-1] - cum_counts[self.capacity - slack - 1]
        medium_item_bins = -(
            (cum_lengths[slack] - cum_lengths[self.capacity - slack - 1])
            // self.capacity
        )
        return int(
            max(
                (large_item_bins + medium_item_bins).max(),
                cum_counts[-1] - cum_counts[self.capacity // 2],
            )
        )

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Perform crossover by injecting well-filled bins from ``donor`` into ``receiver``.

        Receiver bins that contain an injected item are removed, leaving their other items unassigned.
        """
        loads = self._fills(donor)
        candidate_bins = donor[loads[donor] > self._fills(receiver)[receiver]]
        if not len(candidate_bins):
            return receiver
        sampled_bins = self._random.choice(candidate_bins, 4 * _INJECTED_BINS)
        is_injected = np.isin(
            donor,
            sampled_bins[
                np.argsort(-loads[sampled_bins], kind="stable")[:_INJECTED_BINS]
            ],
        )
        is_displaced = np.isin(receiver, receiver[is_injected])
        return np.where(
            is_injected,
            len(receiver) + donor,
            np.where(is_displaced, _UNASSIGNED, receiver),
        )

    def _mutate(self, packing: np.ndarray) -> np.ndarray:
        """Unassign the items of a few randomly sampled bins, weighted towards emptier bins."""
        loads = self._fills(packing)
        cum_weights = np.cumsum(
            np.where(loads > 0, (self.capacity - loads) ** 2 + 1, 0)
        )
        removed_bins = np.searchsorted(
            cum_weights,
            self._random.integers(cum_weights[-1], size=_DISSOLVED_BINS),
            "right",
        )
        return np.where(np.isin(packing, removed_bins), _UNASSIGNED, packing)

    def _repair(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert unassigned items: swap each with a shorter item if that fills a bin better, then apply best fit."""
        free_space = np.append(self.capacity - self._fills(packing), 0)
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        for item in unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]:
            gains = self.lengths[item] - self.lengths
            gains[gains > free_space[packing]] = 0
            swap_item = gains.argmax()
            if gains[swap_item] > 0:
                free_space[packing[swap_item]] -= gains[swap_item]
                packing[item], packing[swap_item] = packing[swap_item], _UNASSIGNED
        unassigned = np.flatnonzero(packing == _UNASSIGNED)
        return self._best_fit(
            packing, unassigned[np.argsort(-self.lengths[unassigned], kind="stable")]
        )

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin that fits it, opening a new bin if none does."""
        loads = self._fills(packing)
        packing = np.append(np.cumsum(loads > 0) - 1, _UNASSIGNED)[packing]
        free_space = self.capacity - loads[loads > 0]
        usable_bins = np.flatnonzero(free_space >= self.lengths[items].min())
        # Encode each bin's free space and index as a single integer key that sorts by free space.
        stride, num_bins = len(packing), len(free_space)
        bin_keys = np.sort(free_space[usable_bins] * stride + usable_bins).tolist()
        assigned_bins = []
        for length in self.lengths[items].tolist():
            index = bisect_left(bin_keys, length * stride)
            if index == len(bin_keys):
                bin_keys.append(self.capacity * stride + num_bins)
                num_bins += 1
            bin_key = bin_keys.pop(index) - length * stride
            assigned_bins.append(bin_key % stride)
            insort(bin_keys, bin_key)
        packing[items] = assigned_bins
        return packing

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)
