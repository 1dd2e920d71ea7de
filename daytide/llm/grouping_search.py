"""One island of an island-model grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array mapping each item to its bin, with bins numbered consecutively from 0. The genes
are whole bins, so that offspring inherit groups of items that fit well together.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_MAX_INJECTED_BINS = 24
_MAX_EMPTIED_BINS = 12


class Island:
    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.random = np.random.default_rng(seed)
        self.fewest_possible = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing (a floor on quality) and increasingly noisy variants."""
        empty_packing = np.full(len(self.lengths), -1, np.int32)
        return [self._best_fit(empty_packing, noise=0.02 * i) for i in range(size)]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Return the ``size`` best packings, best first. Each generation produces one child that may replace the worst."""
        ranked = sorted(
            ((self.cost(packing), packing) for packing in population),
            key=lambda pair: pair[0],
        )[:size]
        for _ in range(generations):
            if ranked[0][0][0] <= self.fewest_possible:
                break
            recipient, donor = (
                ranked[self.random.integers(len(ranked), size=2).min()][1]
                for _ in range(2)
            )
            child = self.crossover(recipient, donor)
            if (cost := self.cost(child)) not in [
                existing_cost for existing_cost, _ in ranked
            ]:
                insort(ranked, (cost, child), key=lambda pair: pair[0])
                del ranked[size:]
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Score by bin count, breaking ties in favor of uneven loads, which are closer to freeing a bin."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, empty the ``recipient`` bins that share their items, and repack.

        As a mutation, a few underfilled recipient bins are emptied as well.
        """
        recipient_loads = self._loads(recipient)
        donor_loads = self._loads(donor)
        well_filled = np.flatnonzero(donor_loads >= np.median(donor_loads))
        is_injected = np.zeros(len(donor_loads), bool)
        is_injected[
            self.random.choice(well_filled, self.random.integers(1, _MAX_INJECTED_BINS))
        ] = True
        is_moved = is_injected[donor]

        is_emptied = np.zeros(len(recipient_loads), bool)
        is_emptied[recipient[is_moved]] = True
        slack = self.capacity - recipient_loads + 1e-9
        is_emptied[
            self.random.choice(
                len(slack),
                self.random.integers(1, _MAX_EMPTIED_BINS),
                p=slack / slack.sum(),
            )
        ] = True
        child = np.where(
            is_moved,
            len(recipient_loads) + donor,
            np.where(is_emptied[recipient], -1, recipient),
        )
        return self._best_fit(child, noise=self.random.choice([0, 0.1]))

    def _best_fit(self, partial_packing: np.ndarray, noise: float) -> np.ndarray:
        """Place each unassigned item (bin -1), longest first, in the fullest bin that can hold it."""
        packing = partial_packing.copy()
        unassigned = np.flatnonzero(partial_packing < 0)
        loads = np.bincount(partial_packing + 1, self.lengths).astype(np.int64)[1:]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_slack = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        unassigned = unassigned[
            np.argsort(
                -self.lengths[unassigned]
                * self.random.normal(1, noise, len(unassigned)),
                kind="stable",
            )
        ]
        num_bins, assignments = len(loads), []
        for length in self.lengths[unassigned].tolist():
            if (index := bisect_left(bins_by_slack, (length, 0))) < len(bins_by_slack):
                slack, bin_id = bins_by_slack.pop(index)
            else:
                slack = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_id)
            if slack > length:
                insort(bins_by_slack, (slack - length, bin_id))
        packing[unassigned] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1).astype(np.int32)[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.lengths).astype(np.int64)
