"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), in which each gene is a whole bin.

A packing is an array of each item's bin index. Bin indices are contiguous and start at zero.
"""

from bisect import bisect_left, insort

import numpy as np

POPULATION_SIZE = 6
CROSSOVER_BINS = 12
MUTATION_BINS = 6

_UNASSIGNED = -1


class Island:
    """One population of packings for items of the given ``lengths``, which must be in descending order."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths
        self.capacity = capacity
        self.random = rng

    def founders(self) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, and best fit in a slightly perturbed order."""
        perturbed_order = np.argsort(
            -self.lengths * self.random.uniform(0.9, 1.1, len(self.lengths))
        )
        orders = np.arange(len(self.lengths)), perturbed_order
        return [
            self.best_fit(np.full(len(order), _UNASSIGNED, np.int32), order)
            for order in orders
        ]

    def evolve(self, packings: list[np.ndarray], generations: int) -> list[np.ndarray]:
        """Produce one child per generation and return the population, best first.

        Replacement is elitist: only the worst packings are evicted.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            costs = sorted(population)
            receiver_idx = self.random.integers(len(costs), size=2).min()
            donor_idx = self.random.integers(len(costs))
            child = self.cross(
                population[costs[receiver_idx]], population[costs[donor_idx]]
            )
            population[self.cost(child)] = child
            population = {
                cost: population[cost] for cost in sorted(population)[:POPULATION_SIZE]
            }
        return [population[cost] for cost in sorted(population)]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favors fewer bins, then uneven loads, since a nearly empty bin is easier to eliminate."""
        loads = self.fills(packing)
        return len(loads), -int(loads @ loads)

    def fills(self, packing: np.ndarray) -> np.ndarray:
        """Return the load (total item length) of each bin."""
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled ``donor`` bins, remove bins with duplicate items, and repack displaced items by best fit.

        Crossover favors donor bins that pack their items more tightly than the receiver does.
        As a mutation, the least-loaded bin and a few others with spare capacity are also removed.
        """
        loads = self.fills(receiver)
        donor_loads = self.fills(donor)
        gain = np.bincount(donor, np.maximum(donor_loads[donor] - loads[receiver], 0))
        is_injected = self._draw(
            (1 + gain) * (donor_loads >= np.median(donor_loads)), CROSSOVER_BINS
        )[donor]
        is_removed = self._draw(self.capacity - loads, MUTATION_BINS)
        is_removed[loads.argmin()] = is_removed[receiver[is_injected]] = True

        child = np.where(is_injected, len(loads) + donor, receiver)
        is_displaced = is_removed[receiver] & ~is_injected
        in_use = (
            np.bincount(child[~is_displaced], minlength=len(loads) + len(donor_loads))
            > 0
        )
        child = np.where(
            is_displaced, _UNASSIGNED, np.cumsum(in_use, dtype=np.int32)[child] - 1
        )
        return self.best_fit(child, np.flatnonzero(is_displaced))

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items``, in order, to the fullest bin it fits in, opening a new bin if needed."""
        free_space = self.capacity - self.fills(packing)
        bin_count = len(free_space)
        open_bin_ids = np.flatnonzero(free_space)
        # Encode each bin as one integer (free space in the high bits, index in the low 32) to sort by free space.
        open_bins = np.sort(free_space[open_bin_ids] << 32 | open_bin_ids).tolist()
        assignments = []
        for length in self.lengths[items].tolist():
            position = bisect_left(open_bins, length << 32)
            if position < len(open_bins):
                entry = open_bins.pop(position) - (length << 32)
            else:
                entry = (self.capacity - length) << 32 | bin_count
                bin_count = bin_count + 1
            assignments.append(entry & 0xFFFFFFFF)
            if entry >> 32:
                insort(open_bins, entry)
        packing[items] = assignments
        return packing

    def _draw(self, weights: np.ndarray, max_bins: int) -> np.ndarray:
        """Return a mask of up to ``max_bins`` bins, sampled in proportion to ``weights``."""
        mask = np.zeros(len(weights), bool)
        cum_weights = np.cumsum(weights)
        mask[
            np.searchsorted(
                cum_weights,
                cum_weights[-1]
                * self.random.random(self.random.integers(max_bins) + 1),
            )
        ] = True
        return mask
