"""A grouping genetic algorithm for bin packing (Falkenauer, 1996), run on one island of an island model.

A packing maps each item to its bin index. Bins act as genes and are inherited whole.
"""

from bisect import bisect_left, insort
from itertools import accumulate, pairwise

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 4
_MAX_MUTATED_BINS = 3
_REGROUPED_BINS = 16


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: list[int]):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = np.random.default_rng(seed)

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population using best-fit decreasing, with increasing noise in the item order.

        The first packing has no noise, so the best evolved packing is never worse than plain best-fit decreasing.
        """
        empty_packing = np.full(len(self._lengths), _UNPLACED)
        return [
            self._best_fit(empty_packing.copy(), noise_scale)
            for noise_scale in np.linspace(0, 0.3, population_size)
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_generations: int
    ) -> list[np.ndarray]:
        """Add one child per generation and return the ``population_size`` fittest packings, best first."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_generations):
            costs = sorted(packings_by_cost)[:population_size]
            packings_by_cost = {cost: packings_by_cost[cost] for cost in costs}
            if (
                np.count_nonzero(
                    self._loads(packings_by_cost[costs[0]]) < self._capacity
                )
                <= 1
            ):
                break
            receiver_idx = self._random.integers(len(costs), size=2).min()
            donor_idx = self._random.integers(len(costs))
            child = self._regroup(
                self.crossover(
                    packings_by_cost[costs[receiver_idx]],
                    packings_by_cost[costs[donor_idx]],
                )
            )
            packings_by_cost[self.cost(child)] = child
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads. Lower is better.

        Uneven loads win ties because concentrating the free space in one bin helps to eliminate that bin.
        """
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove receiver bins that share their items, and reinsert displaced items.

        Items are sampled with a bias towards the receiver's underfilled bins, and the fullest donor bins containing
        them are injected. As a mutation, a few more of the receiver's underfilled bins are removed.
        """
        loads = self._loads(receiver)
        weights = np.sqrt(self._capacity - loads + 0.01)[receiver] * self._lengths
        num_injections = self._random.integers(1, _MAX_INJECTED_BINS + 1)
        num_mutations = self._random.integers(_MAX_MUTATED_BINS + 1)
        sampled_items = self._random.choice(
            len(receiver), num_mutations + 3 * num_injections, p=weights / weights.sum()
        )
        donor_bins = np.unique(donor[sampled_items[num_mutations:]])
        is_injected = np.isin(
            donor,
            donor_bins[
                np.argsort(-self._loads(donor)[donor_bins], kind="stable")[
                    :num_injections
                ]
            ],
        )
        is_removed = np.zeros(len(loads), bool)
        is_removed[receiver[is_injected]] = is_removed[
            receiver[sampled_items[:num_mutations]]
        ] = True
        child = np.where(
            is_injected,
            donor + len(loads),
            np.where(is_removed[receiver], _UNPLACED, receiver),
        )
        self._trade_up(child, ~is_injected)
        return self._best_fit(child, self._random.choice([0, 0.1]))

    def emptiest_first(self, packing: np.ndarray) -> np.ndarray:
        """Return the packing with its bins renumbered in ascending order of load."""
        return np.argsort(np.argsort(self._loads(packing), kind="stable"))[packing]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def _trade_up(self, packing: np.ndarray, is_movable: np.ndarray) -> None:
        """Swap displaced items with shorter packed ones, which fills bins and frees items that are easier to place."""
        lengths = self._lengths
        free_space = np.append(self._capacity - self._loads(packing), 0)
        displaced = np.flatnonzero(packing == _UNPLACED)
        candidates = np.flatnonzero(is_movable & (free_space[packing] > 0))
        bins = packing[candidates]
        for item in displaced[np.argsort(-lengths[displaced], kind="stable")]:
            gains = lengths[item] - lengths[candidates]
            if len(
                feasible := np.flatnonzero((gains > 0) & (gains <= free_space[bins]))
            ):
                best_idx = feasible[
                    np.argmin(free_space[bins[feasible]] - gains[feasible])
                ]
                packing[item], packing[candidates[best_idx]] = bins[best_idx], _UNPLACED
                free_space[bins[best_idx]] -= gains[best_idx]
                candidates[best_idx] = item

    def _regroup(self, packing: np.ndarray) -> np.ndarray:
        """Consolidate the free space of a few underfilled bins into the least loaded bin, which may eliminate it.

        Each bin in a sequence is repacked as tightly as possible from its own items and those of the next bin. Every
        second bin in the sequence has many short items, which makes an exact fit likely.
        """
        loads = self._loads(packing)
        underfilled_bins = self._random.permutation(
            np.flatnonzero(loads < self._capacity)
        )[:_REGROUPED_BINS]
        short_item_bins = np.argsort(
            -np.bincount(packing) * self._random.random(len(loads))
        )[: len(underfilled_bins)]
        bin_order = np.column_stack(
            [
                underfilled_bins[np.argsort(-loads[underfilled_bins], kind="stable")],
                short_item_bins,
            ]
        ).ravel()
        for current_bin, next_bin in pairwise([*bin_order, loads.argmin()]):
            items = np.flatnonzero((packing == current_bin) | (packing == next_bin))
            packing[items] = next_bin
            packing[
                items[_solve_subset_sum(self._lengths[items].tolist(), self._capacity)]
            ] = current_bin
        return _drop_empty_bins(packing)

    def _best_fit(self, packing: np.ndarray, noise_scale: float) -> np.ndarray:
        """Assign unplaced items using best-fit decreasing, with the sort order perturbed by ``noise_scale``."""
        items = np.flatnonzero(packing == _UNPLACED)
        noisy_lengths = self._lengths[items] * np.exp(
            noise_scale * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        loads = self._loads(packing)
        underfilled_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        open_bins = sorted(
            zip(
                (self._capacity - loads[underfilled_bins]).tolist(),
                underfilled_bins.tolist(),
            )
        )
        num_bins, assignments = len(loads), []
        for length in self._lengths[items].tolist():
            if (best_idx := bisect_left(open_bins, (length,))) < len(open_bins):
                free_space, bin_idx = open_bins.pop(best_idx)
            else:
                free_space = self._capacity
                bin_idx = num_bins
                num_bins = num_bins + 1
            assignments.append(bin_idx)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_idx))
        packing[items] = assignments
        return _drop_empty_bins(packing)


def _drop_empty_bins(packing: np.ndarray) -> np.ndarray:
    """Return the packing with its non-empty bins renumbered consecutively."""
    return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]


def _solve_subset_sum(lengths: list[int], capacity: int) -> list[int]:
    """Return the indices of the subset with the largest sum within ``capacity``, using bitsets of reachable sums."""
    capacity_mask = (2 << capacity) - 1
    reachable = list(
        accumulate(
            lengths,
            lambda sums, length: (sums | sums << length) & capacity_mask,
            initial=1,
        )
    )
    total = reachable[-1].bit_length() - 1
    selected_indices = []
    for i in reversed(range(len(lengths))):
        if not reachable[i] >> total & 1:
            selected_indices.append(i)
            total -= lengths[i]
    return selected_indices
