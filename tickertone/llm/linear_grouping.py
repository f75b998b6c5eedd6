"""Bin packing over a length histogram, using the linear grouping of Fernandez de la Vega and Lueker (1981).

Items are identified only by rank in descending length order, and identical sequences are run-length encoded. Time
and memory therefore scale with the capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Column generation stops when no configuration could reduce the sequence count by more than this fraction.
_TOLERANCE = 1e-4
_MAX_PRICING_STEPS = 200

# Accept a plan without further optimization if it is within this fraction of the lower bound.
_NEGLIGIBLE_EXCESS = 5e-4


class Placement(NamedTuple):
    """Assignment of equal-length items, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    first_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_placements(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    large_thresholds: Sequence[float],
) -> list[Placement]:
    """Return placements, sorted by rank, for all items in a length-to-count histogram.

    Items longer than a threshold fraction of the capacity are split into ``num_groups`` groups of equal cardinality
    and rounded up to their group's maximum length. The rounded problem is solved for the fewest sequences, and the
    actual items are substituted into the resulting slots. Remaining items are packed with best-fit decreasing.

    A lower threshold optimizes more items but adds rounding error, so ``large_thresholds`` are tried in order until a
    plan is close enough to the lower bound. The best plan found is returned.
    """
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    layouts = []
    for threshold in large_thresholds:
        layouts.append(_build_layout(histogram, capacity, num_groups, threshold))
        if layouts[-1].sequences <= lower_bound * (1 + _NEGLIGIBLE_EXCESS):
            break
    return sorted(min(layouts, key=lambda layout: layout.sequences).placements)


def _build_layout(
    histogram: Mapping[int, int], capacity: int, num_groups: int, large_threshold: float
) -> "_Layout":
    layout = _Layout(histogram, capacity)
    start = layout.count_longer(capacity - 1)
    end = layout.count_longer(large_threshold * capacity)
    group_starts: dict[int, int] = {}
    for group in range(num_groups if end > start else 0):
        group_start = start + (end - start) * group // num_groups
        group_starts.setdefault(layout.length_at(group_start), group_start)
    unplaced = [range(*bounds) for bounds in pairwise([*group_starts.values(), end])]

    if group_starts:
        for slots, num_sequences in _solve_configurations(
            list(group_starts), [len(ranks) for ranks in unplaced], capacity
        ):
            num_sequences = min(
                num_sequences,
                *(
                    len(unplaced[group]) // count
                    for group, count in Counter(slots).items()
                ),
            )
            start_ranks = []
            for group in slots:
                start_ranks.append(unplaced[group].start)
                unplaced[group] = unplaced[group][num_sequences:]
            layout.substitute(start_ranks, num_sequences)

    for ranks in (
        range(start),
        *unplaced,
        range(max(start, end), layout.count_longer(0)),
    ):
        layout.best_fit(ranks)
    return layout


def _solve_configurations(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the LP relaxation and return each configuration, as indices into ``sizes``, with its count rounded down.

    Uses the column generation of Gilmore and Gomory (1961): a knapsack over the dual prices generates candidate
    configurations, and simplex pivots bring them into the basis.
    """
    basis = np.diag(capacity // np.array(sizes))
    basis_inv = np.diag(1 / basis.diagonal())
    # Perturb the demands to avoid degeneracy: equal demands tie in the ratio test and would stall the simplex method.
    solution = basis_inv @ (
        np.array(demands) * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    for _ in range(_MAX_PRICING_STEPS):
        candidates = _find_best_configurations(
            np.array(sizes), basis_inv.sum(axis=0), capacity
        )
        gains = candidates @ basis_inv.sum(axis=0) - 1
        if gains.max() <= _TOLERANCE:
            break
        for _ in candidates:
            entering = candidates[gains.argmax()]
            direction = basis_inv @ entering
            leaving = np.where(
                direction > 1e-7, solution / np.maximum(direction, 1e-7), np.inf
            ).argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution = np.maximum(solution - step * direction, 0)
            basis_inv[leaving], solution[leaving], basis[:, leaving] = (
                pivot_row,
                step,
                entering,
            )
            gains = candidates @ basis_inv.sum(axis=0) - 1
            if gains.max() <= _TOLERANCE:
                break
    counts = np.floor(basis_inv @ demands + 1e-6)
    return [
        (np.repeat(range(len(sizes)), config).tolist(), int(n))
        for config, n in zip(basis.T, counts)
        if n > 0
    ]


def _find_best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the pricing knapsack: for each size, return the item counts of the best configuration containing it."""
    min_size = sizes.min()
    best_value = np.zeros(capacity + 1)
    last_item = np.zeros(capacity + 1, int)
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(
            residuals >= 0, best_value[residuals] + np.maximum(prices, 0), 0
        )
        best_value[capacities], last_item[capacities] = candidate_values.max(
            axis=1
        ), candidate_values.argmax(axis=1)
    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while (active := np.flatnonzero(best_value[free_space] > 0)).size:
        selected = last_item[free_space[active]]
        configurations[active, selected] += 1
        free_space[active] -= sizes[selected]
    return configurations


class _Layout:
    """Packing state: the open sequences, stored as runs with equal free space, and their placements."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._lengths = sorted(histogram, reverse=True)
        self._firsts = list(
            accumulate((histogram[length] for length in self._lengths), initial=0)
        )
        self.sequences = 0
        self._runs: list[tuple[int, int, int]] = (
            []
        )  # (free space, first sequence, sequence count), sorted by free space.

    def count_longer(self, length: float) -> int:
        return self._firsts[sum(item_length > length for item_length in self._lengths)]

    def length_at(self, rank: int) -> int:
        return self._lengths[bisect_right(self._firsts, rank) - 1]

    def substitute(self, start_ranks: list[int], num_sequences: int) -> None:
        """Open ``num_sequences`` sequences, filling each slot with consecutive items from its rank in ``start_ranks``."""
        while num_sequences:
            count, offset = min(num_sequences, *map(self._equal_from, start_ranks)), 0
            for rank in start_ranks:
                self.placements.append(Placement(rank, self.sequences, 1, offset))
                offset += self.length_at(rank)
            self._open(count, self._capacity - offset)
            start_ranks, num_sequences = [
                rank + count for rank in start_ranks
            ], num_sequences - count

    def best_fit(self, ranks: range) -> None:
        """Place each item in the sequence with the least free space that fits it, opening a new one if none does."""
        while ranks:
            length = self.length_at(ranks.start)
            num_items = min(len(ranks), self._equal_from(ranks.start))
            best_idx = bisect_left(self._runs, (length,))
            if best_idx == len(self._runs):
                self._open(
                    max(1, num_items // (self._capacity // length)), self._capacity
                )
            free_space, first_sequence, count = self._runs.pop(best_idx)
            per_sequence = min(free_space // length, num_items)
            num_filled = min(count, num_items // per_sequence)
            self.placements.append(
                Placement(
                    ranks.start,
                    first_sequence,
                    per_sequence,
                    self._capacity - free_space,
                )
            )
            insort(
                self._runs,
                (free_space - per_sequence * length, first_sequence, num_filled),
            )
            if num_filled < count:
                insort(
                    self._runs,
                    (free_space, first_sequence + num_filled, count - num_filled),
                )
            ranks = ranks[per_sequence * num_filled :]

    def _equal_from(self, rank: int) -> int:
        return self._firsts[bisect_right(self._firsts, rank)] - rank

    def _open(self, count: int, free_space: int) -> None:
        insort(self._runs, (free_space, self.sequences, count))
        self.sequences += count
