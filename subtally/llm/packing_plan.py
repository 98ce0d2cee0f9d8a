"""Plans the bin packing of pieces into sequences from a histogram of piece lengths.

Uses the linear grouping scheme of Fernandez de la Vega and Lueker (1981). Sequences with the same layout are
planned together, so the running time and plan size depend on the capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# A piece is large if at most this many pieces of its length fit into a sequence.
_MAX_LARGE_PIECES = 2
_MAX_PRICING_ITERATIONS = 60
_TOLERANCE = 1e-7


class Placement(NamedTuple):
    """Placement of the pieces of ``length`` with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences from ``first_sequence`` onwards each receive ``per_sequence`` pieces, starting at
    ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, n_groups: int = 512
) -> list[Placement]:
    """Compute placements for all pieces, given the piece count for each length from 1 to ``capacity``.

    1. Split large pieces by length into ``n_groups`` equal-count groups and round lengths up to the group maximum.
    2. Solve a linear program for how often to use each configuration of the rounded sizes.
    3. Substitute the actual pieces for the rounded ones, which frees some capacity.
    4. Pack the remaining, mostly small, pieces using best-fit decreasing.
    """
    packer = _Packer(capacity)
    large = {
        length: n
        for length, n in histogram.items()
        if capacity // (_MAX_LARGE_PIECES + 1) < length < capacity
    }
    groups = _split_into_equal_groups(large, n_groups)
    sizes = np.array([group[0][0] for group in groups], np.int64)
    demands = np.array(
        [sum(count for _, count in group) for group in groups], np.float64
    )
    for configuration, count in solve_configuration_lp(sizes, demands, capacity):
        packer.substitute(
            [groups[index] for index in configuration], int(count + _TOLERANCE)
        )
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length, histogram[length] - packer.n_placed[length])
    return packer.placements


def _split_into_equal_groups(
    histogram: Mapping[int, int], n_groups: int
) -> list[deque[tuple[int, int]]]:
    """Split pieces into equal-count groups, each holding ``(length, count)`` pairs in descending length order."""
    lengths = sorted(histogram, reverse=True)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    bounds = sorted(
        {
            int(cumulative_counts[-1]) * group // n_groups
            for group in range(n_groups + 1)
        }
    )
    group_counts = (
        np.diff(cumulative_counts.clip(low, high)) for low, high in pairwise(bounds)
    )
    return [
        deque((lengths[i], int(counts[i])) for i in np.flatnonzero(counts))
        for counts in group_counts
    ]


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], float]]:
    """Return the configurations and usage counts that minimise the number of sequences.

    A configuration is a list of indices into ``sizes`` that fits in one sequence. Uses the simplex method with column
    generation (Gilmore and Gomory, 1961). Every iteration meets the demands, so the iteration limit can affect
    optimality but not feasibility.
    """
    n_sizes = len(sizes)
    if not n_sizes:
        return []
    max_copies = capacity // sizes
    # Configurations are padded with the index of a dummy item with zero size and zero price.
    basis = np.where(
        np.arange(max_copies.max()) < max_copies[:, None],
        np.arange(n_sizes)[:, None],
        n_sizes,
    )
    basis_inverse, usage = (
        np.eye(n_sizes, n_sizes + 1) / max_copies[:, None],
        demands / max_copies,
    )
    column_pool = basis.copy()
    for _ in range(_MAX_PRICING_ITERATIONS):
        prices = basis_inverse.sum(axis=0)
        new_columns = _solve_knapsack(sizes, prices, capacity)
        if prices[new_columns].sum(axis=1).max() <= 1 + _TOLERANCE:
            break
        column_pool = np.concatenate((new_columns, column_pool[: 8 * n_sizes]))
        for _ in range(n_sizes):
            values = basis_inverse.sum(axis=0)[column_pool].sum(axis=1)
            entering = column_pool[values.argmax()]
            if values.max() <= 1 + _TOLERANCE:
                break
            direction = basis_inverse[:, entering].sum(axis=1)
            ratios = np.where(
                direction > _TOLERANCE, usage / direction.clip(_TOLERANCE), np.inf
            )
            leaving = ratios.argmin()
            row, nonzero_rows = basis_inverse[leaving] / direction[
                leaving
            ], np.flatnonzero(direction)
            basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], row)
            usage = (usage - ratios[leaving] * direction).clip(0)
            basis[leaving], basis_inverse[leaving], usage[leaving] = (
                entering,
                row,
                ratios[leaving],
            )
    return [
        (sorted(row[row < n_sizes].tolist()), float(count))
        for row, count in zip(basis, usage)
        if count > 0
    ]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the pricing knapsack problem: for each size, find the highest-priced configuration that contains it."""
    best, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // sizes.min() - 1):
        previous_best = best.copy()
        choice = np.full(capacity + 1, len(sizes))
        for index, size in enumerate(sizes):
            candidate = previous_best[: capacity + 1 - size] + prices[index]
            is_better = candidate > best[size:] + _TOLERANCE
            np.copyto(best[size:], candidate, where=is_better)
            np.copyto(choice[size:], index, where=is_better)
        choices.append(choice)
    items = [np.arange(len(sizes))]
    remaining_capacity = capacity - sizes
    for choice in reversed(choices):
        items.append(choice[remaining_capacity])
        remaining_capacity = remaining_capacity - np.append(sizes, 0)[items[-1]]
    return np.column_stack(items)


class _Packer:
    """Tracks the open sequences and the placements made in them."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.n_placed: Counter[int] = Counter()
        self._capacity = capacity
        self._n_sequences = 0
        self._by_room: list[_SequenceRange] = []

    def substitute(self, groups: list[deque[tuple[int, int]]], count: int) -> None:
        """Open ``count`` sequences and assign each the longest remaining piece from each of ``groups``."""
        runs = [self._open(count)] if count else []
        for group in groups:
            pending, runs = runs, []
            while pending and group:
                run, (length, available) = pending.pop(), group.popleft()
                n_used = min(run.count, available)
                runs.append(self._place(run._replace(count=n_used), length, 1))
                if n_used < run.count:
                    pending.append(
                        _SequenceRange(run.room, run.first + n_used, run.count - n_used)
                    )
                if n_used < available:
                    group.appendleft((length, available - n_used))
            runs += pending
        for run in runs:
            insort(self._by_room, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place each of ``count`` pieces in the fullest sequence that fits it, opening a new one if none does."""
        while count:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                run = self._by_room.pop(best_index)
            else:
                run = self._open(max(count // (self._capacity // length), 1))
            per_sequence = min(run.room // length, count)
            n_used = min(run.count, count // per_sequence)
            insort(
                self._by_room,
                self._place(run._replace(count=n_used), length, per_sequence),
            )
            if n_used < run.count:
                insort(
                    self._by_room,
                    _SequenceRange(run.room, run.first + n_used, run.count - n_used),
                )
            count -= n_used * per_sequence

    def _open(self, count: int) -> _SequenceRange:
        self._n_sequences += count
        return _SequenceRange(self._capacity, self._n_sequences - count, count)

    def _place(
        self, run: _SequenceRange, length: int, per_sequence: int
    ) -> _SequenceRange:
        first_rank = self.n_placed[length]
        self.n_placed[length] += run.count * per_sequence
        offset = self._capacity - run.room
        self.placements.append(
            Placement(
                length,
                first_rank,
                self.n_placed[length],
                per_sequence,
                run.first,
                offset,
            )
        )
        return run._replace(room=run.room - length * per_sequence)
