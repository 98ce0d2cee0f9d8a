"""Suffix sorting within a single task, using prefix doubling and blockwise sorting with a difference cover.

The blockwise algorithm follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np

from subtally.llm.arrays import run_start_indices, is_run_start, is_in_duplicate_run

# Minimal difference covers by period: every residue modulo the period is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    4: (0, 1, 2),
    16: (0, 1, 2, 5, 8),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}


def compute_suffix_ranks(
    symbols: np.ndarray, stride: int = 1, depth: int | None = None
) -> np.ndarray:
    """Return the rank of each suffix ``symbols[i::stride]``: the number of such suffixes that sort before it.

    If ``depth`` is set, only the first ``depth`` symbols are compared, and suffixes that match on them share a rank.
    """
    size = len(symbols)
    depth = depth or size
    ranks = np.append(np.zeros(size, np.int64), -1)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = is_run_start(keys[order])
        ranks[tied] += run_start_indices(is_group_start) - run_start_indices(
            is_run_start(ranks[tied])
        )
        tied = tied[is_in_duplicate_run(is_group_start)]
        if prefix_length >= depth or not len(tied):
            return ranks[:size]
        step = min(prefix_length, depth - prefix_length)
        keys = ranks[tied] * (size + 1) + ranks[np.minimum(tied + step * stride, size)]
        prefix_length += step


class BlockwiseSorter:
    """Sorts the suffixes of ``data`` one bucket at a time, storing ranks for only a sample of them.

    A position is sampled if its residue modulo ``period`` is in the difference cover. For any two suffixes, some
    common shift smaller than the period moves both to sampled positions. If their first ``period`` bytes are equal,
    a single rank comparison therefore orders them, regardless of the length of their common prefix.
    """

    def __init__(self, data: np.ndarray, period: int = 64):
        self._period = period
        self._cover = DIFFERENCE_COVERS[period]
        self._shifts, self._places = _build_cover_tables(period)
        n_periods = len(data) // period + 2
        padded = np.zeros((n_periods + 1) * period + 8, np.uint8)
        padded[: len(data)] = data
        self._prefixes = np.ndarray(n_periods * period, f"S{period}", padded, strides=1)
        self._leads = np.ndarray(
            n_periods * period, f">u{min(period, 8)}", padded, strides=1
        )

        sample = (np.arange(n_periods)[:, None] * period + self._cover).ravel()
        self._names = np.empty(len(sample), np.int64)
        n_distinct_prefixes = 0
        for suffixes, is_group_start in self._by_prefix(sample):
            self._names[self._sample_index(suffixes)] = n_distinct_prefixes + np.cumsum(
                is_group_start
            )
            n_distinct_prefixes += np.count_nonzero(is_group_start)
        self._ranks = compute_suffix_ranks(self._names, stride=len(self._cover))

    def buckets(
        self, positions: np.ndarray, length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of ``positions`` in consecutive buckets.

        Each bucket is paired with a mask of the suffixes that share their first ``length`` bytes with the previous
        suffix. ``length`` must be at least the period, and every suffix must be at least ``length`` bytes long.
        """
        for suffixes, is_group_start in self._by_prefix(positions):
            self._break_ties(suffixes, is_group_start)
            candidates = np.flatnonzero(~is_group_start)
            matches_previous = np.zeros(len(suffixes), bool)
            matches_previous[candidates] = self._agree(
                suffixes[candidates - 1], suffixes[candidates], length
            )
            yield suffixes, matches_previous

    def _by_prefix(
        self, positions: np.ndarray, bucket_size: int = 1 << 14
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield buckets of suffixes sorted by their ``period``-byte prefix, with a mask of where the prefix changes."""
        sort_keys = self._leads[positions].astype(np.uint64)
        order = np.argsort(sort_keys)
        positions = positions[order]
        sort_keys = sort_keys[order]
        bucket_starts = np.unique(np.searchsorted(sort_keys, sort_keys[::bucket_size]))
        for start, end in pairwise([*bucket_starts, len(positions)]):
            prefixes = self._prefixes[positions[start:end]]
            order = np.argsort(prefixes, kind="stable")
            yield positions[start:end][order], is_run_start(prefixes[order])

    def _break_ties(self, suffixes: np.ndarray, is_group_start: np.ndarray) -> None:
        """Sort each equal-prefix group in place by sample rank, using a quicksort vectorized across groups."""
        indices = np.arange(len(suffixes))
        while (is_tied := is_in_duplicate_run(is_group_start)).any():
            indices = indices[is_tied]
            starts = np.flatnonzero(is_group_start[is_tied])
            sizes = np.diff(starts, append=len(indices))
            tied_suffixes = suffixes[indices]
            samples, pivots = self._sampled(
                tied_suffixes, np.repeat(tied_suffixes[starts + sizes // 2], sizes)
            )
            keys = np.repeat(3 * starts, sizes) + np.sign(
                self._ranks[samples] - self._ranks[pivots]
            )
            order = np.argsort(keys, kind="stable")
            suffixes[indices] = tied_suffixes[order]
            is_group_start = is_run_start(keys[order])

    def _agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Check whether suffix pairs that share their first ``period`` bytes also share their first ``length``."""
        tail_offset = length - self._period
        is_match = (
            self._prefixes[left + tail_offset] == self._prefixes[right + tail_offset]
        )
        max_offset = tail_offset - self._shift(left, right)
        left, right = self._sampled(left, right)
        for i in range(length // self._period):
            step = i * len(self._cover)
            is_match &= (self._names[left + step] == self._names[right + step]) | (
                i * self._period > max_offset
            )
        return is_match

    def _shift(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        residue_mask = self._period - 1
        return self._shifts[
            (left & residue_mask) * self._period + (right & residue_mask)
        ]

    def _sampled(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shift = self._shift(left, right)
        return self._sample_index(left + shift), self._sample_index(right + shift)

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // self._period * len(self._cover)
            + self._places[positions & (self._period - 1)]
        )


@cache
def _build_cover_tables(period: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest shift that moves each residue pair into the cover, and each member's index in the cover."""
    residues = np.arange(period)
    in_cover = np.isin(residues, DIFFERENCE_COVERS[period])
    shifted_in_cover = in_cover[(residues[:, None] + residues) % period]
    return (shifted_in_cover[:, None] & shifted_in_cover[None]).argmax(
        axis=2
    ).ravel(), np.cumsum(in_cover) - 1
