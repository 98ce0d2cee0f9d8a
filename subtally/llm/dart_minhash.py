"""Weighted MinHash signatures using dart throwing (Christiani, "DartMinHash", 2020).

Each text is a set of word shingles weighted by frequency. A shingle defines a region whose width is its weight and
whose rank axis is unbounded. Hashing generates points (darts) in that region from a unit-rate Poisson process shared
by all texts, and assigns each dart to a signature coordinate. For each coordinate, the signature stores the
lowest-ranked dart in the text's regions. The probability that two signatures match at a coordinate equals the weighted
Jaccard similarity. With ``n`` shingles and ``k`` coordinates, a signature costs about ``n + k ln k`` darts instead of
``n k`` hashes.
"""

import math

import numpy as np
import pyarrow as pa

from subtally.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_indices,
    is_run_start,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from subtally.llm.words import Words, is_visible

# Poisson(1) CDF scaled to 64 bits. A cell whose hash exceeds the j-th bound contains more than j darts.
_POISSON_BOUNDS = (
    np.cumsum([math.exp(-1) / math.factorial(j) for j in range(16)]) * 2.0**64
).astype(np.uint64)
_COORDINATE_BITS = 24
_NO_DART = np.iinfo(np.uint64).max


def hash_shingle_strips(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and offsets of the unit-width strips that make up each text's regions.

    The j-th occurrence of a shingle is its j-th strip, so the Jaccard similarity of two texts' strips equals the
    weighted Jaccard similarity of their shingles. Texts are lowercased and split on whitespace. A text with fewer than
    ``shingle_size`` words produces one shingle, and a text with no words produces none.
    """
    words = Words(texts, is_visible)
    is_shingle_start = (words.remaining >= shingle_size) | is_run_start(words.owners)
    strip_hashes = words.ngram_hashes(shingle_size)[is_shingle_start]
    text_indices = words.owners[is_shingle_start]
    keys = strip_hashes + text_indices.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    strip_hashes[order] += (
        np.arange(len(order)) - run_start_indices(is_run_start(keys[order]))
    ).view(np.uint64)
    return mix64(strip_hashes), sizes_to_offsets(
        np.bincount(text_indices, minlength=len(texts))
    )


def compute_signatures(
    strip_hashes: np.ndarray, offsets: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Compute a signature of ``n_coordinates`` 32-bit dart fingerprints for each text."""
    weights = np.diff(offsets)
    min_ranks = np.full((len(weights), n_coordinates), _NO_DART)
    next_interval = np.zeros(len(weights), np.int64)
    pending = np.flatnonzero(weights)
    n_darts = n_coordinates * max(math.log(n_coordinates), 1)
    while len(pending):
        n_intervals = np.ceil(n_darts / weights[pending]).astype(np.int64)
        _throw_darts(
            strip_hashes,
            offsets,
            np.repeat(pending, n_intervals),
            concat_ranges(next_interval[pending], n_intervals),
            min_ranks,
        )
        next_interval[pending] += n_intervals
        pending = pending[(min_ranks[pending] == _NO_DART).any(axis=1)]
        n_darts = 2 * n_coordinates
    return min_ranks.astype(np.int32)


def _throw_darts(
    strip_hashes: np.ndarray,
    offsets: np.ndarray,
    text_indices: np.ndarray,
    intervals: np.ndarray,
    min_ranks: np.ndarray,
) -> None:
    """Update ``min_ranks`` in place with the darts that hit each text in the corresponding unit rank interval."""
    n_coordinates = min_ranks.shape[1]
    weights = np.diff(offsets)[text_indices]
    row_offsets = np.repeat(text_indices * n_coordinates, weights)
    intervals = np.repeat(intervals.view(np.uint64), weights)
    cell_hashes = mix64(
        strip_hashes[concat_ranges(offsets[text_indices], weights)]
        + intervals * GOLDEN_RATIO_64
    )
    for dart_index, bound in enumerate(_POISSON_BOUNDS):
        active_cells = np.flatnonzero(cell_hashes > bound)
        if not len(active_cells):
            return
        cell_hashes = cell_hashes[active_cells]
        row_offsets = row_offsets[active_cells]
        intervals = intervals[active_cells]
        dart_hashes = mix64(cell_hashes + np.uint64(dart_index))
        coordinates = (
            dart_hashes & ((1 << _COORDINATE_BITS) - 1)
        ) * n_coordinates >> _COORDINATE_BITS
        ranks = intervals << (64 - _COORDINATE_BITS) | dart_hashes >> _COORDINATE_BITS
        np.minimum.at(
            min_ranks.reshape(-1), row_offsets + coordinates.view(np.int64), ranks
        )
