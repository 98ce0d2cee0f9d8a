"""Vectorised Smith-Waterman local alignment over batches of word sequence pairs."""

from collections.abc import Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell is packed as score * _SCORE_SCALE + the alignment's start column, so no traceback is needed.
_SCORE_SCALE = 1 << 32
_MAX_CELLS = 1 << 16


def compute_local_alignments(
    queries: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the best alignment's score, start and exclusive end in the passage for each query-passage pair.

    Ties are broken by earliest end position, then by shortest length.
    """
    alignments = np.zeros((len(queries), 3), np.int64)
    length_buckets = [
        (len(query).bit_length(), len(passage).bit_length())
        for query, passage in zip(queries, passages)
    ]
    for bucket in set(length_buckets):
        pair_indices = [
            index
            for index, pair_bucket in enumerate(length_buckets)
            if pair_bucket == bucket
        ]
        batch_size = max(_MAX_CELLS >> bucket[1], 1)
        for start in range(0, len(pair_indices), batch_size):
            batch = pair_indices[start : start + batch_size]
            alignments[batch] = _align_batch(
                _pad_sequences([queries[i] for i in batch], -1),
                _pad_sequences([passages[i] for i in batch], -2),
            )
    return alignments


def _pad_sequences(sequences: Sequence[np.ndarray], pad_value: int) -> np.ndarray:
    matrix = np.full((len(sequences), max(map(len, sequences))), pad_value, np.int64)
    for row, sequence in zip(matrix, sequences):
        row[: len(sequence)] = sequence
    return matrix


def _align_batch(queries: np.ndarray, passages: np.ndarray) -> np.ndarray:
    zero_score_row = np.arange(passages.shape[1] + 1)
    gap_penalties = zero_score_row * GAP * _SCORE_SCALE
    row = np.tile(zero_score_row, (len(queries), 1))
    best = row.copy()
    for words in queries.T:
        diagonal = row[:, :-1] + np.where(
            passages == words[:, None], MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(zero_score_row, row + GAP * _SCORE_SCALE)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        # With a linear gap penalty, all horizontal moves reduce to a single cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best // _SCORE_SCALE).argmax(axis=1)
    return np.column_stack(
        (*np.divmod(best[np.arange(len(queries)), ends], _SCORE_SCALE), ends)
    )
