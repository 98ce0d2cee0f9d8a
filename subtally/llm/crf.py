"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

A token's features are indices (slots) into a weight table. Their weights sum to its score for tag 1 relative to tag 0.
"""

from dataclasses import dataclass

import numpy as np

from subtally.llm.optimise import minimise

SLOT_BITS = 22
_MAX_SCORE = 60.0


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: ``weights`` for the used ``slots``, a tag 1 ``bias``, and ``transitions[from_tag, to_tag]``."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def weight_table(self) -> np.ndarray:
        """Return a dense weight array indexed by slot, with zeros for unused slots."""
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[self.slots] = self.weights
        return table


def compute_marginals(
    scores: np.ndarray, is_sequence_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each token's marginal probability of tag 1 using the forward-backward algorithm."""
    if not len(scores):
        return np.zeros(0)
    forward, backward = _forward_backward_messages(
        _compute_potentials(scores, is_sequence_start, transitions)
    )
    beliefs = forward * backward
    return beliefs[1] / beliefs.sum(axis=0)


def fit(
    features: np.ndarray,
    tags: np.ndarray,
    is_sequence_start: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.3,
) -> ChainModel:
    """Fit the CRF by maximising the L2-regularised log-likelihood.

    ``features`` has one row of slots per token. ``sample_weights`` holds the weight of each token's sequence.
    """
    slots, feature_indices = np.unique(features.T, return_inverse=True)
    non_start_indices = np.flatnonzero(~is_sequence_start)
    transition_counts = np.bincount(
        2 * tags[non_start_indices - 1] + tags[non_start_indices],
        sample_weights[non_start_indices],
        4,
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-5]
        transitions = params[-5:-1]
        bias = params[-1]
        scores = (weights[feature_indices].sum(axis=0) + bias).clip(
            -_MAX_SCORE, _MAX_SCORE
        )
        potentials = _compute_potentials(
            scores, is_sequence_start, transitions.reshape(2, 2)
        )
        forward, backward = _forward_backward_messages(potentials)
        edge_beliefs = np.roll(forward, 1, axis=1)[:, None] * potentials
        loss = (
            sample_weights @ (np.log(edge_beliefs.sum(axis=(0, 1))) - scores * tags)
            - transition_counts @ transitions
        )
        edge_beliefs *= backward
        edge_beliefs *= sample_weights / edge_beliefs.sum(axis=(0, 1))
        residuals = edge_beliefs[:, 1].sum(axis=0) - sample_weights * tags
        weight_gradient = sum(
            np.bincount(row, residuals, len(slots)) for row in feature_indices
        )
        gradient = np.concatenate(
            (
                weight_gradient,
                edge_beliefs.reshape(4, -1) @ ~is_sequence_start - transition_counts,
                [residuals.sum()],
            )
        )
        penalised_params = np.append(params[:-1], 0)
        return (
            loss + l2_penalty / 2 * penalised_params @ penalised_params,
            gradient + l2_penalty * penalised_params,
        )

    # Apply diagonal preconditioning, since frequent features have far greater curvature than rare ones.
    positive_rate = (sample_weights @ tags + 0.5) / (sample_weights.sum() + 1)
    token_curvature = sample_weights * (tags + positive_rate)
    curvature = np.append(
        sum(np.bincount(row, token_curvature, len(slots)) for row in feature_indices),
        [token_curvature.sum()] * 5,
    )
    scales = (l2_penalty + 0.05 * curvature) ** -0.5

    def scaled_objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(scaled_params * scales)
        return loss, gradient * scales

    initial_params = np.append(
        np.zeros(len(slots) + 4), np.log(positive_rate / (1 - positive_rate))
    )
    fitted_params = (
        minimise(
            scaled_objective, initial_params / scales, max_steps=60, tolerance=1e-3
        )
        * scales
    )
    return ChainModel(
        slots,
        fitted_params[:-5],
        float(fitted_params[-1]),
        fitted_params[-5:-1].reshape(2, 2),
    )


def _compute_potentials(
    scores: np.ndarray, is_sequence_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return ``potentials[a, b, t]`` for tag ``b`` at token ``t`` after tag ``a``. Sequence starts ignore ``a``."""
    potentials = np.empty((2, 2, len(scores)))
    potentials[:] = np.exp(transitions.clip(-_MAX_SCORE, _MAX_SCORE))[:, :, None]
    potentials[:, :, np.flatnonzero(is_sequence_start)] = 1
    potentials[:, 1] *= np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    return potentials


def _forward_backward_messages(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    reversed_potentials = np.concatenate(
        (np.ones((2, 2, 1)), potentials.transpose(1, 0, 2)[:, :, :0:-1]), axis=2
    )
    return _prefix_products(potentials), _prefix_products(reversed_potentials)[:, ::-1]


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the first row of each prefix product ``M0 M1 ... Mt``, normalised to sum to 1.

    Uses a parallel prefix scan: multiplying adjacent pairs halves the chain, giving linear work in a logarithmic
    number of vectorised steps.
    """
    rows = np.empty(matrices.shape[1:])
    rows[:, 0] = matrices[0, :, 0]
    if matrices.shape[2] > 1:
        left = matrices[:, :, :-1:2]
        right = matrices[:, :, 1::2]
        remaining = matrices[:, :, 2::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        rows[:, 1::2] = _prefix_products(pair_products / pair_products.sum(axis=(0, 1)))
        rows[:, 2::2] = rows[0, 1:-1:2] * remaining[0] + rows[1, 1:-1:2] * remaining[1]
    return rows / rows.sum(axis=0)
