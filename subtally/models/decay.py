"""Fit ``plateau + amplitude * exp(-day_n / decay_days)`` to retention curves."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

DECAY_DAYS_RANGE = (1.0, 365.0)

_GRID_POINTS = 200
_GRID_REFINEMENTS = 4
_FIT_COLUMNS = ("fitted", "plateau", "amplitude", "decay_days")

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_decay_curves(curves: DataFrame, by: str) -> DataFrame:
    """Add each group's best-fit parameters and the ``fitted`` rate to ``retention.daily_retention`` output.

    The fit minimises the squared error weighted by eligible users, with plateau and amplitude between 0 and
    1. A group has one row per day of the curve, so each fit is small, and the groups are fitted in parallel.
    """
    schema = StructType(
        [*curves.schema, *(StructField(name, DoubleType()) for name in _FIT_COLUMNS)]
    )
    return curves.groupBy(by).applyInPandas(_fit_curve, schema)


def _fit_curve(curve: pd.DataFrame) -> pd.DataFrame:
    """Fit the decay by coarse-to-fine grid search, solving for plateau and amplitude in closed form."""
    curve = curve.sort_values("day_n")
    days, rates, weights = (
        curve[name].to_numpy(float) for name in ("day_n", "rate", "n_eligible")
    )
    weights = weights / weights.sum()
    min_decay, max_decay = DECAY_DAYS_RANGE
    for _ in range(_GRID_REFINEMENTS):
        decays = np.geomspace(min_decay, max_decay, _GRID_POINTS)
        basis = np.exp(-days / decays[:, None])
        plateaus, amplitudes = _candidate_parameters(basis, rates, weights)
        fitted = plateaus[..., None] + amplitudes[..., None] * basis
        best_idx = np.unravel_index(
            np.argmin((rates - fitted) ** 2 @ weights), plateaus.shape
        )
        min_decay = decays[max(best_idx[1] - 1, 0)]
        max_decay = decays[min(best_idx[1] + 1, _GRID_POINTS - 1)]
    return curve.assign(
        fitted=fitted[best_idx],
        plateau=plateaus[best_idx],
        amplitude=amplitudes[best_idx],
        decay_days=decays[best_idx[1]],
    )


def _candidate_parameters(
    basis: np.ndarray, rates: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return five (plateau, amplitude) candidates per basis curve: one inside the unit square and one per edge."""
    mean_rate = rates @ weights
    mean_basis = basis @ weights
    centred = basis - mean_basis[:, None]
    unconstrained_amplitude = (
        (centred * rates)
        @ weights
        / np.maximum(centred**2 @ weights, np.finfo(float).tiny)
    )
    bounds = [
        np.zeros_like(unconstrained_amplitude),
        np.ones_like(unconstrained_amplitude),
    ]
    plateaus = [
        mean_rate - amplitude * mean_basis
        for amplitude in (unconstrained_amplitude, *bounds)
    ] + bounds
    amplitudes = [unconstrained_amplitude, *bounds] + [
        (basis * (rates - plateau)) @ weights / (basis**2 @ weights)
        for plateau in (0, 1)
    ]
    return np.clip(plateaus, 0, 1), np.clip(amplitudes, 0, 1)
