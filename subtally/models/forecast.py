"""Forecast daily active users from their trend and weekly seasonality."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, lit

from subtally.layers.marts import explode_active_days

# Half-lives, in days, of the exponentially decaying weights applied to the full history.
_SHAPE_HALF_LIFE = 56
_LEVEL_HALF_LIFE = 7

# Lags, in days, used to estimate growth. Each is a whole number of weeks, so the same weekdays are compared.
_GROWTH_LAGS = (7, 14, 21, 28)

# Longer gaps between active days are treated as missing data rather than zero users: either the earlier date came
# from a misconfigured clock, or no events were being recorded.
_MAX_GAP_DAYS = 14


def forecast_daily_users(
    monthly_activity: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return ``forecast`` and ``actual`` active users for each ``day`` in the range, fitted on all days before it.

    ``monthly_activity`` comes from ``marts.active_months``. Users are counted in Spark, so only one count per day is
    collected to the driver. On a log scale, the forecast is level plus growth plus a weekday effect. Each component
    is a weighted median, which makes it robust to outliers such as a missing batch or a promotion.
    """
    daily_counts = (
        explode_active_days(monthly_activity)
        .groupBy(datediff("activity_date", lit(first_day)).alias("t"))
        .count()
    )
    days, counts = (
        column.to_numpy() for column in daily_counts.toArrow().sort_by("t").columns
    )
    forecast_days = np.arange((last_day - first_day).days + 1)
    actual = np.bincount(days[days >= 0], counts[days >= 0], len(forecast_days))[
        : len(forecast_days)
    ].astype(np.int64)
    forecast = (
        _extrapolate(days[days < 0], counts[days < 0], forecast_days)
        if (days < 0).any()
        else np.zeros(len(forecast_days))
    )
    table = pa.table(
        {
            "day": np.datetime64(first_day) + forecast_days,
            "forecast": forecast,
            "actual": actual,
        }
    )
    return monthly_activity.sparkSession.createDataFrame(table)


def _extrapolate(
    days: np.ndarray, counts: np.ndarray, forecast_days: np.ndarray
) -> np.ndarray:
    """Forecast user counts for ``forecast_days`` from the ``counts`` observed on earlier active ``days``."""
    t = np.arange(days[0], 0)
    gaps = np.diff(days, append=0)
    is_recording = np.append(gaps[:-1] <= _MAX_GAP_DAYS, True)
    log_counts = np.where(np.repeat(is_recording, gaps), 0.0, np.nan)
    log_counts[days - days[0]] = np.log1p(counts)
    weights = 0.5 ** ((t[-1] - t) / _SHAPE_HALF_LIFE)

    slopes = np.concatenate(
        [(log_counts[lag:] - log_counts[:-lag]) / lag for lag in _GROWTH_LAGS]
    )
    growth = _weighted_median(
        slopes, np.concatenate([weights[lag:] * lag for lag in _GROWTH_LAGS])
    )
    detrended = log_counts - growth * t
    detrended -= (baseline := _weighted_median(detrended, weights))
    weekday_effects = np.array(
        [
            _weighted_median(detrended[t % 7 == weekday], weights[t % 7 == weekday])
            for weekday in range(7)
        ]
    )
    level = baseline + _weighted_median(
        detrended - weekday_effects[t % 7],
        weights ** (_SHAPE_HALF_LIFE / _LEVEL_HALF_LIFE),
    )
    return np.expm1(
        level + growth * forecast_days + weekday_effects[forecast_days % 7]
    ).clip(0)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the weighted median of the non-NaN values, or 0 if their weight is negligible (e.g. outlier dates)."""
    values = np.append(values, 0)
    weights = np.append(weights, 1e-3)
    order = np.argsort(values)[: np.count_nonzero(~np.isnan(values))]
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    ]
