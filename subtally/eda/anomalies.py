"""Detect daily volume anomalies and heavy users in the event stream."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    to_date,
)

from subtally.functions.dates import month_start
from subtally.functions.numbers import safe_divide
from subtally.operators.periods import aggregate_by_period

# With this many counters, the frequent-items sketch's error is below 0.05% of the total event count.
_MAX_TRACKED_USERS = 10_000


def detect_daily_volume_anomalies(
    stg_events: DataFrame, calendar: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Compare each day's event count with the median for the same weekday over the previous four weeks.

    A deviation of more than ``tolerance`` times that baseline suggests a missing or duplicated load.
    """
    events = stg_events.select(to_date("event_date").alias("day"), "event_date")
    daily_counts = aggregate_by_period(
        events, calendar.select("day"), n_events=count("event_date")
    )
    lagged_counts = [
        lag("n_events", 7 * weeks).over(Window.orderBy("day")) for weeks in (1, 2, 3, 4)
    ]
    median = (sum(lagged_counts) - least(*lagged_counts) - greatest(*lagged_counts)) / 2
    is_anomaly = F.abs(col("n_events") - col("baseline")) > tolerance * col("baseline")
    return daily_counts.select("day", "n_events", median.alias("baseline")).withColumns(
        {
            "ratio": safe_divide("n_events", "baseline"),
            "is_anomaly": coalesce(is_anomaly, lit(False)),
        }
    )


def find_heavy_users(events: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find users with approximately ``min_share`` or more of a month's events, such as shared or automated accounts.

    ``events`` is ``marts.dated_events``, one row per event. Only a fixed-size sketch per month and task is
    shuffled. The default threshold includes every user with at least 1% of events and none with under 0.5%.
    """
    top_users = expr(
        f"approx_top_k(user_id, {int(2 / min_share)}, {_MAX_TRACKED_USERS})"
    )
    return (
        events.groupBy(month_start("activity_date").alias("month"))
        .agg(top_users.alias("leaders"), count("*").alias("month_events"))
        .select("month", inline("leaders").alias("user_id", "n_events"), "month_events")
        .filter(col("n_events") >= min_share * col("month_events"))
    )
