"""User activity by number of days since signup."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from subtally.layers.marts import FEATURE_A, FEATURE_B, count_events_by_name
from subtally.operators.joins import lookup


def usage_after_signup(
    users: DataFrame, activity: DataFrame, day_offsets: Iterable[int]
) -> DataFrame:
    """Aggregate ``n_events``, ``n_feature_a`` and ``n_feature_b`` per user and active ``day_n`` in ``day_offsets``.

    ``users`` has one row per user and is never broadcast. ``activity`` is the streamed side of a shuffle hash join,
    and only the requested days are aggregated, so no task holds the rest of the history in memory.
    """
    signups = users.select("user_id", "signup_date")
    return (
        lookup(activity, signups, "user_id", how="inner", may_broadcast=False)
        .withColumn("day_n", datediff("activity_date", "signup_date"))
        .filter(col("day_n").isin(list(day_offsets)))
        .groupBy("user_id", "activity_date", "day_n")
        .agg(
            F.sum("n_events").alias("n_events"),
            count_events_by_name(FEATURE_A).alias("n_feature_a"),
            count_events_by_name(FEATURE_B).alias("n_feature_b"),
        )
    )
