"""Segment users by the volume and type of their app usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    col,
    lit,
    log1p,
)

from subtally.functions.dates import month_start
from subtally.functions.daysets import day_to_bitmask
from subtally.layers.marts import APP_OPEN, FEATURE_A, FEATURE_B, count_events_by_name
from subtally.operators.reshape import sum_by

_COUNTED_EVENTS = {
    "n_app_open": APP_OPEN,
    "n_feature_a": FEATURE_A,
    "n_feature_b": FEATURE_B,
}
USAGE_FEATURES = ("active_days", *_COUNTED_EVENTS)


def usage_profiles(activity: DataFrame) -> DataFrame:
    """Count active days and main product events for each active user."""
    monthly = activity.groupBy(
        "user_id", month_start("activity_date").alias("month")
    ).agg(
        bit_count(bit_or(day_to_bitmask("activity_date")))
        .cast("long")
        .alias("active_days"),
        *(
            count_events_by_name(event).alias(name)
            for name, event in _COUNTED_EVENTS.items()
        ),
    )
    return sum_by(monthly.drop("month"), "user_id")


def assign_segments(
    profiles: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``segment`` to materialized :func:`usage_profiles`, numbered from 0 by ascending usage.

    Features are log-transformed so that an outlier such as a shared account does not form its own cluster.
    """
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*map(log1p, USAGE_FEATURES)))
    )
    model = KMeans(k=n_segments, seed=seed, maxIter=30, tol=0.01).fit(features_df)
    intensities = [center.sum() for center in model.clusterCenters()]
    clusters_by_intensity = sorted(range(len(intensities)), key=intensities.__getitem__)
    segment = array_position(lit(clusters_by_intensity), col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
