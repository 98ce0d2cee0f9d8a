"""Gap-filled time series aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, lit

from subtally.operators.reshape import union_all


def aggregate_by_period(
    rows: DataFrame, periods: DataFrame, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` over ``rows`` for exactly the periods in the single-column date spine ``periods``.

    The periods are unioned in as null-padded rows, so aggregates should count columns rather than rows. An
    expression may be a window over aggregates; the window then also includes empty periods and unreported periods
    of ``rows``, such as the earlier history of a running total.
    """
    (period_col,) = periods.columns
    return (
        union_all([rows, periods.withColumn("_is_reported", lit(True))])
        .groupBy(period_col)
        .agg(
            *(value.alias(name) for name, value in aggregates.items()),
            bool_or("_is_reported").alias("_is_reported")
        )
        .filter("_is_reported")
        .drop("_is_reported")
    )
