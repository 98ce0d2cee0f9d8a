"""Exact quantiles that, unlike Spark's ``percentile``, do not collect a variable's values in a single task."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, floor, lit, when

from subtally.operators.sequences import ChunkedWindow, preceding_sum


def exact_quantiles(
    value_counts: DataFrame, probabilities: Mapping[str, Decimal]
) -> DataFrame:
    """Return one row per ``variable`` with non-null values, and a quantile column for each of ``probabilities``.

    ``value_counts`` has ``variable``, ``value`` and ``n_rows``, one row per distinct value, and is read three
    times. Quantile p is interpolated at position ``p * (n - 1)`` of the sorted values. Decimal values give
    exact decimal quantiles.
    """
    value_counts = value_counts.filter("value is not null")
    ranked = ChunkedWindow(value_counts, "variable", ["value"]).scan(
        value_counts, n_below=preceding_sum("n_rows")
    )
    totals = value_counts.groupBy("variable").agg(F.sum("n_rows").alias("n"))

    def value_at(index: Column) -> Column:
        return F.max(when(col("n_below") <= index, col("value")))

    def quantile(probability: Decimal) -> Column:
        position = (col("n") - 1) * lit(probability)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position % 1)

    # Variables are column names, so the totals have one row per column and are safe to broadcast.
    return (
        ranked.join(broadcast(totals), "variable")
        .groupBy("variable", "n")
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in probabilities.items()
            )
        )
        .drop("n")
    )
