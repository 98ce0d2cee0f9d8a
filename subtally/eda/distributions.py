"""Exact statistics for numeric variables and frequencies for categorical variables.

These are computed from value counts: rows of ``variable``, ``value`` and ``n_rows``, with missing and infinite
values grouped under a null ``value``. Counts are partially aggregated before the shuffle, so even a heavily
skewed value reduces to one row. Counts from different tables can be unioned and summarized together. Materialize
the counts before computing statistics that need multiple passes.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    sqrt,
    try_divide,
    try_mod,
    when,
)

from subtally.functions.columns import non_finite_to_null, named
from subtally.functions.numbers import fill_zero, safe_divide, sum_or_zero
from subtally.operators.quantiles import exact_quantiles
from subtally.operators.reshape import explode_records, union_all

QUARTILES = {"q1": Decimal("0.25"), "median": Decimal("0.5"), "q3": Decimal("0.75")}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values in ``columns``, cast to a common type. Every variable appears even if ``df`` is empty."""
    unpivoted = df.select(
        *(non_finite_to_null(df.schema[name]).alias(name) for name in columns)
    ).unpivot([], [named(name) for name in columns], "variable", "value")
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode_records({"variable": name, "n_rows": 0} for name in columns)
    )
    grouped = union_all([unpivoted.withColumn("n_rows", lit(1)), zero_counts]).groupBy(
        "variable", "value"
    )
    return grouped.agg(F.sum("n_rows").alias("n_rows"))


def numeric_summary(counts: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """Compute count, null count, mean, sample standard deviation, min, max and exact quartiles per variable."""
    value = col("value").cast("double")
    n = sum_or_zero(when(value.isNotNull(), col("n_rows")))
    # Center on the median so that squaring does not lose precision when values share a large offset.
    deviation = value - col("median").cast("double")
    sum_dev = F.sum(deviation * col("n_rows"))
    sum_sq_dev = F.sum(deviation * deviation * col("n_rows"))
    return (
        _with_quartiles(counts, quartiles)
        .groupBy("variable")
        .agg(
            n.alias("n"),
            (F.sum("n_rows") - n).alias("n_nulls"),
            (F.max("median").cast("double") + safe_divide(sum_dev, n)).alias("mean"),
            sqrt(
                safe_divide(sum_sq_dev - safe_divide(sum_dev * sum_dev, n), n - 1)
            ).alias("stddev"),
            F.min(value).alias("min_value"),
            *(F.max(name).cast("double").alias(name) for name in QUARTILES),
            F.max(value).alias("max_value"),
        )
    )


def detect_outliers(
    counts: DataFrame, quartiles: DataFrame | None = None, k: Decimal = Decimal("1.5")
) -> DataFrame:
    """Count each variable's values more than ``k`` interquartile ranges below Q1 or above Q3 (Tukey's fences)."""
    value = col("value")
    margin = (col("q3") - col("q1")) * lit(k)
    fences = {"low_fence": col("q1") - margin, "high_fence": col("q3") + margin}
    return (
        _with_quartiles(counts, quartiles)
        .withColumns(fences)
        .groupBy("variable")
        .agg(
            sum_or_zero(when(value.isNotNull(), col("n_rows"))).alias("n"),
            *(F.max(name).cast("double").alias(name) for name in ("q1", "q3", *fences)),
            sum_or_zero(when(value < col("low_fence"), col("n_rows"))).alias("n_low"),
            sum_or_zero(when(value > col("high_fence"), col("n_rows"))).alias("n_high"),
        )
    )


def compute_histogram(counts: DataFrame, bins: int = 20) -> DataFrame:
    """Count rows in ``bins`` equal-width bins between each variable's minimum and maximum.

    Empty bins are included. The maximum falls in the last bin, and a constant variable has a single bin.
    """
    counts = counts.filter("value is not null")
    ranges = counts.groupBy("variable").agg(
        F.min("value").alias("lo"), (F.max("value") - F.min("value")).alias("span")
    )
    lo, span = col("lo"), col("span")
    # Subtract the remainder first so the division is exact for values on a bin edge.
    scaled = (col("value") - lo) * bins
    bin_index = F.round(try_divide(scaled - try_mod(scaled, span), span)).cast("int")
    binned = _join_variable_stats(counts, ranges).withColumn(
        "bin", least(fill_zero(bin_index) + 1, lit(bins))
    )
    all_bins = ranges.select(
        "*", explode(sequence(lit(1), when(span > 0, bins).otherwise(1))).alias("bin")
    )
    return (
        union_all([binned, all_bins])
        .groupBy("variable", "bin", "lo", "span")
        .agg(sum_or_zero("n_rows").alias("n_rows"))
        .select(
            "variable",
            "bin",
            (lo + span * (col("bin") - 1) / bins).alias("bin_start"),
            (lo + span * col("bin") / bins).alias("bin_end"),
            "n_rows",
        )
    )


def get_top_values(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each variable's ``top_n`` values by count, including null, with their row share. Break ties by value."""
    window = Window.partitionBy("variable").orderBy(
        desc("n_rows"), asc_nulls_last("value")
    )
    top_values = counts.withColumn("value_rank", row_number().over(window)).filter(
        col("value_rank") <= top_n
    )
    totals = counts.groupBy("variable").agg(F.sum("n_rows").alias("n_all"))
    return _join_variable_stats(top_values.filter("n_rows > 0"), totals).select(
        "variable",
        "value_rank",
        "value",
        "n_rows",
        safe_divide("n_rows", "n_all").alias("share"),
    )


def approx_quantiles(
    df: DataFrame, col_name: str, percentiles: Sequence[int], accuracy: int = 2000
) -> DataFrame:
    """Estimate ``percentiles``. Each estimate is a column value with a rank error of at most ``n / accuracy``."""
    value = non_finite_to_null(df.schema[col_name]).cast("double")
    estimates = percentile_approx(
        value, [percent / 100 for percent in percentiles], accuracy
    )
    return (
        df.agg(count(value).alias("n"), estimates.alias("estimates"))
        .filter("n > 0")
        .select(
            explode_records(
                {
                    "variable": col_name,
                    "percent": percent,
                    "n": col("n"),
                    "estimate": col("estimates")[i],
                }
                for i, percent in enumerate(percentiles)
            )
        )
    )


def _with_quartiles(counts: DataFrame, quartiles: DataFrame | None) -> DataFrame:
    return _join_variable_stats(
        counts, exact_quantiles(counts, QUARTILES) if quartiles is None else quartiles
    )


def _join_variable_stats(counts: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join ``stats``, which has one row per variable. Variables are column names, so the broadcast is tiny."""
    return counts.join(broadcast(stats), "variable", "left")
