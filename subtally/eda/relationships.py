"""Correlations between numeric columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from subtally.functions.columns import non_finite_to_null
from subtally.operators.reshape import explode_records, union_all


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of ``columns`` in one pass, using pairwise-complete rows.

    The result is null when either column is constant over those rows, a case where ``corr`` would raise an error.
    """
    values = {
        name: non_finite_to_null(df.schema[name]).cast("double") for name in columns
    }
    pairs = [
        {"variable_a": a, "variable_b": b} for a, b in combinations(sorted(columns), 2)
    ]
    observations = df.select(
        explode_records(
            {**pair, "x": values[pair["variable_a"]], "y": values[pair["variable_b"]]}
            for pair in pairs
        )
    ).dropna()
    all_pairs = df.sparkSession.range(1, numPartitions=1).select(explode_records(pairs))
    coefficient = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    both_have_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return (
        union_all([observations, all_pairs])
        .groupBy("variable_a", "variable_b")
        .agg(
            count("x").alias("n"),
            when(
                both_have_variance, greatest(least(coefficient, lit(1.0)), lit(-1.0))
            ).alias("correlation"),
        )
    )
