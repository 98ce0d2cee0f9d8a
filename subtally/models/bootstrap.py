"""Confidence intervals for revenue per payer."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, percentile, when, xxhash64

from subtally.functions.numbers import safe_divide
from subtally.metrics.revenue import plan_customers

# Payers are resampled in slices of at most this many distinct cent values to bound memory use per slice.
_SLICE_CENTS = 4096


def ltv_intervals(
    invoices: DataFrame,
    confidence: float = 0.95,
    n_replicates: int = 1000,
    seed: int = 1,
) -> DataFrame:
    """Return each plan's mean revenue per payer with a percentile bootstrap confidence interval.

    Uses the Poisson bootstrap: each replicate samples each payer a Poisson(1) number of times, which needs no
    coordination between tasks. The n payers with the same revenue are drawn together as Poisson(n). Each
    slice of values has its own seed, so the interval is deterministic across reruns and task retries.
    """

    def resample(slice_pdf: pd.DataFrame) -> pd.DataFrame:
        slice_pdf = slice_pdf.sort_values("cents")
        cents = slice_pdf["cents"].to_numpy(float)
        n_payers = slice_pdf["n_payers"].to_numpy()
        rng = np.random.default_rng(
            [seed, int(slice_pdf["slice_seed"].iloc[0]) % 2**64]
        )
        # Replicate 0 is the observed data.
        draws = np.vstack(
            [n_payers, rng.poisson(n_payers, (n_replicates, len(slice_pdf)))]
        )
        return pd.DataFrame(
            {
                "plan_name": slice_pdf["plan_name"].iloc[0],
                "replicate": np.arange(n_replicates + 1),
                "n_drawn": draws.sum(axis=1),
                "cents": draws @ cents,
            }
        )

    replicate_means = (
        plan_customers(invoices)
        .where("is_payer")
        .groupBy("plan_name", (col("revenue") * 100).cast("double").alias("cents"))
        .agg(count("*").alias("n_payers"))
        .withColumn(
            "slice_seed", xxhash64("plan_name", floor(col("cents") / _SLICE_CENTS))
        )
        .groupBy("plan_name", "slice_seed")
        .applyInPandas(
            resample, "plan_name string, replicate int, n_drawn long, cents double"
        )
        .groupBy("plan_name", "replicate")
        # Summing as decimals makes the result independent of the order in which slices finish.
        .agg(
            F.sum("n_drawn").alias("n_drawn"),
            F.sum(col("cents").cast("decimal(28,0)")).alias("cents"),
        )
        .withColumn("mean", safe_divide("cents", col("n_drawn") * 100))
    )
    is_observed = col("replicate") == 0
    tail_prob = (1 - confidence) / 2
    mean_value = F.max(when(is_observed, col("mean")))
    interval = percentile(when(~is_observed, col("mean")), [tail_prob, 1 - tail_prob])
    return replicate_means.groupBy("plan_name").agg(
        F.max(when(is_observed, col("n_drawn"))).alias("n_payers"),
        mean_value.alias("mean_value"),
        interval[0].alias("ci_low"),
        interval[1].alias("ci_high"),
    )
