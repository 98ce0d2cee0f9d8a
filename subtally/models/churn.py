"""Predict the probability that an active subscription churns within the next month.

Each example is a subscription active at a month end, with point-in-time features from data dated up to that day.
The exported status is excluded from the features because it would leak the label.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    coalesce,
    col,
    count_if,
    datediff,
    dayofmonth,
    expr,
    last_day,
    least,
    lit,
    log1p,
)

from subtally.functions.dates import (
    last_month_end,
    month_start,
    calendar_months_between,
    explode_range,
)
from subtally.functions.numbers import fill_zero
from subtally.layers.marts import active_months
from subtally.layers.warehouse import Warehouse
from subtally.models import learning
from subtally.operators.joins import lookup

# Maximum lookback in months before the cutoff. This covers the full history of most businesses and prevents
# a start date from a misconfigured clock from generating thousands of examples.
TRAINING_MONTHS = 120

NUMERIC_FEATURES = (
    "log_tenure",
    "is_first_month",
    "log_active_days",
    "log_events",
    "idle_days",
    "n_unpaid",
    "has_paid",
)
CATEGORICAL_FEATURES = ("plan_name",)


def build_snapshots(tables: Warehouse, n_earlier: int = TRAINING_MONTHS) -> DataFrame:
    """Build examples for the cutoff (the last month end as of the reporting date) and ``n_earlier`` prior month ends.

    ``months_ago`` is 0 for the latest snapshot. ``churned`` indicates whether the subscription is inactive at the
    next month end, so it is known by the cutoff for all but the latest snapshot.
    """
    cutoff = last_month_end(tables.as_of)
    cutoff_month = month_start(lit(cutoff))
    tenure_months = calendar_months_between("start_date", cutoff_month)
    active_snapshots = (
        tables.fact_subscriptions.withColumn(
            "months_ago", explode_range(least(lit(n_earlier), tenure_months))
        )
        .withColumn("month", add_months(cutoff_month, -col("months_ago")))
        .withColumn("day", last_day("month"))
        .filter("start_date <= day and (effective_end is null or effective_end > day)")
    )
    start_year, start_month_index = divmod(
        cutoff.year * 12 + cutoff.month - 1 - n_earlier, 12
    )
    date_range = date(start_year, start_month_index + 1, 1), cutoff
    usage = active_months(tables.activity_between(*date_range))
    billing = (
        tables.current_invoices.filter(col("invoice_date").between(*date_range))
        .groupBy("subscription_id", month_start("invoice_date").alias("month"))
        .agg(
            count_if(expr("amount > 0 and revenue = 0")).alias("n_unpaid"),
            F.max((col("revenue") > 0).cast("int")).alias("has_paid"),
        )
    )
    enriched = lookup(
        active_snapshots.join(billing, ["subscription_id", "month"], "left"),
        usage,
        "user_id",
        "month",
    )
    return enriched.select(
        "subscription_id",
        "months_ago",
        coalesce(col("effective_end") < add_months("month", 2), lit(False)).alias(
            "churned"
        ),
        "plan_name",
        log1p(datediff("day", "start_date")).alias("log_tenure"),
        (col("start_date") >= col("month")).cast("int").alias("is_first_month"),
        log1p(fill_zero(bit_count("days"))).alias("log_active_days"),
        log1p(fill_zero("n_events")).alias("log_events"),
        coalesce(datediff("day", "last_active"), dayofmonth("day")).alias("idle_days"),
        fill_zero("n_unpaid").alias("n_unpaid"),
        fill_zero("has_paid").alias("has_paid"),
    )


def train(examples: DataFrame) -> PipelineModel:
    """Train on the :func:`build_snapshots` examples whose outcome is known by the cutoff."""
    labelled = examples.filter("months_ago > 0").withColumnRenamed("churned", "label")
    return learning.fit(
        labelled, NUMERIC_FEATURES, CATEGORICAL_FEATURES, learning.build_classifier()
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the ``churn_probability`` and actual outcome of each subscription active at the cutoff."""
    return model.transform(examples.filter("months_ago = 0")).select(
        "subscription_id", learning.probability().alias("churn_probability"), "churned"
    )


def build_predictor(training_months: int = TRAINING_MONTHS) -> learning.Predictor:
    """Build a churn predictor that trains on outcomes from the last ``training_months`` months."""
    return learning.Predictor(
        lambda tables: build_snapshots(tables, training_months), train, score
    )
