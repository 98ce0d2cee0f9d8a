"""Predict conversion and revenue from a user's first days after signup.

Both models score users from the last six signup months and train on earlier users, so the training and scoring sets
never overlap. Features use no data from after the observation window, which prevents leakage.
User-level tables use shuffle joins, since a broadcast would collect them on the driver.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    percentile_approx,
    struct,
    when,
)

from subtally.functions.columns import fill_unknown
from subtally.functions.dates import calendar_months_between
from subtally.functions.numbers import MONEY_TOTAL_TYPE, fill_zero
from subtally.layers.warehouse import Warehouse
from subtally.metrics.retention import FIRST_WEEK_DAYS
from subtally.models import learning
from subtally.models.usage import usage_after_signup
from subtally.operators.joins import lookup

RECENT_MONTHS = 6

# A user has converted if they pay on one of days 0 to 30.
CONVERSION_DAYS = 31

# The revenue of days 0 to 89 is predicted from days 0 to 13.
VALUE_DAYS = 90
VALUE_OBSERVED_DAYS = 14

BEHAVIOUR_FEATURES = (
    "log_sessions",
    "log_events",
    "log_feature_a",
    "log_feature_b",
    "active_days",
    "days_stayed",
)
BILLING_FEATURES = ("early_spend", "has_paid", "was_billed")
CATEGORICAL_FEATURES = ("region", "channel")

# Amounts are clipped to this quantile for training, as a few outliers are a hundred times too large.
_CLIP_QUANTILE = 0.99


def conversion_examples(tables: Warehouse) -> DataFrame:
    """Build each user's first-week features and ``converted`` label, which is null before day 30."""
    users = _signed_up_users(tables)
    payment_flags = (
        _early_invoices(users, tables, CONVERSION_DAYS)
        .groupBy("user_id")
        .agg(bool_or("has_paid").alias("paid"))
    )
    outcome = _outcome_if_observed(
        coalesce("paid", lit(False)), CONVERSION_DAYS, tables.as_of
    )
    features = _add_behaviour_features(users, tables, FIRST_WEEK_DAYS)
    return features.join(payment_flags.hint("merge"), "user_id", "left").withColumn(
        "converted", outcome
    )


def train_conversion(examples: DataFrame) -> PipelineModel:
    """Train the conversion classifier on the earlier users in :func:`conversion_examples`."""
    train_df = _training_users(examples, col("converted"))
    return learning.fit(
        train_df, BEHAVIOUR_FEATURES, CATEGORICAL_FEATURES, learning.build_classifier()
    )


def score_conversion(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict ``pay_probability`` for recent users."""
    return model.transform(examples.filter("is_recent")).select(
        "user_id", learning.probability().alias("pay_probability"), "converted"
    )


def value_examples(tables: Warehouse) -> DataFrame:
    """Build each user's features for their first two weeks and ``actual_revenue``, which is null before day 89."""
    users = _signed_up_users(tables)
    is_observed = col("day_n") < VALUE_OBSERVED_DAYS
    billing = (
        _early_invoices(users, tables, VALUE_DAYS)
        .groupBy("user_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum(when(is_observed, col("revenue")))
            .cast("double")
            .alias("early_revenue"),
            bool_or(is_observed & col("has_paid")).cast("int").alias("has_paid"),
            bool_or(is_observed).cast("int").alias("was_billed"),
        )
    )
    return (
        _add_behaviour_features(users, tables, VALUE_OBSERVED_DAYS)
        .join(billing.hint("merge"), "user_id", "left")
        .fillna(0, ["early_revenue", "has_paid", "was_billed"])
        .withColumn(
            "actual_revenue",
            _outcome_if_observed(
                fill_zero("revenue").cast(MONEY_TOTAL_TYPE), VALUE_DAYS, tables.as_of
            ),
        )
    )


def train_value(examples: DataFrame) -> PipelineModel:
    """Train a regression of revenue after the first two weeks, using the earlier users in :func:`value_examples`."""
    train_df = _training_users(examples, col("actual_revenue") - col("early_revenue"))
    clip_bounds = (
        fill_zero(percentile_approx(when(col(name) > 0, col(name)), _CLIP_QUANTILE))
        for name in ("early_revenue", "label")
    )
    early_revenue_cap, label_cap = train_df.agg(*clip_bounds).first()
    train_df = train_df.withColumn(
        "label", greatest(least("label", lit(label_cap)), lit(-label_cap))
    )
    derived_features = {
        "early_spend": f"greatest(least(early_revenue, {early_revenue_cap}), 0)"
    }
    return learning.fit(
        train_df,
        BEHAVIOUR_FEATURES + BILLING_FEATURES,
        CATEGORICAL_FEATURES,
        LinearRegression(regParam=1.0),
        derived_features,
    )


def score_value(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return ``predicted_revenue`` for recent users: observed early revenue plus the predicted remainder."""
    predicted = col("early_revenue") + greatest("prediction", lit(0.0))
    return model.transform(examples.filter("is_recent")).select(
        "user_id", predicted.alias("predicted_revenue"), "actual_revenue"
    )


def _signed_up_users(tables: Warehouse) -> DataFrame:
    return tables.signups.filter(col("signup_date") <= tables.as_of).select(
        "user_id", "signup_date", "region"
    )


def _outcome_if_observed(outcome: Column, n_days: int, as_of: date) -> Column:
    return when(date_add("signup_date", n_days - 1) <= as_of, outcome)


def _training_users(examples: DataFrame, label: Column) -> DataFrame:
    return examples.withColumn("label", label).filter(
        "not is_recent and label is not null"
    )


def _early_invoices(users: DataFrame, tables: Warehouse, n_days: int) -> DataFrame:
    """Aggregate invoices per user and day over each user's first ``n_days``."""
    return (
        tables.user_invoices.groupBy("user_id", "invoice_date")
        .agg(
            F.sum("revenue").alias("revenue"),
            bool_or(col("revenue") > 0).alias("has_paid"),
        )
        .join(users.hint("shuffle_hash"), "user_id")
        .withColumn("day_n", datediff("invoice_date", "signup_date"))
        .filter(col("day_n").between(0, n_days - 1))
    )


def _add_behaviour_features(
    users: DataFrame, tables: Warehouse, n_days: int
) -> DataFrame:
    """Add :data:`BEHAVIOUR_FEATURES` and the channel to ``users``, as of the end of their first ``n_days``."""
    usage_features = (
        usage_after_signup(users, tables.activity, range(n_days))
        .groupBy("user_id")
        .agg(
            *(
                log1p(F.sum(f"n_{name}")).alias(f"log_{name}")
                for name in ("events", "feature_a", "feature_b")
            ),
            count("*").alias("active_days"),
            (F.max("day_n") + 1).alias("days_stayed"),
        )
    )
    daily_visits = tables.visits.groupBy("user_id", "session_date", "utm_source").agg(
        count("*").alias("n_sessions"), F.min("session_id").alias("session_id")
    )
    session_features = (
        lookup(daily_visits, users, "user_id", how="inner", may_broadcast=False)
        .filter(datediff("session_date", "signup_date") < n_days)
        .groupBy("user_id")
        .agg(
            log1p(F.sum("n_sessions")).alias("log_sessions"),
            min_by("utm_source", struct("session_date", "session_id")).alias("channel"),
        )
    )
    return (
        users.join(usage_features.hint("merge"), "user_id", "left")
        .join(session_features.hint("merge"), "user_id", "left")
        .fillna(0, list(BEHAVIOUR_FEATURES))
        .withColumn("channel", fill_unknown("channel"))
        .withColumn(
            "is_recent",
            calendar_months_between("signup_date", lit(tables.as_of)) < RECENT_MONTHS,
        )
    )


CONVERSION_PREDICTOR = learning.Predictor(
    conversion_examples, train_conversion, score_conversion
)
VALUE_PREDICTOR = learning.Predictor(value_examples, train_value, score_value)
