"""Query entry points for the staging tables and marts. Each takes a Spark session and a source."""

from pyspark.sql import DataFrame, SparkSession

from subtally.layers import history, marts, staging
from subtally.layers.warehouse import Source, open_warehouse


def raw_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw app events after validating the table's columns."""
    return open_warehouse(spark, source).table("raw_events")


def first_session_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw sessions, deduplicated but otherwise unchanged."""
    return staging.SESSIONS.deduplicate(
        open_warehouse(spark, source).table("raw_sessions")
    )


def stg_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first row for each user, with the signup date parsed."""
    return open_warehouse(spark, source).stg_users


def stg_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first row for each session, with the session date parsed."""
    return open_warehouse(spark, source).stg_sessions


def stg_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return every exported subscription state, with parsed dates and a normalised status."""
    return open_warehouse(spark, source).stg_subscriptions


def stg_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return every exported invoice state, with parsed dates and a numeric amount."""
    return open_warehouse(spark, source).stg_invoices


def stg_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return every app event, with a parsed date and a normalised name."""
    return open_warehouse(spark, source).stg_events


def first_touch_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the traffic source of each user's first dated session."""
    return marts.get_first_touch_sessions(open_warehouse(spark, source).visits)


def dim_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with their signup cohort, region and acquisition source."""
    return open_warehouse(spark, source).dim_users


def dim_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Return plans with a numeric monthly price."""
    return open_warehouse(spark, source).dim_plans


def dim_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date dimension from the first signup through the reporting date."""
    return open_warehouse(spark, source).dim_date


def fact_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions with their traffic source, user region and days since signup."""
    return open_warehouse(spark, source).fact_sessions


def fact_subscriptions(spark: SparkSession, source: Source) -> DataFrame:
    """Return subscriptions with their plan, price and effective end date."""
    return open_warehouse(spark, source).fact_subscriptions


def fact_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest state of each invoice, with user, plan and revenue."""
    return open_warehouse(spark, source).fact_invoices


def fact_user_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return event counts per user, day and event name."""
    return open_warehouse(spark, source).fact_user_activity


def user_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per user summarising sessions, activity and payments."""
    return open_warehouse(spark, source).user_summary


def subscription_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each subscription's version history, with the validity period of each plan and status."""
    return history.build_subscription_history(
        open_warehouse(spark, source).stg_subscriptions
    )
