"""Entry points for the business reports. Each takes a Spark session and a data source."""

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.numbers import safe_divide
from subtally.layers.warehouse import Source, open_warehouse
from subtally.metrics import (
    acquisition,
    engagement,
    restatement,
    retention,
    revenue,
    subscriptions,
)
from subtally.sources.schemas import CHANNEL_SPEND
from subtally.sources.scratch import store_or_scratch
from subtally.sources.stores import TableStore


def conversion_by_channel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the user-to-payer conversion rate for each acquisition channel."""
    tables = open_warehouse(spark, source)
    return acquisition.compute_conversion_rate(tables.dim_users, tables.user_invoices)


def conversion_by_campaign(spark: SparkSession, source: Source) -> DataFrame:
    """Return conversion and revenue rolled up by channel, medium and campaign, with a grand total."""
    tables = open_warehouse(spark, source)
    return acquisition.conversion_drilldown(tables.dim_users, tables.user_invoices)


def channel_conversion_test(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether each channel's conversion rate differs significantly from that of all other users."""
    tables = open_warehouse(spark, source)
    return acquisition.conversion_z_test(tables.dim_users, tables.user_invoices)


def region_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Return the regions ranked in the top five by signups or by payers."""
    tables = open_warehouse(spark, source)
    return acquisition.rank_regions(tables.signups, tables.user_invoices)


def channel_roi(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's advertising ROI and cost per payer."""
    tables = open_warehouse(spark, source)
    return acquisition.channel_roi(
        tables.dim_users, tables.user_invoices, tables.table(CHANNEL_SPEND.name)
    )


def channel_payback(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's cumulative revenue net of advertising spend, by month."""
    tables = open_warehouse(spark, source)
    spend = tables.table(CHANNEL_SPEND.name)
    return acquisition.channel_payback(
        tables.dim_users, tables.user_invoices, spend, tables.as_of
    )


def signup_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the app open, subscription and payment funnel for each monthly signup cohort."""
    tables = open_warehouse(spark, source)
    return acquisition.signup_funnel(
        tables.signups,
        tables.activity,
        tables.current_subscriptions,
        tables.user_invoices,
    )


def last_touch_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue by channel, using last-touch attribution."""
    tables = open_warehouse(spark, source)
    return acquisition.last_touch_revenue(tables.visits, tables.user_invoices)


def retention_day_n(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of users active exactly 7 and 30 days after signup."""
    tables = open_warehouse(spark, source)
    return retention.day_n_retention(tables.signups, tables.activity, tables.as_of)


def retention_cohort_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of each monthly signup cohort that is active in each later month."""
    tables = open_warehouse(spark, source)
    return retention.cohort_matrix(tables.signups, tables.activity, tables.as_of)


def retention_plateau(spark: SparkSession, source: Source) -> DataFrame:
    """Return retention by age in months across all cohorts, and the ages at which it plateaus."""
    return retention.plateau(retention_cohort_matrix(spark, source))


def retention_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return day-7 and day-30 retention by subscribers' initial plan."""
    tables = open_warehouse(spark, source)
    return retention.retention_by_plan(
        tables.signups, tables.activity, tables.priced_subscriptions, tables.as_of
    )


def feature_retention_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the day-30 retention lift among users who used each feature in their first week."""
    tables = open_warehouse(spark, source)
    return retention.feature_lift(tables.signups, tables.activity, tables.as_of)


def churn_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly subscription churn rate."""
    tables = open_warehouse(spark, source)
    return subscriptions.monthly_churn(
        tables.subscription_spans, tables.dim_date, tables.as_of
    )


def churn_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the monthly subscription churn rate for each plan."""
    tables = open_warehouse(spark, source)
    return subscriptions.monthly_churn_by(
        tables.fact_subscriptions, tables.dim_date, tables.as_of
    )


def subscription_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Return subscription survival by plan, treating ongoing subscriptions as right-censored."""
    tables = open_warehouse(spark, source)
    return subscriptions.survival(tables.fact_subscriptions, tables.as_of)


def mrr_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly recurring revenue (MRR) at each month end."""
    tables = open_warehouse(spark, source)
    return subscriptions.monthly_mrr(
        tables.fact_subscriptions, tables.dim_date, tables.as_of
    )


def mrr_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return month-over-month MRR growth."""
    return subscriptions.mrr_growth(mrr_monthly(spark, source))


def mrr_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's MRR change into new, reactivation, expansion, contraction and churn."""
    tables = open_warehouse(spark, source)
    return subscriptions.mrr_movements(
        tables.fact_subscriptions, tables.dim_date, tables.as_of
    )


def net_revenue_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer cohort's MRR in later months relative to its first month."""
    tables = open_warehouse(spark, source)
    return subscriptions.net_revenue_retention(tables.fact_subscriptions, tables.as_of)


def plan_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transitions between users' consecutive plans."""
    return subscriptions.plan_transitions(
        open_warehouse(spark, source).priced_subscriptions
    )


def ltv_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return realised revenue per paying user for each plan."""
    return revenue.ltv_by_plan(open_warehouse(spark, source).fact_invoices)


def revenue_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return billed, collected, refunded and outstanding amounts per month and plan."""
    return revenue.monthly_revenue(open_warehouse(spark, source).fact_invoices)


def revenue_by_service_month(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per plan, prorating each payment by day over its service period."""
    return revenue.revenue_by_service_month(open_warehouse(spark, source).fact_invoices)


def cohort_ltv_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return cumulative revenue per signed-up user by signup month and cohort age."""
    tables = open_warehouse(spark, source)
    return revenue.cohort_ltv_curve(tables.signups, tables.user_invoices, tables.as_of)


def dau(spark: SparkSession, source: Source) -> DataFrame:
    """Count active users per day."""
    tables = open_warehouse(spark, source)
    return engagement.active_users(tables.active_months, tables.dim_date, "day")


def wau(spark: SparkSession, source: Source) -> DataFrame:
    """Count active users per calendar week, Monday to Sunday."""
    tables = open_warehouse(spark, source)
    return engagement.active_users(tables.active_months, tables.dim_date, "week")


def mau(spark: SparkSession, source: Source) -> DataFrame:
    """Count active users per calendar month."""
    tables = open_warehouse(spark, source)
    return engagement.active_users(tables.active_months, tables.dim_date, "month")


def active_users_rolling(spark: SparkSession, source: Source) -> DataFrame:
    """Return trailing 1-, 7- and 30-day active users and stickiness (DAU/MAU) for each day."""
    tables = open_warehouse(spark, source)
    rolling = engagement.rolling_active_users(tables.activity, tables.dim_date)
    return rolling.withColumn("stickiness", safe_divide("dau", "mau"))


def approx_active_users(
    spark: SparkSession, source: Source, target: TableStore | None = None
) -> DataFrame:
    """Estimate rolling active users from daily HyperLogLog sketches, which are written to ``target``."""
    tables = open_warehouse(spark, source)
    sketches = store_or_scratch(spark, target).write(
        "daily_user_sketches", engagement.daily_user_sketches(tables.activity)
    )
    return engagement.estimate_active_users(sketches, tables.dim_date)


def user_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, returned and lapsed users per month."""
    tables = open_warehouse(spark, source)
    return engagement.growth_accounting(tables.activity, tables.dim_date)


def activity_dashboard_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Precompute active users for every combination of a dashboard's month, region and channel filters."""
    tables = open_warehouse(spark, source)
    return engagement.activity_cube(tables.dim_users, tables.activity, tables.as_of)


def feature_usage_by_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return feature usage by the user's plan on the event date."""
    tables = open_warehouse(spark, source)
    return engagement.feature_usage_by_plan(tables.activity, tables.fact_subscriptions)


def kpi_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Return the change in each month's KPIs since month close due to late-arriving and corrected rows."""
    return restatement.restatements(open_warehouse(spark, source))
