"""The management KPI report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit

from subtally.concurrency import for_each_table
from subtally.functions.columns import as_column
from subtally.layers.warehouse import Warehouse
from subtally.metrics import acquisition, engagement, retention, revenue, subscriptions
from subtally.operators.reshape import union_labelled
from subtally.sources.scratch import materialize

# Tables that the report reads more than once, mapped to their required columns.
_SHARED_TABLES = {
    "active_months": ("user_id", "month", "days"),
    "dim_users": ("user_id", "signup_date", "channel"),
    "dim_date": ("day", "week_start", "month_start"),
    "fact_subscriptions": ("monthly_price", "start_date", "effective_end"),
    "fact_invoices": ("user_id", "plan_name", "invoice_date", "revenue"),
}


def kpi_report(marts: Warehouse) -> DataFrame:
    """Return the headline KPIs in long format: ``metric``, ``dimension``, ``period`` and ``value``.

    Uses the same functions as the individual reports to keep the results consistent. Unpublished marts are
    materialised once, and retention and all active user counts share a single scan of the activity data.
    """

    def materialize_mart(name: str) -> DataFrame:
        return materialize(getattr(marts, name).select(*_SHARED_TABLES[name]))

    missing = [name for name in _SHARED_TABLES if name not in marts.stored]
    marts = marts.using(for_each_table(marts.spark, missing, materialize_mart, "build"))
    overall, as_of = lit("all"), lit(marts.as_of)
    mrr = subscriptions.mrr_growth(
        subscriptions.monthly_mrr(marts.fact_subscriptions, marts.dim_date, marts.as_of)
    )
    conversion = acquisition.compute_conversion_rate(
        marts.dim_users, marts.user_invoices
    )
    retention_rates = retention.retention_from_months(
        marts.signups, marts.active_months, marts.as_of
    )
    churn = subscriptions.monthly_churn(
        marts.subscription_spans, marts.dim_date, marts.as_of
    )
    metrics = {
        "conversion_rate": _select_metric_values(
            conversion, "channel", as_of, "conversion_rate"
        ),
        "retention": _select_metric_values(
            retention_rates, format_string("day_%d", "day_n"), as_of, "rate"
        ),
        "ltv": _select_metric_values(
            revenue.ltv_by_plan(marts.fact_invoices), "plan_name", as_of, "ltv"
        ),
        "churn_rate": _select_metric_values(churn, overall, "month", "rate"),
        "mrr": _select_metric_values(mrr, overall, "month", "mrr"),
        "mrr_growth": _select_metric_values(mrr, overall, "month", "growth"),
    }
    for metric, period in (("dau", "day"), ("wau", "week"), ("mau", "month")):
        active_counts = engagement.active_users(
            marts.active_months, marts.dim_date, period
        )
        metrics[metric] = _select_metric_values(
            active_counts, overall, "period", "n_users"
        )
    return union_labelled(metrics, "metric")


def _select_metric_values(
    df: DataFrame, dimension: Column | str, period: Column | str, value_col: str
) -> DataFrame:
    return df.select(
        as_column(dimension).alias("dimension"),
        as_column(period).alias("period"),
        col(value_col).cast("double").alias("value"),
    )
