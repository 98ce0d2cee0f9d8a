"""Restatements of monthly metrics caused by late-arriving and corrected rows after month close.

To avoid rebuilding the marts for every month, each plan, subscription and invoice is reduced to the *versions* that
were current at some month close. A version is valid from its ``known`` month (inclusive) to its ``replaced`` month
(exclusive). The latest values come from the versions that were never replaced.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    isnotnull,
    isnull,
    last_day,
    lead,
    least,
    lit,
    to_date,
    when,
)

from subtally.functions.cleaning import coerce_numeric
from subtally.functions.dates import (
    as_date,
    month_start,
    calendar_months_between,
    explode_range,
)
from subtally.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from subtally.layers import marts
from subtally.layers.warehouse import Warehouse
from subtally.metrics.subscriptions import monthly_churn, monthly_mrr
from subtally.operators.dedup import keep_first
from subtally.operators.joins import lookup
from subtally.operators.periods import aggregate_by_period
from subtally.operators.reshape import explode_records, union_all
from subtally.sources.schemas import INGEST_SEQ, LOADED_AT, PLANS
from subtally.sources.scratch import materialize

METRICS = ("revenue", "mrr", "churned", "mau")


def restatements(tables: Warehouse) -> DataFrame:
    """Return the ``at_close`` and ``latest`` values and their ``difference`` per calendar ``month`` and ``metric``.

    ``at_close`` includes only the rows loaded before the next month began.
    """
    calendar = materialize(tables.dim_date)
    as_of = tables.as_of
    invoice_versions = materialize(
        _versions_at_month_close(tables.stg_invoices, "invoice_id", -col(INGEST_SEQ))
    )
    staged_subscriptions = marts.with_end_date(tables.stg_subscriptions)
    subscription_versions = materialize(
        _versions_at_month_close(
            staged_subscriptions, "subscription_id", -col(INGEST_SEQ)
        )
    )
    plan_versions = _versions_at_month_close(
        tables.table(PLANS.name), "plan_id", col(INGEST_SEQ)
    )
    versions_by_table = {
        "stg_invoices": invoice_versions,
        "stg_subscriptions": subscription_versions,
    }
    current_versions = {
        name: df.filter("replaced is null") for name, df in versions_by_table.items()
    }
    latest_subscriptions = tables.using(current_versions).fact_subscriptions

    metric_dfs = [
        _revenue(invoice_versions),
        _active_users(tables.stg_events, calendar),
        _subscriptions_at_close(
            subscription_versions, invoice_versions, plan_versions, as_of
        ),
        monthly_mrr(latest_subscriptions, calendar, as_of).selectExpr(
            "month", "mrr as mrr_latest"
        ),
        monthly_churn(latest_subscriptions, calendar, as_of).selectExpr(
            "month", "n_churned as churned_latest"
        ),
    ]
    suffixes = ("at_close", "latest")
    totals = {
        f"{metric}_{suffix}": sum_money(f"{metric}_{suffix}")
        for metric in METRICS
        for suffix in suffixes
    }
    by_metric = explode_records(
        {"metric": metric} | {suffix: col(f"{metric}_{suffix}") for suffix in suffixes}
        for metric in METRICS
    )
    return (
        aggregate_by_period(
            union_all(metric_dfs), calendar.selectExpr("month_start as month"), **totals
        )
        .select("month", by_metric)
        .withColumn("difference", expr("latest - at_close").cast(MONEY_TOTAL_TYPE))
    )


def _versions_at_month_close(df: DataFrame, key: str, rank: Column) -> DataFrame:
    """Return the rows that had the lowest ``rank`` for their key among those loaded by some month close."""
    ranked = df.filter(isnotnull(key)).withColumns(
        {"known": month_start(LOADED_AT), "rank": rank}
    )
    key_window = Window.partitionBy(key).orderBy("known")
    return (
        keep_first(ranked, [key, "known"], ["rank"])
        .withColumn("leading", F.min("rank").over(key_window))
        .filter("rank = leading")
        .withColumn("replaced", lead("known").over(key_window))
    )


def _explode_versions_by_month(versions: DataFrame, last_month: Column) -> DataFrame:
    """Explode ``versions`` to one row per ``month`` in which they were current at close, through ``last_month``."""
    max_offset = calendar_months_between(
        "known", least(add_months("replaced", -1), last_month)
    )
    return versions.withColumn("step", explode_range(max_offset)).withColumn(
        "month", add_months("known", col("step"))
    )


def _revenue(invoice_versions: DataFrame) -> DataFrame:
    month = month_start("invoice_date")
    revenue = marts.invoice_revenue()
    is_current_at_close = (col("known") <= month) & (
        isnull("replaced") | (col("replaced") > month)
    )
    return invoice_versions.groupBy(month.alias("month")).agg(
        F.sum(when(is_current_at_close, revenue)).alias("revenue_at_close"),
        F.sum(when(isnull("replaced"), revenue)).alias("revenue_latest"),
    )


def _active_users(events: DataFrame, calendar: DataFrame) -> DataFrame:
    return (
        events.filter("user_id is not null")
        .select("user_id", LOADED_AT, to_date("event_date").alias("day"))
        .join(broadcast(calendar.selectExpr("day", "month_start as month")), "day")
        .groupBy("user_id", "month")
        .agg(month_start(F.min(LOADED_AT)).alias("known"))
        .groupBy("month")
        .agg(
            count_if(expr("known <= month")).alias("mau_at_close"),
            count("*").alias("mau_latest"),
        )
    )


def _subscriptions_at_close(
    subscription_versions: DataFrame,
    invoice_versions: DataFrame,
    plan_versions: DataFrame,
    as_of: date,
) -> DataFrame:
    is_churned = col("status") == marts.CHURNED
    churned_without_end = (
        subscription_versions.filter(is_churned & isnull("end_date"))
        .select("subscription_id")
        .distinct()
    )
    billed_until = (
        _explode_versions_by_month(
            lookup(
                invoice_versions, churned_without_end, "subscription_id", how="semi"
            ),
            lit(as_of),
        )
        .groupBy("subscription_id", "month")
        .agg(F.max(to_date("period_end")).alias("billed_until"))
    )
    price = coerce_numeric(col("monthly_price")).alias("price")
    prices = _explode_versions_by_month(plan_versions, lit(as_of)).select(
        "plan_id", "month", price
    )
    monthly_subscriptions = _explode_versions_by_month(
        subscription_versions, least(lit(as_of), to_date("end_date"))
    ).select(
        "subscription_id",
        "plan_id",
        "month",
        "status",
        as_date("start_date"),
        as_date("end_date"),
    )
    effective_end = coalesce(
        "end_date", when(is_churned, coalesce("billed_until", "start_date"))
    )

    def is_active_on(day: Column) -> Column:
        return (col("start_date") <= day) & (
            effective_end.isNull() | (effective_end > day)
        )

    active_at_open = is_active_on(date_sub("month", 1))
    active_at_close = is_active_on(least(last_day("month"), lit(as_of)))
    plan_counts = (
        monthly_subscriptions.join(billed_until, ["subscription_id", "month"], "left")
        .groupBy("plan_id", "month")
        .agg(
            count_if(active_at_close).alias("n_live"),
            count_if(active_at_open & ~active_at_close).alias("churned_at_close"),
        )
    )
    mrr = expr("n_live * price").cast(MONEY_TOTAL_TYPE).alias("mrr_at_close")
    return lookup(plan_counts, prices, "plan_id", "month").select(
        "month", mrr, "churned_at_close"
    )
