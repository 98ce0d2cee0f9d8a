"""Invoice-based metrics: billed, collected and earned revenue, and customer lifetime value (LTV)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode_outer,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from subtally.functions.dates import month_start, calendar_months_between
from subtally.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    fill_zero,
    safe_divide,
)
from subtally.metrics.retention import cohort_grid


def plan_customers(invoices: DataFrame) -> DataFrame:
    """Return net ``revenue`` and an ``is_payer`` flag per plan name and user, including null user IDs."""
    return invoices.groupBy("plan_name", "user_id").agg(
        sum_money("revenue").alias("revenue"),
        (bool_or(col("revenue") > 0) & isnotnull("user_id")).alias("is_payer"),
    )


def ltv_by_plan(invoices: DataFrame) -> DataFrame:
    """Return realised LTV per plan: revenue to date divided by distinct payers. This is not a forecast."""
    return (
        plan_customers(invoices)
        .groupBy("plan_name")
        .agg(
            count_if("is_payer").alias("n_payers"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("ltv", safe_divide("revenue", "n_payers"))
    )


def monthly_revenue(invoices: DataFrame) -> DataFrame:
    """Sum billed, collected, unpaid and refunded amounts per plan and invoice month (null for undated invoices)."""
    amount = col("amount")
    revenue = col("revenue")
    return (
        invoices.groupBy(month_start("invoice_date").alias("month"), "plan_name")
        .agg(
            count("*").alias("n_invoices"),
            count_if(amount.isNull()).alias("n_no_amount"),
            sum_money(when(amount > 0, amount)).alias("billed"),
            sum_money(when(revenue > 0, revenue)).alias("collected"),
            sum_money(when((amount > 0) & (revenue == 0), amount)).alias("unpaid"),
            sum_money(when(revenue < 0, revenue)).alias("refunded"),
            sum_money(revenue).alias("revenue"),
        )
        .withColumn("collection_rate", safe_divide("collected", "billed"))
    )


def revenue_by_service_month(invoices: DataFrame) -> DataFrame:
    """Prorate revenue by day over its service period and sum it per month and plan.

    Payments without a valid period are assigned a null month. Invoices with the same plan and period are
    pre-aggregated before the period is exploded into months.
    """
    has_valid_period = col("period_end") > col("period_start")
    month_offsets = sequence(
        lit(0), calendar_months_between("period_start", date_sub("period_end", 1))
    )
    overlap_days = datediff(
        least("period_end", add_months("month", 1)), greatest("period_start", "month")
    )
    proration_factor = when(
        has_valid_period, overlap_days / datediff("period_end", "period_start")
    ).otherwise(1.0)
    return (
        invoices.filter("revenue != 0")
        .groupBy("plan_name", "period_start", "period_end")
        .agg(count("*").alias("n_invoices"), F.sum("revenue").alias("revenue"))
        .select(
            "*", explode_outer(when(has_valid_period, month_offsets)).alias("month_no")
        )
        .withColumn("month", add_months(month_start("period_start"), col("month_no")))
        .groupBy("month", "plan_name")
        .agg(
            F.sum("n_invoices").alias("n_invoices"),
            F.sum(col("revenue") * proration_factor).alias("earned"),
        )
    )


def cohort_ltv_curve(users: DataFrame, invoices: DataFrame, as_of: date) -> DataFrame:
    """Return cumulative revenue, in total and per signed-up user, for each signup cohort and age in months."""
    # Payments made before the signup month are attributed to age 0.
    age = greatest(calendar_months_between("cohort_month", "month"), lit(0))
    cohort_revenue = (
        invoices.filter("invoice_date is not null")
        .groupBy("user_id", month_start("invoice_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(users, "user_id")
        .groupBy("cohort_month", age.alias("age"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("age")
    )
    return (
        cohort_grid(users, as_of)
        .join(cohort_revenue, ["cohort_month", "age"], "left")
        .select(
            "cohort_month",
            "age",
            "cohort_size",
            fill_zero(cumulative_revenue)
            .cast(MONEY_TOTAL_TYPE)
            .alias("cumulative_revenue"),
        )
        .withColumn(
            "revenue_per_user", safe_divide("cumulative_revenue", "cohort_size")
        )
    )
