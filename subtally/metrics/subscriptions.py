"""Monthly recurring revenue (MRR), churn and subscription lifecycle metrics.

A subscription is active at every month end from its start month (inclusive) to its effective end month
(exclusive). Monthly metrics are therefore running sums over two delta rows per subscription, which avoids
exploding subscriptions by month. A month still in progress is truncated at the reporting date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    first,
    lead,
    least,
    lit,
    product,
    row_number,
    sequence,
    when,
)

from subtally.functions.dates import month_start, calendar_months_between
from subtally.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    safe_divide,
    sum_or_zero,
)
from subtally.operators.joins import with_totals
from subtally.operators.periods import aggregate_by_period
from subtally.operators.reshape import explode_records, union_all
from subtally.operators.sequences import ChunkedWindow, lag


def _monthly_subscription_deltas(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Emit ``sign`` 1 in the start ``month`` and -1 in the end month of each subscription active at any month end."""
    start_month, end_month = (
        month_start(when(col(name) <= as_of, col(name)))
        for name in ("start_date", "effective_end")
    )
    return (
        subscriptions.filter(
            start_month.isNotNull() & (end_month.isNull() | (start_month < end_month))
        )
        .select(
            "*",
            explode_records(
                [{"month": start_month, "sign": 1}, {"month": end_month, "sign": -1}]
            ),
        )
        .filter("month is not null")
    )


def _months(calendar: DataFrame) -> DataFrame:
    return calendar.selectExpr("month_start as month")


def _running_total(monthly_value: Column, by: Sequence[str] = ()) -> Column:
    return F.sum(monthly_value).over(Window.partitionBy(*by).orderBy("month"))


def monthly_churn(
    subscriptions: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Return the share of subscriptions active at the previous month end that are inactive at each month end."""
    net_change = sum_or_zero("sign")
    return aggregate_by_period(
        _monthly_subscription_deltas(subscriptions, as_of),
        _months(calendar),
        n_opening=_running_total(net_change) - net_change,
        n_churned=count_if(col("sign") < 0),
    ).withColumn("rate", safe_divide("n_churned", "n_opening"))


def monthly_churn_by(
    subscriptions: DataFrame,
    calendar: DataFrame,
    as_of: date,
    by: Sequence[str] = ("plan_name",),
) -> DataFrame:
    """Compute :func:`monthly_churn` for every calendar month and every ``by`` group that has a subscription.

    The per-group counts sum to those of :func:`monthly_churn`.
    """
    groups = with_totals(
        subscriptions.select(*by).distinct(),
        calendar,
        months=collect_set("month_start"),
    )
    grid = groups.select(
        *by, explode("months").alias("month"), lit(True).alias("is_reported")
    )
    net_change = sum_or_zero("sign")
    return (
        union_all([_monthly_subscription_deltas(subscriptions, as_of), grid])
        .groupBy(*by, "month")
        .agg(
            (_running_total(net_change, by) - net_change).alias("n_opening"),
            count_if(col("sign") < 0).alias("n_churned"),
            bool_or("is_reported").alias("is_reported"),
        )
        .filter("is_reported")
        .drop("is_reported")
        .withColumn("rate", safe_divide("n_churned", "n_opening"))
    )


def monthly_mrr(
    subscriptions: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Return the count and total list price (MRR) of the subscriptions active at each month end."""
    return aggregate_by_period(
        _monthly_subscription_deltas(subscriptions, as_of),
        _months(calendar),
        n_live=_running_total(sum_or_zero("sign")),
        mrr=_running_total(sum_money(expr("sign * monthly_price"))).cast(
            MONEY_TOTAL_TYPE
        ),
    )


def mrr_growth(mrr: DataFrame) -> DataFrame:
    """Return the month-over-month growth rate of :func:`monthly_mrr`."""
    previous_mrr = F.lag("mrr").over(Window.orderBy("month"))
    return mrr.select("month", "mrr", previous_mrr.alias("previous_mrr")).withColumn(
        "growth", safe_divide("mrr", "previous_mrr") - 1
    )


def _customer_mrr_changes(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return each non-zero net MRR ``change`` per paying user and ``month``."""
    return (
        _monthly_subscription_deltas(
            subscriptions.filter("user_id is not null and monthly_price > 0"), as_of
        )
        .groupBy("user_id", "month")
        .agg(sum_money(expr("sign * monthly_price")).alias("change"))
        .filter("change != 0")
    )


def mrr_movements(
    subscriptions: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Build the monthly MRR bridge from opening to closing MRR, broken down by customer movement type."""
    user_window = Window.partitionBy("user_id").orderBy("month")
    change = col("change")
    mrr_after_change = F.sum("change").over(user_window)
    movement = (
        when(row_number().over(user_window) == 1, "new")
        .when(mrr_after_change == change, "reactivated")
        .when(change > 0, "expansion")
        .when(mrr_after_change > 0, "contraction")
        .otherwise("churned")
    )
    changes = _customer_mrr_changes(subscriptions, as_of).select(
        "month", "change", movement.alias("movement")
    )
    net_change = sum_money(change)
    return aggregate_by_period(
        changes,
        _months(calendar),
        opening_mrr=(_running_total(net_change) - net_change).cast(MONEY_TOTAL_TYPE),
        **{
            f"{name}_mrr": sum_money(when(col("movement") == name, change))
            for name in ("new", "reactivated", "expansion", "contraction", "churned")
        },
        closing_mrr=_running_total(net_change).cast(MONEY_TOTAL_TYPE),
    )


def net_revenue_retention(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return MRR at each age relative to starting MRR, with customers cohorted by their first month of MRR.

    Expansion and reactivation are included, so ``retention`` can exceed 1.
    """
    changes = (
        _customer_mrr_changes(subscriptions, as_of)
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("age"),
        )
        .agg(F.sum("change").alias("change"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    last_unchanged_age = coalesce(
        lead("age").over(cohort_window) - 1,
        calendar_months_between("cohort_month", lit(as_of)),
    )
    return (
        changes.withColumns(
            {
                "ages": sequence("age", last_unchanged_age),
                "starting_mrr": first("change")
                .over(cohort_window)
                .cast(MONEY_TOTAL_TYPE),
                "mrr": F.sum("change").over(cohort_window).cast(MONEY_TOTAL_TYPE),
            }
        )
        .select("cohort_month", explode("ages").alias("age"), "starting_mrr", "mrr")
        .withColumn("retention", safe_divide("mrr", "starting_mrr"))
    )


def survival(subscriptions: DataFrame, as_of: date, by: str = "plan_name") -> DataFrame:
    """Return the Kaplan-Meier curve for each group: the share of subscriptions surviving past each duration.

    Subscriptions still active at ``as_of`` are right-censored: they count as at risk for their observed duration.
    """
    durations = (
        subscriptions.filter(col("start_date") <= as_of)
        .filter("effective_end is null or effective_end > start_date")
        .groupBy(
            by,
            datediff(least("effective_end", lit(as_of)), "start_date").alias(
                "duration_days"
            ),
        )
        .agg(
            count("*").alias("n_observed"),
            count_if(col("effective_end") <= as_of).alias("n_ended"),
        )
    )
    group_window = Window.partitionBy(by)
    return (
        durations.withColumn(
            "n_at_risk",
            F.sum("n_observed").over(group_window.orderBy(desc("duration_days"))),
        )
        .filter("n_ended > 0")
        .select(
            by,
            "duration_days",
            "n_at_risk",
            "n_ended",
            product(1 - safe_divide("n_ended", "n_at_risk"))
            .over(group_window.orderBy("duration_days"))
            .alias("survival"),
        )
    )


def plan_transitions(subscriptions: DataFrame) -> DataFrame:
    """Count transitions and distinct users for each pair of plans in a user's consecutive subscriptions."""
    plan_history = subscriptions.dropna(subset=["user_id", "start_date"]).selectExpr(
        "user_id", "start_date", "subscription_id", "plan_name as to_plan"
    )
    transition_counts = (
        ChunkedWindow(plan_history, "user_id", ["start_date", "subscription_id"])
        .scan(plan_history, from_plan=lag("to_plan"))
        .filter("from_plan is not null")
        .groupBy("from_plan", "to_plan")
        .agg(
            count("*").alias("n_transitions"),
            count_distinct("user_id").alias("n_users"),
        )
    )
    n_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_plan"))
    return transition_counts.withColumn(
        "share", safe_divide("n_transitions", n_outgoing)
    )
