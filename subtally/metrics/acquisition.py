"""User acquisition, conversion and channel attribution metrics."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_last,
    expr,
    grouping_id,
    isnull,
    last,
    lead,
    least,
    lit,
    median,
    row_number,
    sqrt,
    when,
)

from subtally.functions.columns import fill_unknown
from subtally.functions.dates import month_start, calendar_months_between, explode_range
from subtally.functions.daysets import first_day_on_or_after, day_to_bitmask
from subtally.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    fill_zero,
    safe_divide,
    sum_or_zero,
)
from subtally.layers.marts import APP_OPEN, aggregate_user_payments
from subtally.operators.dedup import keep_first
from subtally.operators.joins import with_totals
from subtally.operators.reshape import union_all

# Two-tailed critical z-score at the 5% significance level.
Z_CRITICAL_VALUE = 1.96


def _aggregate_user_groups(
    users: DataFrame, invoices: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate user count, payer count and revenue per user group."""
    return (
        users.join(aggregate_user_payments(invoices), "user_id", "left")
        .groupBy(*by)
        .agg(
            count("*").alias("n_users"),
            count_if("is_payer").alias("n_payers"),
            sum_money("revenue").alias("revenue"),
        )
    )


def compute_conversion_rate(
    users: DataFrame, invoices: DataFrame, by: Sequence[str] = ("channel",)
) -> DataFrame:
    """Compute the share of users who became payers, grouped by the user attributes in ``by``."""
    return _aggregate_user_groups(users, invoices, by).select(
        *by,
        "n_users",
        "n_payers",
        safe_divide("n_payers", "n_users").alias("conversion_rate"),
    )


def conversion_drilldown(
    users: DataFrame,
    invoices: DataFrame,
    levels: Sequence[str] = ("channel", "medium", "campaign"),
) -> DataFrame:
    """Roll up conversion and revenue over ``levels``, with the grand total at ``depth`` 0."""
    return (
        _aggregate_user_groups(users, invoices, levels)
        .rollup(*levels)
        .agg(
            (len(levels) - bit_count(grouping_id())).alias("depth"),
            F.sum("n_users").alias("n_users"),
            F.sum("n_payers").alias("n_payers"),
            sum_money("revenue").alias("revenue"),
        )
        .filter("n_users > 0")
        .withColumn("conversion_rate", safe_divide("n_payers", "n_users"))
        .select("depth", *levels, "n_users", "n_payers", "conversion_rate", "revenue")
    )


def conversion_z_test(
    users: DataFrame, invoices: DataFrame, by: str = "channel"
) -> DataFrame:
    """Run a pooled two-proportion z-test of each group's conversion rate against that of all other users."""
    groups = _aggregate_user_groups(users, invoices, [by])
    pooled_rate = safe_divide("all_payers", "all_users")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (safe_divide(lit(1), "n_users") + safe_divide(lit(1), "n_others"))
    )
    return (
        with_totals(
            groups, groups, all_users=F.sum("n_users"), all_payers=F.sum("n_payers")
        )
        .withColumns(
            {
                "rate": safe_divide("n_payers", "n_users"),
                "n_others": expr("all_users - n_users"),
            }
        )
        .withColumn(
            "rate_others", safe_divide(expr("all_payers - n_payers"), "n_others")
        )
        .withColumn("z_score", safe_divide(expr("rate - rate_others"), sqrt(variance)))
        .withColumn(
            "is_significant", coalesce(F.abs("z_score") > Z_CRITICAL_VALUE, lit(False))
        )
        .select(
            by,
            "n_users",
            "rate",
            "n_others",
            "rate_others",
            "z_score",
            "is_significant",
        )
    )


def rank_regions(users: DataFrame, invoices: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the regions in the ``top_n`` by signups or by payers, with their dense rank on both.

    Region is free text with unbounded cardinality, so only the distinct counts are sorted. There are fewer than
    ``sqrt(2 * n) + 1`` distinct counts for n users: about 45,000 for a billion.
    """
    regions = _aggregate_user_groups(users, invoices, ["region"]).drop("revenue")
    ranks = (
        regions.unpivot([], ["n_users", "n_payers"], "measure", "n")
        .distinct()
        .withColumn(
            "rank", row_number().over(Window.partitionBy("measure").orderBy(desc("n")))
        )
    )

    def get_rank(measure: str) -> Column:
        return F.max(when(col("measure") == measure, col("rank")))

    return (
        regions.select(
            "*",
            expr("stack(2, 'n_users', n_users, 'n_payers', n_payers) as (measure, n)"),
        )
        .join(broadcast(ranks), ["measure", "n"], "left")
        .groupBy(*regions.columns)
        .agg(
            get_rank("n_users").alias("users_rank"),
            get_rank("n_payers").alias("payers_rank"),
        )
        .filter(least("users_rank", "payers_rank") <= top_n)
    )


def channel_roi(users: DataFrame, invoices: DataFrame, spend: DataFrame) -> DataFrame:
    """Compute each channel's ROI and cost per payer from its revenue and advertising spend."""
    channel_spend = spend.select(fill_unknown("channel").alias("channel"), "spend")
    return (
        union_all([_aggregate_user_groups(users, invoices, ["channel"]), channel_spend])
        .groupBy("channel")
        .agg(
            sum_or_zero("n_payers").alias("n_payers"),
            sum_money("revenue").alias("revenue"),
            F.sum("spend").cast(MONEY_TOTAL_TYPE).alias("spend"),
        )
        .withColumns(
            {
                "roi": safe_divide(expr("revenue - spend"), "spend"),
                "cost_per_payer": safe_divide("spend", "n_payers"),
            }
        )
    )


def channel_payback(
    users: DataFrame, invoices: DataFrame, spend: DataFrame, as_of: date
) -> DataFrame:
    """Compute each channel's monthly revenue, spend and running ``balance`` from its first month through ``as_of``.

    Undated amounts go in an opening row with a null month, so the final balance equals revenue minus spend in
    :func:`channel_roi`, excluding amounts dated after ``as_of``. The balance turns positive once the channel has
    recovered its cost.
    """

    def is_within_cutoff(date_col: str) -> Column:
        return isnull(date_col) | (col(date_col) <= as_of)

    user_revenue = (
        invoices.filter((col("revenue") != 0) & is_within_cutoff("invoice_date"))
        .groupBy("user_id", month_start("invoice_date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(users.select("user_id", "channel"), "user_id")
    )
    channel_spend = spend.filter(
        (col("spend") != 0) & is_within_cutoff("spend_date")
    ).select(
        fill_unknown("channel").alias("channel"),
        month_start("spend_date").alias("month"),
        "spend",
    )
    channel_window = Window.partitionBy("channel").orderBy(asc_nulls_first("month"))
    balance = F.sum(expr("revenue - spend")).over(channel_window).cast(MONEY_TOTAL_TYPE)
    gap_end = coalesce(add_months(lead("month").over(channel_window), -1), lit(as_of))
    amount_cols = (
        when(col("step") == 0, col(name)).otherwise(0).alias(name)
        for name in ("revenue", "spend")
    )
    return (
        union_all([user_revenue, channel_spend])
        .groupBy("channel", "month")
        .agg(sum_money("revenue").alias("revenue"), sum_money("spend").alias("spend"))
        .withColumns(
            {
                "balance": balance,
                "n_quiet": fill_zero(calendar_months_between("month", gap_end)),
            }
        )
        .withColumn("step", explode_range(col("n_quiet")))
        .select(
            "channel",
            add_months("month", col("step")).alias("month"),
            *amount_cols,
            "balance",
        )
    )


def signup_funnel(
    users: DataFrame, activity: DataFrame, subscriptions: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Count users who opened the app, then subscribed, then paid, with the median days to pay, per signup month.

    Each step uses its earliest date on or after the previous step. Steps are pre-aggregated into day bitmasks
    per user and month, so the window functions process one row per month regardless of a user's event volume.
    The median is exact; its aggregation state is one counter per distinct number of days.
    """
    steps = {
        "opened": (activity.filter(col("event_name") == APP_OPEN), "activity_date"),
        "subscribed": (subscriptions, "start_date"),
        "paid": (invoices.filter("revenue > 0"), "invoice_date"),
    }
    step_dfs = [
        df.select(
            "user_id",
            month_start(date_col).alias("month"),
            day_to_bitmask(date_col).alias(step),
        )
        for step, (df, date_col) in steps.items()
    ]
    funnel = (
        union_all(
            [
                users.selectExpr("user_id", "cohort_month as month", "signup_date"),
                *step_dfs,
            ]
        )
        .filter("user_id is not null")
        .groupBy("user_id", "month")
        .agg(
            F.max("signup_date").alias("signup_date"),
            *(bit_or(step).alias(step) for step in steps),
        )
    )

    user_window = Window.partitionBy("user_id")
    funnel = funnel.withColumn("signed_up", F.max("signup_date").over(user_window))
    for previous_step, step in pairwise(["signed_up", *steps]):
        funnel = funnel.withColumn(
            step,
            F.min(first_day_on_or_after(step, "month", previous_step)).over(
                user_window
            ),
        )
    return (
        funnel.filter("signup_date is not null")
        .groupBy(month_start("signed_up").alias("cohort_month"))
        .agg(
            *(count(step).alias(f"n_{step}") for step in ("signed_up", *steps)),
            median(datediff("paid", "signed_up")).alias("median_days_to_pay"),
        )
    )


def last_touch_revenue(sessions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Sum revenue per month and channel, attributing each payment to the user's latest visit on or before it.

    This is an as-of join: both sides are reduced to one row per user and day and unioned, then the channel is
    forward-filled in date order.
    """
    valid_sessions = sessions.dropna(subset=["user_id", "session_date"])
    touches = keep_first(
        valid_sessions, ["user_id", "session_date"], [desc_nulls_last("session_id")]
    ).select(
        "user_id",
        col("session_date").alias("day"),
        fill_unknown("utm_source").alias("touched"),
    )
    payments = (
        invoices.filter("revenue != 0")
        .groupBy("user_id", col("invoice_date").alias("day"))
        .agg(count("*").alias("n_invoices"), F.sum("revenue").alias("revenue"))
    )
    fill_window = (
        Window.partitionBy("user_id")
        .orderBy("day", asc_nulls_first("n_invoices"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_all([touches, payments])
        .withColumn(
            "channel", fill_unknown(last("touched", ignorenulls=True).over(fill_window))
        )
        .filter("n_invoices is not null")
        .groupBy(month_start("day").alias("month"), "channel")
        .agg(
            F.sum("n_invoices").alias("n_invoices"),
            sum_money("revenue").alias("revenue"),
        )
    )
