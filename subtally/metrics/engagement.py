"""Active user and feature usage metrics.

``activity`` has the schema of ``fact_user_activity`` and may contain multiple rows per key. ``calendar`` is
``dim_date``, with one row per day. Its size does not depend on data volume, so it is safe to broadcast or to
sort in a single task.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from subtally.functions.daysets import first_day_on_or_after, day_to_bitmask
from subtally.functions.numbers import fill_zero, sum_or_zero
from subtally.layers.marts import explode_active_days, active_months, fact_user_activity
from subtally.operators.intervals import resolve_overlapping_intervals
from subtally.operators.joins import lookup
from subtally.operators.periods import aggregate_by_period
from subtally.operators.reshape import explode_records

# The calendar column for each period granularity.
PERIODS = {"day": "day", "week": "week_start", "month": "month_start"}

# Trailing window sizes for the rolling reports, in days.
TRAILING_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}

# Placeholder plan name for users with no live subscription.
NO_PLAN = "none"

# A HyperLogLog sketch of 2 ** 14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def active_users(user_months: DataFrame, calendar: DataFrame, period: str) -> DataFrame:
    """Count exact distinct users per calendar ``day``, ``week`` or ``month``, with 0 for periods without activity.

    ``user_months`` is ``marts.active_months``; its day bitmasks are intersected with each period's bitmask.
    """
    periods = calendar.groupBy(
        col(PERIODS[period]).alias("period"), col("month_start").alias("month")
    ).agg(bit_or(day_to_bitmask("day")).alias("period_days"))
    active = (
        user_months.join(broadcast(periods), "month")
        .filter("days & period_days != 0")
        .select("period", "user_id")
    )
    # Only weeks need a distinct count: a week can span two months and so match the same user twice.
    count_fn = count_distinct if period == "week" else count
    return aggregate_by_period(
        active, periods.select("period"), n_users=count_fn("user_id")
    )


def rolling_active_users(
    activity: DataFrame,
    calendar: DataFrame,
    windows: Mapping[str, int] = TRAILING_WINDOWS,
) -> DataFrame:
    """Count exact distinct users in each trailing window for every calendar day.

    For a window of w days, each active day starts an interval that ends at the user's next active day or after
    w days, whichever comes first. Adding 1 at each interval's start and -1 at its end turns the distinct count
    into a running sum, whose cost does not depend on w.
    """
    next_first_active = lead("first_active").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    next_active = coalesce(
        first_day_on_or_after("days", "month", date_add("activity_date", 1)),
        "in_later_month",
    )
    length = least(datediff(next_active, "activity_date"), lit(max(windows.values())))
    intervals = (
        explode_active_days(
            active_months(activity).withColumn("in_later_month", next_first_active)
        )
        .groupBy(col("activity_date").alias("day"), length.alias("length"))
        .agg(count("*").alias("n_users"))
    )
    deltas = intervals.select(
        explode_records(
            {"day": day, "window": name, "change": sign * col("n_users")}
            for name, n_days in windows.items()
            for day, sign in (
                (col("day"), 1),
                (date_add("day", least("length", lit(n_days))), -1),
            )
        )
    )

    def running_total(name: str) -> Column:
        return F.sum(sum_or_zero(when(col("window") == name, col("change")))).over(
            Window.orderBy("day")
        )

    return aggregate_by_period(
        deltas,
        calendar.select("day"),
        **{name: running_total(name) for name in windows},
    )


def daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Build one mergeable, bounded-size HyperLogLog ``sketch`` of active users per ``day``."""
    return activity.groupBy(col("activity_date").alias("day")).agg(
        hll_sketch_agg(xxhash64("user_id"), _HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_active_users(
    sketches: DataFrame,
    calendar: DataFrame,
    windows: Mapping[str, int] = TRAILING_WINDOWS,
) -> DataFrame:
    """Approximate :func:`rolling_active_users` using only the output of :func:`daily_user_sketches`."""
    estimates = (
        sketches.select(
            "*",
            explode(sequence(lit(0), lit(max(windows.values()) - 1))).alias("days_ago"),
        )
        .groupBy(date_add("day", "days_ago").alias("day"))
        .agg(
            *(
                hll_sketch_estimate(
                    hll_union_agg(when(col("days_ago") < n_days, col("sketch")))
                ).alias(name)
                for name, n_days in windows.items()
            )
        )
    )
    return calendar.join(estimates, "day", "left").select(
        "day", *(fill_zero(name).alias(name) for name in windows)
    )


def growth_accounting(activity: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count each month's new, retained and returned users, and the previous month's users who lapsed."""
    days = calendar.select(col("day").alias("activity_date"))
    previous_active_month = lag("month").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    status = (
        when(previous_active_month.isNull(), "new")
        .when(previous_active_month == add_months("month", -1), "retained")
        .otherwise("returned")
    )
    classified = active_months(activity.join(broadcast(days), "activity_date")).select(
        "month", status.alias("kind")
    )
    return aggregate_by_period(
        classified,
        calendar.selectExpr("month_start as month"),
        n_active=count("kind"),
        **{
            f"n_{name}": count_if(col("kind") == name)
            for name in ("new", "retained", "returned")
        },
    ).withColumn(
        "n_lapsed",
        fill_zero(lag("n_active").over(Window.orderBy("month"))) - col("n_retained"),
    )


def activity_cube(users: DataFrame, activity: DataFrame, as_of: date) -> DataFrame:
    """Build a cube of exact user, user-day and event counts by month, region and channel; null means all values.

    Each user has one region and one channel. After pre-aggregating to one row per user and month, plus an
    all-months row per user, every cell is a plain count. This avoids expanding a distinct aggregate eightfold.
    """
    user_totals = (
        active_months(activity.filter(col("activity_date") <= as_of))
        .select(
            "user_id",
            explode(array("month", lit(None))).alias("month"),
            "days",
            "n_events",
        )
        .groupBy("user_id", "month")
        .agg(
            F.sum(bit_count("days")).alias("n_user_days"),
            F.sum("n_events").alias("n_events"),
        )
    )
    grouping_sets = [
        ["month", "region", "channel"],
        ["month", "region"],
        ["month", "channel"],
        ["month"],
    ]
    return (
        user_totals.join(users, "user_id")
        .groupingSets(grouping_sets, "month", "region", "channel")
        .agg(
            count("*").alias("n_users"),
            *(F.sum(name).alias(name) for name in ("n_user_days", "n_events")),
        )
    )


def feature_usage_by_plan(activity: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count events and distinct users by event name and the user's plan on the event date.

    When subscriptions overlap, the latest start date takes precedence, then the highest id. They are first
    resolved into non-overlapping intervals, so each event matches at most one. Events are aggregated per day and
    a user has at most one interval per day, so the number of days bounds the work for even the most active user.
    """
    priority = struct("start_date", "subscription_id", "plan_name")
    plans = resolve_overlapping_intervals(
        subscriptions, "user_id", "start_date", "effective_end", priority
    )
    plans = plans.filter("winner is not null").select(
        "user_id", "from_day", "until_day", "winner.plan_name"
    )
    is_in_interval = expr(
        "from_day <= activity_date and (until_day is null or activity_date < until_day)"
    )
    return (
        lookup(fact_user_activity(activity), plans, "user_id", condition=is_in_interval)
        .groupBy(coalesce("plan_name", lit(NO_PLAN)).alias("plan_name"), "event_name")
        .agg(
            F.sum("n_events").alias("n_events"),
            count_distinct("user_id").alias("n_users"),
        )
    )
