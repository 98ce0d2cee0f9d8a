"""User retention metrics. Users who signed up too recently for a metric are excluded from its denominator."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lag,
    least,
    lit,
    sequence,
    when,
)

from subtally.functions.dates import (
    last_month_end,
    month_start,
    calendar_months_between,
    explode_range,
)
from subtally.functions.daysets import first_day_on_or_after, has_day, day_to_bitmask
from subtally.functions.numbers import fill_zero, safe_divide
from subtally.layers.marts import explode_active_days, active_months
from subtally.operators.dedup import keep_first
from subtally.operators.joins import lookup, with_totals
from subtally.operators.reshape import explode_records
from subtally.sources.scratch import materialize

FIRST_WEEK_DAYS = 7


def retention_outcomes(
    users: DataFrame, monthly_activity: DataFrame, as_of: date, days: Sequence[int]
) -> DataFrame:
    """Return one row per user and offset in ``days``, adding ``day_n`` and ``is_retained``.

    ``is_retained`` indicates whether the user was active exactly ``day_n`` days after signup. It is null if the
    signup date is missing or that day is after ``as_of``. ``monthly_activity`` comes from ``marts.active_months``.
    """
    is_active = coalesce(has_day("days", "due"), lit(False))
    return (
        users.select("*", explode(lit(list(days))).alias("day_n"))
        .withColumn("due", date_add("signup_date", "day_n"))
        .withColumn("month", month_start("due"))
        .join(
            monthly_activity.select("user_id", "month", "days"),
            ["user_id", "month"],
            "left",
        )
        .select(
            *users.columns,
            "day_n",
            when(col("due") <= as_of, is_active).alias("is_retained")
        )
    )


def day_n_retention(
    users: DataFrame,
    activity: DataFrame,
    as_of: date,
    days: Sequence[int] = (7, 30),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the share of users active exactly N days after signup, for each N in ``days``, grouped by ``by``."""
    return retention_from_months(users, active_months(activity), as_of, days, by)


def retention_from_months(
    users: DataFrame,
    monthly_activity: DataFrame,
    as_of: date,
    days: Sequence[int] = (7, 30),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`day_n_retention` from precomputed ``marts.active_months`` output."""

    def build_count_exprs(day_n: int) -> dict[str, object]:
        outcome = when(col("day_n") == day_n, col("is_retained"))
        return {
            "day_n": day_n,
            "n_eligible": count(outcome),
            "n_retained": count_if(outcome),
        }

    return (
        retention_outcomes(users, monthly_activity, as_of, days)
        .groupBy(*by)
        .agg(explode_records(map(build_count_exprs, days)))
        .withColumn("rate", safe_divide("n_retained", "n_eligible"))
    )


def retention_by_plan(
    users: DataFrame,
    activity: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    days: Sequence[int] = (7, 30),
) -> DataFrame:
    """Compute :func:`day_n_retention` for subscribers, grouped by their first plan."""
    started = subscriptions.filter(col("start_date") <= as_of)
    first_plans = keep_first(
        started, ["user_id"], ["start_date", "subscription_id"]
    ).select("user_id", "plan_name")
    return day_n_retention(
        users.join(first_plans, "user_id"), activity, as_of, days, by=["plan_name"]
    )


def cohort_grid(users: DataFrame, as_of: date) -> DataFrame:
    """Return each signup cohort and its size, with one row per month of ``age`` completed by ``as_of``."""
    max_age = calendar_months_between("cohort_month", lit(last_month_end(as_of)))
    return (
        users.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .select("cohort_month", explode_range(max_age).alias("age"), "cohort_size")
    )


def cohort_matrix(users: DataFrame, activity: DataFrame, as_of: date) -> DataFrame:
    """Return the share of each signup cohort that was active at each age in calendar months."""
    active_counts = (
        active_months(activity)
        .join(users, "user_id")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("age"),
        )
        .agg(count("*").alias("n_active"))
    )
    return (
        cohort_grid(users, as_of)
        .join(active_counts, ["cohort_month", "age"], "left")
        .withColumn("n_active", fill_zero("n_active"))
        .withColumn("rate", safe_divide("n_active", "cohort_size"))
    )


def plateau(matrix: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Aggregate the cohort matrix by age and flag the ages after which no rate change exceeds ``tolerance``."""
    later_ages_window = Window.orderBy(desc("age")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Round deltas to nine decimals so floating-point error cannot push one that equals the tolerance above it.
    max_later_delta = F.max(F.round(F.abs("delta"), 9)).over(later_ages_window)
    return (
        matrix.groupBy("age")
        .agg(F.sum("cohort_size").alias("n_users"), F.sum("n_active").alias("n_active"))
        .withColumn("rate", safe_divide("n_active", "n_users"))
        .withColumn("delta", col("rate") - lag("rate").over(Window.orderBy("age")))
        .withColumn("is_plateau", coalesce(max_later_delta <= tolerance, lit(False)))
    )


def feature_lift(
    users: DataFrame, activity: DataFrame, as_of: date, day_n: int = 30
) -> DataFrame:
    """Compare the day-N retention of first-week adopters and non-adopters for each event name.

    The lift measures association, not causation. Non-adopter counts are derived by subtracting from the totals,
    which avoids a cross join of users and event names.
    """
    retention_date = date_add("signup_date", day_n)
    eligible_users = users.filter(retention_date <= as_of).select(
        "user_id", "signup_date"
    )
    usage = activity.groupBy(
        "user_id", "event_name", month_start("activity_date").alias("month")
    ).agg(bit_or(day_to_bitmask("activity_date")).alias("days"))
    used_in_first_week = first_day_on_or_after(
        "days", "month", "signup_date"
    ) < date_add("signup_date", FIRST_WEEK_DAYS)
    is_retained = (col("month") == month_start(retention_date)) & has_day(
        "days", retention_date
    )
    # These flags are used three times; materialize them so the events are scanned only once.
    usage_flags = materialize(
        lookup(usage, eligible_users, "user_id", how="inner")
        .select(
            "user_id",
            "event_name",
            used_in_first_week.alias("is_early"),
            is_retained.alias("is_retained"),
        )
        .filter("is_early or is_retained")
    )
    retained_users = (
        usage_flags.filter("is_retained").select("user_id", "is_retained").distinct()
    )
    adoptions = (
        usage_flags.filter("is_early").select("user_id", "event_name").distinct()
    )
    adopter_counts = (
        lookup(adoptions, retained_users, "user_id")
        .groupBy("event_name")
        .agg(count("*").alias("n_adopters"), count("is_retained").alias("n_retained"))
    )
    return (
        adopter_counts.transform(with_totals, eligible_users, all_users=count("*"))
        .transform(with_totals, retained_users, all_retained=count("*"))
        .withColumn("n_others", expr("all_users - n_adopters"))
        .select(
            "event_name",
            "n_adopters",
            "n_others",
            safe_divide("n_retained", "n_adopters").alias("rate_adopters"),
            safe_divide(expr("all_retained - n_retained"), "n_others").alias(
                "rate_others"
            ),
        )
        .withColumn("lift", expr("rate_adopters - rate_others"))
    )


def daily_retention(
    users: DataFrame, activity: DataFrame, as_of: date, by: str, max_days: int
) -> DataFrame:
    """Return the eligible user count and retention rate per ``by`` group and ``day_n`` from 1 to ``max_days``."""
    users = users.filter(col("signup_date") < as_of).select(
        "user_id",
        by,
        "signup_date",
        least(datediff(lit(as_of), "signup_date"), lit(max_days)).alias("age"),
    )
    eligible_counts = (
        users.groupBy(by, "age")
        .agg(count("*").alias("n_eligible"))
        .select(by, explode(sequence(lit(1), "age")).alias("day_n"), "n_eligible")
        .groupBy(by, "day_n")
        .agg(F.sum("n_eligible").alias("n_eligible"))
    )
    retained_counts = (
        explode_active_days(active_months(activity).join(users, "user_id"))
        .withColumn("day_n", datediff("activity_date", "signup_date"))
        .filter("day_n between 1 and age")
        .groupBy(by, "day_n")
        .agg(count("*").alias("n_retained"))
    )
    return eligible_counts.join(retained_counts, [by, "day_n"], "left").select(
        by,
        "day_n",
        "n_eligible",
        safe_divide(fill_zero("n_retained"), "n_eligible").alias("rate"),
    )
