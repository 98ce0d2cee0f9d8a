"""Build dimension and fact tables from the staging layer.

Parent tables are deduplicated on the join key to prevent fan-out, and left joins preserve orphaned facts.
The intermediate tables (:func:`signups`, :func:`subscription_spans`, :func:`user_invoices`,
:func:`dated_events`) are marts without their final join or aggregation. Metrics computed directly from raw
tables use them to skip unnecessary work.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    last_day,
    lit,
    sequence,
    to_date,
    when,
)

from subtally.functions.cleaning import MISSING_LABEL, coerce_numeric
from subtally.functions.columns import with_pushdown_barrier, fill_unknown
from subtally.functions.dates import as_date, month_start, explode_range, week_start
from subtally.functions.daysets import day_to_bitmask
from subtally.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    fill_zero,
    sum_or_zero,
)
from subtally.operators.dedup import keep_first
from subtally.operators.joins import lookup
from subtally.sources.schemas import INGEST_SEQ

MART_LAYER = (
    "dim_users",
    "dim_plans",
    "dim_date",
    "fact_sessions",
    "fact_subscriptions",
    "fact_invoices",
    "fact_user_activity",
)

# The second group reads the first group's persisted output, so users and invoices are deduplicated only once.
BUILD_ORDER = (
    ("dim_users", "dim_plans", "fact_invoices", "fact_user_activity"),
    ("dim_date", "fact_sessions", "fact_subscriptions"),
)

# Partition column for the activity mart: the first day of each row's month.
ACTIVITY_PARTITION = "activity_month"

# Normalized staging values for the cancelled subscription status and the main product events.
CHURNED = "CHURNED"
APP_OPEN = "APP_OPEN"
FEATURE_A = "FEATURE_A"
FEATURE_B = "FEATURE_B"

_UTM_COLUMNS = ("utm_source", "utm_medium", "utm_campaign")


def get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record by ``ingest_seq`` for each non-null ``key``, such as a subscription or invoice id."""
    return keep_first(df.filter(isnotnull(key)), [key], [desc(INGEST_SEQ)])


def with_end_date(stg_subscriptions: DataFrame) -> DataFrame:
    """Add a null ``end_date`` column if it is missing from the subscriptions export."""
    if "end_date" in stg_subscriptions.columns:
        return stg_subscriptions
    return stg_subscriptions.withColumn("end_date", lit(None).cast("timestamp_ntz"))


def signups(stg_users: DataFrame) -> DataFrame:
    """Return one row per user with signup date, cohort month and region."""
    return stg_users.filter("user_id is not null").select(
        "user_id",
        as_date("signup_date"),
        month_start("signup_date").alias("cohort_month"),
        fill_unknown("region").alias("region"),
    )


def visits(stg_sessions: DataFrame) -> DataFrame:
    """Return one row per session with its date and traffic source."""
    return stg_sessions.select(
        "session_id", "user_id", as_date("session_date"), *_UTM_COLUMNS
    )


def get_first_touch_sessions(sessions: DataFrame) -> DataFrame:
    """Return each user's earliest session with a non-null date. Break ties by lowest session id, nulls last."""
    valid_sessions = sessions.dropna(subset=["user_id", "session_date"])
    first_sessions = keep_first(
        valid_sessions, ["user_id"], ["session_date", asc_nulls_last("session_id")]
    )
    return first_sessions.select("user_id", "session_id", "session_date", *_UTM_COLUMNS)


def dim_users(users: DataFrame, first_touch_sessions: DataFrame) -> DataFrame:
    """Enrich :func:`signups` with each user's first-touch channel, medium and campaign."""
    return users.join(first_touch_sessions, "user_id", "left").select(
        *users.columns,
        fill_unknown("utm_source").alias("channel"),
        fill_unknown("utm_medium").alias("medium"),
        fill_unknown("utm_campaign").alias("campaign"),
    )


def dim_plans(raw_plans: DataFrame) -> DataFrame:
    """Deduplicate plans, keeping the first ingested record, and cast the monthly price to decimal."""
    deduplicated = keep_first(
        raw_plans.filter("plan_id is not null"), ["plan_id"], [INGEST_SEQ]
    )
    return deduplicated.select(
        "plan_id",
        "plan_name",
        coerce_numeric(col("monthly_price")).alias("monthly_price"),
    )


def dim_date(users: DataFrame, as_of: date) -> DataFrame:
    """Build the date dimension, with one row per day from the earliest signup through ``as_of``."""
    return (
        users.agg(F.min("signup_date").alias("first_day"))
        .select(
            "first_day",
            explode_range(datediff(lit(as_of), "first_day")).alias("offset"),
        )
        .select(date_add("first_day", "offset").alias("day"))
        .select(
            "day",
            week_start("day").alias("week_start"),
            month_start("day").alias("month_start"),
            last_day("day").alias("month_end"),
        )
    )


def fact_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich :func:`visits` with the user's region and days since signup."""
    return lookup(sessions, users, "user_id").select(
        *sessions.columns,
        fill_unknown("region").alias("region"),
        datediff("session_date", "signup_date").alias("days_since_signup"),
    )


def current_subscriptions(stg_subscriptions: DataFrame) -> DataFrame:
    """Return the latest record for each subscription."""
    return get_latest_records(
        with_end_date(stg_subscriptions), "subscription_id"
    ).select(
        "subscription_id",
        "user_id",
        "plan_id",
        as_date("start_date"),
        as_date("end_date"),
        "status",
    )


def invoice_revenue() -> Column:
    """Return a staged invoice's revenue: its amount if paid (negative for refunds), otherwise 0."""
    return fill_zero(when(col("is_paid"), col("amount")))


def current_invoices(stg_invoices: DataFrame) -> DataFrame:
    """Return the latest record for each invoice, with its revenue."""
    return get_latest_records(stg_invoices, "invoice_id").select(
        "invoice_id",
        "subscription_id",
        as_date("period_start"),
        as_date("period_end"),
        as_date("invoice_date"),
        "amount",
        "is_paid",
        invoice_revenue().alias("revenue"),
    )


def subscription_spans(subscriptions: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``effective_end`` to current subscriptions: the first day without service, or null if ongoing.

    A churned subscription with no end date falls back to the end of its last billing period, then to its start date.
    """
    missing_end = subscriptions.filter(
        (col("status") == CHURNED) & isnull("end_date")
    ).select("subscription_id")
    matched_invoices = lookup(invoices, missing_end, "subscription_id", how="semi")
    last_billed = matched_invoices.groupBy("subscription_id").agg(
        F.max("period_end").alias("billed_until")
    )
    inferred_end = when(
        col("status") == CHURNED, coalesce("billed_until", "start_date")
    )
    return subscriptions.join(last_billed, "subscription_id", "left").select(
        *subscriptions.columns,
        coalesce("end_date", inferred_end).alias("effective_end"),
    )


def join_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Left join ``plans`` on ``plan_id`` to add ``plan_name`` (``unknown`` if missing) and ``monthly_price``."""
    return lookup(df, plans, "plan_id").withColumn(
        "plan_name", fill_unknown("plan_name")
    )


def fact_subscriptions(spans: DataFrame, plans: DataFrame) -> DataFrame:
    """Enrich :func:`subscription_spans` with the plan name and list price."""
    return join_plans(spans, plans).select(
        "subscription_id",
        "user_id",
        "plan_id",
        "plan_name",
        "monthly_price",
        "start_date",
        "end_date",
        "status",
        "effective_end",
    )


def user_invoices(invoices: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Enrich current invoices with their subscription's ``user_id`` and ``plan_id``.

    Uses a shuffle join because subscriptions grow with the business and a broadcast would collect them on the driver.
    """
    subscription_keys = subscriptions.select("subscription_id", "user_id", "plan_id")
    return lookup(invoices, subscription_keys, "subscription_id", may_broadcast=False)


def fact_invoices(invoices: DataFrame, plans: DataFrame) -> DataFrame:
    """Enrich :func:`user_invoices` with the plan name."""
    return join_plans(invoices, plans).select(
        "invoice_id",
        "subscription_id",
        "user_id",
        "plan_id",
        "plan_name",
        "period_start",
        "period_end",
        "invoice_date",
        "amount",
        "is_paid",
        "revenue",
    )


def dated_events(stg_events: DataFrame) -> DataFrame:
    """Return unaggregated events with a non-null user and date, in the activity mart's schema."""
    event_name = (
        col("event_name") if "event_name" in stg_events.columns else lit(MISSING_LABEL)
    )
    return stg_events.select(
        "user_id",
        with_pushdown_barrier(to_date("event_date")).alias("activity_date"),
        event_name.alias("event_name"),
        lit(1).cast("long").alias("n_events"),
    ).filter("user_id is not null and activity_date is not null")


def fact_user_activity(activity: DataFrame) -> DataFrame:
    """Count events per user, date and event name."""
    return activity.groupBy("user_id", "activity_date", "event_name").agg(
        F.sum("n_events").alias("n_events")
    )


def active_months(activity: DataFrame) -> DataFrame:
    """Aggregate activity per user and ``month`` into a ``days`` bitmask, first and last active dates, and event count.

    Most activity metrics build on this table; see :mod:`subtally.functions.daysets`.
    """
    return activity.groupBy("user_id", month_start("activity_date").alias("month")).agg(
        bit_or(day_to_bitmask("activity_date")).alias("days"),
        F.min("activity_date").alias("first_active"),
        F.max("activity_date").alias("last_active"),
        F.sum("n_events").alias("n_events"),
    )


def explode_active_days(monthly_activity: DataFrame) -> DataFrame:
    """Explode :func:`active_months` into one row per active day, adding an ``activity_date`` column."""
    return (
        monthly_activity.withColumn("_bit", explode(sequence(lit(0), lit(30))))
        .filter("getbit(days, _bit) = 1")
        .withColumn("activity_date", date_add("month", "_bit"))
        .drop("_bit")
    )


def count_events_by_name(event_name: str) -> Column:
    """Return an aggregate expression over activity rows that counts events matching ``event_name``."""
    return sum_or_zero(when(col("event_name") == event_name, col("n_events")))


def aggregate_user_payments(invoices: DataFrame) -> DataFrame:
    """Compute net ``revenue``, a payer flag (any payment above zero) and first payment date per invoiced user."""
    is_payment = col("revenue") > 0
    return (
        invoices.filter("user_id is not null")
        .groupBy("user_id")
        .agg(
            sum_money("revenue").alias("revenue"),
            bool_or(is_payment).alias("is_payer"),
            F.min(when(is_payment, col("invoice_date"))).alias("first_paid_date"),
        )
    )


def user_summary(
    users: DataFrame, sessions: DataFrame, activity: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Summarize sessions, activity and payments in one row per user. Each source is aggregated before the join."""
    session_counts = sessions.groupBy("user_id").agg(count("*").alias("n_sessions"))
    activity_totals = (
        active_months(activity)
        .groupBy("user_id")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.sum(bit_count("days")).alias("active_days"),
            F.max("last_active").alias("last_active"),
        )
    )
    return (
        users.join(session_counts, "user_id", "left")
        .join(activity_totals, "user_id", "left")
        .join(aggregate_user_payments(invoices), "user_id", "left")
        .select(
            "user_id",
            "signup_date",
            *(
                fill_zero(name).alias(name)
                for name in ("n_sessions", "n_events", "active_days")
            ),
            "last_active",
            fill_zero("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
            "first_paid_date",
            datediff("first_paid_date", "signup_date").alias("days_to_pay"),
        )
    )
