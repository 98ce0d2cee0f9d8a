"""Incrementally update engagement and retention metrics from the event stream."""

from collections.abc import Iterable
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from subtally.functions.dates import month_start
from subtally.functions.daysets import has_day, day_to_bitmask
from subtally.functions.numbers import safe_divide
from subtally.layers import marts, staging
from subtally.operators.intervals import merge_intervals
from subtally.operators.joins import filter_by_batch_keys
from subtally.operators.reshape import sum_by, union_all
from subtally.plans.incremental import add_by_id, id_bucket
from subtally.sources.batch_store import (
    BatchStore,
    MergeRule,
    Snapshot,
    Update,
    get_partition_labels,
)
from subtally.sources.schemas import INGEST_SEQ
from subtally.streaming.runner import build_store_writer

ACTIVE_DAYS_TABLE = "active_days"
DAILY_USERS_TABLE = "daily_active_users"
SIGNUPS_TABLE = "signups"
COHORTS_TABLE = "cohort_members"
RETENTION_TABLE = "signup_day_retention"
SPELLS_TABLE = "activity_spells"
SPELL_MONTHS_TABLE = "spell_months"

_ACTIVE_DAYS_MERGE_RULE = MergeRule(["user_id", "month"], "bit_or")

# Maximum gap between active days in the same spell (a period of continuous activity).
SPELL_GAP_DAYS = 7


def track_daily_users(raw_events: DataFrame, store: BatchStore) -> DataStreamWriter:
    """Maintain exact daily active user and event counts, updating past days when events arrive late.

    A user is counted only if the day is not yet set in their monthly activity bitmask, and events are summed
    across users. This avoids holding an entry per user and day in any task.
    """

    def process_batch(update: Update, events: DataFrame) -> None:
        incoming = _upsert_active_days(update, events)
        existing = _read_active_days(store.snapshot(), incoming).withColumnRenamed(
            "days", "known_days"
        )
        merged = _ACTIVE_DAYS_MERGE_RULE.resolve(union_all([incoming, existing]))
        new_days = merged.selectExpr(
            "user_id", "month", "days & ~coalesce(known_days, 0) as days"
        )
        deltas = (
            union_all(
                [
                    marts.explode_active_days(new_days),
                    events.select("activity_date", "n_events"),
                ]
            )
            .groupBy(col("activity_date").alias("day"))
            .agg(count("user_id").alias("n_users"), F.sum("n_events").alias("n_events"))
        )
        update.merge(DAILY_USERS_TABLE, deltas, lambda df: sum_by(df, "day"))

    return build_store_writer(_user_days(raw_events, store), store, process_batch)


def track_retention(
    raw_users: DataFrame, raw_events: DataFrame, store: BatchStore, day_n: int = 7
) -> DataStreamWriter:
    """Maintain each signup date's cohort size and count of users active exactly ``day_n`` days later.

    Either stream may lag the other, and a late row may change a user's signup date, so state is stored for both.
    Each batch looks up only its own users and applies a +1 or -1 delta for each user whose outcome changes.
    """
    users = raw_users.filter("user_id is not null").select(
        INGEST_SEQ, "user_id", "signup_date"
    )
    users = users.withColumns(
        staging.USERS.coercions(users, store.date_formats, days_only=True)
    )
    member_keys = ["user_id", "signup_date"]
    retention_date = date_add("signup_date", day_n)

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        snapshot = store.snapshot()
        incoming = batch_df.filter(isnotnull(INGEST_SEQ)).select(*users.columns)
        incoming = add_by_id(update, SIGNUPS_TABLE, incoming, "user_id", "first")
        buckets = get_partition_labels(incoming, id_bucket(update, incoming, "user_id"))
        existing = filter_by_batch_keys(
            snapshot.unresolved(SIGNUPS_TABLE, incoming, buckets), incoming, "user_id"
        )
        cohort_month = month_start("signup_date")
        member_deltas = update.add(
            COHORTS_TABLE,
            _cohort_deltas(existing, incoming),
            MergeRule(member_keys, "sum"),
            cohort_month,
        )

        new_days = _upsert_active_days(update, batch_df.filter(isnull(INGEST_SEQ)))
        cohort_partitions = _shift_month_partitions(
            get_partition_labels(new_days, col("month")), -day_n
        )
        existing_members = sum_by(
            filter_by_batch_keys(
                snapshot.unresolved(COHORTS_TABLE, member_deltas, cohort_partitions),
                new_days,
                "user_id",
            ),
            *member_keys,
        )
        affected_members = sum_by(
            member_deltas.unionByName(
                existing_members.filter("n > 0").withColumn("n", lit(0))
            ),
            *member_keys,
        )

        lookup_keys = union_all(
            [member_deltas.withColumn("month", month_start(retention_date)), new_days]
        )
        was_active, is_active = (
            coalesce(has_day(mask_col, retention_date), lit(False))
            for mask_col in ("days", "new_days")
        )
        is_retained = (col("n") >= 0) & (was_active | is_active)
        was_retained = (col("n") <= 0) & was_active
        retention_deltas = (
            affected_members.withColumn("month", month_start(retention_date))
            .join(
                _read_active_days(snapshot, lookup_keys),
                _ACTIVE_DAYS_MERGE_RULE.keys,
                "left",
            )
            .join(
                new_days.withColumnRenamed("days", "new_days"),
                _ACTIVE_DAYS_MERGE_RULE.keys,
                "left",
            )
            .select(
                "signup_date", "n", is_retained.cast("long") - was_retained.cast("long")
            )
            .toDF("signup_date", "n_users", "n_retained")
        )
        update.merge(
            RETENTION_TABLE,
            retention_deltas,
            lambda df: sum_by(df, "signup_date").filter("n_users > 0"),
        )

    return build_store_writer(
        union_all([users, _user_days(raw_events, store)]), store, process_batch
    )


def _cohort_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return cohort membership changes per user and signup date: ``n`` is 1 if added and -1 if removed."""
    signed_dfs = (
        staging.USERS.deduplicate(df).select(
            "user_id", "signup_date", lit(sign).cast("long").alias("n")
        )
        for df, sign in ((existing.unionByName(incoming), 1), (existing, -1))
    )
    return sum_by(union_all(signed_dfs), "user_id", "signup_date").filter(
        "n != 0 and signup_date is not null"
    )


def read_retention(store: BatchStore, as_of: date, day_n: int = 7) -> DataFrame:
    """Return retention rates from :func:`track_retention` for cohorts at least ``day_n`` days old on ``as_of``."""
    mature_cohorts = store.read(RETENTION_TABLE).filter(
        col("signup_date") <= as_of - timedelta(days=day_n)
    )
    return mature_cohorts.withColumn("rate", safe_divide("n_retained", "n_users"))


def track_spells(
    raw_events: DataFrame, store: BatchStore, until: date = date.max
) -> DataStreamWriter:
    """Maintain each user's activity spells from events dated on or before ``until``.

    Each event is a one-day interval merged with nearby intervals, so a late event can extend a spell or merge
    two. Spells are partitioned by end month. A small index table holds each partition's date bounds, so
    only partitions within ``SPELL_GAP_DAYS`` of the batch's date ranges are read and rewritten.
    """

    def process_batch(update: Update, events: DataFrame) -> None:
        end_month = month_start("last_day")
        incoming = events.selectExpr(
            "user_id",
            "activity_date as first_day",
            "activity_date as last_day",
            "n_events",
        )
        bounds_df = update.stored(
            SPELL_MONTHS_TABLE, like=_monthly_spell_bounds(incoming)
        )
        batch_bounds, stored_bounds = (
            df.selectExpr("string(month)", "*").collect()
            for df in (_monthly_spell_bounds(incoming), bounds_df)
        )
        affected_months = {
            row[0]
            for row in (*batch_bounds, *stored_bounds)
            if any(_within_spell_gap(row, batch_row) for batch_row in batch_bounds)
        }
        spells = update.stored(
            SPELLS_TABLE, like=incoming, partitions=affected_months
        ).unionByName(incoming)
        update.replace(
            SPELLS_TABLE,
            merge_intervals(spells, "user_id", SPELL_GAP_DAYS, "n_events"),
            end_month,
            affected_months,
        )
        unchanged_bounds = bounds_df.filter(
            ~col("month").cast("string").isin(affected_months)
        )
        update.replace(
            SPELL_MONTHS_TABLE,
            unchanged_bounds.unionByName(
                _monthly_spell_bounds(update.read(SPELLS_TABLE, affected_months))
            ),
        )

    return build_store_writer(
        _user_days(raw_events, store).filter(col("activity_date") <= until),
        store,
        process_batch,
    )


def read_spells(store: BatchStore, as_of: date) -> DataFrame:
    """Read the spells from :func:`track_spells`, setting ``is_over`` where activity after ``as_of`` cannot extend them."""
    return store.read(SPELLS_TABLE).withColumn(
        "is_over", col("last_day") <= as_of - timedelta(days=SPELL_GAP_DAYS)
    )


def _monthly_spell_bounds(spells: DataFrame) -> DataFrame:
    """Return the ``earliest`` and ``latest`` dates of the spells ending in each ``month``."""
    return spells.groupBy(month_start("last_day").alias("month")).agg(
        F.min("first_day").alias("earliest"), F.max("last_day").alias("latest")
    )


def _within_spell_gap(left: Row, right: Row) -> bool:
    return (
        max(left.earliest, right.earliest) - min(left.latest, right.latest)
    ).days <= SPELL_GAP_DAYS


def _shift_month_partitions(months: Iterable[str], n_days: int) -> set[str]:
    """Return the month partition labels covered by shifting every date in ``months`` by ``n_days``."""
    partitions = set()
    for month in (np.datetime64(label, "M") for label in months):
        shifted_days = np.arange(month, month + 1, dtype="datetime64[D]") + n_days
        partitions.update(
            f"{shifted_month}-01"
            for shifted_month in shifted_days.astype("datetime64[M]")
        )
    return partitions


def _user_days(raw_events: DataFrame, store: BatchStore) -> DataFrame:
    """Return dated events, dropping ``event_name`` up front because columns are not pruned inside a micro-batch."""
    return marts.dated_events(
        staging.EVENTS.stage(raw_events, store.date_formats, days_only=True)
    ).drop("event_name")


def _upsert_active_days(update: Update, events: DataFrame) -> DataFrame:
    """Upsert ``events`` into the activity bitmasks per user and month, and return the bitmasks for this batch only."""
    day_masks = events.select(
        "user_id", month_start("activity_date"), day_to_bitmask("activity_date")
    )
    day_masks = day_masks.toDF("user_id", "month", "days")
    return update.add(
        ACTIVE_DAYS_TABLE, day_masks, _ACTIVE_DAYS_MERGE_RULE, col("month")
    )


def _read_active_days(snapshot: Snapshot, wanted: DataFrame) -> DataFrame:
    """Read the activity bitmasks stored by earlier batches for the users and months in ``wanted``."""
    template_df = wanted.select("user_id", "month", "days")
    stored = snapshot.unresolved(
        ACTIVE_DAYS_TABLE, template_df, get_partition_labels(wanted, col("month"))
    )
    return _ACTIVE_DAYS_MERGE_RULE.resolve(
        filter_by_batch_keys(stored, wanted, "user_id")
    )
