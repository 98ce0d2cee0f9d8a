"""Incrementally update revenue totals from a stream of invoice updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from subtally.functions.columns import fill_unknown
from subtally.functions.dates import month_start
from subtally.functions.numbers import MONEY_TOTAL_TYPE
from subtally.layers import marts, staging
from subtally.operators.joins import lookup, filter_by_batch_keys
from subtally.operators.reshape import sum_by
from subtally.plans.incremental import add_by_id, id_bucket
from subtally.sources.batch_store import BatchStore, Update, get_partition_labels
from subtally.sources.schemas import INGEST_SEQ
from subtally.streaming.runner import build_store_writer

COUNTED_INVOICES_TABLE = "counted_invoices"
REVENUE_TABLE = "revenue_by_plan"


def track_revenue_by_plan(
    raw_invoices: DataFrame, subscriptions: DataFrame, store: BatchStore
) -> DataStreamWriter:
    """Maintain invoice counts, paid counts and revenue per month and plan as invoices are paid and corrected.

    ``subscriptions`` is a static, preferably published, table with one ``plan_name`` per ``subscription_id``. Each
    invoice's contribution is stored so that a newer version can retract it, even if the month or plan has
    changed. Each batch filters both the subscriptions and the stored contributions to its own keys.
    """
    plans = subscriptions.select("subscription_id", "plan_name")

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        contributions = lookup(
            batch_df,
            filter_by_batch_keys(plans, batch_df, "subscription_id"),
            "subscription_id",
        ).select(
            "invoice_id",
            INGEST_SEQ,
            month_start("invoice_date").alias("month"),
            fill_unknown("plan_name").alias("plan_name"),
            "is_paid",
            marts.invoice_revenue().alias("revenue"),
        )
        incoming = add_by_id(
            update, COUNTED_INVOICES_TABLE, contributions, "invoice_id", "last"
        )
        buckets = get_partition_labels(
            incoming, id_bucket(update, incoming, "invoice_id")
        )
        stored = store.snapshot().unresolved(COUNTED_INVOICES_TABLE, incoming, buckets)
        existing = filter_by_batch_keys(stored, incoming, "invoice_id")
        previous, current = (
            marts.get_latest_records(df, "invoice_id")
            for df in (existing, existing.unionByName(incoming))
        )
        update.merge(
            REVENUE_TABLE,
            _revenue_deltas(current, 1).unionByName(_revenue_deltas(previous, -1)),
            lambda df: sum_by(df, "month", "plan_name").filter("n_invoices > 0"),
        )

    invoice_updates = staging.INVOICES.stage(raw_invoices, store.date_formats).filter(
        "invoice_id is not null"
    )
    return build_store_writer(
        invoice_updates.drop("period_start", "period_end"), store, process_batch
    )


def _revenue_deltas(contributions: DataFrame, sign: int) -> DataFrame:
    """Return deltas that add invoice ``contributions`` to the totals (``sign`` 1) or retract them (``sign`` -1)."""
    return contributions.select(
        "month",
        "plan_name",
        lit(sign).cast("long").alias("n_invoices"),
        when(col("is_paid"), sign).otherwise(0).cast("long").alias("n_paid"),
        (col("revenue") * sign).cast(MONEY_TOTAL_TYPE).alias("revenue"),
    )
