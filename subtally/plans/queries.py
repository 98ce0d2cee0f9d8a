"""Batch job entry points. Each takes a session and a source, and returns its output or a summary of it.

Without a ``target`` or ``store``, tables are written to a scratch folder, which makes the call a dry run.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from subtally.functions.columns import named
from subtally.layers.staging import STAGING_LAYER
from subtally.layers.warehouse import Source, open_warehouse
from subtally.operators.reshape import union_labelled
from subtally.plans import gate, incremental, table_load
from subtally.plans.refresh import refresh
from subtally.quality.profiling import summarise_columns
from subtally.sources.batch_store import BatchStore
from subtally.sources.scratch import store_or_scratch, scratch_folder
from subtally.sources.stores import TableStore

# A backlog is merged in this many batches, so that an interruption loses only part of the work.
BACKLOG_BATCHES = 3


def load_tables(
    spark: SparkSession,
    source: Source,
    target: TableStore | None = None,
    prefix: str = "app_",
) -> DataFrame:
    """Load the application's six source tables into the raw layer, and profile every column written."""
    now = datetime.now(UTC).replace(tzinfo=None)
    raw_tables = table_load.load_tables(
        open_warehouse(spark, source).source,
        store_or_scratch(spark, target),
        now,
        prefix,
    )
    return union_labelled(
        {name: summarise_columns(df) for name, df in raw_tables.items()}
    )


def gated_publish(
    spark: SparkSession, source: Source, target: TableStore | None = None
) -> DataFrame:
    """Build and validate the marts, and publish them only if every data quality rule passes."""
    return gate.publish_if_valid(
        open_warehouse(spark, source), store_or_scratch(spark, target)
    )


def publish_user_summary(
    spark: SparkSession, source: Source, target: TableStore | None = None
) -> DataFrame:
    """Overwrite the user summary published for analysts, and return the written table."""
    return store_or_scratch(spark, target).write(
        "user_summary", open_warehouse(spark, source).user_summary
    )


def full_refresh(
    spark: SparkSession, source: Source, target: TableStore | None = None
) -> DataFrame:
    """Rebuild every published table in two phases: run through the staging layer, then resume from there."""
    warehouse = open_warehouse(spark, source)
    target = store_or_scratch(spark, target)
    refresh(warehouse, target, stop_after="staging")
    return refresh(warehouse, target, resume=True)


def incremental_stg_sessions(
    spark: SparkSession, source: Source, store: BatchStore | None = None
) -> DataFrame:
    """Incrementally update and return the staged sessions."""
    store = _run_incremental_load(
        spark, source, store, "raw_sessions", incremental.merge_sessions
    )
    return store.read(incremental.SESSIONS_TABLE)


def upsert_invoices(
    spark: SparkSession, source: Source, store: BatchStore | None = None
) -> DataFrame:
    """Incrementally upsert invoices and return the latest version of each."""
    store = _run_incremental_load(
        spark, source, store, "raw_invoices", incremental.merge_invoices
    )
    invoices = store.read(incremental.INVOICES_TABLE)
    return invoices.select(
        "invoice_id",
        *(named(name) for name in invoices.columns if name != "invoice_id")
    )


def incremental_user_activity(
    spark: SparkSession, source: Source, store: BatchStore | None = None
) -> DataFrame:
    """Incrementally update and return the activity mart."""
    store = _run_incremental_load(
        spark, source, store, "raw_events", incremental.merge_activity
    )
    return store.read(incremental.ACTIVITY_TABLE)


def _run_incremental_load(
    spark: SparkSession,
    source: Source,
    store: BatchStore | None,
    raw_table: str,
    merge: incremental.Merge,
) -> BatchStore:
    warehouse = open_warehouse(spark, source)
    store = store or BatchStore(
        spark, scratch_folder(spark, "store"), warehouse.date_formats
    )
    incremental.catch_up(store, warehouse.table(raw_table), merge, BACKLOG_BATCHES)
    return store
