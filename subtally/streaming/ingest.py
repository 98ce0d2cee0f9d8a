"""Streaming ingestion into the staging layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, to_date
from pyspark.sql.streaming import DataStreamWriter

from subtally.functions.cleaning import MISSING_LABEL
from subtally.layers import staging
from subtally.operators.reshape import sum_by
from subtally.plans.incremental import stage_batch
from subtally.sources import csv, schemas
from subtally.sources.batch_store import BatchStore, Update
from subtally.streaming.runner import build_store_writer

INVOICES_TABLE = "stg_invoices"
REJECTED_LINES_TABLE = "rejected_lines"
EVENTS_TABLE = "stg_events"
ARRIVALS_TABLE = "event_arrivals"

# Data quality counts per load date, defined as SQL predicates on staged events.
_ARRIVAL_COUNTS = {
    "n_rows": "true",
    "n_null_user": "user_id is null",
    "n_bad_date": "event_date is null",
    "n_unknown_name": f"event_name = '{MISSING_LABEL}'",
    "n_late": "datediff(loaded_at, event_date) > 1",
}


def stage_csv_invoices(lines: DataFrame, store: BatchStore) -> DataStreamWriter:
    """Append cleaned rows from invoice CSV files to staging and quarantine malformed lines.

    ``lines`` comes from :func:`subtally.sources.csv.watch_lines`.
    """

    def process_batch(update: Update, batch_df: DataFrame) -> None:
        parsed = csv.parse_lines(csv.number_lines(batch_df), schemas.INVOICES)
        accepted = csv.accepted_lines(parsed).select(*schemas.INVOICES.fields)
        update.append(
            INVOICES_TABLE, staging.INVOICES.stage(accepted, update.date_formats)
        )
        update.append(REJECTED_LINES_TABLE, csv.rejected_lines(parsed))

    return build_store_writer(lines, store, process_batch)


def stage_events(raw_events: DataFrame, store: BatchStore) -> DataStreamWriter:
    """Clean and append all events to staging, and count invalid and late events per load date."""
    return build_store_writer(
        raw_events,
        store,
        lambda update, batch_df: _append_staged_events(
            update, stage_batch(update, staging.EVENTS, batch_df)
        ),
    )


def restage_events(update: Update, undated_events: DataFrame) -> None:
    """Restage undated events in the :func:`stage_events` store. Used as the merge callback for ``incremental.backfill``."""
    update.drop(ARRIVALS_TABLE)
    dated_events = update.drop(EVENTS_TABLE).filter("event_date is not null")
    _append_staged_events(
        update,
        dated_events.unionByName(stage_batch(update, staging.EVENTS, undated_events)),
    )


def _append_staged_events(update: Update, events: DataFrame) -> None:
    arrival_counts = (
        update.append(EVENTS_TABLE, events)
        .groupBy(to_date("loaded_at").alias("load_date"))
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in _ARRIVAL_COUNTS.items()
            )
        )
    )
    update.merge(ARRIVALS_TABLE, arrival_counts, lambda df: sum_by(df, "load_date"))
