"""Clean raw tables into the staging layer.

Staging casts dates and amounts and normalises labels. Invalid values never cause a row to be dropped: unparseable
values become null. Column order is preserved, unknown columns pass through, and staging is idempotent.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from subtally.functions.cleaning import (
    coerce_numeric,
    coerce_timestamp,
    normalize_label,
)
from subtally.operators.dedup import keep_first
from subtally.sources import schemas
from subtally.sources.schemas import RawTable, export_order

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagedTable:
    """Cleaning rules that transform a raw table into its staging table."""

    name: str
    source: RawTable
    dates: tuple[str, ...]
    amounts: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    unique_key: str | None = None
    """Deduplication key. Only the first row for each key value is kept."""

    def stage(
        self,
        raw_df: DataFrame,
        date_formats: Sequence[str] = (),
        days_only: bool = False,
    ) -> DataFrame:
        """Validate, deduplicate and clean ``raw_df`` to produce the staging table.

        ``date_formats`` lists datetime patterns to accept in addition to ``yyyy-M-d``. ``days_only`` returns dates
        instead of timestamps, which saves two conversions per row when the result feeds directly into a mart.
        """
        self.source.check(raw_df, with_load_columns=False)
        for name in self.labels:
            if name not in raw_df.columns:
                log.warning(
                    "%s has no %s column; staging it without one",
                    self.source.name,
                    name,
                )
        label_exprs = {
            name: normalize_label(col(name))
            for name in self.labels
            if name in raw_df.columns
        }
        return self.deduplicate(raw_df).withColumns(
            self.coercions(raw_df, date_formats, days_only) | label_exprs
        )

    def deduplicate(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` on the unique key, if the table has one."""
        return (
            keep_first(df, [self.unique_key], export_order(df))
            if self.unique_key
            else df
        )

    def coercions(
        self,
        raw_df: DataFrame,
        date_formats: Sequence[str] = (),
        days_only: bool = False,
    ) -> dict[str, Column]:
        """Return a cast expression for each date and amount column present in ``raw_df``."""
        date_exprs = {
            field.name: coerce_timestamp(
                col(field.name), field.dataType, date_formats, days_only
            )
            for field in raw_df.schema
            if field.name in self.dates
        }
        return date_exprs | {
            name: coerce_numeric(col(name))
            for name in self.amounts
            if name in raw_df.columns
        }


USERS = StagedTable(
    "stg_users", schemas.USERS, dates=("signup_date",), unique_key="user_id"
)
SESSIONS = StagedTable(
    "stg_sessions", schemas.SESSIONS, dates=("session_date",), unique_key="session_id"
)
SUBSCRIPTIONS = StagedTable(
    "stg_subscriptions",
    schemas.SUBSCRIPTIONS,
    dates=("start_date", "end_date"),
    labels=("status",),
)
INVOICES = StagedTable(
    "stg_invoices",
    schemas.INVOICES,
    dates=("period_start", "period_end", "invoice_date"),
    amounts=("amount",),
)
EVENTS = StagedTable(
    "stg_events", schemas.EVENTS, dates=("event_date",), labels=("event_name",)
)

STAGING_LAYER = {
    table.name: table for table in (USERS, SESSIONS, SUBSCRIPTIONS, INVOICES, EVENTS)
}
