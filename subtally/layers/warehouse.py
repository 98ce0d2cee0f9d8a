"""A single interface to the tables in the raw, staging and mart layers."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from subtally.concurrency import for_each_table
from subtally.functions.dates import calendar_day
from subtally.layers import marts, staging
from subtally.operators.joins import has_at_most
from subtally.sources.raw import read_raw_layer, read_raw_table
from subtally.sources.schemas import PLANS, RAW_LAYER
from subtally.sources.stores import FolderStore, TableStore

# The default reporting date is fixed, rather than the current date, so that reruns are reproducible.
DEFAULT_AS_OF = date(2025, 9, 30)

_MAX_BROADCAST_PLANS = 10_000


def _stored_table_property(
    table_name: str,
) -> Callable[[Callable[["Warehouse"], DataFrame]], cached_property]:
    """Create a cached property that returns the stored table if present, falling back to the decorated method."""

    def decorator(build_table: Callable[["Warehouse"], DataFrame]) -> cached_property:
        @wraps(build_table)
        def getter(self: "Warehouse") -> DataFrame:
            return (
                self.stored[table_name].drop(marts.ACTIVITY_PARTITION)
                if table_name in self.stored
                else build_table(self)
            )

        return cached_property(getter)

    return decorator


@dataclass(frozen=True)
class Warehouse:
    """The raw, staging and mart tables as lazy DataFrames.

    Tables in ``stored`` are used directly; all others are derived from their upstream layer, back to the raw
    tables in ``source``. This lets the same metric code run on published marts or directly on raw data.
    """

    source: TableStore
    as_of: date = DEFAULT_AS_OF
    date_formats: Sequence[str] = ()
    stored: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def using(self, tables: Mapping[str, DataFrame]) -> "Warehouse":
        """Return a warehouse that uses the supplied ``tables`` instead of deriving them."""
        return replace(self, stored={**self.stored, **self._raw, **tables})

    def published_in(self, store: TableStore, names: Iterable[str]) -> "Warehouse":
        """Return a warehouse that reads the named tables from ``store``."""
        return self.using(for_each_table(self.spark, names, store.read, "read"))

    def raw_layer(
        self, names: Iterable[str] = tuple(RAW_LAYER)
    ) -> dict[str, DataFrame]:
        """Return raw tables by name. Raise a single error listing all that are unreadable or missing columns."""
        names = list(names)
        self._raw.update(
            read_raw_layer(
                self.source, [name for name in names if name not in self._raw]
            )
        )
        return {name: self._raw[name] for name in names}

    def table(self, name: str) -> DataFrame:
        """Return the named table from any layer."""
        if name in staging.STAGING_LAYER or name in marts.MART_LAYER:
            return getattr(self, name)
        if name not in self._raw:
            self._raw[name] = read_raw_table(self.source, name)
        return self._raw[name]

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the named tables from any layer."""
        return {name: self.table(name) for name in names}

    def create_views(self, names: Iterable[str]) -> None:
        """Register each named table as a temporary view with the same name."""
        for name, df in self.tables(names).items():
            self.stored.get(name, df).createOrReplaceTempView(name)

    @cached_property
    def _raw(self) -> dict[str, DataFrame]:
        return {name: df for name, df in self.stored.items() if name.startswith("raw_")}

    def _stage(self, table: staging.StagedTable) -> DataFrame:
        return table.stage(self.table(table.source.name), self.date_formats)

    @_stored_table_property("stg_users")
    def stg_users(self) -> DataFrame:
        return self._stage(staging.USERS)

    @_stored_table_property("stg_sessions")
    def stg_sessions(self) -> DataFrame:
        return self._stage(staging.SESSIONS)

    @_stored_table_property("stg_subscriptions")
    def stg_subscriptions(self) -> DataFrame:
        return self._stage(staging.SUBSCRIPTIONS)

    @_stored_table_property("stg_invoices")
    def stg_invoices(self) -> DataFrame:
        return self._stage(staging.INVOICES)

    @_stored_table_property("stg_events")
    def stg_events(self) -> DataFrame:
        return self._stage(staging.EVENTS)

    @_stored_table_property("dim_users")
    def signups(self) -> DataFrame:
        """``dim_users``, possibly without the traffic source."""
        return marts.signups(self.stg_users)

    @_stored_table_property("dim_users")
    def dim_users(self) -> DataFrame:
        return marts.dim_users(
            self.signups, marts.get_first_touch_sessions(self.visits)
        )

    @_stored_table_property("dim_plans")
    def dim_plans(self) -> DataFrame:
        return marts.dim_plans(self.table(PLANS.name))

    @cached_property
    def _price_list(self) -> DataFrame:
        """``dim_plans`` for joins. Facts share few plan keys, so broadcast it when small to avoid a skewed shuffle."""
        plans_df = (
            self.stored["dim_plans"]
            if "dim_plans" in self.stored
            else self.table(PLANS.name)
        )
        return (
            broadcast(self.dim_plans)
            if has_at_most(plans_df, _MAX_BROADCAST_PLANS)
            else self.dim_plans
        )

    @_stored_table_property("dim_date")
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.signups, self.as_of)

    @_stored_table_property("fact_sessions")
    def visits(self) -> DataFrame:
        """``fact_sessions``, possibly without user attributes."""
        return marts.visits(self.stg_sessions)

    @_stored_table_property("fact_sessions")
    def fact_sessions(self) -> DataFrame:
        return marts.fact_sessions(self.visits, self.signups)

    @_stored_table_property("fact_subscriptions")
    def current_subscriptions(self) -> DataFrame:
        """``fact_subscriptions``, possibly without plan details and the effective end date."""
        return marts.current_subscriptions(self.stg_subscriptions)

    @_stored_table_property("fact_subscriptions")
    def priced_subscriptions(self) -> DataFrame:
        """``fact_subscriptions``, possibly without the effective end date."""
        return marts.join_plans(self.current_subscriptions, self._price_list)

    @_stored_table_property("fact_subscriptions")
    def subscription_spans(self) -> DataFrame:
        """``fact_subscriptions``, possibly without plan details."""
        return marts.subscription_spans(
            self.current_subscriptions, self.current_invoices
        )

    @_stored_table_property("fact_subscriptions")
    def fact_subscriptions(self) -> DataFrame:
        return marts.fact_subscriptions(self.subscription_spans, self._price_list)

    @_stored_table_property("fact_invoices")
    def current_invoices(self) -> DataFrame:
        """``fact_invoices``, possibly without the user and plan columns."""
        return marts.current_invoices(self.stg_invoices)

    @_stored_table_property("fact_invoices")
    def user_invoices(self) -> DataFrame:
        """``fact_invoices``, possibly without the plan name."""
        return marts.user_invoices(self.current_invoices, self.current_subscriptions)

    @_stored_table_property("fact_invoices")
    def fact_invoices(self) -> DataFrame:
        return marts.fact_invoices(self.user_invoices, self._price_list)

    @_stored_table_property("fact_user_activity")
    def activity(self) -> DataFrame:
        """``fact_user_activity``, possibly with multiple rows per user, day and event name."""
        return self.dated_events

    def activity_between(self, start_date: date, end_date: date) -> DataFrame:
        """Filter :attr:`activity` to an inclusive date range, pruning the month partitions of a published mart."""
        df = (
            self.stored["fact_user_activity"]
            if "fact_user_activity" in self.stored
            else self.activity
        )
        month_start, start, end = map(
            calendar_day, (start_date.replace(day=1), start_date, end_date)
        )
        if marts.ACTIVITY_PARTITION in df.columns:
            df = df.filter(
                col(marts.ACTIVITY_PARTITION).between(month_start, end)
            ).drop(marts.ACTIVITY_PARTITION)
        return df.filter(col("activity_date").between(start, end))

    @_stored_table_property("active_months")
    def active_months(self) -> DataFrame:
        """``marts.active_months`` through the reporting date."""
        return marts.active_months(self.activity_between(date.min, self.as_of))

    @cached_property
    def dated_events(self) -> DataFrame:
        """One row for each event that has a user and a date."""
        if "stg_events" in self.stored:
            return marts.dated_events(self.stg_events)
        return marts.dated_events(
            staging.EVENTS.stage(
                self.table("raw_events"), self.date_formats, days_only=True
            )
        )

    @_stored_table_property("fact_user_activity")
    def fact_user_activity(self) -> DataFrame:
        return marts.fact_user_activity(self.activity)

    @_stored_table_property("user_summary")
    def user_summary(self) -> DataFrame:
        return marts.user_summary(
            self.signups, self.visits, self.activity, self.user_invoices
        )


Source = str | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Return ``source`` if it is a warehouse; otherwise open one over the raw Parquet tables in that folder."""
    return (
        source
        if isinstance(source, Warehouse)
        else Warehouse(FolderStore(spark, str(source)))
    )
