"""Update stored tables incrementally by merging new raw rows instead of rebuilding.

Each merge takes an :class:`~subtally.sources.batch_store.Update` and one batch of raw rows, and writes only that
batch's delta. Merges are independent of arrival order, so the result matches a full rebuild regardless of batch
boundaries.

Batches can be passed in individually (:func:`merge_through`), discovered in an append-only raw table
(:func:`catch_up`), or streamed as their files arrive (:func:`subtally.streaming.runner.build_store_writer`).
"""

import math
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from subtally.functions.dates import timestamp_ntz_literal, month_start
from subtally.layers import marts, staging
from subtally.operators.joins import lookup
from subtally.sources.batch_store import BatchStore, MergeRule, Update
from subtally.sources.files import source_file_column, input_files
from subtally.sources.schemas import INGEST_SEQ, LOADED_AT
from subtally.sources.scratch import materialize, scratch_folder

SESSIONS_TABLE = "stg_sessions"
INVOICES_TABLE = "current_invoices"
UNIDENTIFIED_INVOICES_TABLE = "invoices_without_id"
ACTIVITY_TABLE = "fact_user_activity"
UNDATED_TABLE = "undated_rows"
DELIVERIES_TABLE = "merged_deliveries"

# Tables keyed by id are partitioned into buckets, with ranges of consecutive ids assigned round-robin. The defaults
# suit a billion ids; raise them so that their product exceeds the expected id count. A store pins its initial values.
ID_BUCKETS_SETTING = "spark.subtally.idBuckets"
DEFAULT_ID_BUCKETS = "256"
IDS_PER_RUN_SETTING = "spark.subtally.idsPerRun"
DEFAULT_IDS_PER_RUN = "4000000"

# Maximum number of output folders per split level. Each folder costs one scan of the input.
_FOLDERS_PER_ROUND = 4

Merge = Callable[[Update, DataFrame], object]


class Batch(NamedTuple):
    """A folder of raw rows and the inclusive upper bound of its load time range."""

    folder: str
    loaded_through: datetime


def id_bucket(update: Update, df: DataFrame, key: str) -> Column:
    """Return the partition expression for a table keyed by id.

    Ids are mostly sequential, so bucketing by range confines a batch to a few buckets, whereas hashing would spread
    it over all of them. Non-integer ids are hashed, which still gives a bounded number of evenly sized buckets.
    """
    n_buckets = int(update.pinned_setting(ID_BUCKETS_SETTING, DEFAULT_ID_BUCKETS))
    ids_per_run = int(update.pinned_setting(IDS_PER_RUN_SETTING, DEFAULT_IDS_PER_RUN))
    is_integer_key = isinstance(df.schema[key].dataType, IntegralType)
    return pmod(
        expr(f"{key} div {ids_per_run}") if is_integer_key else xxhash64(key), n_buckets
    )


def add_by_id(
    update: Update, name: str, df: DataFrame, key: str, keep: str
) -> DataFrame:
    """Upsert ``df``, keeping the ``first`` or ``last`` exported row per ``key``. Returns only this batch's rows."""
    return update.add(name, df, MergeRule([key], keep), id_bucket(update, df, key))


def add_activity(update: Update, stg_events: DataFrame) -> None:
    """Aggregate staged events into the activity mart, which is partitioned by month."""
    rule = MergeRule(["user_id", "activity_date", "event_name"], "sum")
    update.add(
        ACTIVITY_TABLE,
        marts.dated_events(stg_events),
        rule,
        month_start("activity_date"),
    )


def stage_batch(
    update: Update,
    table: staging.StagedTable,
    raw_df: DataFrame,
    days_only: bool = False,
) -> DataFrame:
    """Stage ``raw_df`` using the store's date formats.

    Rows with a missing or unparseable date are also saved in raw form for :func:`backfill`.
    """
    coercions = table.coercions(raw_df, update.date_formats, days_only=True)
    update.append(
        UNDATED_TABLE,
        raw_df.filter(reduce(or_, (coercions[name].isNull() for name in table.dates))),
    )
    return table.stage(raw_df, update.date_formats, days_only)


def merge_sessions(update: Update, raw_sessions: DataFrame) -> None:
    """Stage a batch of sessions. A late-arriving row replaces the stored one only if it was exported earlier."""
    add_by_id(
        update,
        SESSIONS_TABLE,
        stage_batch(update, staging.SESSIONS, raw_sessions),
        "session_id",
        "first",
    )


def merge_invoices(update: Update, raw_invoices: DataFrame) -> None:
    """Upsert a batch of invoices, quarantining rows with a null id.

    A late-arriving older version never overwrites a newer one.
    """
    staged_df = stage_batch(update, staging.INVOICES, raw_invoices)
    update.add(
        UNIDENTIFIED_INVOICES_TABLE,
        staged_df.filter("invoice_id is null"),
        MergeRule([INGEST_SEQ], "first"),
    )
    add_by_id(
        update,
        INVOICES_TABLE,
        staged_df.filter("invoice_id is not null"),
        "invoice_id",
        "last",
    )


def merge_activity(update: Update, raw_events: DataFrame) -> None:
    """Merge a batch of events into the activity mart. Late-arriving events update the month they occurred in."""
    add_activity(
        update, stage_batch(update, staging.EVENTS, raw_events, days_only=True)
    )


def backfill(store: BatchStore, merge: Merge) -> bool:
    """Backfill a store using the date formats that were added since it was populated.

    Only undated rows are reprocessed, and merge progress is preserved. Returns False if there was nothing to do.
    """

    def reprocess_undated_rows(update: Update) -> None:
        if UNDATED_TABLE not in update.tables:
            raise ValueError(
                f"{store.root} keeps no undated rows; fill a new store with the new formats"
            )
        merge(update, update.drop(UNDATED_TABLE))

    return store.adopt_date_formats(reprocess_undated_rows)


def merge_through(
    store: BatchStore,
    raw_df: DataFrame,
    merge: Merge,
    loaded_through: datetime = datetime.max,
) -> bool:
    """Merge the unprocessed rows of ``raw_df`` loaded at or before ``loaded_through`` as a single batch.

    ``raw_df`` is usually just the latest delivery. Replaying it is a no-op and returns False.
    """
    backlog = _PendingDeliveries(store, raw_df, is_whole_table=False)
    if not backlog.has_work(loaded_through):
        return False
    backlog.commit(
        backlog.rows().filter(col(LOADED_AT) <= timestamp_ntz_literal(loaded_through)),
        merge,
        loaded_through,
    )
    return True


def catch_up(
    store: BatchStore, raw_df: DataFrame, merge: Merge, n_batches: int = 1
) -> None:
    """Merge all unprocessed rows of a full raw table, split into ``n_batches`` load time ranges.

    Only new files are read, regardless of load time. Each batch is committed separately, so rerunning an interrupted
    call resumes where it left off. Raises if the table was overwritten, as its rows would be double-counted.
    """
    backlog = _PendingDeliveries(store, raw_df, is_whole_table=True)
    if not backlog.has_work(datetime.max):
        return
    if n_batches == 1:
        backlog.commit(backlog.rows(), merge, datetime.max)
        return
    *earlier_batches, last_batch = split_by_load_time(backlog.rows(), n_batches)
    for batch in (*earlier_batches, last_batch._replace(loaded_through=datetime.max)):
        backlog.commit(
            store.spark.read.schema(raw_df.schema).parquet(batch.folder),
            merge,
            batch.loaded_through,
        )


def split_by_load_time(raw_df: DataFrame, n_batches: int) -> list[Batch]:
    """Write ``raw_df`` to scratch folders for ``n_batches`` equal, consecutive ranges of ``loaded_at``.

    Rows stream through a filter into their folder, whereas a partitioned write would buffer and sort each task's whole
    input. Spark cannot push ``timestamp_ntz`` predicates down to Parquet, so many ranges are first written in a few
    groups, which are split recursively. Each row is therefore read only a logarithmic number of times.
    """
    if n_batches < 1:
        raise ValueError(f"rows cannot be split into {n_batches} batches")
    min_ts, max_ts = raw_df.agg(F.min(LOADED_AT), F.max(LOADED_AT)).first()
    if max_ts is None:
        # Empty batches at datetime.min initialize the tables of a new store and are a no-op for an existing one.
        min_ts = max_ts = datetime.min
    upper_bounds = [
        max_ts - (max_ts - min_ts) * remaining / n_batches
        for remaining in reversed(range(n_batches))
    ]
    batch_index = sum(
        (col(LOADED_AT) > timestamp_ntz_literal(bound)).cast("int")
        for bound in upper_bounds
    )

    root = scratch_folder(raw_df.sparkSession, "batches")

    def write_batches(df: DataFrame, indices: range) -> Iterator[Batch]:
        group_size = math.ceil(len(indices) / _FOLDERS_PER_ROUND)
        for group in (
            indices[start : start + group_size]
            for start in range(0, len(indices), group_size)
        ):
            folder = f"{root}/ranges_{group[0]}_to_{group[-1]}"
            df.filter(batch_index.between(group[0], group[-1])).write.parquet(folder)
            if len(group) == 1:
                yield Batch(folder, upper_bounds[group[0]])
            else:
                yield from write_batches(
                    raw_df.sparkSession.read.schema(raw_df.schema).parquet(folder),
                    group,
                )

    return list(write_batches(raw_df, range(n_batches)))


class _PendingDeliveries:
    """Tracks the deliveries of a raw table that a store has not fully merged.

    A delivery is a source file. For tables that are not file-based, it is the set of rows sharing one load time,
    which requires a scan to discover.
    """

    def __init__(self, store: BatchStore, raw_df: DataFrame, is_whole_table: bool):
        self._store, self._raw = store, raw_df
        deliveries_df = input_files(raw_df)
        self._has_files = deliveries_df is not None
        if deliveries_df is None:
            deliveries_df = raw_df.groupBy(col(LOADED_AT).cast("string")).agg(
                count("*").cast("string")
            )
        current_df = deliveries_df.toDF("delivery", "stamp")
        seen_df = store.snapshot().stored(
            DELIVERIES_TABLE,
            like=current_df.withColumn("through", timestamp_ntz_literal(datetime.min)),
        )
        is_changed = expr("seen_stamp is not null and not stamp <=> seen_stamp")
        seen_df = seen_df.withColumnRenamed("stamp", "seen_stamp")
        joined_df = current_df.join(
            seen_df, "delivery", "full" if is_whole_table else "left"
        )
        self._pending = materialize(
            joined_df.filter(
                is_changed
                | ~col("through").eqNullSafe(timestamp_ntz_literal(datetime.max))
            )
        )
        if changed_row := self._pending.filter(is_changed).first():
            raise ValueError(
                f"the delivery {changed_row.delivery} was changed or removed after {store.root} merged it; "
                "load further exports by appending, or merge into a new store"
            )

    def has_work(self, loaded_through: datetime) -> bool:
        """Return whether any delivery is not merged up to ``loaded_through``, or the store is uninitialized."""
        unmerged_df = self._pending.filter(
            isnull("through") | (col("through") < timestamp_ntz_literal(loaded_through))
        )
        return self._store.position is None or not unmerged_df.isEmpty()

    def rows(self) -> DataFrame:
        """Return the rows that have not been merged yet."""
        if self._store.position is None:
            return self._raw
        if not self._has_files:
            pending_df = self._pending.selectExpr(
                f"cast(delivery as timestamp_ntz) as {LOADED_AT}", "through"
            )
            return lookup(
                self._raw,
                pending_df.filter(f"through is null or through < {LOADED_AT}"),
                LOADED_AT,
                how="semi",
            )
        in_pending_file = is_unmerged = lit(False)
        for watermark, files in (
            self._pending.groupBy("through").agg(collect_list("delivery")).collect()
        ):
            in_file_group = source_file_column().isin(files)
            in_pending_file |= in_file_group
            is_unmerged |= (
                in_file_group & (col(LOADED_AT) > timestamp_ntz_literal(watermark))
                if watermark
                else in_file_group
            )
        # The first predicate depends only on the source file, so Spark can prune all other files.
        return self._raw.filter(in_pending_file & is_unmerged)

    def commit(
        self, batch_df: DataFrame, merge: Merge, loaded_through: datetime
    ) -> None:
        """Atomically merge ``batch_df`` and advance the watermark of all pending deliveries to ``loaded_through``."""

        def apply_changes(update: Update) -> None:
            merge(update, batch_df)
            watermarks_df = self._pending.select(
                "delivery",
                "stamp",
                timestamp_ntz_literal(loaded_through).alias("through"),
            )
            update.add(
                DELIVERIES_TABLE, watermarks_df, MergeRule(["delivery", "stamp"], "max")
            )

        self._store.apply_next(apply_changes)
