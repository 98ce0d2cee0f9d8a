"""Recurring job that ingests an export into a warehouse and refreshes all its layers.

The warehouse is a :class:`~subtally.sources.batch_store.BatchStore`, so an export is committed atomically across all
tables. Only the export's own rows are staged and aggregated into the activity mart, which is by far the largest.
The other marts are rebuilt from the stored staging layer, since a late-arriving parent can change any of their rows.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64

from subtally.concurrency import for_each_table
from subtally.functions.dates import timestamp_ntz_literal
from subtally.layers import staging
from subtally.layers.marts import BUILD_ORDER
from subtally.layers.warehouse import DEFAULT_AS_OF, Warehouse
from subtally.metrics.report import kpi_report
from subtally.operators.reshape import union_labelled
from subtally.plans import incremental, table_load
from subtally.sources.batch_store import BatchStore, Update
from subtally.sources.schemas import INGEST_SEQ, LOADED_AT, PLANS, RAW_LAYER
from subtally.sources.stores import TableStore

EXPORTS_TABLE = "applied_exports"
REPORT_TABLE = "kpi_report"

_STAGING_BY_SOURCE = {
    table.source.name: table for table in staging.STAGING_LAYER.values()
}


def apply_export(
    export: TableStore,
    target: BatchStore,
    loaded_at: datetime,
    as_of: date = DEFAULT_AS_OF,
    export_id: str | None = None,
    is_full: bool = False,
) -> bool:
    """Append the six tables of ``export`` to the raw layer in ``target``, and update staging, marts and the report.

    Idempotent: reapplying an export is a no-op and returns False. Exports are identified by ``export_id``, falling
    back to a content checksum. A full export overwrites all stored data. If interrupted, retry with the same export.
    """
    tables = table_load.read_export(export)
    export_id = export_id or f"{'full' if is_full else 'delta'} {_fingerprint(tables)}"
    log_entry_df = (
        target.spark.range(0, 1, 1, 1)
        .select(lit(export_id), timestamp_ntz_literal(loaded_at))
        .toDF("export_id", LOADED_AT)
    )
    if (
        not target.snapshot()
        .stored(EXPORTS_TABLE, like=log_entry_df)
        .filter(col("export_id") == export_id)
        .isEmpty()
    ):
        return False

    def apply_changes(update: Update) -> None:
        for name in update.tables.keys() - {EXPORTS_TABLE} if is_full else ():
            update.drop(name)
        update.append(EXPORTS_TABLE, log_entry_df)
        for_each_table(
            target.spark,
            tables,
            lambda name: _ingest_table(update, name, tables[name], loaded_at),
            "load",
        )
        _publish(update, Warehouse(export, as_of, update.date_formats))

    target.apply_next(apply_changes)
    return True


def _fingerprint(tables: Mapping[str, DataFrame]) -> str:
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
    checksums_df = union_labelled(
        {name: df.agg(checksum.alias("checksum")) for name, df in tables.items()}
    )
    return " ".join(str(row.checksum) for row in sorted(checksums_df.collect()))


def _ingest_table(
    update: Update, name: str, df: DataFrame, loaded_at: datetime
) -> None:
    """Append one exported table to its raw table, and stage only the new rows."""
    df = table_load.add_ingest_metadata(RAW_LAYER[name], df, loaded_at)
    next_seq_key = f"{name}.next_{INGEST_SEQ}"
    seq_offset = int(update.settings.get(next_seq_key, 0))
    has_ingest_seq = INGEST_SEQ in df.columns
    raw_df = update.append(
        name,
        (
            df.withColumn(INGEST_SEQ, col(INGEST_SEQ) + seq_offset)
            if has_ingest_seq
            else df
        ),
    )
    if has_ingest_seq:
        update.settings[next_seq_key] = str(
            raw_df.agg(F.max(INGEST_SEQ) + 1).first()[0] or seq_offset
        )

    table = _STAGING_BY_SOURCE.get(name)
    if table is None:
        return
    staged_df = table.stage(raw_df, update.date_formats)
    if table.unique_key:
        incremental.add_by_id(update, table.name, staged_df, table.unique_key, "first")
    elif table is staging.EVENTS:
        incremental.add_activity(update, update.append(table.name, staged_df))
    else:
        update.append(table.name, staged_df)


def _publish(update: Update, warehouse: Warehouse) -> None:
    def rebuild_mart(name: str) -> DataFrame:
        update.replace(name, warehouse.table(name))
        return update.read(name)

    reused_tables = (PLANS.name, *staging.STAGING_LAYER, incremental.ACTIVITY_TABLE)
    warehouse = warehouse.using({name: update.read(name) for name in reused_tables})
    for names in BUILD_ORDER:
        warehouse = warehouse.using(
            for_each_table(
                update.spark, set(names) - set(reused_tables), rebuild_mart, "write"
            )
        )
    update.replace(REPORT_TABLE, kpi_report(warehouse))
