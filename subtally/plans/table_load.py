"""Load the application's source tables into the raw layer."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    struct,
)

from subtally.concurrency import for_each_table
from subtally.functions.columns import named
from subtally.functions.dates import timestamp_ntz_literal
from subtally.operators.joins import broadcast_if_small
from subtally.sources.files import source_file_column, input_files
from subtally.sources.schemas import INGEST_SEQ, LOADED_AT, RAW_LAYER, RawTable
from subtally.sources.stores import TableStore

_MAX_BROADCAST_FILES = 200_000
_ROW_NUMBER_BITS = 32


def load_tables(
    source: TableStore,
    target: TableStore,
    loaded_at: datetime,
    prefix: str = "",
    append: bool = False,
) -> dict[str, DataFrame]:
    """Copy ``<prefix>users`` and the other five tables from ``source`` to the raw tables of ``target``.

    The raw tables are overwritten unless ``append`` is set. Nothing is written unless all six source tables are
    readable and have the required columns. Returns the loaded rows by table name.
    """
    tables = read_export(source, prefix)

    def load_table(name: str) -> DataFrame:
        return store_raw(
            target,
            name,
            add_ingest_metadata(RAW_LAYER[name], tables[name], loaded_at),
            append,
        )

    return for_each_table(target.spark, tables, load_table, "write")


def read_export(source: TableStore, prefix: str = "") -> dict[str, DataFrame]:
    """Read the application's six tables, keyed by raw table name.

    Raises a single error listing every table that is unreadable or missing columns.
    """

    def read_table(name: str) -> DataFrame:
        return RAW_LAYER[name].check(
            source.read(prefix + RAW_LAYER[name].export_name), with_load_columns=False
        )

    return for_each_table(source.spark, RAW_LAYER, read_table, "read")


def add_ingest_metadata(
    table: RawTable, df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Prepend ``ingest_seq`` (if ``table`` defines it) and append ``loaded_at``, unless ``df`` already has them.

    Parquet rows are numbered by file name and then by row index within the file; other sources in read order.
    """
    columns = [named(name) for name in df.columns]
    if LOADED_AT not in df.columns:
        columns.append(timestamp_ntz_literal(loaded_at).alias(LOADED_AT))
    if INGEST_SEQ in df.columns or INGEST_SEQ not in table.load_columns:
        return df.select(*columns)
    files_df = input_files(df)
    if files_df is None or "row_index" not in df.select("_metadata.*").columns:
        return df.select(monotonically_increasing_id().alias(INGEST_SEQ), *columns)
    seq_offset = shiftleft(
        row_number().over(Window.orderBy("file")).cast("long") - 1, _ROW_NUMBER_BITS
    )
    return (
        df.select(
            source_file_column().alias("file"),
            "_metadata.row_index",
            struct(*columns).alias("row"),
        )
        .join(
            broadcast_if_small(
                files_df.select("file", seq_offset.alias("first")), _MAX_BROADCAST_FILES
            ),
            "file",
        )
        .select(expr("first + row_index").alias(INGEST_SEQ), "row.*")
    )


def offset_ingest_seq(existing_df: DataFrame, df: DataFrame) -> DataFrame:
    """Offset ``ingest_seq`` in ``df``, if present, past the maximum value in ``existing_df``."""
    if INGEST_SEQ not in df.columns:
        return df
    return df.withColumn(
        INGEST_SEQ,
        col(INGEST_SEQ) + (existing_df.agg(F.max(INGEST_SEQ) + 1).first()[0] or 0),
    )


def store_raw(target: TableStore, name: str, df: DataFrame, append: bool) -> DataFrame:
    """Overwrite the table ``name`` with ``df``, or append to it if ``append`` is set. Returns the written rows.

    Appended data may omit columns of the table, but must not add columns or change their types.
    """
    if not (append and target.exists(name)):
        return target.write(name, df)
    existing_df = target.read(name)
    if incompatible_columns := sorted(set(df.dtypes) - set(existing_df.dtypes)):
        raise ValueError(
            f"{name} has no column {', '.join(map(' '.join, incompatible_columns))} to append to"
        )
    df = offset_ingest_seq(existing_df, df)
    target.append(name, existing_df.limit(0).unionByName(df, allowMissingColumns=True))
    return df
