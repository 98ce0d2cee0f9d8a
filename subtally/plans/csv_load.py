"""Load a CSV export into the raw layer."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, count_if, isnull, length
from pyspark.sql.types import StringType

from subtally.concurrency import for_each_table
from subtally.functions.columns import named
from subtally.functions.dates import timestamp_ntz_literal
from subtally.functions.numbers import fill_zero, sum_or_zero
from subtally.operators.reshape import union_all, union_labelled
from subtally.plans.table_load import store_raw
from subtally.sources import csv
from subtally.sources.files import SharedPath
from subtally.sources.schemas import EVENTS, INGEST_SEQ, LOADED_AT, RAW_LAYER, RawTable
from subtally.sources.stores import TableStore

log = logging.getLogger(__name__)


def find_exports(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a glob pattern for each raw table that has files in ``folder``.

    ``users.csv``, ``users_0001.csv`` and everything in a ``users`` subdirectory all map to ``raw_users``.
    """
    entries = SharedPath(spark, folder).children()
    stems = {name: table.export_name for name, table in RAW_LAYER.items()}
    globs = {
        name: f"{folder}/{stem}*"
        for name, stem in stems.items()
        if any(e.startswith(stem) for e in entries)
    }
    if not globs:
        raise FileNotFoundError(
            f"{folder} holds no export of {', '.join(stems.values())}"
        )
    return globs


def load_exports(
    exports: Mapping[str, str],
    target: TableStore,
    loaded_at: datetime,
    by_header: bool = False,
    append: bool = False,
) -> DataFrame:
    """Overwrite each raw table in ``exports`` with the CSV files at its path, and return a per-file load report.

    Loaded rows get ``ingest_seq`` (from their position in the export), ``loaded_at`` and ``source_file``.
    Malformed lines go to ``<table>_rejected``. With ``append``, both tables are appended to instead. With
    ``by_header``, columns are resolved from each file's header, and nothing is written unless all headers are valid.

    The report contains ``table_name``, ``source_file``, the loaded and rejected line counts, and two control totals:
    the number of null fields and the number of string characters loaded.
    """

    def read_table(name: str) -> tuple[DataFrame, csv.Layout | None]:
        lines_df = csv.number_lines(csv.read_lines(target.spark, exports[name]))
        layout = csv.layout_by_header(lines_df, RAW_LAYER[name]) if by_header else None
        if layout and name == EVENTS.name:
            if n_files := layout.headers.filter(
                ~array_contains("_header", "event_name")
            ).count():
                log.warning("%d files of %s have no event_name column", n_files, name)
        return lines_df, layout

    def load_table(name: str) -> DataFrame:
        return _load_table(RAW_LAYER[name], *sources[name], target, loaded_at, append)

    sources = for_each_table(target.spark, exports, read_table, "read")
    return union_labelled(for_each_table(target.spark, exports, load_table, "load"))


def _load_table(
    table: RawTable,
    lines_df: DataFrame,
    layout: csv.Layout | None,
    target: TableStore,
    loaded_at: datetime,
    append: bool,
) -> DataFrame:
    parsed_df = csv.parse_lines(lines_df, table, layout)
    fields = (layout or table).fields
    seq_columns = (
        [col("export_no").alias(INGEST_SEQ)] if INGEST_SEQ in table.load_columns else []
    )
    columns = (
        *seq_columns,
        *map(named, fields),
        timestamp_ntz_literal(loaded_at).alias(LOADED_AT),
        "source_file",
    )
    loaded_df = store_raw(
        target, table.name, csv.accepted_lines(parsed_df).select(*columns), append
    )
    rejected_df = store_raw(
        target, f"{table.name}_rejected", csv.rejected_lines(parsed_df), append
    )

    string_columns = [
        name for name, data_type in fields.items() if data_type == StringType()
    ]
    row_stats_df = loaded_df.select(
        "source_file",
        sum(named(name).isNull().cast("int") for name in fields).alias("n_nulls"),
        sum(fill_zero(length(named(name))) for name in string_columns).alias("n_chars"),
    )
    return (
        union_all([row_stats_df, rejected_df.select("source_file", "problem")])
        .groupBy("source_file")
        .agg(
            count_if(isnull("problem")).alias("n_loaded"),
            count("problem").alias("n_rejected"),
            sum_or_zero("n_nulls").alias("n_nulls"),
            sum_or_zero("n_chars").alias("n_chars"),
        )
    )
