"""Helpers for building test tables and comparing results."""

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtally.layers.warehouse import Warehouse, open_warehouse
from subtally.sources.schemas import CHANNEL_SPEND, RAW_LAYER, RawTable
from subtally.sql_definitions import load_statements

STATEMENTS = load_statements()
FIRST_LOAD_TIME = datetime(2025, 1, 1)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the AQE skew thresholds so that small test data triggers skew join handling.
SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class DataSet(NamedTuple):
    """The same raw tables in Spark and in DuckDB."""

    folder: Path
    warehouse: Warehouse
    database: duckdb.DuckDBPyConnection

    @classmethod
    def at(cls, spark: SparkSession, folder: Path) -> "DataSet":
        database = duckdb.connect()
        for file in folder.glob("raw_*.parquet"):
            database.read_parquet(str(file)).create_view(file.stem)
        return cls(folder, open_warehouse(spark, str(folder)), database)

    def expected(self, name: str) -> duckdb.DuckDBPyRelation:
        """Return the DuckDB result of the SQL definition ``name``."""
        return self.database.sql(STATEMENTS[name])


def create_raw_table(table: RawTable, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build a raw table from business fields, defaulting to sequential ``ingest_seq`` and hourly ``loaded_at``."""
    records = [
        {
            "ingest_seq": ingest_seq,
            "loaded_at": FIRST_LOAD_TIME + timedelta(hours=ingest_seq),
        }
        | dict(row if isinstance(row, Mapping) else zip(table.fields, row, strict=True))
        for ingest_seq, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def write_raw_layer(folder: Path, **rows: Iterable[Sequence | Mapping]) -> Path:
    """Write every raw table to ``folder``. Tables not given in ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in (*RAW_LAYER.values(), CHANNEL_SPEND):
        pq.write_table(
            create_raw_table(table, rows.get(table.name, ())),
            folder / f"{table.name}.parquet",
        )
    return folder


def corrupt_parquet_files(folder: Path) -> None:
    """Zero out every Parquet file so that reading it fails, preserving its size and timestamps."""
    for file in folder.rglob("*.parquet"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df``, sorted with nulls last."""
    return _sort_rows(df.collect())


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and all other values exactly."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that ``df`` has the same column names, column types and rows as a SQL result."""
    table = expected.to_arrow_table()
    actual_schema = [(field.name, field.type) for field in to_arrow_schema(df.schema)]
    expected_schema = [(field.name, field.type) for field in table.schema]
    assert (
        actual_schema == expected_schema
    ), f"found columns {actual_schema}, expected {expected_schema}"
    assert_rows_equal(df, (row.values() for row in table.to_pylist()))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session config. On exit, keys are reset to their defaults, not their previous values."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df``, which is the final adaptive plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is filled on exit with the metrics of every task run in the block.

    Metrics are read from an event log written to ``folder``, which must not already exist.
    """
    folder.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), log_uri, conf
    )
    tasks = []
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield tasks
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "tasks").open(encoding="utf-8") as events:
        tasks += [
            event["Task Metrics"]
            for event in map(json.loads, events)
            if "Task Metrics" in event
        ]


def get_peak_copy_memory(tasks: Iterable[dict]) -> int:
    """Return the peak execution memory, in bytes, among :func:`recorded_tasks` that both read input and wrote files."""
    return max(
        task["Peak Execution Memory"]
        for task in tasks
        if task["Input Metrics"]["Records Read"]
        and task["Output Metrics"]["Records Written"]
    )


def _sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
