"""Resumable full refresh, from the raw tables to the published report.

Progress is checkpointed to a table in the target, so it works for file, catalog and database targets alike. A stage
is recorded only after all its tables are written and counted, and every run first clears the entries of the
stages it is about to rerun, so a partially written table is never treated as complete.
"""

import json
import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from subtally.layers.marts import MART_LAYER
from subtally.layers.staging import STAGING_LAYER
from subtally.layers.warehouse import Warehouse
from subtally.operators.reshape import union_labelled
from subtally.plans import publish
from subtally.sources.stores import TableStore

log = logging.getLogger(__name__)

PROGRESS_TABLE = "refresh_progress"

_PROGRESS_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "layer": pa.string(),
        "n_rows": pa.int64(),
        "settings": pa.string(),
    }
)
_READ_ERRORS = (PySparkException, Py4JJavaError)


class Stage(NamedTuple):
    """One step of the refresh and the tables that it publishes."""

    layer: str
    tables: tuple[str, ...]
    publish: Callable[[Warehouse, TableStore], dict[str, DataFrame]]


STAGES = {
    "staging": Stage("staging", tuple(STAGING_LAYER), publish.publish_staging),
    "marts": Stage("mart", MART_LAYER, publish.publish_marts),
    "links": Stage("report", ("check_relationships",), publish.publish_link_check),
    "report": Stage("report", ("kpi_report",), publish.publish_report),
}


def refresh(
    warehouse: Warehouse,
    target: TableStore,
    resume: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Run :data:`STAGES` in order and return ``table_name``, ``layer`` and ``n_rows`` for each published table.

    Each stage reads the output of earlier stages. A fresh run rebuilds everything. With ``resume``, stages completed
    by the previous run are skipped if its settings match. ``stop_after`` names the last stage to run.
    """
    stage_names = list(STAGES)
    selected_stages = (
        stage_names
        if stop_after is None
        else stage_names[: stage_names.index(stop_after) + 1]
    )
    warehouse = warehouse.using(warehouse.raw_layer())
    settings = json.dumps(
        [
            warehouse.source.location,
            warehouse.as_of.isoformat(),
            *warehouse.date_formats,
        ]
    )
    recorded_counts = _recorded_counts(target, settings) if resume else {}

    counts: dict[str, int] = {}
    for name, stage in STAGES.items():
        tables = _read_completed_tables(stage, target, recorded_counts)
        if tables is None:
            break
        log.info("stage %s is finished already", name)
        warehouse = warehouse.using(tables)
        counts |= {table: recorded_counts[table] for table in tables}

    progress_df = _record_progress(target, counts, settings)
    for name in selected_stages:
        if not counts.keys() >= set(STAGES[name].tables):
            log.info("running stage %s", name)
            tables = STAGES[name].publish(warehouse, target)
            warehouse = warehouse.using(tables)
            counts |= _row_counts(tables)
            progress_df = _record_progress(target, counts, settings)
    return progress_df


def _recorded_counts(target: TableStore, settings: str) -> dict[str, int]:
    try:
        progress_rows = target.read(PROGRESS_TABLE).collect()
    except _READ_ERRORS:
        log.warning(
            "%s holds no readable progress; starting from the beginning",
            target.location,
        )
        return {}
    return {
        row.table_name: row.n_rows for row in progress_rows if row.settings == settings
    }


def _read_completed_tables(
    stage: Stage, target: TableStore, recorded_counts: Mapping[str, int]
) -> dict[str, DataFrame] | None:
    """Return the stage's tables if all are recorded, readable and match their recorded row counts, otherwise None."""
    if not recorded_counts.keys() >= set(stage.tables):
        return None
    try:
        tables = {name: target.read(name) for name in stage.tables}
        return (
            tables if _row_counts(tables).items() <= recorded_counts.items() else None
        )
    except _READ_ERRORS:
        return None


def _row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    return dict(
        union_labelled(
            {name: df.agg(count("*")) for name, df in tables.items()}
        ).collect()
    )


def _record_progress(
    target: TableStore, counts: Mapping[str, int], settings: str
) -> DataFrame:
    rows = [
        {
            "table_name": name,
            "layer": stage.layer,
            "n_rows": counts[name],
            "settings": settings,
        }
        for stage in STAGES.values()
        for name in stage.tables
        if name in counts
    ]
    progress_df = target.spark.createDataFrame(
        pa.Table.from_pylist(rows, _PROGRESS_SCHEMA)
    )
    return target.write(PROGRESS_TABLE, progress_df.coalesce(1)).drop("settings")
