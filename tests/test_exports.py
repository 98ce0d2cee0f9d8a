"""Tests that loading and merging exports incrementally matches a full rebuild. All exported rows are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from subtally.concurrency import TableProcessingError
from subtally.layers.marts import MART_LAYER
from subtally.layers.staging import STAGING_LAYER
from subtally.plans import incremental, queries, table_load
from subtally.plans.csv_load import load_exports
from subtally.sources.batch_store import BatchStore
from subtally.sources.schemas import RAW_LAYER, USERS
from subtally.sources.stores import FolderStore
from tests.support import assert_rows_equal, create_raw_table, settings

NOW = datetime(2025, 3, 1)
AS_OF = date(2025, 2, 28)

FIRST_EXPORT = {
    "users": [(1, "2025-01-10", "North")],
    "plans": [(1, "Basic", "10")],
    "subscriptions": [(1, 1, 1, "2025-01-15", None, "active")],
    "invoices": [
        (9, 2, None, None, None, "5", True),
        (1, 1, None, None, "2025-01-15", "10", False),
    ],
    "events": [(1, "2025-01-17", "app_open")] * 2,
}
SECOND_EXPORT = {
    "users": [(1, "2025-02-01", "South"), (2, "2025-02-02", "East")],
    "subscriptions": [
        (1, 1, 1, "2025-01-15", "2025-02-15", "churned"),
        (2, 2, 1, "2025-02-03", None, "active"),
    ],
    "invoices": [(1, 1, None, None, "2025-01-15", "10", True)],
    "events": [(1, "2025-01-17", "app_open"), (2, "2025-01-20", "app_open")],
}


@pytest.fixture
def export(spark, tmp_path_factory):
    """Return a function that writes the six source tables, without ingest metadata, to a new directory."""

    def write_export(rows, prefix=""):
        export_dir = tmp_path_factory.mktemp("export")
        for table in RAW_LAYER.values():
            source_table = create_raw_table(
                table, rows.get(table.export_name, ())
            ).select(table.fields)
            pq.write_table(
                source_table, export_dir / f"{prefix}{table.export_name}.parquet"
            )
        return FolderStore(spark, str(export_dir))

    return write_export


def test_catch_up_merges_appended_exports_and_rejects_overwritten_raw_table(
    spark, tmp_path, export
):
    raw_store = FolderStore(spark, str(tmp_path / "raw"))
    invoice_store, activity_store = (
        BatchStore(spark, str(tmp_path / name)) for name in ("invoices", "activity")
    )
    for rows in (FIRST_EXPORT, SECOND_EXPORT):
        table_load.load_tables(export(rows), raw_store, NOW, append=True)
        incremental.catch_up(
            invoice_store, raw_store.read("raw_invoices"), incremental.merge_invoices
        )
        incremental.catch_up(
            activity_store, raw_store.read("raw_events"), incremental.merge_activity
        )
    assert_rows_equal(
        invoice_store.read(incremental.INVOICES_TABLE).select("invoice_id", "is_paid"),
        [(1, True), (9, True)],
    )

    table_load.load_tables(export(FIRST_EXPORT), raw_store, datetime(2025, 4, 1))
    with pytest.raises(ValueError, match="changed or removed"):
        incremental.catch_up(
            activity_store, raw_store.read("raw_events"), incremental.merge_activity
        )
    assert_rows_equal(
        activity_store.read(incremental.ACTIVITY_TABLE).select("user_id", "n_events"),
        [(1, 3), (2, 1)],
    )


def test_ingest_order_follows_file_name_and_row_position_regardless_of_file_size(
    spark, tmp_path
):
    for name, ids in (
        ("a 1", range(3)),
        ("b", range(3, 5000)),
        ("c", range(5000, 5100)),
    ):
        pq.write_table(
            pa.table({"user_id": ids, "file": ids}),
            tmp_path / f"{name}.parquet",
            row_group_size=500,
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        rows = table_load.add_ingest_metadata(
            USERS, spark.read.parquet(str(tmp_path)), NOW
        ).collect()
    assert [row[1:] for row in sorted(rows)] == [(n, n, NOW) for n in range(5100)]


def test_load_tables_returns_profile_of_loaded_columns(spark, export):
    profile_df = queries.load_tables(spark, export(FIRST_EXPORT, "app_").location).drop(
        "column_no"
    )
    assert profile_df.count() == sum(len(table.schema) for table in RAW_LAYER.values())
    assert_rows_equal(
        profile_df.filter(
            "column_name in ('amount', 'invoice_date', 'session_id', 'event_name')"
        ),
        [
            ("raw_invoices", "amount", "string", 2, 0, 2, Decimal(15)),
            ("raw_invoices", "invoice_date", "string", 2, 1, 1, None),
            ("raw_sessions", "session_id", "bigint", 0, 0, 0, None),
            ("raw_events", "event_name", "string", 2, 0, 1, None),
        ],
    )


def test_load_tables_preserves_source_types_values_and_order(spark, data_dir, tmp_path):
    queries.load_tables(
        spark, str(data_dir / "sf0.001"), FolderStore(spark, str(tmp_path))
    )
    for name, table in RAW_LAYER.items():
        source = pq.read_table(
            data_dir / "sf0.001" / f"app_{table.export_name}.parquet"
        )
        loaded = pq.read_table(tmp_path / f"{name}.parquet").sort_by(
            table.load_columns[0]
        )
        assert loaded.column_names == table.schema.names and loaded.select(
            source.column_names
        ).equals(source)


def test_csv_columns_are_mapped_by_each_file_header(spark, tmp_path, caplog):
    def load_events(**options):
        load_exports(
            {"raw_events": f"{tmp_path}/*.csv"},
            raw_store,
            NOW,
            by_header=True,
            **options,
        )

    raw_store = FolderStore(spark, str(tmp_path / "raw"))
    (tmp_path / "a.csv").write_text(
        "user_id,event_date\n1,2025-01-05\n2,2025-01-05,one too many"
    )
    (tmp_path / "b.csv").write_text(
        '\ufeffApp.Version,Event_Name,"event_date",user_id\n1.2,open,junk,3'
    )
    load_events()
    expected = [(1, "2025-01-05", None, None), (3, "junk", "open", "1.2")]
    assert raw_store.read("raw_events").columns[:4] == [
        "user_id",
        "event_date",
        "event_name",
        "App.Version",
    ]
    assert_rows_equal(
        raw_store.read("raw_events_rejected").select("line_no", "problem"),
        [(3, "wrong number of fields")],
    )
    assert "1 files of raw_events have no event_name" in caplog.text
    load_events(append=True)

    (tmp_path / "c.csv").write_text("event_name\nopen")
    (tmp_path / "d.csv").write_text("user_id,event_date,user_id")
    with pytest.raises(
        TableProcessingError,
        match="c.csv lacks user_id, event_date; .*d.csv has an unusable column name",
    ):
        load_events()
    assert_rows_equal(
        raw_store.read("raw_events").drop("loaded_at", "source_file"), expected * 2
    )
