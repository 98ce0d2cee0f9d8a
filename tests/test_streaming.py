"""Test that streaming results match batch results regardless of row order, micro-batch boundaries or restarts."""

import os
import random
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from subtally.sources import csv, inbox, schemas
from subtally.sources.batch_store import BatchStore
from subtally.sources.inbox import watch_table
from subtally.streaming import activity, ingest
from subtally.streaming.runner import run_available_now
from tests.support import assert_rows_equal, corrupt_parquet_files, create_raw_table


class CrashingStore(BatchStore):
    """Store that fails in the second micro-batch, either just before or just after the commit."""

    def __init__(self, spark, root, commits):
        super().__init__(spark, root)
        self.commits = commits

    def apply(self, batch_id, update_fn):
        def update_and_crash(update):
            update_fn(update)
            if batch_id == 1 and not self.commits:
                raise ConnectionError("crash before the commit")

        super().apply(batch_id, update_and_crash)
        if batch_id == 1:
            raise ConnectionError("crash after the commit")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a new raw table file and returns the table's stream."""

    def append_rows(table, *rows):
        folder = tmp_path / table.name
        folder.mkdir(exist_ok=True)
        pq.write_table(
            create_raw_table(table, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )
        return watch_table(spark, table, str(folder))

    return append_rows


def test_late_event_merges_spells_across_month_partitions(spark, tmp_path, deliver):
    store = BatchStore(spark, str(tmp_path / "store"))
    on_time_days = [
        "2024-06-01",
        "2025-01-28",
        "2025-02-10",
        "2025-02-17",
        "2025-02-24",
        "2025-03-03",
    ]
    for days in (on_time_days, ["2025-02-04"]):
        run_available_now(
            activity.track_spells(
                deliver(schemas.EVENTS, *((1, day, "a") for day in days)), store
            )
        )
    spells = store.read(activity.SPELLS_TABLE).selectExpr(
        "string(first_day)", "string(last_day)", "n_events"
    )
    assert_rows_equal(
        spells, [("2024-06-01", "2024-06-01", 1), ("2025-01-28", "2025-03-03", 6)]
    )
    assert not [folder for folder in store.superseded_folders() if "2024-06" in folder]


def test_late_row_with_lower_ingest_seq_moves_signup_to_another_month(
    spark, tmp_path, deliver
):
    store = BatchStore(spark, str(tmp_path / "store"))
    events = deliver(schemas.EVENTS, (1, "2025-02-04", "a"))
    for seq, signup_date, n_retained in ((2, "2025-06-10", 0), (1, "2025-01-28", 1)):
        users = deliver(
            schemas.USERS, {"ingest_seq": seq, "user_id": 1, "signup_date": signup_date}
        )
        run_available_now(activity.track_retention(users, events, store))
        cohorts = store.read(activity.RETENTION_TABLE).selectExpr(
            "string(signup_date)", "n_users", "n_retained"
        )
        assert_rows_equal(cohorts, [(signup_date, 1, n_retained)])


def test_micro_batch_does_not_read_unrelated_month_partitions(spark, tmp_path, deliver):
    spells_store, retention_store = (
        BatchStore(spark, str(tmp_path / name)) for name in ("spells", "retention")
    )
    for user_id, month in ((1, "2024-06"), (10**8, "2025-02")):
        users = deliver(schemas.USERS, (user_id, f"{month}-01", None))
        events = deliver(schemas.EVENTS, (user_id, f"{month}-08", ""))
        run_available_now(activity.track_spells(events, spells_store))
        run_available_now(activity.track_retention(users, events, retention_store))
        for folder in tmp_path.glob("*/*/version=1/part=[0-9]*"):
            corrupt_parquet_files(folder)
    assert (
        spells_store.snapshot().read(activity.SPELLS_TABLE, ["2025-02-01"]).count() == 1
    )
    assert_rows_equal(
        retention_store.read(activity.RETENTION_TABLE).drop("signup_date"),
        [(1, 1), (1, 1)],
    )


def test_delivered_file_is_ingested_even_if_older_than_max_file_age(
    spark, tmp_path, deliver
):
    deliver(schemas.EVENTS, (1, "2025-01-05", "a"))
    folder = str(tmp_path / "raw_events")
    store = BatchStore(spark, str(tmp_path / "store"))
    job = ingest.stage_events(
        watch_table(spark, schemas.EVENTS, folder, remember_days=1), store
    )
    run_available_now(job)
    pq.write_table(
        create_raw_table(schemas.EVENTS, [(2, "2020-01-01", "a")]),
        tmp_path / "old.parquet",
    )
    os.utime(tmp_path / "old.parquet", (1, 1))
    inbox.deliver(spark, str(tmp_path / "old.parquet"), folder)
    run_available_now(job)
    assert store.read(ingest.EVENTS_TABLE).count() == 2


def test_csv_files_are_ingested_exactly_once_across_restart_regardless_of_age(
    spark, tmp_path
):
    # The invoices and malformed lines are synthetic test data.
    header = ",".join(schemas.INVOICES.fields)
    files = {
        "b.csv": [header, '1,7,2025-1-5,junk,,"19,99",True', "", "2,7,,,,5,yes"],
        "a.csv": [header, ",,,,,1.005,", header, ",,,,,1.005,"],
    }
    (tmp_path / "inbox").mkdir()
    store = BatchStore(spark, str(tmp_path / "store"))
    for name, lines in files.items():
        (tmp_path / "inbox" / name).write_text("\n".join(lines))
        if name == "a.csv":
            old_mtime = datetime(2020, 1, 1).timestamp()
            os.utime(tmp_path / "inbox" / name, (old_mtime, old_mtime))
        run_available_now(
            ingest.stage_csv_invoices(
                csv.watch_lines(spark, str(tmp_path / "inbox")), store
            )
        )

    null_id_row = (None, None, None, None, None, Decimal("1.01"), None)
    partially_parsed_row = (1, 7, datetime(2025, 1, 5), None, None, None, True)
    assert_rows_equal(
        store.read(ingest.INVOICES_TABLE),
        [partially_parsed_row, null_id_row, null_id_row],
    )
    rejected = store.read(ingest.REJECTED_LINES_TABLE).selectExpr(
        "right(source_file, 5)", "line_no", "line_text"
    )
    assert_rows_equal(rejected, [("b.csv", 4, "2,7,,,,5,yes"), ("a.csv", 3, header)])
