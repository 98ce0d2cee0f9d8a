"""Tests for incrementally merging batches into stored tables."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from subtally.plans import incremental
from subtally.sources import batch_store, schemas
from subtally.sources.batch_store import BatchStore, MergeRule
from tests.support import (
    assert_rows_equal,
    corrupt_parquet_files,
    create_raw_table,
    settings,
)

MERGE_CASES = [
    (
        "raw_sessions",
        incremental.merge_sessions,
        incremental.SESSIONS_TABLE,
        "stg_sessions",
    ),
    (
        "raw_invoices",
        incremental.merge_invoices,
        incremental.INVOICES_TABLE,
        "latest_invoices",
    ),
    (
        "raw_events",
        incremental.merge_activity,
        incremental.ACTIVITY_TABLE,
        "fact_user_activity",
    ),
]


def test_batch_appends_to_month_partitions_without_rewriting(spark, tmp_path):
    days = ["2025-01-05", "2025-02-05", "2025-02-05"]
    raw_df = spark.createDataFrame(
        create_raw_table(schemas.EVENTS, [(1, day, "a") for day in days]),
        schemas.EVENTS.schema,
    )
    store = BatchStore(spark, str(tmp_path))
    incremental.merge_through(
        store, raw_df, incremental.merge_activity, datetime(2025, 1, 1, 2)
    )
    previous_snapshot = store.snapshot()
    january_dir, february_dir = previous_snapshot.folders(incremental.ACTIVITY_TABLE)

    incremental.catch_up(store, raw_df, incremental.merge_activity)
    *existing_dirs, new_dir = store.snapshot().folders(incremental.ACTIVITY_TABLE)
    assert existing_dirs == [january_dir, february_dir] and new_dir.endswith(
        "2025-02-01"
    )
    for snapshot, n_february_events in ((previous_snapshot, 1), (store.snapshot(), 2)):
        expected = [
            (1, date(2025, 1, 5), "A", 1),
            (1, date(2025, 2, 5), "A", n_february_events),
        ]
        assert_rows_equal(snapshot.read(incremental.ACTIVITY_TABLE), expected)


def test_new_ids_do_not_rewrite_existing_buckets(spark, tmp_path):
    rows = [
        (session_id, 1, "2025-01-05", None, None, None)
        for session_id in (1, -(2**63), 10**9)
    ]
    raw_df = spark.createDataFrame(
        create_raw_table(schemas.SESSIONS, rows), schemas.SESSIONS.schema
    )
    store = BatchStore(spark, str(tmp_path))
    incremental.catch_up(store, raw_df, incremental.merge_sessions, n_batches=2)
    assert store.read(incremental.SESSIONS_TABLE).count() == 3
    assert store.superseded_folders() == []


def test_concurrent_writers_cannot_commit_same_version(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    concurrent_store = BatchStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        store.apply(
            1, lambda update: concurrent_store.apply(2, lambda concurrent_update: None)
        )
    assert store.position == 2


@pytest.mark.parametrize(("source", "merge", "table", "definition"), MERGE_CASES)
def test_small_batch_reads_and_writes_only_new_rows(
    spark, sample, tmp_path, source, merge, table, definition
):
    def run_incremental_merge():
        raw_df = spark.read.schema(schemas.RAW_LAYER[source].schema).parquet(
            str(raw_dir)
        )
        incremental.catch_up(BatchStore(spark, str(store_dir)), raw_df, merge)

    rows = pq.read_table(sample.folder / f"{source}.parquet")
    raw_dir = tmp_path / "raw"
    store_dir = tmp_path / "store"
    raw_dir.mkdir()
    pq.write_table(rows, raw_dir / "history.parquet")
    run_incremental_merge()
    corrupt_parquet_files(raw_dir)
    corrupt_parquet_files(store_dir / table)

    # Simulate late-arriving data: these rows are no newer than those already merged.
    batch = rows.take(list(range(0, len(rows), 100)))
    pq.write_table(batch, raw_dir / "late.parquet")
    run_incremental_merge()
    assert (
        0.8 * len(batch)
        < spark.read.parquet(str(store_dir / table / "version=2")).count()
        <= len(batch)
    )


def test_folders_are_compacted_in_tiers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_store, "_FOLDERS_PER_COMPACTION", 2)
    store = BatchStore(spark, str(tmp_path))
    single_row_df = spark.range(1).selectExpr("id", "1 as n")
    folder_counts = []
    for batch_id in range(6):
        store.apply(
            batch_id,
            lambda update: update.add(
                "counts", single_row_df, MergeRule(["id"], "sum")
            ),
        )
        folder_counts.append(len(store.snapshot().folders("counts")))
    assert folder_counts == [1, 2, 2, 3, 2, 3]
    assert_rows_equal(store.read("counts"), [(0, 6)])
    assert len(store.superseded_folders()) == 5


def test_added_date_formats_require_backfill_and_apply_to_old_and_new_rows(
    spark, tmp_path
):
    days = ["05.01.2025", "2025/01/06", "5.1.2025", "01.01.0000", "07.01.2025"]
    rows = create_raw_table(
        schemas.SESSIONS, [(n, 1, day, None, None, None) for n, day in enumerate(days)]
    )
    raw_df = spark.createDataFrame(rows, schemas.SESSIONS.schema)
    merge = incremental.merge_sessions
    incremental.merge_through(
        BatchStore(spark, str(tmp_path), ["yyyy/MM/dd"]),
        raw_df,
        merge,
        datetime(2025, 1, 1, 4),
    )

    store = BatchStore(spark, str(tmp_path), ["yyyy/MM/dd", "dd.MM.yyyy"])
    with pytest.raises(ValueError, match="backfill it first"):
        incremental.catch_up(store, raw_df, merge)
    assert [incremental.backfill(store, merge) for _ in range(2)] == [True, False]
    incremental.catch_up(store, raw_df, merge)
    stored_df = store.read(incremental.SESSIONS_TABLE).selectExpr(
        "session_id", "day(session_date)"
    )
    assert_rows_equal(stored_df, enumerate([5, 6, None, None, 7]))
    with pytest.raises(ValueError, match="only be added"):
        incremental.backfill(BatchStore(spark, str(tmp_path)), merge)


def test_backfill_after_crash_ignores_uncommitted_batch(spark, tmp_path):
    def fail_before_commit(update, batch):
        incremental.merge_activity(update, batch)
        raise ConnectionError("lost the cluster")

    raw_df = spark.createDataFrame(
        create_raw_table(schemas.EVENTS, [(1, "05.01.2025", "a")] * 2),
        schemas.EVENTS.schema,
    )
    original_store, reconfigured_store = (
        BatchStore(spark, str(tmp_path), formats) for formats in ([], ["dd.MM.yyyy"])
    )
    incremental.merge_through(
        original_store, raw_df, incremental.merge_activity, datetime(2025, 1, 1, 1)
    )
    with pytest.raises(ConnectionError):
        incremental.catch_up(original_store, raw_df, fail_before_commit)
    incremental.backfill(reconfigured_store, incremental.merge_activity)
    incremental.catch_up(reconfigured_store, raw_df, incremental.merge_activity)
    assert_rows_equal(
        reconfigured_store.read(incremental.ACTIVITY_TABLE),
        [(1, date(2025, 1, 5), "A", 2)],
    )
