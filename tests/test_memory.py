"""Tests that jobs do not broadcast unbounded tables or buffer their entire input in one task."""

import re
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from subtally.layers.warehouse import open_warehouse
from subtally.models import effects, newcomers
from subtally.models.usage import usage_after_signup
from subtally.plans.incremental import split_by_load_time
from subtally.quality.profiling import column_profile
from subtally.sources.batch_store import BatchStore, MergeRule
from subtally.sources.inbox import watch_table
from subtally.sources.schemas import EVENTS
from subtally.sources.scratch import materialize
from subtally.streaming.activity import DAILY_USERS_TABLE, track_daily_users
from subtally.streaming.runner import run_available_now
from tests.support import (
    assert_rows_equal,
    create_df,
    get_peak_copy_memory,
    get_physical_plan,
    create_raw_table,
    recorded_tasks,
    settings,
    write_raw_layer,
)


@pytest.fixture
def tables(spark, tmp_path):
    """Return a warehouse whose tables are all below Spark's auto-broadcast threshold."""
    users = [(1, "2025-01-01", "north"), (2, "2025-01-02", "south"), (3, None, None)]
    days = ["2024-12-31", "2025-01-01", "2025-01-01", "2025-01-08", "2025-01-31", None]
    events = [(user, day, "feature_a") for user in (1, 3, 4, None) for day in days]
    return open_warehouse(
        spark, str(write_raw_layer(tmp_path, raw_users=users, raw_events=events))
    )


def broadcasts_users(df):
    return bool(re.search(r"BroadcastHashJoin \[user_id", get_physical_plan(df)))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_usage_returns_requested_days_without_broadcasting_users(
    spark, tables, adaptive
):
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        usage_df = usage_after_signup(tables.signups, tables.activity, {0, 1, 30})
        actual_df = usage_df.select(
            "user_id",
            "activity_date",
            "day_n",
            "n_events",
            "n_feature_a",
            "n_feature_b",
        )
        assert_rows_equal(
            actual_df,
            [(1, date(2025, 1, 1), 0, 2, 2, 0), (1, date(2025, 1, 31), 30, 1, 1, 0)],
        )
        assert not broadcasts_users(usage_df)


def test_conversion_examples_do_not_broadcast_users(tables):
    assert not broadcasts_users(newcomers.conversion_examples(tables))


def test_value_examples_do_not_broadcast_users(tables):
    assert not broadcasts_users(newcomers.value_examples(tables))


@pytest.mark.parametrize(
    "examples_of", [newcomers.value_examples, newcomers.conversion_examples]
)
def test_examples_join_invoices_without_broadcast(spark, tmp_path, examples_of):
    folder = write_raw_layer(
        tmp_path,
        raw_users=[(1, "2025-01-01", "north"), (2, "2025-01-02", "south")],
        raw_subscriptions=[
            (key, 1, 1, "2025-01-03", None, "active") for key in (7, 7, None)
        ],
        raw_invoices=[
            (n, key, None, None, "2025-01-03", "9.50", True)
            for n, key in enumerate([7, 7, 8, None])
        ],
    )
    examples_df = examples_of(open_warehouse(spark, str(folder)))
    assert "BroadcastExchange" not in get_physical_plan(examples_df)
    label_col, expected = (
        ("converted", [True, False])
        if "converted" in examples_df.columns
        else ("actual_revenue", [19, 0])
    )
    assert_rows_equal(examples_df.select("user_id", label_col), zip([1, 2], expected))


def test_feature_effects_do_not_broadcast_users(tables, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        effects,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    assert_rows_equal(
        effects.adjusted_feature_effects(tables).select("n_users"), [(2,)] * 4
    )
    assert materialized_dfs and not any(map(broadcasts_users, materialized_dfs))


def test_distinct_counts_do_not_buffer_entire_input_split(spark, tmp_path):
    n_rows = 2_400_000
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) as value"
    )
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        assert_rows_equal(
            column_profile(df, count_distinct=True).select("n_rows", "n_distinct"),
            [(n_rows, 1_600_001)],
        )
    assert {
        task["Peak Execution Memory"]
        for task in tasks
        if task["Input Metrics"]["Records Read"] == n_rows
    } == {0}


@pytest.mark.parametrize("values_per_task", [1, 3, 100])
def test_distinct_counts_are_exact_regardless_of_partitioning(spark, values_per_task):
    numbers = [0.0, -0.0, float("nan"), None, 1.5, 1.5]
    texts = ["a", "A", "a ", "", None, "a"]
    df = create_df(
        spark,
        "`net.price` double, split string, value int",
        zip(numbers, texts, [None] * 6),
    )
    profile_df = column_profile(
        df.union(df), count_distinct=True, values_per_task=values_per_task
    )
    expected = [("net.price", 4, 2), ("split", 2, 4), ("value", 12, 0)]
    assert_rows_equal(
        profile_df.select("column_name", "n_nulls", "n_distinct"), expected
    )


@pytest.mark.parametrize("n_batches", [1, 3, 7])
def test_split_by_load_time_does_not_buffer_rows(spark, tmp_path, n_batches):
    rows = [
        (hour, datetime(2025, 1, 1) + timedelta(hours=hour))
        for hour in (0, 0, 3, 4, 7, 7, 8, 20, 21)
    ]
    create_df(spark, "hour int, loaded_at timestamp_ntz", rows).write.parquet(
        str(tmp_path / "raw")
    )
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        batches = split_by_load_time(
            spark.read.parquet(str(tmp_path / "raw")), n_batches
        )
    assert get_peak_copy_memory(tasks) == 0
    end_times = [batch.loaded_through for batch in batches]
    assert end_times == [
        rows[0][1] + timedelta(hours=21 * (n + 1) / n_batches) for n in range(n_batches)
    ]
    for start, (folder, end) in zip([datetime.min, *end_times], batches):
        assert_rows_equal(
            spark.read.parquet(folder), [row for row in rows if start < row[1] <= end]
        )


def test_skewed_partition_sort_is_split_across_tasks(spark, tmp_path):
    df = spark.range(8000).selectExpr("id", "1L as n")
    store = BatchStore(spark, str(tmp_path / "store"))
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }  # Simulate a large input.
    with settings(spark, no_coalesce_conf), recorded_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        store.apply(
            1,
            lambda update: update.add("counts", df, MergeRule(["id"], "sum"), col("n")),
        )
    assert max(task["Output Metrics"]["Records Written"] for task in tasks) < 4000
    assert_rows_equal(store.read("counts"), df.collect())


def test_daily_user_counts_do_not_shuffle_one_row_per_user_day(spark, tmp_path):
    inbox = tmp_path / "inbox"
    store = BatchStore(spark, str(tmp_path / "store"))
    inbox.mkdir()
    first_batch = [(user, day) for user in range(50) for day in range(11, 32)]
    late_batch = [(user, day) for user in range(25, 75) for day in range(1, 21)]
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        for batch_id, batch in enumerate([first_batch, late_batch]):
            events = [(user, f"2025-01-{day}", "app_open") for user, day in batch]
            pq.write_table(
                create_raw_table(EVENTS, events), inbox / f"{batch_id}.parquet"
            )
            run_available_now(
                track_daily_users(watch_table(spark, EVENTS, str(inbox)), store)
            )
    users_by_day = {
        date(2025, 1, n): [user for user, day in first_batch + late_batch if day == n]
        for n in range(1, 32)
    }
    assert_rows_equal(
        store.read(DAILY_USERS_TABLE),
        [(day, len(set(users)), len(users)) for day, users in users_by_day.items()],
    )
    assert (
        max(task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks)
        <= 50
    )
