"""Tests for staging and mart properties not covered by the SQL parity tests."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from subtally.layers import staging
from subtally.layers.staging import STAGING_LAYER
from subtally.registry import QUERIES
from tests.support import (
    NO_BROADCAST_CONF,
    SKEW_JOIN_CONF,
    DataSet,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    settings,
    write_raw_layer,
)


def test_staging_preserves_unknown_columns_and_column_order(spark):
    schema = "`a.note` string, user_id int, signup_date string, region string, ingest_seq int"
    staged_df = staging.USERS.stage(
        create_df(
            spark, schema, [(" x ", 1, "2025-1-5", " r", 1), ("y", 1, "bad", None, 2)]
        )
    )
    assert staged_df.columns == [
        "a.note",
        "user_id",
        "signup_date",
        "region",
        "ingest_seq",
    ]
    assert_rows_equal(staged_df, [(" x ", 1, datetime(2025, 1, 5), " r", 1)])


def test_deduplication_is_deterministic_without_ingest_seq(spark):
    rows = [("u1", "2025-03-01", "b"), ("u1", "2025-02-01", "a")]
    for input_rows in (rows, rows[::-1]):
        staged_df = staging.USERS.stage(
            create_df(
                spark, "user_id string, signup_date string, region string", input_rows
            )
        )
        assert_rows_equal(staged_df, [("u1", datetime(2025, 2, 1), "a")])


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    """Return a two-user warehouse whose metrics can be verified by hand."""
    folder = write_raw_layer(
        tmp_path_factory.mktemp("tiny"),
        raw_users=[(1, "2025-01-10", "North"), (2, "2025-02-20", None)],
        raw_plans=[(1, "Basic", "10")],
        raw_subscriptions=[
            (1, 1, 1, "2025-01-15", None, "churned"),
            (2, 2, 1, "2025-02-25", "2025-03-20", "active"),
        ],
        raw_invoices=[(1, 1, "2025-01-15", "2025-02-14", "2025-01-15", "10", True)],
        raw_events=[
            (1, "2025-01-17", "app_open"),
            (1, "2025-01-17", "feature_a"),
            (2, "2025-03-22", "app_open"),
        ],
    )
    return DataSet.at(spark, folder).warehouse


def test_marts_build_without_optional_columns(tiny):
    drifted_warehouse = tiny.using(
        {
            name: tiny.table(name).drop("end_date", "event_name")
            for name in ("raw_subscriptions", "raw_events")
        }
    )
    end_dates_df = drifted_warehouse.fact_subscriptions.select(
        "subscription_id", "end_date", "effective_end"
    )
    assert_rows_equal(end_dates_df, [(1, None, date(2025, 2, 14)), (2, None, None)])
    expected_activity = [
        (1, date(2025, 1, 17), "UNKNOWN", 2),
        (2, date(2025, 3, 22), "UNKNOWN", 1),
    ]
    assert_rows_equal(drifted_warehouse.fact_user_activity, expected_activity)


def test_reports_respect_as_of_date(spark, tiny):
    warehouse = replace(tiny, as_of=date(2025, 3, 15))
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    assert_rows_equal(
        QUERIES["retention_day_n"](spark, warehouse), [(7, 2, 1, 0.5), (30, 1, 0, 0.0)]
    )
    assert_rows_equal(
        QUERIES["mau"](spark, warehouse), [(january, 1), (february, 0), (march, 0)]
    )
    assert_rows_equal(
        QUERIES["retention_cohort_matrix"](spark, warehouse),
        [(january, 0, 1, 1, 1.0), (january, 1, 1, 0, 0.0), (february, 0, 1, 0, 0.0)],
    )
    assert_rows_equal(
        QUERIES["mrr_monthly"](spark, warehouse),
        [(month, 1, Decimal(10)) for month in (january, february, march)],
    )


def test_mau_prunes_columns_and_pushes_down_filter(spark, sample):
    plan = get_physical_plan(QUERIES["mau"](spark, sample.warehouse))
    scans = [line for line in plan.splitlines() if "raw_events" in line]
    assert len(scans) == 1
    assert "ReadSchema: struct<user_id:bigint,event_date:string>" in scans[0]
    assert "IsNotNull(user_id)" in scans[0]


@pytest.mark.parametrize(
    ("mart", "raw_name"),
    [("fact_sessions", "raw_sessions"), ("fact_invoices", "raw_invoices")],
)
def test_skewed_join_key_is_split_across_tasks(spark, sample, mart, raw_name):
    raw_df = sample.warehouse.table(raw_name)
    join_key = raw_df.columns[2]
    skewed_df = raw_df.withColumn(
        join_key, expr(f"if(ingest_seq % 3 = 0, 1, {join_key})")
    )
    with settings(spark, SKEW_JOIN_CONF):
        fact_df = sample.warehouse.using({raw_name: skewed_df}).table(mart)
        assert len(fact_df.collect()) == len(sample.expected(mart))
    assert "skew=true" in get_physical_plan(fact_df)


@pytest.mark.parametrize(("n_plans", "is_broadcast"), [(3, True), (20_000, False)])
def test_plans_table_is_broadcast_only_when_small(spark, tiny, n_plans, is_broadcast):
    plans_df = spark.range(n_plans).selectExpr(
        "id ingest_seq", "id plan_id", "'p' plan_name", "5 monthly_price"
    )
    with settings(spark, NO_BROADCAST_CONF):
        invoices_df = tiny.using({"raw_plans": plans_df}).fact_invoices.select(
            "invoice_id", "plan_name"
        )
        assert_rows_equal(invoices_df, [(1, "p")])
    assert ("BroadcastHashJoin" in get_physical_plan(invoices_df)) == is_broadcast
