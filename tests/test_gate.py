"""Tests that marts are published only when all of them are written successfully and pass validation."""

import json

import pytest

from subtally.concurrency import TableProcessingError
from subtally.layers.warehouse import open_warehouse
from subtally.plans.gate import FAILED_ROWS_TABLE, publish_if_valid
from subtally.sources.stores import FolderStore
from tests.support import assert_rows_equal, write_raw_layer


def test_publishes_marts_only_when_writes_and_validation_succeed(spark, tmp_path):
    def create_warehouse(n_active):
        statuses = ["paused"] + ["active"] * n_active
        rows = [
            (n, 1, 1, "2025-01-05", None, status) for n, status in enumerate(statuses)
        ]
        return open_warehouse(
            spark,
            str(write_raw_layer(tmp_path / str(n_active), raw_subscriptions=rows)),
        )

    target = FolderStore(spark, str(tmp_path / "marts"))
    for n_active, is_valid in ((9, True), (8, False)):
        violations_df = publish_if_valid(create_warehouse(n_active), target).filter(
            "n_failed > 0"
        )
        assert_rows_equal(
            violations_df,
            [
                (
                    "unexpected_status",
                    "fact_subscriptions",
                    n_active + 1,
                    1,
                    is_valid,
                    is_valid,
                )
            ],
        )
        assert (
            json.loads(target.read(FAILED_ROWS_TABLE).first().row)["status"] == "PAUSED"
        )
        assert target.read("fact_subscriptions").count() == 10

    failing_warehouse = create_warehouse(20).using(
        {
            "dim_date": spark.range(1).selectExpr(
                "string(raise_error('disk full')) as day"
            )
        }
    )
    with pytest.raises(TableProcessingError, match="dim_date"):
        publish_if_valid(failing_warehouse, target)
    assert target.read("fact_subscriptions").count() == 10
