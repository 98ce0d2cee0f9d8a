"""Test read/write round trips for the folder, catalog and database stores."""

import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from subtally.layers.staging import STAGING_LAYER
from subtally.plans.table_load import load_tables
from subtally.sources.locations import open_store
from subtally.sources.schemas import RAW_LAYER
from subtally.sources.scratch import CHECKPOINT_SETTING, scratch_folder
from subtally.sources.stores import CatalogStore, FolderStore

SCHEMA = "ingest_seq long, note string, amount decimal(18,2), is_paid boolean, at timestamp_ntz, month date"
ROWS = [
    (
        1,
        "Ольхоярье\xa0",
        Decimal("-0.01"),
        True,
        datetime(2025, 9, 7, 0, 0, 0, 123000),
        date(2025, 1, 1),
    ),
    (
        2,
        "",
        Decimal("9999999999999999.99"),
        False,
        datetime(9999, 12, 31),
        date(2025, 2, 1),
    ),
    (900, "x" * 5000, None, None, None, date(2025, 2, 1)),
    (None, None, None, None, None, None),
]


@pytest.fixture
def folder(spark, tmp_path):
    return FolderStore(spark, str(tmp_path))


@pytest.fixture
def catalog(spark):
    return CatalogStore(spark, f"analytics_{uuid.uuid4().hex}")


@pytest.fixture(params=["folder", "catalog", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def test_jdbc_store_location_omits_password(spark):
    # The host and password are dummy test values.
    store = open_store(
        spark, "jdbc:postgresql://db.example/shop?password=not-real#analytics"
    )
    assert store.location == "jdbc:postgresql://db.example/shop#analytics"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second
    assert Path(first).parent == Path(checkpoint_dir)
