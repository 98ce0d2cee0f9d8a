"""Test layer publishing and the handling of failed or interrupted runs."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from subtally.concurrency import TableProcessingError
from subtally.layers.marts import MART_LAYER
from subtally.layers.staging import STAGING_LAYER
from subtally.layers.warehouse import open_warehouse
from subtally.plans.refresh import PROGRESS_TABLE, refresh
from subtally.sources.stores import FolderStore
from tests.support import write_raw_layer


class SpyStore(FolderStore):
    """Store that records written tables and raises after a partial write for tables in ``failing``."""

    def __init__(self, spark, folder, failing=()):
        super().__init__(spark, str(folder))
        self.failing = failing
        self.written = set()

    def write(self, name, df, partition_by=()):
        if name in self.failing:
            super().write(name, df.limit(1), partition_by)
            raise OSError("disk full")
        self.written |= {name} - {PROGRESS_TABLE}
        return super().write(name, df, partition_by)


@pytest.mark.parametrize("job", [refresh])
def test_reports_all_invalid_raw_tables_and_writes_nothing(spark, tmp_path, job):
    raw_dir = write_raw_layer(tmp_path / "raw")
    (raw_dir / "raw_plans.parquet").write_text(
        "not a table; corrupted on purpose for the test"
    )
    pq.write_table(
        pq.read_table(raw_dir / "raw_users.parquet").drop_columns("region"),
        raw_dir / "raw_users.parquet",
    )
    with pytest.raises(TableProcessingError, match="region") as exc_info:
        job(
            open_warehouse(spark, str(raw_dir)),
            FolderStore(spark, str(tmp_path / "out")),
        )
    assert set(exc_info.value.failures) == {"raw_users", "raw_plans"}
    assert not (tmp_path / "out").exists()
