"""Table stores that give jobs a common interface to files, catalogs and databases."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from subtally.sources.files import SharedPath


class TableStore(ABC):
    """Base class for storage backends that read, append to and overwrite tables by name."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the full table."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing table with the same columns."""

    @abstractmethod
    def promote(self, draft_name: str, name: str) -> None:
        """Replace the table ``name`` with a :meth:`draft` table, without copying data."""

    @abstractmethod
    def _create(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Write a table that does not exist yet."""

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``df`` and return the written table.

        The existing table stays readable until the new one is complete, so a failed write leaves it intact.
        """
        if self.exists(name):
            self.promote(self.draft(name, df, partition_by), name)
        else:
            self._create(name, df, partition_by)
        return self._read_like(name, df)

    def draft(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a draft table alongside ``name`` and return the draft's name."""
        draft_name = f"{name}__draft_{_unique_timestamp_id()}"
        self._create(draft_name, df, partition_by)
        return draft_name

    def _read_like(self, name: str, df: DataFrame) -> DataFrame:
        return self.read(name)


class FolderStore(TableStore):
    """Parquet tables at ``<location>/<name>.parquet``, on any Hadoop-compatible file system.

    Replaced tables are kept in ``<location>/_replaced`` until your retention policy removes them.
    """

    def exists(self, name: str) -> bool:
        return SharedPath(self.spark, self._path(name)).exists()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.parquet(self._path(name), mode="append")

    def promote(self, draft_name: str, name: str) -> None:
        target_path = SharedPath(self.spark, self._path(name))
        if target_path.exists():
            archive_dir = SharedPath(self.spark, self.location) / "_replaced"
            archive_dir.make_folder()
            target_path.move_to(
                archive_dir / f"{name}_{_unique_timestamp_id()}.parquet"
            )
        SharedPath(self.spark, self._path(draft_name)).move_to(target_path)

    def _create(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        path = self._path(name)
        cluster_for_write(df, partition_by).write.parquet(
            path, partitionBy=list(partition_by) or None
        )
        if partition_by and not any(
            "=" in child for child in SharedPath(self.spark, path).children()
        ):
            # An empty partitioned write produces no data files, so add one for schema inference.
            df.limit(0).write.parquet(path, mode="append")

    def _read_like(self, name: str, df: DataFrame) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{name}.parquet"


class CatalogStore(TableStore):
    """Tables in the database ``location`` of the session catalog, accessible to SQL clients and BI tools.

    Replaced tables are kept as ``<name>__replaced_<time>`` until your retention policy drops them.
    """

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.location}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.location}.{name}")

    def append(self, name: str, df: DataFrame) -> None:
        df.write.saveAsTable(f"{self.location}.{name}", mode="append")

    def promote(self, draft_name: str, name: str) -> None:
        if self.exists(name):
            self._rename(name, f"{name}__replaced_{_unique_timestamp_id()}")
        self._rename(draft_name, name)

    def _create(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": self.location}
        )
        cluster_for_write(df, partition_by).write.saveAsTable(
            f"{self.location}.{name}", partitionBy=list(partition_by) or None
        )

    def _rename(self, old_name: str, new_name: str) -> None:
        sql_params = {
            "old": f"{self.location}.{old_name}",
            "new": f"{self.location}.{new_name}",
        }
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)", sql_params
        )
        if any(
            column.isPartition
            for column in self.spark.catalog.listColumns(sql_params["new"])
        ):
            # Some catalogs do not update partition locations when a table is renamed.
            for action in ("DROP", "ADD"):
                self.spark.sql(
                    f"REPAIR TABLE IDENTIFIER(:new) {action} PARTITIONS", sql_params
                )


def cluster_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` by the partition columns, if any, to avoid small files and split large partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def _unique_timestamp_id() -> str:
    return f"{datetime.now(UTC):%Y%m%d%H%M%S}_{uuid.uuid4().hex[:6]}"
