"""Scratch storage that survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from subtally.sources.files import SharedPath
from subtally.sources.stores import FolderStore, TableStore

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under ``spark.checkpoint.dir`` that lasts until the application ends.

    The setting is optional only in local mode, where all tasks share the local disk.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.gettempdir()
    return str(
        SharedPath(spark, root).create_temporary_folder(
            f"subtally-{purpose}-{uuid.uuid4().hex}"
        )
    )


def store_or_scratch(spark: SparkSession, store: TableStore | None) -> TableStore:
    """Return ``store`` if given, otherwise a new scratch store for temporary tables."""
    return store or FolderStore(spark, scratch_folder(spark, "tables"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed once and survives executor loss."""
    return store_or_scratch(df.sparkSession, None).write("rows", df)
