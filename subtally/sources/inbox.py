"""Structured Streaming file sources for landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from subtally.sources.files import SharedPath
from subtally.sources.schemas import RawTable

DEFAULT_FILES_PER_BATCH = 1000

# By default Spark ignores files over a week older than the newest one, which can skip late files moved into place.
ANY_FILE_AGE_DAYS = 36_500


def inbox_reader(
    spark: SparkSession,
    max_files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    remember_days: int = ANY_FILE_AGE_DAYS,
) -> DataStreamReader:
    """Return a stream reader that processes every file in a folder and its subfolders exactly once.

    The stream tracks files modified within the last ``remember_days`` and ignores older ones. Lower it for
    long-running streams. Late-arriving files are not skipped as long as their modification time is their arrival
    time, as it is in object stores and for files moved by :func:`deliver`.
    """
    limits = {
        "maxFileAge": f"{remember_days}d",
        "maxFilesPerTrigger": max_files_per_batch,
    }
    return spark.readStream.options(recursiveFileLookup=True, **limits)


def watch_table(
    spark: SparkSession, table: RawTable, folder: str, **limits: int
) -> DataFrame:
    """Stream the raw table's Parquet files as they arrive under ``folder``; see :func:`inbox_reader`."""
    return inbox_reader(spark, **limits).schema(table.schema).parquet(folder)


def deliver(spark: SparkSession, file_path: str, folder: str) -> None:
    """Move a fully written file into a landing folder, setting its modification time to the arrival time."""
    source = SharedPath(spark, file_path)
    source.touch()
    source.move_to(SharedPath(spark, folder) / file_path.rpartition("/")[2])
