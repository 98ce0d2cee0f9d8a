"""Run NumPy code over DataFrame partitions in bounded memory, and materialize intermediate results."""

import io
import threading
import weakref
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from subtally.llm.arrays import is_run_start
from subtally.sources.files import SharedPath
from subtally.sources.scratch import materialize, scratch_folder

# Process text in batches of this size so that arrays with one element per byte roughly fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 19
_BYTES_PER_ROW = 256

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_lock = threading.Lock()

Columns = Iterable[pa.Array | np.ndarray | list]
"""The columns of one output batch, in schema order."""


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and release its shuffle files, which are no longer needed."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is in this context. No-op if the user already enabled it."""
    with _lock:
        if (
            is_managed := spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP).lower() != "true"
        ):
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _lock:
            if is_managed:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP, "false")


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    distribute_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, output_schema) for columns in func(batches)
        )
        # Workers are reused across tasks and would otherwise retain their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to record batches that each hold about ``max_bytes`` of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, "text", max_bytes)), schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices whose ``column`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        starts = np.flatnonzero(is_run_start(_byte_offsets(batch[column]) // max_bytes))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split like :func:`split_batches`, but keep each key's rows in one batch. Input must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    last_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = np.flatnonzero(is_run_start(keys))[int(keys[0] == last_key) :]
        split_points = group_starts[
            is_run_start(_byte_offsets(batch[column])[group_starts] // max_bytes)
        ]
        for start, end in pairwise([0, *split_points]):
            if pending or end:
                yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
        pending.append(batch[split_points[-1] if len(split_points) else 0 :])
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def _byte_offsets(values: pa.Array) -> np.ndarray:
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    return np.cumsum(sizes) - sizes


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, casting them to the types in ``schema``."""
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not have to be installed on them."""
    with _lock:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
                )
        archive_path = (
            SharedPath(spark, scratch_folder(spark, "code"))
            / f"{_PACKAGE_DIR.name}.zip"
        )
        archive_path.create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.uri())
        _contexts_with_package.add(spark.sparkContext)
