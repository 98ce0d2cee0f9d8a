"""Ordered window functions that are robust to key skew.

A window sorts each group in a single task, which becomes a straggler when one account holds a third of a table.
:class:`ChunkedWindow` splits such groups into consecutive chunks, evaluates the window within each chunk and propagates
one partial aggregate per chunk across the boundaries. The result is identical to that of a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    rand,
    row_number,
    sort_array,
    struct,
    when,
)

from subtally.functions.numbers import fill_zero

CHUNK_ROWS_SETTING = "spark.subtally.chunkRows"
DEFAULT_CHUNK_ROWS = 20_000

# Chunk boundaries come from randomly sampled rows, as in range partitioning. Taking several samples per chunk evens
# out chunk sizes and leaves small groups unsplit. Samples are capped per bucket, so there are at most
# 32,000 boundaries to broadcast; beyond that the chunks grow instead.
_SAMPLES_PER_CHUNK = 8
_SAMPLE_BUCKETS = 256
_SAMPLES_PER_BUCKET = 1000


def chunk_rows(spark: SparkSession) -> int:
    """Return the number of rows a key may have before it is split across tasks."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


@dataclass(frozen=True)
class Scan:
    """A window computation, decomposed so that it can be evaluated chunk by chunk."""

    value: Column | str
    look: Callable[[Column | str, WindowSpec], Column]
    """The window function; applied to the rows of a chunk and to the chunks of a group."""
    summarize: Callable[[Column | str, Column], Column]
    """Computes a chunk's partial aggregate from (value, sort key)."""
    combine: Callable[[Column, Column], Column]
    """Merges the result within the row's chunk with the result from the other chunks, if any."""


def lag(value: Column | str) -> Scan:
    """Build a scan for the previous row's ``value``, null for the first row. Wrap a nullable value in a struct."""
    return Scan(value, lambda v, window: F.lag(v).over(window), max_by, coalesce)


def lead(value: Column | str) -> Scan:
    """Build a scan for the next row's ``value``, null for the last row. Wrap a nullable value in a struct."""
    return Scan(value, lambda v, window: F.lead(v).over(window), min_by, coalesce)


def preceding_max(value: Column | str) -> Scan:
    """Build a scan for the maximum ``value`` over all preceding rows, null for the first row."""
    return Scan(
        value,
        lambda v, window: F.max(v).over(_preceding_rows(window)),
        lambda v, _: F.max(v),
        greatest,
    )


def preceding_sum(value: Column | str) -> Scan:
    """Build a scan for the sum of ``value`` over all preceding rows, 0 for the first row."""
    return Scan(
        value,
        lambda v, window: fill_zero(F.sum(v).over(_preceding_rows(window))),
        lambda v, _: F.sum(v),
        lambda local_sum, offset: local_sum + fill_zero(offset),
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class ChunkedWindow:
    """A window partitioned by ``key`` and sorted ascending by ``order_by``, with large groups split into chunks.

    The constructor runs one narrow pass over ``rows`` to sample chunk boundaries. Boundaries affect only load
    balancing, never results, so ``rows`` may be a cheaper superset of the data scanned later, such as a table before
    deduplication. ``key`` must not be null, and ``order_by`` must be unique within a scanned group.
    """

    def __init__(self, rows: DataFrame, key: str, order_by: Sequence[Column | str]):
        self._key = key
        self._order_by = list(order_by)
        self._position = struct(*order_by)
        boundaries = self._choose_cuts(rows)
        collected = boundaries.toArrow()
        self._most_cuts = max(map(len, collected["_cuts"]), default=0)
        self._cuts = (
            rows.sparkSession.createDataFrame(collected, boundaries.schema)
            if self._most_cuts
            else None
        )

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column to ``df`` for each of ``scans``."""
        if self._cuts is None:
            window = Window.partitionBy(self._key).orderBy(*self._order_by)
            return df.withColumns(
                {name: scan.look(scan.value, window) for name, scan in scans.items()}
            )

        chunked = self.assign_chunks(df)
        cross_chunk_window = Window.partitionBy(self._key).orderBy("_chunk")
        cross_chunk_results = (
            chunked.filter("_is_cut")
            .groupBy(self._key, "_chunk")
            .agg(
                *(
                    scan.summarize(scan.value, self._position).alias(name)
                    for name, scan in scans.items()
                )
            )
            .select(
                self._key,
                "_chunk",
                struct(
                    *(
                        scan.look(name, cross_chunk_window).alias(name)
                        for name, scan in scans.items()
                    )
                ).alias("_carry"),
            )
        )
        local_window = Window.partitionBy(self._key, "_chunk").orderBy(*self._order_by)
        local_columns = {
            name: scan.look(scan.value, local_window) for name, scan in scans.items()
        }
        combined_columns = {
            name: scan.combine(col(name), col("_carry")[name])
            for name, scan in scans.items()
        }
        return (
            chunked.withColumns(local_columns)
            .join(broadcast(cross_chunk_results), [self._key, "_chunk"], "left")
            .withColumns(combined_columns)
            .drop("_chunk", "_is_cut", "_carry")
        )

    def assign_chunks(self, df: DataFrame) -> DataFrame:
        """Add ``_chunk`` (count of the group's boundaries at or before the row) and ``_is_cut`` (group is split)."""
        if self._cuts is None:
            return df.withColumns({"_chunk": lit(0), "_is_cut": lit(False)})
        chunk = col("_chunk")
        df = df.join(broadcast(self._cuts), self._key, "left").withColumn(
            "_chunk", lit(0)
        )
        # Binary search, unrolled so that it stays within whole-stage codegen.
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate = chunk + (1 << bit)
            is_at_or_after_boundary = get("_cuts", candidate - 1) <= self._position
            df = df.withColumn(
                "_chunk", when(is_at_or_after_boundary, candidate).otherwise(chunk)
            )
        return df.withColumn("_is_cut", isnotnull("_cuts")).drop("_cuts")

    def _choose_cuts(self, rows: DataFrame) -> DataFrame:
        """Return the sorted chunk boundaries of every group that needs splitting."""
        bucket_window = Window.partitionBy(
            pmod(F.hash("_ticket"), _SAMPLE_BUCKETS)
        ).orderBy("_ticket")
        sample_rank = row_number().over(
            Window.partitionBy(self._key).orderBy("_position")
        )
        return (
            rows.filter(isnotnull(self._key))
            .select(
                self._key,
                self._position.alias("_position"),
                rand(seed=1).alias("_ticket"),
            )
            .filter(col("_ticket") < _SAMPLES_PER_CHUNK / chunk_rows(rows.sparkSession))
            .withColumn("_draw", row_number().over(bucket_window))
            .filter(col("_draw") <= _SAMPLES_PER_BUCKET)
            .withColumn("_ends_chunk", sample_rank % _SAMPLES_PER_CHUNK == 0)
            .filter("_ends_chunk")
            .groupBy(self._key)
            .agg(sort_array(collect_list("_position")).alias("_cuts"))
        )
