"""Incrementally updated Parquet tables with exactly-once batch commits.

Each batch writes new folders, then a small commit file listing the current folders of every partition. Readers
see the previous snapshot until that file exists, so a failure at any point leaves all tables readable and
consistent with each other::

    <root>/commits/0000000007.json
    <root>/<table>/version=7/part=2025-09-01/*.parquet

A store supports one writer at a time and never deletes data; see :meth:`BatchStore.superseded_folders`.
"""

import json
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    asc,
    call_function,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from subtally.functions.columns import named
from subtally.operators.dedup import keep_first
from subtally.sources.files import SharedPath
from subtally.sources.schemas import INGEST_SEQ
from subtally.sources.stores import cluster_for_write

Position = int | str

# Partition label for rows whose partition expression is null.
NULL_PARTITION = "none"

_PART = "part"
_WHOLE_TABLE = "all"

# Tiered compaction: merge a partition's folders once this many hold the same number of batches, so each row is
# rewritten only a logarithmic number of times.
_FOLDERS_PER_COMPACTION = 8

# Number of hash buckets per partition, so that sorting a large partition is spread across several tasks.
# Adaptive query execution coalesces small buckets and splits large ones further.
_LANES = 8


class MergeRule(NamedTuple):
    """Rule for merging rows with the same ``keys`` into a single row.

    ``method`` is ``first`` or ``last`` to deduplicate by ``ingest_seq`` order, or the name of an aggregate function
    to apply to all non-key columns. Ties on ``ingest_seq`` go to the row with fewer nulls.
    """

    keys: Sequence[str]
    method: str

    def resolve(self, rows: DataFrame) -> DataFrame:
        """Deduplicate or aggregate ``rows`` to one row per key."""
        if self.method in ("first", "last"):
            n_nulls = array_size(
                array_remove(
                    array(*(named(name).isNull() for name in rows.columns)), False
                )
            )
            return keep_first(
                rows,
                self.keys,
                [(asc if self.method == "first" else desc)(INGEST_SEQ), n_nulls],
            )
        value_fields = (field for field in rows.schema if field.name not in self.keys)
        agg_exprs = (
            call_function(self.method, field.name)
            .cast(field.dataType)
            .alias(field.name)
            for field in value_fields
        )
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*rows.columns)


class Snapshot:
    """A view of a store's tables at a specific version."""

    def __init__(self, spark: SparkSession, root: str, commit: dict):
        self.spark = spark
        self.root = root
        self.version: int = commit["version"]
        self.tables: dict[str, dict] = commit["tables"]
        self.settings: dict[str, str] = commit["settings"]
        self.date_formats: Sequence[str] = commit["date_formats"]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        metadata = self.tables[name]
        if "partitions" not in metadata:
            schema = StructType.fromJson(metadata["schema"]).add("version", "long")
            df = self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
            return df.filter(
                col("version").between(metadata["since"], metadata["until"])
            ).drop("version")
        selected_labels = metadata["partitions"].keys() & (
            metadata["partitions"] if partitions is None else partitions
        )
        labels_to_merge = {
            label for label in selected_labels if len(metadata["partitions"][label]) > 1
        }
        df = self._scan(name, self.folders(name, selected_labels - labels_to_merge))
        if labels_to_merge:
            df = df.union(
                MergeRule(*metadata["rule"]).resolve(
                    self._scan(name, self.folders(name, labels_to_merge))
                )
            )
        return df

    def stored(
        self, name: str, like: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Call :meth:`read`, or return an empty DataFrame with the schema of ``like`` if the table does not exist."""
        return (
            self.read(name, partitions)
            if name in self.tables
            else self._no_rows(like.schema)
        )

    def unresolved(
        self, name: str, like: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Read like :meth:`stored` without applying the merge rule, so callers can filter by key first."""
        return (
            self._scan(name, self.folders(name, partitions))
            if name in self.tables
            else self._no_rows(like.schema)
        )

    def folders(
        self, name: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's folder paths, optionally limited to the given partitions."""
        return [
            self._folder(name, version, label)
            for label, segments in self.tables[name]["partitions"].items()
            if partitions is None or label in partitions
            for version, _ in segments
        ]

    def _folder(self, name: str, version: int | str, label: str | None = None) -> str:
        return f"{self.root}/{name}/version={version}" + (
            f"/{_PART}={label}" if label else ""
        )

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        reader = self.spark.read.schema(schema)
        return (
            reader.parquet(*folders, recursiveFileLookup=True)
            if folders
            else self._no_rows(schema)
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        return (
            self.spark.range(1)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
            .limit(0)
        )


class Update(Snapshot):
    """The uncommitted next version of a store. Each table can be written once per batch.

    A ``partition`` is a date or integer expression over a table's columns with bounded cardinality,
    such as a month. It must be the same in every batch. Tables of bounded size do not need partitioning.
    """

    def pinned_setting(self, key: str, default: str) -> str:
        """Return the session config ``key``, pinned on first use. Intended for settings that affect storage layout."""
        return self.settings.setdefault(key, self.spark.conf.get(key, default))

    def add(
        self,
        name: str,
        rows: DataFrame,
        rule: MergeRule,
        partition: Column | None = None,
    ) -> DataFrame:
        """Add ``rows`` to a merge-on-read table, where ``rule`` merges them with existing rows at read time.

        Existing data is only read or rewritten during occasional compaction. Returns the batch's rows as written.
        """
        written_labels = self._write(
            name, self.version, rule.resolve(rows), partition, rule.keys
        )
        segments_by_label = self._describe(name, rows, partitions={}, rule=rule)[
            "partitions"
        ]
        self._compact(
            name,
            {
                label: segments_by_label.setdefault(label, [])
                for label in written_labels
            },
            rule,
            partition,
        )
        for label in written_labels:
            segments_by_label[label].append([self.version, 1])
        return self._scan(
            name, [self._folder(name, self.version, label) for label in written_labels]
        )

    def merge(
        self, name: str, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite a table of bounded size with ``merge_fn`` applied to the union of its contents and ``rows``."""
        self.replace(name, merge_fn(self.stored(name, rows).unionByName(rows)))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition: Column | None = None,
        target_labels: Collection[str] = (_WHOLE_TABLE,),
    ) -> None:
        """Overwrite an unpartitioned table, or the partitions in ``target_labels``, with ``rows``."""
        written_labels = self._write(name, self.version, rows, partition)
        if unexpected_labels := set(written_labels) - set(target_labels):
            raise ValueError(
                f"rows of {name} fall outside the replaced partitions: {sorted(unexpected_labels)}"
            )
        existing_partitions = self.tables.get(name, {}).get("partitions", {})
        unchanged_partitions = {
            label: segments
            for label, segments in existing_partitions.items()
            if label not in target_labels
        }
        self.tables[name] = {
            "schema": rows.schema.jsonValue(),
            "partitions": unchanged_partitions
            | {label: [[self.version, 1]] for label in written_labels},
        }

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to an append-only table and return them as written."""
        self._describe(name, rows, since=self.version)["until"] = self.version
        folder = self._folder(name, self.version)
        rows.write.parquet(folder, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(folder)

    def drop(self, name: str) -> DataFrame:
        """Drop the table and return its previous contents. Data files are retained for earlier snapshots."""
        df = self.read(name)
        del self.tables[name]
        return df

    def _write(
        self,
        name: str,
        version: int | str,
        rows: DataFrame,
        partition: Column | None,
        sort_keys: Sequence[str] = (),
    ) -> list[str]:
        """Write one folder per partition and return the labels. Sorting lets key lookups skip most Parquet pages."""
        folder = self._folder(name, version)
        output_df = rows.withColumn(_PART, _partition_label(partition))
        if partition is not None:
            bucketed_df = output_df.withColumn(
                "_lane", pmod(xxhash64(_PART, *sort_keys), _LANES)
            )
            output_df = (
                cluster_for_write(bucketed_df, [_PART, "_lane"])
                .drop("_lane")
                .sortWithinPartitions(_PART, *sort_keys)
            )
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(folder, mode="overwrite", partitionBy=_PART)
        children = SharedPath(self.spark, folder).children()
        return [
            child.partition("=")[2]
            for child in children
            if child.startswith(f"{_PART}=")
        ]

    def _describe(self, name: str, rows: DataFrame, **initial_metadata: object) -> dict:
        """Get or create the table's metadata, evolving its schema to include any new columns in ``rows``."""
        metadata = self.tables.setdefault(
            name, {"schema": rows.schema.jsonValue(), **initial_metadata}
        )
        fields = {
            field.name: field for field in StructType.fromJson(metadata["schema"])
        }
        for field in rows.schema:
            if (
                stored_type := fields.setdefault(field.name, field).dataType
            ) != field.dataType:
                raise ValueError(
                    f"{name} stores {field.name} as {stored_type.simpleString()} and takes no other type"
                )
        metadata["schema"] = StructType(list(fields.values())).jsonValue()
        return metadata

    def _compact(
        self,
        name: str,
        segments_by_label: dict[str, list],
        rule: MergeRule,
        partition: Column | None,
    ) -> None:
        """Compact each partition's newest folders into one when enough of them hold the same number of batches."""
        to_compact = {
            label: segments[-count:]
            for label, segments in segments_by_label.items()
            if (count := _n_to_compact(segments))
        }
        if to_compact:
            folders = [
                self._folder(name, version, label)
                for label, segments in to_compact.items()
                for version, _ in segments
            ]
            version = f"{self.version}-compacted"
            self._write(
                name,
                version,
                rule.resolve(self._scan(name, folders)),
                partition,
                rule.keys,
            )
            for label, segments in to_compact.items():
                segments_by_label[label][-len(segments) :] = [
                    [version, sum(n_batches for _, n_batches in segments)]
                ]


class BatchStore:
    """A folder of tables that are updated together atomically, with a commit log of applied batches.

    Every job that writes to the store parses dates with ``date_formats`` in addition to ``yyyy-M-d``. The formats are
    persisted, and batches using different ones are rejected until :meth:`adopt_date_formats` has backfilled the data.
    """

    def __init__(
        self, spark: SparkSession, root: str, date_formats: Sequence[str] = ()
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.date_formats = list(date_formats)
        self._commits = SharedPath(spark, f"{self.root}/commits")
        self._version = 0

    @property
    def position(self) -> Position | None:
        """The position of the last committed batch, or None for a new store."""
        return self._last_commit()["position"]

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit, isolated from later batches."""
        return Snapshot(self.spark, self.root, self._last_commit())

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def apply(self, position: Position, change: Callable[[Update], object]) -> bool:
        """Run ``change`` and commit its writes, unless the batch is already committed. Return whether it ran.

        Positions must increase from batch to batch, like micro-batch IDs.
        """
        commit = self._last_commit()
        if (last_position := commit["position"]) is not None:
            if type(position) is not type(last_position):
                raise ValueError(
                    f"{self.root} is fed by another kind of job: its last batch was {last_position!r}"
                )
            if position <= last_position:
                return False
        if commit["date_formats"] != self.date_formats:
            raise ValueError(
                f"{self.root} has the date formats {commit['date_formats']}; backfill it first"
            )
        self._commit(commit | {"position": position}, change)
        return True

    def apply_next(self, change: Callable[[Update], object]) -> None:
        """Run ``change`` and commit it as the next batch, for jobs that track their progress in a store table."""
        self.apply(f"batch {self._last_commit()['version'] + 1:010d}", change)

    def adopt_date_formats(self, backfill_fn: Callable[[Update], object]) -> bool:
        """If date formats were added, run ``backfill_fn`` and commit them with its writes. Return whether it ran."""
        commit = self._last_commit()
        if (stored_formats := commit["date_formats"]) == self.date_formats:
            return False
        if self.date_formats[: len(stored_formats)] != stored_formats:
            raise ValueError(
                f"date formats can only be added after those that {self.root} has: {stored_formats}"
            )
        self._commit(commit | {"date_formats": self.date_formats}, backfill_fn)
        return True

    def superseded_folders(self) -> list[str]:
        """List the partition folders replaced by later batches, which a retention policy may remove."""
        snapshot = self.snapshot()
        superseded = []
        for name in (
            name
            for name, metadata in snapshot.tables.items()
            if "partitions" in metadata
        ):
            active_folders = set(snapshot.folders(name))
            table_path = SharedPath(self.spark, f"{self.root}/{name}")
            for version in table_path.children():
                if (
                    int(version.partition("=")[2].removesuffix("-compacted"))
                    <= snapshot.version
                ):
                    parts = (
                        part
                        for part in (table_path / version).children()
                        if part.startswith(f"{_PART}=")
                    )
                    superseded += sorted(
                        {f"{table_path}/{version}/{part}" for part in parts}
                        - active_folders
                    )
        return superseded

    def _commit(self, commit: dict, change: Callable[[Update], object]) -> None:
        commit["version"] += 1
        change(Update(self.spark, self.root, commit))
        self._commit_file(commit["version"]).create_text(json.dumps(commit))

    def _last_commit(self) -> dict:
        # Commit versions are contiguous, so an exponential search finds the latest without listing them all.
        step = 1
        while step:
            if self._commit_file(self._version + step).exists():
                self._version += step
                step *= 2
            else:
                step //= 2
        if not self._version:
            return {
                "version": 0,
                "position": None,
                "tables": {},
                "settings": {},
                "date_formats": self.date_formats,
            }
        return json.loads(self._commit_file(self._version).read_text())

    def _commit_file(self, version: int) -> SharedPath:
        return self._commits / f"{version:010d}.json"


def _n_to_compact(segments: Sequence[Sequence]) -> int:
    """Return how many of a partition's newest folders to compact. Compacting one tier may cascade into the next."""
    batch_counts = [n_batches for _, n_batches in segments]
    while (
        batch_counts
        and batch_counts[-_FOLDERS_PER_COMPACTION:]
        == batch_counts[-1:] * _FOLDERS_PER_COMPACTION
    ):
        batch_counts[-_FOLDERS_PER_COMPACTION:] = [
            batch_counts[-1] * _FOLDERS_PER_COMPACTION
        ]
    return (
        len(segments) - len(batch_counts) + 1
        if len(batch_counts) < len(segments)
        else 0
    )


def get_partition_labels(rows: DataFrame, partition: Column | None) -> set[str]:
    """Return the distinct partition labels of ``rows``."""
    if partition is None:
        return {_WHOLE_TABLE}
    return {
        label
        for (label,) in rows.select(_partition_label(partition)).distinct().collect()
    }


def _partition_label(partition: Column | None) -> Column:
    return (
        lit(_WHOLE_TABLE)
        if partition is None
        else coalesce(partition.cast("string"), lit(NULL_PARTITION))
    )
