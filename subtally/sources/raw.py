"""Read and validate raw-layer tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from subtally.concurrency import for_each_table
from subtally.sources.schemas import CHANNEL_SPEND, RAW_LAYER
from subtally.sources.stores import TableStore


def read_raw_table(store: TableStore, name: str) -> DataFrame:
    """Read the raw table ``name`` and validate it against its declared schema."""
    table_spec = CHANNEL_SPEND if name == CHANNEL_SPEND.name else RAW_LAYER[name]
    return table_spec.check(store.read(name))


def read_raw_layer(
    store: TableStore, names: Iterable[str] = tuple(RAW_LAYER)
) -> dict[str, DataFrame]:
    """Return the raw tables by name. Attempts every read, then raises one error listing all unreadable or invalid tables."""
    return for_each_table(
        store.spark, names, lambda name: read_raw_table(store, name), "read"
    )
