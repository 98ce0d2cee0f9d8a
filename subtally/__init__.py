"""Subscription analytics on Apache Spark: from raw exports through staging and marts to metrics and models."""

from subtally.layers.warehouse import Warehouse, open_warehouse
from subtally.sources.batch_store import BatchStore
from subtally.sources.stores import CatalogStore, FolderStore, TableStore

__all__ = [
    "BatchStore",
    "CatalogStore",
    "FolderStore",
    "TableStore",
    "Warehouse",
    "open_warehouse",
]
