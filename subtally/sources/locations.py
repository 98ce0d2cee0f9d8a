"""Create a table store from a configured location string."""

import os

from pyspark.sql import SparkSession

from subtally.sources.jdbc import JdbcStore
from subtally.sources.stores import CatalogStore, FolderStore, TableStore

# Database credentials come from the environment, which keeps them out of command lines and logs.
CREDENTIAL_VARIABLES = {"user": "SUBTALLY_DB_USER", "password": "SUBTALLY_DB_PASSWORD"}


def open_store(spark: SparkSession, location: str) -> TableStore:
    """Return the store for ``location``: ``jdbc:<url>#<schema>``, ``catalog:<database>`` or a folder path."""
    if location.startswith("jdbc:"):
        url, _, schema = location.partition("#")
        credentials = {
            key: os.environ[env_var]
            for key, env_var in CREDENTIAL_VARIABLES.items()
            if env_var in os.environ
        }
        return JdbcStore(spark, url, schema, credentials)
    if location.startswith("catalog:"):
        return CatalogStore(spark, location.removeprefix("catalog:"))
    return FolderStore(spark, location)
