"""Data sources and sinks: Parquet folders, catalogs, databases, CSV exports and batch stores."""
