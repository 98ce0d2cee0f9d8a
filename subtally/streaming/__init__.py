"""Structured Streaming jobs that incrementally update tables and metrics.

These jobs use no watermarks. Rows can arrive weeks late and would be dropped, and a single future date from
an incorrect clock would advance the watermark past all valid rows. State is kept in partitioned
tables of a :class:`~subtally.sources.batch_store.BatchStore` instead of the executors' state stores, and each
micro-batch reads and writes only the affected partitions.

Every job takes streaming DataFrames and a store and returns a ``DataStreamWriter``; the caller sets the
trigger and starts the query.
"""
