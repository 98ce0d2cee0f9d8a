"""Batch jobs that write tables: loading, publishing each layer, the full refresh and incremental merges."""
