"""Data quality: source data profiling and audits of pipeline output."""
