"""Parquet sinks that are safe to retry after an interruption. Each assumes a single writer."""
