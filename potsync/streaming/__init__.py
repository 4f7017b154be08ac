"""Structured Streaming jobs that ingest readings from a landing directory."""
