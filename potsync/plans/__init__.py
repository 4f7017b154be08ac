"""Extraction window planning for forward loads, backfills, fixed batches and ad hoc requests."""
