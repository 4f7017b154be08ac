"""Build wide tables from scratch."""

from pyspark.sql import DataFrame

from potsync.functions.clock import MINUTE
from potsync.operators.catalog import TagCatalog
from potsync.operators.reshape import to_wide_buckets, to_wide_seconds
from potsync.sinks.wide_table import WideTable


def build_from_readings(
    readings: DataFrame, catalog: TagCatalog, table: WideTable
) -> None:
    """Populate an empty table with one row for each pot and second that has a reading."""
    _write_to_empty_table(table, to_wide_seconds(catalog.label(readings)))


def build_from_archive(
    archive: DataFrame,
    catalog: TagCatalog,
    table: WideTable,
    bucket_seconds: int = MINUTE,
) -> None:
    """Pivot the long-format archive into an empty wide table, one row per pot and time bucket."""
    _write_to_empty_table(
        table, to_wide_buckets(catalog.label(archive), bucket_seconds)
    )


def _write_to_empty_table(table: WideTable, df: DataFrame) -> None:
    """Write only to an empty table, as existing rows may no longer have source readings."""
    if not table.is_empty():
        raise ValueError(f"{table.path} is not empty; rebuild into a new location")
    table.append(df)
