"""Temporary tables for dry-running a job without modifying its real tables.

They are stored in new directories under ``spark.checkpoint.dir`` for the application's lifetime.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from potsync.functions import sql_string
from potsync.jobs.loading import Loader
from potsync.operators.progress import has_partition_mismatch
from potsync.session import create_scratch_dir
from potsync.sinks.archive_table import ArchiveTable
from potsync.sinks.staging import StagingArea
from potsync.sinks.wide_table import WideTable
from potsync.sources.tables import read_catalog, read_table


def copy_wide_table(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> WideTable:
    """Write a partitioned copy of the wide table in ``data_dir`` to a scratch directory."""
    wide_df = read_table(spark, data_dir, "pot_seconds")
    has_mismatches = not wide_df.filter(has_partition_mismatch()).isEmpty()
    table = WideTable(
        spark, create_scratch_dir(spark, "wide"), name, scan_all_months=has_mismatches
    )
    table.append(wide_df)
    return table


def copy_staging(spark: SparkSession, data_dir: str) -> StagingArea:
    """Copy the staged rows in ``data_dir`` to a temporary staging area."""
    staging = StagingArea(spark, create_scratch_dir(spark, "staging"))
    staging.stage(read_table(spark, data_dir, "staged_seconds"), "copy")
    return staging


def create_sandbox_loader(spark: SparkSession, data_dir: str) -> Loader:
    """Create a loader for ``data_dir`` with a copy of its wide table and an empty staging area."""
    return Loader(
        read_table(spark, data_dir, "readings"),
        read_catalog(spark, data_dir),
        copy_wide_table(spark, data_dir),
        StagingArea(spark, create_scratch_dir(spark, "staging")),
    )


@contextmanager
def new_archive(spark: SparkSession) -> Iterator[ArchiveTable]:
    """Yield an empty archive table and drop it from the catalog on exit."""
    name = f"rehearsal_archive_{uuid.uuid4().hex}"
    try:
        yield ArchiveTable(spark, create_scratch_dir(spark, "archive"), name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@contextmanager
def new_database(spark: SparkSession) -> Iterator[str]:
    """Create an empty database, yield its name, and drop it on exit."""
    name = f"rehearsal_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {sql_string(create_scratch_dir(spark, 'database'))}"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
