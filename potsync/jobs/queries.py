"""Sandboxed runs of the jobs against a directory of input tables.

The inputs are never modified. Each job runs on a copy in a new directory under
``spark.checkpoint.dir``, which is kept for the application's lifetime, and returns its result.
"""

from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from potsync.defaults import (
    AS_OF,
    BACKWARD_DAYS,
    GRID_RUN_ENDS,
    GRID_SYNC_TIME,
    LOAD_START,
)
from potsync.functions.clock import MINUTE
from potsync.jobs import (
    archive,
    backward,
    batch,
    build,
    forward,
    maintenance,
    requests,
    sync,
)
from potsync.jobs.grid import extend_grid, get_grid_table
from potsync.jobs.ingest import ExportLandingZone
from potsync.jobs.loading import publish
from potsync.jobs.named import load_named_tables
from potsync.jobs.rehearsal import (
    copy_staging,
    copy_wide_table,
    create_sandbox_loader,
    new_archive,
    new_database,
)
from potsync.plans.batches import Batches
from potsync.schemas import SAMPLES
from potsync.session import checkpoint, create_scratch_dir
from potsync.sinks.archive_table import ArchiveTable
from potsync.sinks.staging import StagingArea
from potsync.sinks.wide_table import WideTable
from potsync.sources.tables import read_catalog, read_ranges, read_table


def _make_batches(days: int, limit: datetime) -> Batches:
    return Batches(LOAD_START.date(), limit.date(), days)


def wide_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the wide table from all landed readings."""
    table = WideTable(spark, create_scratch_dir(spark, "wide"))
    readings = read_table(spark, data_dir, "readings")
    build.build_from_readings(readings, read_catalog(spark, data_dir), table)
    return table.read()


def archive_to_wide_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format archive to wide format, with one row per pot and minute."""
    table = WideTable(spark, create_scratch_dir(spark, "minutes"))
    archive_df = read_table(spark, data_dir, "tag_archive")
    build.build_from_archive(archive_df, read_catalog(spark, data_dir), table, MINUTE)
    return table.read()


def forward_catch_up(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Load lagging plants up to ``limit`` and return the wide table."""
    loader = create_sandbox_loader(spark, data_dir)
    forward.catch_up(loader, limit)
    return loader.table.read()


def forward_round_staged(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Stage one day per lagging pot, extending empty windows, and return the staged rows."""
    staging = StagingArea(spark, create_scratch_dir(spark, "staging"))
    forward.stage_next_day(
        read_table(spark, data_dir, "readings"),
        read_catalog(spark, data_dir),
        checkpoint(read_ranges(spark, data_dir)),
        staging,
        limit,
    )
    return staging.read()


def forward_daily_runs(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Replay the last four daily catch-ups and return the seconds each added and replaced per pot."""
    limits = [limit - timedelta(days=days_ago) for days_ago in (3, 2, 1, 0)]
    return forward.replay_catch_ups(create_sandbox_loader(spark, data_dir), limits)


def backward_fill(
    spark: SparkSession, data_dir: str, days: int = BACKWARD_DAYS
) -> DataFrame:
    """Backfill the ``days`` before each pot's first loaded day and return the wide table."""
    loader = create_sandbox_loader(spark, data_dir)
    backward.fill(loader, days)
    return loader.table.read()


def backward_fill_least_filled(
    spark: SparkSession, data_dir: str, days: int = BACKWARD_DAYS
) -> DataFrame:
    """Backfill only the pots with the shortest history and count the rows added per partition."""
    changes = backward.fill(
        create_sandbox_loader(spark, data_dir), days, only_least_filled=True
    )
    return changes.select("plant", "pot", "ym", "rows_written")


def backward_fill_repeated(
    spark: SparkSession, data_dir: str, days: int = BACKWARD_DAYS
) -> DataFrame:
    """Return each pot's backfill progress after twenty runs."""
    return backward.backfill_repeatedly(
        create_sandbox_loader(spark, data_dir), days=days
    )


def two_way_sync(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Run a catch-up followed by a backfill and reconcile the row counts per partition."""
    return sync.sync_with_reconciliation(create_sandbox_loader(spark, data_dir), limit)


def requested_windows_to_staging(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Stage and return the per-second wide rows for every requested window."""
    staging = requests.get_request_staging(spark, create_scratch_dir(spark, "staging"))
    requests.stage_requests(
        read_table(spark, data_dir, "readings"),
        read_catalog(spark, data_dir),
        read_table(spark, data_dir, "extract_requests"),
        staging,
        limit,
    )
    return staging.read()


def staging_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending staged rows and return the wide table."""
    table = copy_wide_table(spark, data_dir)
    publish(copy_staging(spark, data_dir), table)
    return table.read()


def named_tables_load(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Load the wide table and the archive by name and return their partition statistics."""
    with new_database(spark) as database:
        wide_name = f"{database}.pot_seconds"
        archive_name = f"{database}.tag_archive"
        copy_wide_table(spark, data_dir, wide_name)
        archive_table = ArchiveTable(
            spark, create_scratch_dir(spark, "archive"), archive_name
        )
        archive_table.append(read_table(spark, data_dir, "tag_archive"))
        return load_named_tables(
            wide_name,
            archive_name,
            copy_staging(spark, data_dir),
            read_table(spark, data_dir, "readings"),
            read_table(spark, data_dir, "batch_tags"),
            limit,
        )


def late_readings_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return the wide rows affected by late-arriving readings."""
    return maintenance.repair_late_readings(
        read_table(spark, data_dir, "readings"),
        read_catalog(spark, data_dir),
        copy_wide_table(spark, data_dir),
    )


def missing_days_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill whole days missing within the loaded ranges and return the added rows."""
    return maintenance.backfill_missing_days(create_sandbox_loader(spark, data_dir))


def wide_table_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the wide table to one row per pot and second and return it."""
    table = copy_wide_table(spark, data_dir)
    maintenance.compact(table)
    return table.read()


def batch_extract_frame(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Sample each batch tag at its own interval over complete weeks."""
    readings = read_table(spark, data_dir, "readings")
    tag_list = read_table(spark, data_dir, "batch_tags")
    return batch.extract_frame(readings, tag_list, _make_batches(7, limit))


def batch_extract_to_table(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Sample the batch tags every minute over complete weeks into a date-partitioned table."""
    readings = read_table(spark, data_dir, "readings")
    tag_list = read_table(spark, data_dir, "batch_tags")
    with new_archive(spark) as table:
        batch.extract_to_table(
            readings, tag_list, _make_batches(7, limit), MINUTE, table
        )
    return table.read()


def batch_extract_to_folder(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Sample all batch tags every ten seconds over complete 30-day batches into a Parquet folder."""
    output_dir = create_scratch_dir(spark, "extract")
    readings = read_table(spark, data_dir, "readings")
    tag_list = read_table(spark, data_dir, "batch_tags")
    batch.extract_to_folder(
        readings, tag_list, _make_batches(30, limit), 10, output_dir
    )
    return spark.read.schema(SAMPLES).parquet(output_dir)


def sync_grid_runs(
    spark: SparkSession, data_dir: str, sync_time: datetime = GRID_SYNC_TIME
) -> DataFrame:
    """Sample the batch tags on a time grid aligned to ``sync_time``, in three incremental runs."""
    readings = read_table(spark, data_dir, "readings")
    tag_list = read_table(spark, data_dir, "batch_tags")
    table = get_grid_table(spark, create_scratch_dir(spark, "grid"))
    for start, end in pairwise([None, *GRID_RUN_ENDS, None]):
        extend_grid(readings, tag_list, table, sync_time, start, end)
    return table.read().drop("seq", "day")


def archive_catch_up(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Incrementally load each batch tag up to ``limit`` and return the archive."""
    readings = read_table(spark, data_dir, "readings")
    tag_list = read_table(spark, data_dir, "batch_tags")
    with new_archive(spark) as table:
        table.append(read_table(spark, data_dir, "tag_archive"))
        archive.catch_up_archive(readings, tag_list, table, limit)
    return table.read()


def export_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all exported files and return the typed readings and quarantined lines."""
    landing_zone = ExportLandingZone(spark, create_scratch_dir(spark, "exports"))
    landing_zone.ingest(read_table(spark, data_dir, "export_lines"))
    return landing_zone.readings().unionByName(
        landing_zone.quarantine(), allowMissingColumns=True
    )


def export_files_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in the exported files without nulling existing values and return the wide table."""
    landing_zone = ExportLandingZone(spark, create_scratch_dir(spark, "exports"))
    landing_zone.ingest(read_table(spark, data_dir, "export_lines"))
    table = copy_wide_table(spark, data_dir)
    landing_zone.merge_into(table, read_catalog(spark, data_dir))
    return table.read()
