"""Dry-run queries that preview what the jobs would extract from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from potsync.defaults import AS_OF, BACKWARD_DAYS, LOAD_START
from potsync.operators.progress import filter_due_plants
from potsync.plans import backward, forward
from potsync.plans.batches import Batches, compute_batch_volumes
from potsync.plans.look_ahead import build_look_ahead_report
from potsync.session import checkpoint
from potsync.sources.tables import read_catalog, read_ranges, read_table


def forward_interval_plan(
    spark: SparkSession,
    data_dir: str,
    limit: datetime = AS_OF,
    default_start: datetime = LOAD_START,
    days_per_period: int = 1,
) -> DataFrame:
    """Return the windows per tag path, daily by default, that a catch-up load would cover."""
    catalog = read_catalog(spark, data_dir)
    ranges = checkpoint(read_ranges(spark, data_dir))
    start_times = forward.get_pot_start_times(ranges, catalog, limit, default_start)
    return forward.expand_windows_by_path(
        forward.plan_periods(start_times, limit, days_per_period), catalog
    )


def next_watermark(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Return the watermarks that lagging plants would reach after loading one more day per pot."""
    catalog = read_catalog(spark, data_dir)
    ranges = checkpoint(read_ranges(spark, data_dir))
    windows = forward.plan_next_day_windows(
        forward.get_pot_start_times(ranges, catalog, limit), limit
    )
    return forward.compute_watermarks(
        checkpoint(windows), filter_due_plants(catalog.plants, ranges, limit)
    )


def backward_window_plan(
    spark: SparkSession, data_dir: str, days: int = BACKWARD_DAYS
) -> DataFrame:
    """Return the daily windows per tag path that one backfill run would cover."""
    catalog = read_catalog(spark, data_dir)
    bounds = backward.get_backfill_bounds(read_ranges(spark, data_dir), catalog)
    return forward.expand_windows_by_path(
        backward.plan_daily_windows(bounds, days), catalog
    )


def batch_window_plan(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Return the weekly batches up to ``limit``, with their tag and reading counts."""
    return compute_batch_volumes(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "batch_tags"),
        Batches(LOAD_START.date(), limit.date(), days=7, include_partial=True),
    )


def empty_window_look_ahead(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Report how many days each requested window must be extended to include a reading."""
    return build_look_ahead_report(
        read_table(spark, data_dir, "readings"),
        read_catalog(spark, data_dir),
        read_table(spark, data_dir, "extract_requests"),
        limit,
    )
