"""Predefined data quality audits over a directory of input tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from potsync.defaults import AS_OF
from potsync.operators.catalog import TagCatalog
from potsync.quality import feed, sensors, table, tags
from potsync.sources.tables import read_catalog, read_ranges, read_table


def _read_audit_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, TagCatalog]:
    wide = read_table(spark, data_dir, "pot_seconds")
    return wide, read_table(spark, data_dir, "readings"), read_catalog(spark, data_dir)


def tag_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pot has exactly one tag per sensor column of the wide table."""
    return tags.audit_catalog(read_catalog(spark, data_dir))


def unmapped_and_silent_tags(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Find tags not mapped to the wide table, and valid tags with no readings for a week."""
    readings = read_table(spark, data_dir, "readings")
    return tags.audit_tag_coverage(
        readings, read_catalog(spark, data_dir), limit - timedelta(days=7)
    )


def batch_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors in the batch tag list that cause extractions to skip or duplicate a tag."""
    tag_list = read_table(spark, data_dir, "batch_tags")
    return tags.audit_tag_list(tag_list, read_table(spark, data_dir, "readings"))


def repeated_seconds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting seconds per partition."""
    return table.count_duplicate_seconds(read_table(spark, data_dir, "pot_seconds"))


def unusable_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wide rows per plant with the wrong month partition, a null pot, or all-null values."""
    wide = read_table(spark, data_dir, "pot_seconds")
    return table.count_invalid_rows(wide, read_table(spark, data_dir, "plants"))


def wide_source_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the wide table against the source readings, per pot and day."""
    return table.reconcile(*_read_audit_inputs(spark, data_dir))


def pot_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage over each pot's loaded range."""
    return table.compute_daily_coverage(read_table(spark, data_dir, "pot_seconds"))


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least a minute, and how much of each can be backfilled from readings."""
    return table.find_gaps(*_read_audit_inputs(spark, data_dir))


def approx_pending_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending wide rows before and after each pot's loaded range."""
    readings = read_table(spark, data_dir, "readings")
    return table.compute_backlog(
        read_ranges(spark, data_dir), readings, read_catalog(spark, data_dir)
    )


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fault and status messages, which the wide table drops, into episodes per tag."""
    return sensors.find_status_episodes(read_table(spark, data_dir, "readings"))


def frozen_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive readings in which a sensor reports the same value."""
    return sensors.find_frozen_runs(read_table(spark, data_dir, "readings"))


def clipped_tag_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's baseline mean and range, excluding outliers."""
    return sensors.compute_clipped_baselines(read_table(spark, data_dir, "readings"))


def second_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost by downsampling to one value per second, per pot and sensor kind."""
    readings = read_table(spark, data_dir, "readings")
    return feed.audit_second_collisions(readings, read_catalog(spark, data_dir))


def resent_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count resent readings, and how many of them were revised, per tag and month."""
    return feed.audit_resent_readings(read_table(spark, data_dir, "readings"))


def clock_ahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clock skew for tags whose event times are later than their ingestion times."""
    return feed.detect_clock_skew(read_table(spark, data_dir, "readings"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate value quantiles per tag and month."""
    return feed.compute_value_quantiles(read_table(spark, data_dir, "readings"))


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion latency per plant, to show how long loads should wait for late data."""
    readings = read_table(spark, data_dir, "readings")
    return feed.compute_landing_delays(readings, read_catalog(spark, data_dir))


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest-volume tags (heavy hitters) in each month."""
    return feed.find_heavy_hitter_tags(read_table(spark, data_dir, "readings"))
