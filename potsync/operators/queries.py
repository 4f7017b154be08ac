"""Predefined catalog, progress and reshaping queries over a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from potsync.defaults import AS_OF, LOAD_START
from potsync.operators import extract, progress, reshape, sampling
from potsync.sources.tables import (
    read_catalog,
    read_boundary_partitions,
    read_ranges,
    read_table,
)


def tag_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing line with its parsed tag, plant, pot and kind, and a validity flag."""
    return read_catalog(spark, data_dir).lines()


def pot_first_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pot's first loaded timestamp, flagging the shortest histories in each plant."""
    return progress.get_first_loaded(read_boundary_partitions(spark, data_dir))


def pot_last_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pot's last loaded timestamp, ignoring months before its plant's ``min_ym``."""
    plants = read_table(spark, data_dir, "plants")
    return progress.get_last_loaded(read_boundary_partitions(spark, data_dir), plants)


def plant_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last loaded timestamp of each plant."""
    return progress.get_plant_extents(read_boundary_partitions(spark, data_dir))


def plant_lag_report(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Return the plants that are at least a day behind, including those never loaded."""
    plants = read_table(spark, data_dir, "plants")
    return progress.find_lagging_plants(plant_extent(spark, data_dir), plants, limit)


def plant_backward_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp from which each requested plant's backfill would work backward."""
    plants = read_table(spark, data_dir, "plants")
    return progress.get_backfill_starts(plant_extent(spark, data_dir), plants)


def pot_resume_points(
    spark: SparkSession, data_dir: str, limit: datetime = AS_OF
) -> DataFrame:
    """Return the resume point of each pot that is at least a day behind."""
    return progress.get_resume_points(read_ranges(spark, data_dir), limit)


def tag_last_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last archived timestamp of each batch tag."""
    archive = read_table(spark, data_dir, "tag_archive")
    return progress.get_archive_watermarks(
        archive, read_table(spark, data_dir, "batch_tags")
    )


def window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct numeric readings within each requested window."""
    windows = extract.PotWindows(read_table(spark, data_dir, "extract_requests"))
    readings = windows.extract(
        read_table(spark, data_dir, "readings"), read_catalog(spark, data_dir)
    )
    columns = ["request_id", "seq", "plant", "pot", "kind", "tag", "ts", "numval"]
    return readings.select(*columns).distinct()


def values_at_window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value of each of a pot's tags as of the start of each requested window."""
    requests = read_table(spark, data_dir, "extract_requests")
    as_of_values = extract.get_values_as_of(
        read_table(spark, data_dir, "readings"),
        read_catalog(spark, data_dir),
        requests.withColumnRenamed("start_time", "moment"),
    )
    return as_of_values.select("request_id", "tag", "kind", "reading_ts", "numval")


def union_reading_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ingested readings and the archive into one deduplicated numeric history."""
    readings = read_table(spark, data_dir, "readings")
    return extract.union_sources(readings, read_table(spark, data_dir, "tag_archive"))


def first_value_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each tag to its first reading per second."""
    return sampling.get_first_per_second(read_table(spark, data_dir, "readings"))


def source_sampled_extract(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
    sync_time: datetime = LOAD_START,
) -> DataFrame:
    """Sample each batch tag at its own interval, on a grid that stays aligned across extracts."""
    readings = read_table(spark, data_dir, "readings")
    batch_tags = read_table(spark, data_dir, "batch_tags")
    return sampling.sample_on_aligned_grid(readings, batch_tags, start, end, sync_time)


def resample_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each tag onto a five-second grid, without interpolating across outages."""
    return sampling.interpolate(read_table(spark, data_dir, "readings"))


def time_weighted_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's hourly mean, weighted by the duration of each value."""
    return sampling.compute_time_weighted_means(read_table(spark, data_dir, "readings"))


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide table to one row per value."""
    return reshape.to_long(read_table(spark, data_dir, "pot_seconds"))


def wide_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in the wide table with each sensor's last known value."""
    return reshape.forward_fill_wide(read_table(spark, data_dir, "pot_seconds"))
