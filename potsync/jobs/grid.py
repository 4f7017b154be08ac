"""Incrementally sample readings into a table on a fixed time grid, without gaps or duplicates."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from potsync.functions import clock
from potsync.operators.extract import filter_time_range
from potsync.operators.matching import null_safe_semi_join
from potsync.operators.ordering import get_first_per_group
from potsync.operators.sampling import get_first_per_bucket, get_sampled_series
from potsync.operators.sizing import broadcast_if_small
from potsync.schemas import DATE, DOUBLE, LONG, TEXT, TIME, build_schema
from potsync.session import checkpoint
from potsync.sinks.partitioned import PartitionedTable

_SERIES_KEYS = ["tag", "sample_interval"]
_BUCKET_KEYS = ["bucket_start", *_SERIES_KEYS, "day"]
_EXTRACT_SCHEMA = build_schema(
    tag=TEXT,
    sample_interval=TEXT,
    bucket_start=TIME,
    ts=TIME,
    numval=DOUBLE,
    strval=TEXT,
    seq=LONG,
    day=DATE,
)


def get_grid_table(
    spark: SparkSession, location: str, name: str | None = None
) -> PartitionedTable:
    """Return the table of first readings per tag, interval and bucket, partitioned by bucket day."""
    return PartitionedTable(
        spark, location, _EXTRACT_SCHEMA, ["day"], sort_by="bucket_start", name=name
    )


def extend_grid(
    readings: DataFrame,
    tag_list: DataFrame,
    table: PartitionedTable,
    sync_time: datetime,
    start: datetime | None = None,
    end: datetime | None = None,
) -> None:
    """Sample the readings in ``[start, end)``, unbounded by default, and upsert them into the table.

    Each bucket keeps its earliest reading, whether existing or new. Runs may therefore split a
    bucket, overlap, repeat or execute in any order. A table's sync time is fixed by its first run.
    """
    series = broadcast_if_small(
        get_sampled_series(tag_list).select(*_SERIES_KEYS, "step").distinct()
    )
    if start or end:
        readings = filter_time_range(
            readings, start or datetime.min, end or datetime.max
        )
    first_readings = get_first_per_bucket(readings, series, sync_time, _SERIES_KEYS)
    _register_grid_alignment(table, sync_time)
    table.recover()
    samples = checkpoint(
        first_readings.withColumn("day", clock.day_of("bucket_start")).to(
            _EXTRACT_SCHEMA
        )
    )
    if existing_partitions := table.folders(table.partitions_of(samples)):
        existing_samples = null_safe_semi_join(
            table.read(existing_partitions), samples, _BUCKET_KEYS
        )
        samples = checkpoint(
            get_first_per_group(
                samples.unionByName(existing_samples), _BUCKET_KEYS, ["ts", "seq"]
            )
        )
    table.upsert(samples, _BUCKET_KEYS)


def _register_grid_alignment(table: PartitionedTable, sync_time: datetime) -> None:
    marker_dir = table.path / "_sync_time"
    marker_name = f"{sync_time:%Y%m%dT%H%M%S}"
    if conflicting_markers := set(marker_dir.names()) - {marker_name}:
        raise ValueError(
            f"{table.path} is sampled with the sync time {conflicting_markers.pop()}"
        )
    (marker_dir / marker_name).touch()
