"""Extract arbitrary tag lists in fixed-length batches, sampled at an interval.

Sampling keeps the first reading in each time bucket. Buckets are aligned to the batch start.
"""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat, xxhash64, zeroifnull

from potsync.functions import clock
from potsync.operators.extract import filter_time_range
from potsync.operators.ordering import get_first_per_group
from potsync.operators.sampling import SERIES_KEYS, get_sampled_series
from potsync.paths import StoragePath
from potsync.plans.batches import Batches, deduplicate_tags
from potsync.schemas import SAMPLES
from potsync.sinks.archive_table import ArchiveTable
from potsync.sinks.folder import write_folder

_BUCKET_KEYS = ["bucket_start", "tag"]


def extract_frame(
    readings: DataFrame, tag_list: DataFrame, batches: Batches
) -> DataFrame:
    """Sample each listed tag at its own interval, in the batches that start after its creation."""
    batched = batches.assign(readings, get_sampled_series(tag_list), created_only=True)
    bucketed = batched.withColumn("bucket_start", batches.bucket_of("ts", col("step")))
    return get_first_per_group(
        bucketed, ["bucket_start", *SERIES_KEYS], ["ts", "seq"]
    ).select(
        *SERIES_KEYS,
        concat("server", "tag").alias("path"),
        clock.start_of_day("batch_start").alias("batch_start"),
        "bucket_start",
        "ts",
        "numval",
        "strval",
    )


def extract_to_folder(
    readings: DataFrame,
    tag_list: DataFrame,
    batches: Batches,
    step_seconds: int,
    location: str,
    *,
    replace_content: bool = False,
) -> None:
    """Sample all listed tags every ``step_seconds`` into a plain folder, in a single write."""
    samples = _sample_readings(
        readings, tag_list, batches, step_seconds, created_only=False
    )
    write_folder(samples.select(*SAMPLES.names), location, replace=replace_content)


def extract_to_table(
    readings: DataFrame,
    tag_list: DataFrame,
    batches: Batches,
    step_seconds: int,
    table: ArchiveTable,
    batches_per_write: int = 52,
) -> None:
    """Sample already-created tags every ``step_seconds`` and append to a date-partitioned table.

    The last completed day is recorded alongside the table after each write, and a restart resumes
    from there. A different tag list starts from the beginning. Existing buckets are skipped.
    """
    if batches_per_write < 1:
        raise ValueError("a write takes at least one batch")
    progress_path = _get_progress_path(table, tag_list, batches, step_seconds)
    start = batches.start
    if last_finished_day := _read_last_finished_day(progress_path):
        completed_batches = ((last_finished_day - start).days + 1) // batches.days
        start += timedelta(days=completed_batches * batches.days)
    while start < batches.stop:
        end = min(
            start + timedelta(days=batches_per_write * batches.days), batches.stop
        )
        chunk = replace(batches, start=start, end=end)
        existing = filter_time_range(table.read(), start, end)
        existing = existing.select(
            chunk.bucket_of("ts", step_seconds).alias("bucket_start"), "tag"
        ).distinct()
        samples = _sample_readings(
            readings, tag_list, chunk, step_seconds, created_only=True
        )
        table.append(
            samples.join(existing, _BUCKET_KEYS, "left_anti").withColumns(
                clock.date_parts("ts")
            )
        )
        (progress_path / str(end - timedelta(days=1))).touch()
        start = end


def get_last_finished_day(
    table: ArchiveTable, tag_list: DataFrame, batches: Batches, step_seconds: int
) -> date | None:
    """Return the last extracted day for this tag list, start date, batch length and interval."""
    return _read_last_finished_day(
        _get_progress_path(table, tag_list, batches, step_seconds)
    )


def _get_progress_path(
    table: ArchiveTable, tag_list: DataFrame, batches: Batches, step_seconds: int
) -> StoragePath:
    hash_expr = F.hex(zeroifnull(bit_xor(xxhash64("tag", "creationdate"))))
    (tags_hash,) = deduplicate_tags(tag_list).agg(hash_expr).first()
    return (
        table.path
        / f"_finished/from-{batches.start}-by-{batches.days}d-every-{step_seconds}s-of-{tags_hash}"
    )


def _read_last_finished_day(progress_path: StoragePath) -> date | None:
    return max(map(date.fromisoformat, progress_path.names()), default=None)


def _sample_readings(
    readings: DataFrame,
    tag_list: DataFrame,
    batches: Batches,
    step_seconds: int,
    *,
    created_only: bool,
) -> DataFrame:
    if step_seconds < 1:
        raise ValueError("the interval lasts at least one second")
    batched = batches.assign(
        readings, deduplicate_tags(tag_list), created_only=created_only
    )
    bucketed = batched.withColumn("bucket_start", batches.bucket_of("ts", step_seconds))
    return get_first_per_group(bucketed, _BUCKET_KEYS, ["ts", "seq"])
