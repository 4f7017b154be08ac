"""Plan incremental load windows that bring lagging pots up to a cutoff time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, floor, lit, sequence

from potsync.defaults import LOAD_START
from potsync.functions import clock
from potsync.operators.catalog import TagCatalog
from potsync.operators.progress import filter_due_plants
from potsync.schemas import POT_KEYS

INTERVAL_COLUMNS = [
    *POT_KEYS,
    "tag",
    "path",
    "kind",
    "period",
    "start_time",
    "end_time",
]


def expand_windows_by_path(windows: DataFrame, catalog: TagCatalog) -> DataFrame:
    """Expand each pot window into one historian request per tag path."""
    path_windows = windows.join(catalog.paths(), POT_KEYS)
    return path_windows.select(*INTERVAL_COLUMNS, col("start_time").alias("sync_time"))


def get_pot_start_times(
    ranges: DataFrame,
    catalog: TagCatalog,
    limit: datetime,
    default_start: datetime = LOAD_START,
    *,
    repeat_last_day: bool = False,
) -> DataFrame:
    """Return ``(plant, pot, start_time)`` for each pot of a due plant, floored to midnight.

    A partially loaded day is reloaded in full. A day loaded through its last second is reloaded
    only if ``repeat_last_day`` is set.
    """
    resume_ts = col("max_ts") + clock.seconds(0 if repeat_last_day else 1)
    start = clock.start_of_day(
        coalesce(resume_ts, clock.timestamp_literal(default_start))
    )
    return (
        filter_due_plants(catalog.pots(), ranges, limit)
        .join(ranges, POT_KEYS, "left")
        .select(*POT_KEYS, start.alias("start_time"))
    )


def plan_catch_up_windows(start_times: DataFrame, limit: datetime) -> DataFrame:
    """Plan one window per pot from its start time to ``limit``.

    One-second buckets never span midnight, so this yields the same rows as loading day by day.
    """
    end = clock.timestamp_literal(limit)
    return start_times.filter(col("start_time") < end).withColumn("end_time", end)


def plan_periods(
    start_times: DataFrame, limit: datetime, days_per_period: int = 1
) -> DataFrame:
    """Plan consecutive full periods, numbered from 1, between each start time and ``limit``."""
    if days_per_period < 1:
        raise ValueError("a period lasts at least one day")
    remaining_days = clock.whole_days_between(
        "start_time", clock.timestamp_literal(limit)
    )
    num_periods = floor(remaining_days / days_per_period).cast("int")
    end = col("start_time") + clock.days(col("period") * days_per_period)
    return (
        start_times.filter(num_periods > 0)
        .withColumn("period", explode(sequence(lit(1), num_periods)))
        .select(
            *POT_KEYS,
            "period",
            (end - clock.days(days_per_period)).alias("start_time"),
            end.alias("end_time"),
        )
    )


def plan_next_day_windows(start_times: DataFrame, limit: datetime) -> DataFrame:
    """Plan the next one-day window for each pot, if it ends at or before ``limit``."""
    end = col("start_time") + clock.days(1)
    return start_times.filter(end <= clock.timestamp_literal(limit)).withColumn(
        "end_time", end
    )


def compute_watermarks(windows: DataFrame, plants: DataFrame) -> DataFrame:
    """Compute the per-plant and overall watermarks that loading ``windows`` would reach."""
    return (
        plants.join(windows, "plant", "left")
        .groupBy("plant")
        .agg(
            count("pot").alias("pots_planned"),
            F.min("end_time").alias("plant_watermark"),
        )
        .withColumn("overall_watermark", windows.agg(F.min("end_time")).scalar())
    )
