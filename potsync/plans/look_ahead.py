"""Extend empty windows until they contain data, so an outage does not stall a pot's load."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lead, when, zeroifnull

from potsync.functions import clock
from potsync.operators.catalog import TagCatalog
from potsync.operators.counting import count_distinct
from potsync.operators.extract import PotWindows, filter_valid_windows
from potsync.operators.ordering import cumulative_window
from potsync.schemas import POT_KEYS


def extend_empty_windows(
    readings: DataFrame, catalog: TagCatalog, windows: DataFrame, limit: datetime
) -> PotWindows:
    """Extend each window's end by the fewest whole days needed to include a reading.

    Adds ``days_added`` and ``first_ts``, and drops windows that would end after ``limit``.
    The extension is computed from the pot's first reading at or after the window start, without
    iterating over days.
    """
    end = col("end_time")
    first_ts = col("first_ts")
    ends_by_limit = end <= clock.timestamp_literal(limit)
    windows = filter_valid_windows(windows).filter(ends_by_limit)
    days_added = when(first_ts < end, 0).otherwise(
        clock.whole_days_between(end, first_ts) + 1
    )
    return PotWindows(
        windows.join(
            _find_first_readings(readings, catalog, windows, limit),
            [*POT_KEYS, "start_time"],
        )
        .withColumn("days_added", days_added)
        .withColumn("end_time", end + clock.days(col("days_added")))
        .filter(ends_by_limit)
    )


def _find_first_readings(
    readings: DataFrame, catalog: TagCatalog, windows: DataFrame, limit: datetime
) -> DataFrame:
    """Find the first reading timestamp at or after each distinct window start.

    A pot's start times define non-overlapping intervals, so each reading is matched only once.
    An empty interval takes the first reading of the next non-empty one.
    """
    keys = [*POT_KEYS, "start_time"]
    pot_partition = Window.partitionBy(*POT_KEYS)
    next_start = lead("start_time").over(pot_partition.orderBy("start_time"))
    end = coalesce(next_start, clock.timestamp_literal(limit))
    start_times = windows.select(*keys).repartition(*POT_KEYS).distinct()
    intervals = PotWindows(start_times.withColumn("end_time", end))
    look_ahead_window = cumulative_window(pot_partition.orderBy(desc("start_time")))
    return (
        intervals.extract(readings, catalog)
        .select(*keys, "ts")
        .unionByName(intervals.frame.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.min("ts").alias("ts"))
        .select(*keys, F.min("ts").over(look_ahead_window).alias("first_ts"))
    )


def build_look_ahead_report(
    readings: DataFrame, catalog: TagCatalog, requests: DataFrame, limit: datetime
) -> DataFrame:
    """Report the required extension and resulting reading count for each valid request."""
    extended = extend_empty_windows(readings, catalog, requests, limit)
    counts = count_distinct(extended.extract(readings, catalog), ["request_id"], "seq")
    return (
        filter_valid_windows(requests)
        .select("request_id")
        .join(extended.frame, "request_id", "left")
        .join(counts, "request_id", "left")
        .select(
            "request_id",
            "days_added",
            col("end_time").alias("final_end"),
            "first_ts",
            zeroifnull("distinct_count").alias("reading_count"),
        )
    )
