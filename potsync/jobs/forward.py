"""Incremental loads that bring the wide table up to date."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from potsync.defaults import LOAD_START
from potsync.functions import clock
from potsync.functions.values import landing_time
from potsync.jobs.loading import Loader, log_dataframe
from potsync.operators.catalog import TagCatalog
from potsync.operators.extract import PotWindows
from potsync.operators.progress import find_lagging_plants, get_plant_ranges
from potsync.operators.reshape import to_wide_seconds
from potsync.plans import forward
from potsync.plans.look_ahead import extend_empty_windows
from potsync.schemas import POT_KEYS
from potsync.session import checkpoint
from potsync.sinks.staging import StagingArea

JOB = "forward"


@dataclass(frozen=True)
class CatchUpResult:
    """The time window loaded for each pot, and the changes per partition."""

    windows: DataFrame
    changes: DataFrame


def catch_up(
    loader: Loader, limit: datetime, default_start: datetime = LOAD_START
) -> CatchUpResult:
    """Load every pot of the plants that are a day or more behind, up to ``limit``.

    A single scan of the readings covers all plants, pots and days. Nothing is written if no plant
    is lagging, and reruns are idempotent.
    """
    loader.publish()
    ranges = loader.table.pot_ranges()
    _log_lagging_plants(ranges, loader.catalog, limit, default_start)
    start_times = forward.get_pot_start_times(
        ranges, loader.catalog, limit, default_start
    )
    windows = PotWindows(forward.plan_catch_up_windows(start_times, limit))
    loader.stage(windows, JOB)
    return CatchUpResult(windows.frame, loader.publish())


def stage_next_day(
    readings: DataFrame,
    catalog: TagCatalog,
    ranges: DataFrame,
    staging: StagingArea,
    limit: datetime,
    default_start: datetime = LOAD_START,
) -> None:
    """Stage one day per pot in lagging plants, from its last loaded day, without publishing.

    An empty window is extended until it contains readings. Reruns do not stage duplicates.
    """
    _log_lagging_plants(ranges, catalog, limit, default_start)
    log_dataframe("Latest loaded time per pot", ranges.select(*POT_KEYS, "max_ts"))
    start_times = forward.get_pot_start_times(
        ranges, catalog, limit, default_start, repeat_last_day=True
    )
    planned_windows = checkpoint(forward.plan_next_day_windows(start_times, limit))
    log_dataframe(
        "Earliest planned window end",
        planned_windows.agg(F.min("end_time").alias("end_time")),
    )
    windows = extend_empty_windows(readings, catalog, planned_windows, limit)
    if not windows.is_empty:
        staging.stage_changes(to_wide_seconds(windows.extract(readings, catalog)), JOB)


def replay_catch_ups(loader: Loader, limits: Sequence[datetime]) -> DataFrame:
    """Run a catch-up for each limit in order, using only the readings that landed before it.

    Returns the number of seconds added and replaced per run and pot.
    """
    if not limits:
        raise ValueError("a replay takes at least one limit")
    changes, windows = [], []
    for limit in limits:
        run_limit = clock.timestamp_literal(limit)
        landed_readings = loader.readings.filter(landing_time() < run_limit)
        result = catch_up(replace(loader, readings=landed_readings), limit)
        changes.append(result.changes.withColumn("run_limit", run_limit))
        windows.append(result.windows.withColumn("run_limit", run_limit))
    return (
        reduce(DataFrame.unionByName, changes)
        .join(reduce(DataFrame.unionByName, windows), ["run_limit", *POT_KEYS])
        .groupBy("run_limit", *POT_KEYS, "start_time")
        .agg(
            F.sum(col("rows_written") - col("keys_replaced")).alias("seconds_added"),
            F.sum("keys_replaced").alias("seconds_replaced"),
            F.max("latest").alias("last_ts"),
        )
    )


def _log_lagging_plants(
    ranges: DataFrame, catalog: TagCatalog, limit: datetime, default_start: datetime
) -> None:
    lagging_plants = find_lagging_plants(
        get_plant_ranges(ranges), catalog.plants, limit, default_start
    )
    log_dataframe("Plants a day or more behind", lagging_plants)
