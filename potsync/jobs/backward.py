"""Historical backfills of the wide table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from potsync.defaults import BACKWARD_DAYS, BACKWARD_RUNS
from potsync.functions.values import count_non_null
from potsync.jobs.loading import Loader, log_dataframe
from potsync.operators.extract import PotWindows
from potsync.operators.progress import get_backfill_starts, get_plant_ranges
from potsync.plans import backward
from potsync.schemas import KINDS, POT_KEYS
from potsync.session import checkpoint
from potsync.sinks.staging import parse_job_name, parse_plant_code

JOB = "backward"


def find_interrupted_plants(loader: Loader) -> set[str]:
    """Return the plants with a backfill that was staged but not fully published."""
    return {
        parse_plant_code(entry)
        for entry in loader.staging.pending()
        if parse_job_name(entry) == JOB
    }


def fill(
    loader: Loader,
    days: int = BACKWARD_DAYS,
    *,
    only_least_filled: bool = False,
    skip_plants: Collection[str] = (),
) -> DataFrame:
    """Backfill the ``days`` before each pot's first loaded day and return the changes per partition.

    Each run goes further back. If a plant's last run was interrupted, it is only completed.
    """
    excluded_plants = [*find_interrupted_plants(loader), *skip_plants]
    recovered_changes = loader.publish()
    bounds = backward.get_backfill_bounds(
        _get_loaded_ranges(loader), loader.catalog, only_least_filled=only_least_filled
    )
    windows = backward.plan_backfill_windows(
        bounds.filter(~col("plant").isin(excluded_plants)), days
    )
    loader.stage(PotWindows(windows), JOB)
    return loader.publish().unionByName(
        recovered_changes.filter(col("plant").isin(excluded_plants))
    )


def backfill_repeatedly(
    loader: Loader, runs: int = BACKWARD_RUNS, days: int = BACKWARD_DAYS
) -> DataFrame:
    """Apply the equivalent of ``runs`` calls to ``fill`` in a single publish.

    Returns each pot's earliest timestamp before and after, and counts of the added data. After an
    interruption, the next call completes the publish and continues from the resulting table state.
    """
    loader.publish()
    ranges = _get_loaded_ranges(loader)
    bounds = backward.get_backfill_bounds(ranges, loader.catalog)
    windows = PotWindows(
        backward.plan_repeated_backfill_windows(
            loader.readings, loader.catalog, bounds, runs, days
        )
    )
    loader.stage(windows, JOB)
    staged_stats = checkpoint(
        loader.staging.read()
        .groupBy(*POT_KEYS)
        .agg(
            F.min("ts").alias("first_added"),
            count("*").alias("rows_added"),
            F.sum(count_non_null(KINDS)).alias("values_added"),
        )
    )
    loader.publish()
    count_columns = ["runs_with_rows", "rows_added", "values_added"]
    return (
        loader.catalog.pots()
        .join(ranges, POT_KEYS, "left")
        .join(windows.frame, POT_KEYS, "left")
        .join(staged_stats, POT_KEYS, "left")
        .select(
            *POT_KEYS,
            col("min_ts").alias("first_ts_before"),
            least("min_ts", "first_added").alias("first_ts_after"),
            *count_columns,
        )
        .fillna(0, count_columns)
    )


def _get_loaded_ranges(loader: Loader) -> DataFrame:
    ranges = loader.table.pot_ranges()
    starts = get_backfill_starts(get_plant_ranges(ranges), loader.catalog.plants)
    log_dataframe("Earliest loaded time per plant", starts)
    return ranges
