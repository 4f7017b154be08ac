"""Plan the windows that backfill each pot's history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from potsync.defaults import BACKWARD_DAYS
from potsync.functions import clock
from potsync.operators.catalog import TagCatalog
from potsync.operators.extract import PotWindows, filter_valid_windows
from potsync.schemas import POT_KEYS


def get_backfill_bounds(
    ranges: DataFrame, catalog: TagCatalog, *, only_least_filled: bool = False
) -> DataFrame:
    """Return each pot's backfill bounds as ``(plant, pot, frontier, lower_limit)``.

    ``frontier`` is the start of the loaded history, and ``lower_limit`` is the earliest time to
    backfill. With ``only_least_filled``, skip pots whose history starts in an earlier month than
    that of another pot in the same plant.
    """
    pots = catalog.pots()
    if only_least_filled:
        first_month = clock.month_key("min_ts")
        is_ahead = first_month < F.max(first_month).over(Window.partitionBy("plant"))
        pot_ranges = ranges.filter(isnotnull("pot")).withColumn("is_ahead", is_ahead)
        pots = pots.join(pot_ranges.filter("is_ahead"), POT_KEYS, "left_anti")
    return (
        pots.join(ranges, POT_KEYS, "left")
        .join(catalog.plants, "plant")
        .select(
            *POT_KEYS,
            clock.start_of_day(coalesce("min_ts", "default_to_ts")).alias("frontier"),
            col("default_from_ts").alias("lower_limit"),
        )
    )


def plan_backfill_windows(bounds: DataFrame, days: int = BACKWARD_DAYS) -> DataFrame:
    """Plan one window per pot for the ``days`` before ``frontier``, clipped to ``lower_limit``."""
    if days < 1:
        raise ValueError("a backward run covers at least one day")
    history_start = col("frontier")
    start = greatest(history_start - clock.days(days), "lower_limit")
    return filter_valid_windows(
        bounds.select(
            *POT_KEYS, start.alias("start_time"), history_start.alias("end_time")
        )
    )


def plan_daily_windows(bounds: DataFrame, days: int = BACKWARD_DAYS) -> DataFrame:
    """Split each ``plan_backfill_windows`` window into days; period 1 is the most recent day."""
    end = col("end_time") - clock.days(col("period") - 1)
    start = greatest(end - clock.days(1), "start_time")
    return filter_valid_windows(
        plan_backfill_windows(bounds, days)
        .withColumn("period", explode(sequence(lit(1), lit(days))))
        .select(*POT_KEYS, "period", start.alias("start_time"), end.alias("end_time"))
    )


def plan_repeated_backfill_windows(
    readings: DataFrame,
    catalog: TagCatalog,
    bounds: DataFrame,
    num_runs: int,
    days: int = BACKWARD_DAYS,
) -> DataFrame:
    """Plan one window per pot covering what ``num_runs`` consecutive backfill runs would load.

    Each run moves ``frontier`` to the earliest day with readings in its window, or leaves it
    unchanged if there is none. This depends only on which days have readings, at most
    ``num_runs * days`` values per pot, so a single scan replaces a scan and a publish per run.
    ``runs_with_rows`` counts the runs that would load data.
    """
    if num_runs < 1:
        raise ValueError("a launch has at least one run")
    window_keys = [*POT_KEYS, "start_time", "end_time"]
    reading_days = (
        PotWindows(plan_backfill_windows(bounds, num_runs * days))
        .extract(readings, catalog)
        .select(
            *window_keys, datediff("end_time", clock.day_of("ts")).alias("days_back")
        )
        .distinct()
        .groupBy(*window_keys)
        .agg(collect_list("days_back").alias("days_with_readings"))
    )

    def make_state(days_back: Column, runs_with_rows: Column) -> Column:
        return struct(days_back.alias("days_back"), runs_with_rows.alias("moves"))

    def simulate_run(state: Column, run_number: Column) -> Column:
        max_days_back = array_max(
            F.filter("days_with_readings", lambda n: n <= state.days_back + days)
        )
        return when(
            max_days_back > state.days_back, make_state(max_days_back, run_number)
        ).otherwise(state)

    run_numbers = sequence(lit(1), lit(num_runs))
    backfill_start = col("end_time") - clock.days(col("final.days_back"))
    return (
        reading_days.withColumn(
            "final", aggregate(run_numbers, make_state(lit(0), lit(0)), simulate_run)
        )
        .filter(col("final.moves") > 0)
        .select(
            *POT_KEYS,
            greatest(backfill_start, "start_time").alias("start_time"),
            "end_time",
            col("final.moves").alias("runs_with_rows"),
        )
    )
