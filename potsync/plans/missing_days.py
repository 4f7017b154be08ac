"""Plan windows for the missing days within a pot's loaded range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

from potsync.functions import clock
from potsync.operators.extract import filter_valid_windows
from potsync.schemas import POT_KEYS


def plan_missing_day_windows(wide_df: DataFrame) -> DataFrame:
    """Plan one window for each gap of whole days between two loaded days of a pot."""
    loaded_days = wide_df.select(
        *POT_KEYS, clock.start_of_day("ts").alias("day")
    ).distinct()
    return filter_valid_windows(
        loaded_days.select(
            *POT_KEYS,
            (col("day") + clock.days(1)).alias("start_time"),
            lead("day")
            .over(Window.partitionBy(*POT_KEYS).orderBy("day"))
            .alias("end_time"),
        )
    )
