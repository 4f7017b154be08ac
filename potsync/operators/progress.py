"""Load progress and watermarks for the wide table and the archive.

All wide-table metrics depend only on each pot's first and last month, so for a stored table it is
enough to pass ``WideTable.edge_months``.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, min_by

from potsync.defaults import ARCHIVE_START, LOAD_START
from potsync.functions import clock
from potsync.schemas import POT_KEYS


def _is_lagging(cutoff: datetime) -> Column:
    return col("max_ts") <= clock.timestamp_literal(cutoff - timedelta(days=1))


def _aggregate_ranges(wide: DataFrame, *keys: str) -> DataFrame:
    return wide.groupBy(*keys).agg(
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    )


def has_partition_mismatch() -> Column:
    """Build a predicate for wide rows whose ``ym`` does not match the month of their ``ts``."""
    return col("ym") != clock.month_key("ts")


def pot_ranges(wide: DataFrame) -> DataFrame:
    """Return ``(plant, pot, min_ts, max_ts)``. Rows with a null pot form one group per plant."""
    return _aggregate_ranges(wide, *POT_KEYS)


def get_plant_ranges(ranges: DataFrame) -> DataFrame:
    """Roll up per-pot time ranges to ``(plant, min_ts, max_ts)``."""
    return ranges.groupBy("plant").agg(
        F.min("min_ts").alias("min_ts"), F.max("max_ts").alias("max_ts")
    )


def get_plant_extents(wide: DataFrame) -> DataFrame:
    """Return ``(plant, min_ts, max_ts)``, from each plant's first and last month respectively."""
    return (
        _aggregate_ranges(wide, "plant", "ym")
        .groupBy("plant")
        .agg(
            min_by("min_ts", "ym").alias("min_ts"),
            max_by("max_ts", "ym").alias("max_ts"),
        )
    )


def get_first_loaded(wide: DataFrame) -> DataFrame:
    """Return each pot's first loaded month and the earliest timestamp in it.

    ``least_filled`` flags the pots with the latest first month in their plant.
    """
    latest_first_month = F.max("min_ym").over(Window.partitionBy("plant"))
    return (
        _aggregate_ranges(wide.filter(isnotnull("pot")), *POT_KEYS, "ym")
        .groupBy(*POT_KEYS)
        .agg(F.min("ym").alias("min_ym"), min_by("min_ts", "ym").alias("min_ts"))
        .withColumn("least_filled", col("min_ym") == latest_first_month)
    )


def get_last_loaded(wide: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each pot's last loaded timestamp, ignoring months before its plant's ``min_ym``."""
    return (
        _aggregate_ranges(wide, *POT_KEYS, "ym")
        .join(plants, "plant")
        .filter(col("ym") >= col("min_ym"))
        .groupBy(*POT_KEYS)
        .agg(F.max("max_ts").alias("max_ts"))
    )


def find_lagging_plants(
    extents: DataFrame,
    plants: DataFrame,
    cutoff: datetime,
    default_start: datetime = LOAD_START,
) -> DataFrame:
    """Return the loaded or requested plants that are at least a day behind ``cutoff``."""
    return (
        extents.join(plants.select("plant", lit(True).alias("listed")), "plant", "full")
        .withColumn(
            "max_ts", coalesce("max_ts", clock.timestamp_literal(default_start))
        )
        .filter(_is_lagging(cutoff))
        .select(
            "plant",
            "min_ts",
            "max_ts",
            (clock.timestamp_literal(cutoff) - col("max_ts"))
            .cast("long")
            .alias("lag_seconds"),
            isnotnull("listed").alias("requested"),
        )
    )


def filter_due_plants(df: DataFrame, ranges: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep the rows whose ``plant`` has no loaded data or is at least a day behind ``cutoff``."""
    return df.join(ranges.filter(~_is_lagging(cutoff)), "plant", "left_anti")


def get_backfill_starts(extents: DataFrame, plants: DataFrame) -> DataFrame:
    """Return each requested plant's first loaded timestamp, falling back to ``default_to_ts``."""
    return plants.join(extents, "plant", "left").select(
        "plant",
        coalesce("min_ts", "default_to_ts").alias("first_ts"),
        isnotnull("min_ts").alias("loaded"),
    )


def get_resume_points(ranges: DataFrame, cutoff: datetime) -> DataFrame:
    """The pots a day or more behind ``limit``, with their next second and its midnight."""
    resume_ts = col("max_ts") + clock.seconds(1)
    return ranges.filter(isnotnull("pot") & _is_lagging(cutoff)).select(
        *POT_KEYS,
        resume_ts.alias("resume_ts"),
        clock.start_of_day(resume_ts).alias("start_time")
    )


def get_archive_watermarks(
    archive: DataFrame, tags: DataFrame, default: datetime = ARCHIVE_START
) -> DataFrame:
    """Return ``(tag, last_ts, archived)`` for each distinct tag in ``tags``."""
    watermarks = archive.groupBy("tag").agg(F.max("ts").alias("max_ts"))
    return (
        tags.select("tag")
        .distinct()
        .join(watermarks, "tag", "left")
        .select(
            "tag",
            coalesce("max_ts", clock.timestamp_literal(default)).alias("last_ts"),
            isnotnull("max_ts").alias("archived"),
        )
    )


def get_archive_watermark(
    archive: DataFrame, tag: str, default: datetime = ARCHIVE_START
) -> datetime:
    """Return one tag's last archived timestamp. The tag filter is pushed down to the scan."""
    return archive.filter(col("tag") == tag).agg(F.max("ts")).first()[0] or default
