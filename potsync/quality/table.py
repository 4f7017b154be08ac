"""Data quality checks for the wide table: duplicates, gaps and source reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from potsync.functions import clock
from potsync.functions.integers import bitmask_bit, bitmask_bucket
from potsync.operators.catalog import TagCatalog
from potsync.operators.counting import count_distinct
from potsync.operators.ordering import forward_fill
from potsync.operators.progress import has_partition_mismatch
from potsync.operators.reshape import to_wide_seconds
from potsync.operators.sizing import broadcast_if_small
from potsync.schemas import (
    ANODE_KINDS,
    KINDS,
    POT_KEYS,
    POT_MONTH_KEYS,
    POT_SECOND_KEYS,
)


def count_duplicate_seconds(wide: DataFrame) -> DataFrame:
    """Count duplicate seconds per partition, and how many of them have conflicting values."""
    return (
        wide.groupBy(*POT_SECOND_KEYS, *KINDS)
        .count()
        .groupBy(*POT_SECOND_KEYS)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .groupBy(*POT_MONTH_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("second_count"),
            count_if(col("copies") > 1).alias("repeated_seconds"),
            count_if(col("versions") > 1).alias("conflicting_seconds"),
        )
    )


def count_invalid_rows(wide: DataFrame, plants: DataFrame) -> DataFrame:
    """Count the rows per plant that distort load progress or are excluded from analyses.

    Rows in the wrong partition are missed by scans of the first and last months. Rows with a null
    pot or all-null values count as loaded despite having no usable data. Plants that are not
    ``requested`` are no longer updated.
    """
    return (
        wide.groupBy("plant")
        .agg(
            count("*").alias("row_count"),
            count_if(has_partition_mismatch()).alias("misfiled_rows"),
            count_if(isnull("pot")).alias("rows_without_pot"),
            count_if(coalesce(*KINDS).isNull()).alias("rows_without_values"),
        )
        .join(plants.select("plant", lit(True).alias("requested")), "plant", "left")
        .fillna(False, ["requested"])
    )


def reconcile(wide: DataFrame, readings: DataFrame, catalog: TagCatalog) -> DataFrame:
    """Compare stored rows with rows recomputed from the source readings, per pot and day.

    Grouping by all value columns makes the comparison null-safe and NaN-safe. A second present on
    both sides matches if their union has exactly one distinct version of it.
    """
    source = to_wide_seconds(catalog.label(readings)).withColumn("stored", lit(False))
    target = wide.filter(isnotnull("pot")).withColumn("stored", lit(True))
    is_stored = col("stored")
    in_table = col("in_table")
    in_source = col("in_source")
    return (
        source.unionByName(target)
        .groupBy(*POT_KEYS, "ts", *KINDS)
        .agg(
            bool_or(is_stored).alias("in_table"), bool_or(~is_stored).alias("in_source")
        )
        .groupBy(*POT_KEYS, "ts")
        .agg(
            bool_or(in_table).alias("in_table"),
            bool_or(in_source).alias("in_source"),
            (count("*") == 1).alias("agrees"),
        )
        .groupBy(*POT_KEYS, clock.day_of("ts").alias("day"))
        .agg(
            count_if(in_table & in_source & col("agrees")).alias("equal_seconds"),
            count_if(in_table & in_source & ~col("agrees")).alias("differing_seconds"),
            count_if(~in_table).alias("source_only"),
            count_if(~in_source).alias("table_only"),
        )
    )


def compute_daily_coverage(wide: DataFrame) -> DataFrame:
    """Count distinct seconds for each day in each pot's loaded range, including empty days."""
    kind_filters = {
        "voltage_seconds": isnotnull("v"),
        "current_seconds": isnotnull("i"),
        "anode_seconds": coalesce(*ANODE_KINDS).isNotNull(),
    }
    dated = wide.filter(isnotnull("pot")).withColumn("loaded_day", clock.day_of("ts"))
    daily_counts = count_distinct(
        dated, [*POT_KEYS, "loaded_day"], clock.epoch_seconds("ts"), **kind_filters
    )

    # Fill in missing dates by exploding each loaded day up to the next loaded day.
    next_day = lead("loaded_day").over(
        Window.partitionBy(*POT_KEYS).orderBy("loaded_day")
    )

    def zero_if_empty_day(count_col: str) -> Column:
        return when(col("days_later") == 0, col(count_col)).otherwise(0)

    return (
        daily_counts.withColumn(
            "empty_days", zeroifnull(datediff(next_day, "loaded_day") - 1)
        )
        .withColumn("days_later", explode(sequence(lit(0), "empty_days")))
        .select(
            *POT_KEYS,
            date_add("loaded_day", "days_later").alias("day"),
            zero_if_empty_day("distinct_count").alias("loaded_seconds"),
            (zero_if_empty_day("distinct_count") / clock.DAY).alias("coverage"),
            *(zero_if_empty_day(name).alias(name) for name in kind_filters),
        )
    )


def find_gaps(
    wide: DataFrame,
    readings: DataFrame,
    catalog: TagCatalog,
    min_seconds: int = clock.MINUTE,
) -> DataFrame:
    """Find gaps of at least ``min_seconds`` and count the seconds in each that have readings.

    Both inputs are aggregated to one row per pot and minute, since no such gap fits inside a
    minute. Readings outside the loaded seconds are assigned to a gap by forward-filling the latest
    gap start, which avoids a range join.
    """
    if min_seconds < clock.MINUTE:
        raise ValueError("holes shorter than a minute are not tracked")
    second = clock.epoch_seconds("ts")
    minute = bitmask_bucket(second).alias("minute")
    loaded = wide.filter(isnotnull("pot")).select(
        *POT_KEYS, minute, second.alias("loaded")
    )
    landed = catalog.label(readings).select(
        *POT_KEYS, minute, bitmask_bit(second).alias("landed")
    )
    minute_buckets = (
        loaded.unionByName(landed, allowMissingColumns=True)
        .groupBy(*POT_KEYS, "minute")
        .agg(
            F.min("loaded").alias("head"),
            F.max("loaded").alias("tail"),
            zeroifnull(bit_or("landed")).alias("landed"),
        )
    )
    return (
        forward_fill(_find_gap_segments(minute_buckets), POT_KEYS, ["opened"])
        .groupBy(*POT_KEYS, "opened")
        .agg(
            clock.from_epoch_seconds("opened").alias("gap_start"),
            clock.from_epoch_seconds(F.max("closed")).alias("gap_end"),
            (F.max("closed") - col("opened")).alias("missing_seconds"),
            F.sum(bit_count("landed")).alias("recoverable_seconds"),
        )
        .filter(col("missing_seconds") >= min_seconds)
        .drop("opened")
    )


def _find_gap_segments(minute_buckets: DataFrame) -> DataFrame:
    """Return each minute's leading and trailing gap segments, with bitmasks of landed seconds.

    The segment before the first loaded second ends a gap, and the one after the last starts a gap.
    A minute with no loaded seconds is a single segment that does neither.
    """
    minute, first_loaded, last_loaded, landed_mask = map(
        col, ("minute", "head", "tail", "landed")
    )
    null_long = lit(None).cast("long")

    def build_segment(
        sort_key: Column,
        mask: Column,
        start: Column = null_long,
        end: Column = null_long,
    ) -> Column:
        return struct(
            clock.from_epoch_seconds(sort_key).alias("ts"),
            mask.alias("landed"),
            start.alias("opened"),
            end.alias("closed"),
        )

    before = build_segment(
        minute, landed_mask.bitwiseAND(bitmask_bit(first_loaded) - 1), end=first_loaded
    )
    after = build_segment(
        minute + 1,
        landed_mask.bitwiseAND(bitmask_bit(last_loaded) * -2),
        start=last_loaded + 1,
    )
    segments = when(
        first_loaded.isNull(), array(build_segment(minute, landed_mask))
    ).otherwise(array(before, after))
    return minute_buckets.select(*POT_KEYS, inline(segments))


def compute_backlog(
    ranges: DataFrame, readings: DataFrame, catalog: TagCatalog
) -> DataFrame:
    """Count pending readings and distinct seconds before and after each pot's loaded range.

    A bitmap with one bit per second is as cheap to merge as a sketch and gives an exact count.
    """
    second = clock.epoch_seconds("ts")
    direction = (
        when(isnull("min_ts"), "unloaded")
        .when(second < clock.epoch_seconds("min_ts"), "backward")
        .when(second > clock.epoch_seconds("max_ts"), "forward")
    )
    pending = (
        catalog.label(readings)
        .join(broadcast_if_small(ranges), POT_KEYS, "left")
        .withColumn("direction", direction)
        .filter(isnotnull("direction"))
    )
    return count_distinct(pending, [*POT_KEYS, "direction"], second).withColumnsRenamed(
        {"row_count": "reading_count", "distinct_count": "pending_seconds"}
    )
