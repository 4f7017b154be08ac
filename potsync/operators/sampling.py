"""Thinning irregular readings and putting them on regular grids."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from potsync.functions import clock
from potsync.functions.integers import order_key
from potsync.functions.intervals import interval_seconds
from potsync.functions.values import finite_or_null
from potsync.operators.extract import filter_time_range
from potsync.operators.ordering import (
    deduplicate_readings,
    get_first_per_group,
    assign_blocks,
    assign_bounded_blocks,
    per_second,
    split_skewed_blocks,
)
from potsync.operators.sizing import checkpoint_with_metrics

SERIES_KEYS = ["server", "tag", "sample_interval"]


def get_first_per_second(readings: DataFrame) -> DataFrame:
    """Each tag's first reading of every second, and how many distinct readings that second had."""
    # Adding zero turns -0.0 into 0.0, as grouping by a value does.
    numval = (col("numval") + 0).alias("numval")
    blocks = split_skewed_blocks(readings.select("tag", "ts", numval, "seq"), ["tag"])
    first = {
        "first_ts": F.min("ts"),
        "numval": min_by("numval", order_key(clock.epoch_micros("ts"), "seq")),
    }
    return per_second(blocks, first, distinct_count="reading_count").select(
        "tag",
        clock.from_epoch_seconds("second").alias("ts"),
        clock.month_key("first_ts").alias("ym"),
        "first_ts",
        "numval",
        "reading_count",
    )


def get_sampled_series(tag_list: DataFrame) -> DataFrame:
    """The distinct servers, tags and readable intervals of a tag list.

    ``step`` is the interval in seconds, and ``creationdate`` the earliest one listed.
    """
    return (
        tag_list.groupBy(*SERIES_KEYS)
        .agg(F.min("creationdate").alias("creationdate"))
        .withColumn("step", interval_seconds("sample_interval"))
        .filter(isnotnull("step"))
    )


def get_first_per_bucket(
    readings: DataFrame, series: DataFrame, sync_time: datetime, keys: Sequence[str]
) -> DataFrame:
    """The first reading of each series and bucket, with its ``bucket_start``.

    ``series`` has a ``tag`` and a ``step`` in seconds, and is unique in ``keys``. Its grid runs
    through ``sync_time`` in both directions.
    """
    if sync_time.microsecond:
        raise ValueError("the sync time must be a whole second")
    bucket_start = clock.floor_to_grid(
        "ts", clock.timestamp_literal(sync_time), col("step")
    )
    bucketed = readings.join(series, "tag").withColumn("bucket_start", bucket_start)
    return get_first_per_group(bucketed, ["bucket_start", *keys], ["ts", "seq"])


def sample_on_aligned_grid(
    readings: DataFrame,
    tag_list: DataFrame,
    start: datetime | None,
    end: datetime | None,
    sync_time: datetime,
) -> DataFrame:
    """Sample each listed tag at its own interval, on a grid that runs through ``sync_time``.

    A bucket gives its first recorded reading, and belongs to the extract in whose span it closes.
    Extracts over adjoining spans therefore add up to exactly the extract over both, wherever the
    cut falls. A missing bound leaves that side open.
    """
    series = checkpoint_with_metrics(
        get_sampled_series(tag_list).drop("creationdate"), longest=F.max("step")
    )
    closes = col("bucket_start") + clock.seconds(col("step"))
    in_span = lit(True)
    if start is not None:
        reach = timedelta(seconds=series.figures["longest"] or 0)
        readings = filter_time_range(readings, start - reach, datetime.max)
        in_span &= closes > clock.timestamp_literal(start)
    if end is not None:
        readings = filter_time_range(readings, datetime.min, end)
        in_span &= closes <= clock.timestamp_literal(end)
    samples = get_first_per_bucket(readings, series.join_side, sync_time, SERIES_KEYS)
    return samples.filter(in_span).select(
        *SERIES_KEYS,
        concat("server", "tag").alias("path"),
        clock.timestamp_literal(sync_time).alias("sync_time"),
        "bucket_start",
        "ts",
        "numval",
        "strval",
    )


def interpolate(
    readings: DataFrame, step: int = 5, max_gap: int = clock.MINUTE
) -> DataFrame:
    """``(tag, grid_ts, val)`` every ``step`` seconds, on the line between neighbouring readings.

    Readings more than ``max_gap`` seconds apart are not bridged, and neither is a reading without
    a finite value, so outages stay visible. Of equal times, the first delivery counts.
    """
    if min(step, max_gap) < 1:
        raise ValueError("the step and the longest gap last at least one second")
    reach = max_gap + step
    in_block = Window.partitionBy("block", "tag").orderBy("second")
    before, head, second, instant = map(col, ("before", "head", "second", "instant"))
    gap = head.micros - before.micros
    is_bridged = before.value.isNotNull() & (gap <= max_gap * clock.MICROS_PER_SECOND)
    first_instant = when(is_bridged, before.second + step).otherwise(second)
    progress = try_divide(instant * clock.MICROS_PER_SECOND - before.micros, gap)
    on_line = when(is_bridged, before.value + (head.value - before.value) * progress)
    val = when(instant * clock.MICROS_PER_SECOND == head.micros, head.value).otherwise(
        on_line
    )
    return (
        assign_blocks(_get_step_endpoints(readings, step), 100 * reach, before=reach)
        .withColumn("before", lag(struct(second, "tail.*")).over(in_block))
        .filter(~col("is_copy"))
        .withColumn("instant", explode(sequence(first_instant, second, lit(step))))
        .select(
            "tag", clock.from_epoch_seconds(instant).alias("grid_ts"), val.alias("val")
        )
        .filter(isnotnull("val"))
    )


def _get_step_endpoints(readings: DataFrame, step: int) -> DataFrame:
    """A tag's first and last point from each grid instant to the next; no other can matter."""
    micros = clock.epoch_micros("ts").alias("micros")
    value = finite_or_null("numval").alias("value")
    return (
        readings.groupBy(
            clock.floor_to_epoch_seconds("ts", step).alias("second"), "tag"
        )
        .agg(
            F.min(struct(micros, "seq", value)).alias("head"),
            F.max(struct(micros, bitwise_not("seq"), value)).alias("tail"),
        )
        .withColumn("ts", clock.from_epoch_seconds("second"))
    )


def compute_time_weighted_means(
    readings: DataFrame, max_hold: int = 5 * clock.MINUTE
) -> DataFrame:
    """Each tag's hourly mean, with every value weighted by how long it held.

    A value holds until the tag's next reading, and for ``max_hold`` seconds at most. A reading
    without a finite value ends the previous hold and covers no time itself.

    Holds are summed inside blocks. Only each block's last one is then matched with the next block,
    and it is the only one that can reach into another hour.
    """
    since = clock.epoch_micros("ts")
    value = col("value")
    hour_start = col("block") * clock.MICROS_PER_SECOND
    next_opening = lead("opening").over(
        Window.partitionBy("block", "tag").orderBy("ts")
    )
    till = least(
        clock.epoch_micros(next_opening),
        since + max_hold * clock.MICROS_PER_SECOND,
        hour_start + clock.HOUR * clock.MICROS_PER_SECOND,
    )
    time_in_hour = greatest(till - greatest(since, hour_start), lit(0))

    def total(inside_blocks: str, of_last_hold: Column) -> Column:
        own = when(~col("is_copy"), col(inside_blocks))
        return F.sum(zeroifnull(own) + zeroifnull(of_last_hold))

    covered = total("covered", col("last_hold"))
    weighted = total("weighted", col("last_hold") * value)
    return (
        assign_blocks(
            _aggregate_block_holds(readings, max_hold), clock.HOUR, before=max_hold
        )
        .withColumn("last_hold", when(value.isNotNull(), time_in_hour))
        .groupBy("block", "tag")
        .agg(
            clock.from_epoch_seconds("block").alias("hour_start"),
            (covered / clock.MICROS_PER_SECOND).alias("covered_seconds"),
            try_divide(weighted, covered).alias("mean_val"),
        )
        .filter(col("covered_seconds") > 0)
        .drop("block")
    )


def _aggregate_block_holds(readings: DataFrame, max_hold: int) -> DataFrame:
    """Per block, its ``opening`` time, its last point, and the sums over all earlier holds."""
    points = assign_bounded_blocks(
        deduplicate_readings(readings, finite_or_null("numval")), ["tag"]
    )
    following = lead("ts").over(Window.partitionBy("block", "tag").orderBy("ts"))
    pause = zeroifnull(clock.micros_between("ts", following))
    value, held = col("value"), col("held")
    return (
        points.withColumn("held", least(pause, lit(max_hold * clock.MICROS_PER_SECOND)))
        .groupBy("block", "tag")
        .agg(
            F.min("ts").alias("opening"),
            F.max("ts").alias("ts"),
            max_by(value, "ts").alias("value"),
            F.sum(when(value.isNotNull(), held)).alias("covered"),
            F.sum(value * held).alias("weighted"),
        )
        .drop("block")
    )
