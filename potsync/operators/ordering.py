"""Order-dependent operators that stay parallel when the data is skewed towards one tag or pot.

A window over a whole series would process that series in a single task. These operators partition
by time block instead. State is carried across block boundaries by a short overlap or by one
summary row per block, so the number of summary rows depends on the time range, not data volume.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    ceil,
    col,
    count,
    dense_rank,
    explode,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from potsync.functions import ColumnOrName, as_column, clock
from potsync.functions.integers import floor_multiple
from potsync.operators.sizing import (
    SkewSplit,
    checkpoint_with_metrics,
    split_skewed_groups,
)

BLOCK_LENGTH = 10 * clock.MINUTE
MAX_BLOCK_POINTS = 50_000

# Number of points sampled from a maximum-size block to estimate its density.
_SAMPLES_PER_BLOCK = 200


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group, with all its columns.

    Spark applies the limit before and after the shuffle, so a group shuffles one row per input task
    regardless of its size. List the highest-cardinality key first for the fastest sort.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def deduplicate_readings(
    readings: DataFrame, value: ColumnOrName = "numval", *, blocked: bool = False
) -> DataFrame:
    """Return ``(tag, ts, value)`` for the first ingested reading per tag and timestamp.

    With ``blocked``, rows also get the ``block`` column of ``assign_bounded_blocks`` and are sorted
    within each block, so windows over a tag's blocks need no additional shuffle or sort.
    """
    if not blocked:
        return readings.groupBy("ts", "tag").agg(min_by(value, "seq").alias("value"))

    # Match ``min_by`` semantics: never take the value from a row with a null ``seq``.
    value = when(isnotnull("seq"), as_column(value)).alias("value")
    blocks = split_skewed_blocks(readings.select("tag", "ts", value, "seq"), ["tag"])
    candidates = blocks.calm
    if blocks.crowded is not None:
        # Smaller blocks cannot split rows that share a timestamp, so deduplicate those first.
        deduplicated = assign_bounded_blocks(
            deduplicate_readings(blocks.crowded, "value"), ["tag"]
        )
        candidates = candidates.unionByName(deduplicated, allowMissingColumns=True)
    partitioned = candidates.repartition(blocks.tasks, *blocks.keys)
    return get_first_per_group(
        partitioned, [*blocks.keys, "ts"], [asc_nulls_last("seq")]
    ).drop("seq")


def assign_blocks(
    points: DataFrame, length: int, *, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign each row to a ``block`` of ``length`` seconds, keyed by its start in epoch seconds.

    Rows up to ``before`` seconds before a block's start and ``after`` seconds after its end are
    also copied into it, so window functions can access neighbouring rows. These copies are
    flagged with ``is_copy``.
    """
    if before + after > length:
        raise ValueError("the overlaps of a block must not be longer than the block")
    offset_in_block = pmod(clock.epoch_seconds("ts"), lit(length))
    shifts = (
        when(offset_in_block >= length - before, lit([0, length]))
        .when(offset_in_block < after, lit([0, -length]))
        .otherwise(lit([0]))
    )
    shift = col("_shift")
    return (
        points.withColumn("_shift", explode(shifts))
        .withColumns(
            {
                "block": clock.floor_to_epoch_seconds("ts", length) + shift,
                "is_copy": shift != 0,
            }
        )
        .drop("_shift")
    )


def assign_bounded_blocks(
    points: DataFrame,
    keys: Sequence[str],
    length: int = BLOCK_LENGTH,
    max_points: int | None = MAX_BLOCK_POINTS,
) -> DataFrame:
    """Assign each row to a size-limited ``block``, keyed by its start in epoch microseconds.

    Blocks are clock-aligned buckets of ``length`` seconds. If a series has more than about
    ``max_points`` points in a block, the block is split into parts sized for its peak second.
    Density is estimated from a sample, which affects partitioning but never results.
    Pass ``max_points=None`` to skip splitting when points are at least a second apart.
    """
    micros = clock.epoch_micros("ts")
    block = col("block")
    blocked = points.withColumn(
        "block", floor_multiple(micros, length * clock.MICROS_PER_SECOND)
    )
    if max_points is None:
        return blocked
    sample_weight = max(max_points // _SAMPLES_PER_BLOCK, 1)
    skewed_blocks = checkpoint_with_metrics(
        blocked.filter(xxhash64("ts") % sample_weight == 0)
        .groupBy(*keys, block, clock.epoch_seconds("ts"))
        .agg((count("*") * sample_weight).alias("per_second"))
        .groupBy(*keys, block)
        .agg(F.sum("per_second").alias("total"), F.max("per_second").alias("peak"))
        .filter(col("total") > max_points)
        .select(
            *keys,
            block,
            ceil(max_points * clock.MICROS_PER_SECOND / col("peak")).alias("_part"),
        )
    )
    if not skewed_blocks.row_count:
        return blocked
    return (
        blocked.join(skewed_blocks.join_side, [*keys, "block"], "left")
        .withColumn(
            "block", block + zeroifnull(floor_multiple(micros - block, col("_part")))
        )
        .drop("_part")
    )


def split_skewed_blocks(
    df: DataFrame,
    keys: Sequence[str],
    label: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> SkewSplit:
    """Assign each row to a time ``block`` and separate each series' skewed blocks from the rest.

    Shuffling by block keeps rows with nearby timestamps together, so they compress well.
    See ``split_skewed_groups`` for ``label``.
    """

    def add_block_column(input_df: DataFrame) -> DataFrame:
        return assign_bounded_blocks(label(input_df), keys, max_points=None)

    return split_skewed_groups(df, ["block", *keys], MAX_BLOCK_POINTS, add_block_column)


def per_second(
    blocks: SkewSplit,
    aggregates: Mapping[str, Column],
    distinct_count: str | None = None,
) -> DataFrame:
    """Aggregate the output of ``split_skewed_blocks`` to one row per series and epoch ``second``.

    Each entry in ``aggregates`` must be a single duplicate-insensitive aggregate function, such as
    ``min``. ``distinct_count`` names an optional extra column for the number of distinct rows.

    Most seconds have one row, so partial aggregation would not reduce the shuffle. It would still
    hold a task's whole input in a hash table and emit wider rows than it read. Non-skewed blocks
    are therefore shuffled as is and reduced with window functions; only skewed ones use ``groupBy``.
    """
    second = clock.epoch_seconds("ts")
    group_keys = ["second", *blocks.keys]
    non_key_columns = [name for name in blocks.calm.columns if name not in group_keys]
    per_second_window = Window.partitionBy(*group_keys).orderBy(*non_key_columns)
    running_aggs = {
        name: agg.over(cumulative_window(per_second_window))
        for name, agg in aggregates.items()
    }
    if distinct_count:
        running_aggs[distinct_count] = dense_rank().over(per_second_window).cast("long")
    seconds = (
        blocks.calm.repartition(blocks.tasks, *blocks.keys)
        .withColumn("second", second)
        .withColumns(
            {
                **running_aggs,
                "_is_last": lead(lit(False), default=True).over(per_second_window),
            }
        )
        .filter("_is_last")
        .select(*group_keys, *running_aggs)
    )
    if blocks.crowded is None:
        return seconds

    skewed = blocks.crowded
    agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
    if distinct_count:
        skewed = skewed.distinct()
        agg_exprs.append(count("*").alias(distinct_count))
    return seconds.unionByName(
        skewed.withColumn("second", second).groupBy(*group_keys).agg(*agg_exprs)
    )


def forward_fill(
    points: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    block_length: int = clock.DAY,
) -> DataFrame:
    """Fill nulls in ``columns`` with the series' last non-null value, with no lookback limit.

    ``ts`` must be unique within a series. Each block gets a seed row with a null ``ts`` that holds
    the last non-null values from all preceding blocks.
    """
    last_known = {name: F.last(name, ignorenulls=True) for name in columns}
    preceding_blocks = preceding_window(Window.partitionBy(*keys).orderBy("_block"))
    block_window = cumulative_window(
        Window.partitionBy("_block", *keys).orderBy(asc_nulls_first("ts"))
    )

    ts = col("ts")
    blocked = points.withColumn(
        "_block", clock.floor_to_epoch_seconds(ts, block_length)
    )
    seeds = (
        blocked.groupBy("_block", *keys)
        .agg(*(max_by(name, when(isnotnull(name), ts)).alias(name) for name in columns))
        .withColumns(
            {name: last.over(preceding_blocks) for name, last in last_known.items()}
        )
    )
    return (
        blocked.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {name: last.over(block_window) for name, last in last_known.items()}
        )
        .filter(ts.isNotNull())
        .drop("_block")
    )
