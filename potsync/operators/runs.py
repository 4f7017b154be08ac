"""Find runs of consecutive points (gaps and islands) without processing a whole series in one task.

Partial runs are first found within short time blocks. Only those at a block boundary, at most two
per block, are then compared across the series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    when,
)

from potsync.functions import ColumnOrName, clock
from potsync.operators.ordering import (
    BLOCK_LENGTH,
    MAX_BLOCK_POINTS,
    assign_bounded_blocks,
    cumulative_window,
)


@dataclass(frozen=True)
class RunAggregate:
    """An aggregate over a run. ``merge`` must also combine partial results, like sum, min and max."""

    merge: Callable[[ColumnOrName], Column]
    term: ColumnOrName


def find_runs(
    points: DataFrame,
    keys: Sequence[str],
    *,
    max_gap: int | None = None,
    min_points: int = 1,
    totals: Mapping[str, RunAggregate] | None = None,
    blocked: bool = False,
    block_length: int = BLOCK_LENGTH,
    max_block_points: int | None = MAX_BLOCK_POINTS,
) -> DataFrame:
    """Find the maximal runs of consecutive points with the same ``value``.

    ``ts`` must be unique within a series. A point with a null value ends a run and is not part of
    any run. A gap of more than ``max_gap`` seconds also ends a run, and is the only criterion if
    there is no ``value`` column. The last two arguments are passed to ``assign_bounded_blocks``;
    set ``blocked`` if it has already been applied to the points.

    Returns the keys, ``value``, ``start_ts``, ``end_ts``, ``point_count``, the ``totals``, and
    ``next_ts``, the timestamp of the first point after the run.
    """
    totals = {
        "start_ts": RunAggregate(F.min, "ts"),
        "end_ts": RunAggregate(F.max, "ts"),
        "point_count": RunAggregate(F.sum, lit(1)),
        **(totals or {}),
    }
    if "value" not in points.columns:
        points = points.withColumn("value", lit(True))
    if not blocked:
        points = assign_bounded_blocks(points, keys, block_length, max_block_points)
    partial_runs = _find_partial_runs(points, keys, max_gap, min_points, totals)
    runs = _merge_partial_runs(partial_runs, keys, max_gap, totals)
    return runs.filter(isnotnull("value") & (col("point_count") >= min_points))


def _continues_run(
    previous_value: Column, previous_ts: Column, ts: str, max_gap: int | None
) -> Column:
    is_same_run = col("value") == previous_value
    if max_gap is not None:
        is_same_run &= (
            clock.micros_between(previous_ts, ts) <= max_gap * clock.MICROS_PER_SECOND
        )
    return coalesce(is_same_run, lit(False))


def _find_partial_runs(
    blocked: DataFrame,
    keys: Sequence[str],
    max_gap: int | None,
    min_points: int,
    totals: Mapping[str, RunAggregate],
) -> DataFrame:
    """Find partial runs within each block, flagging those at a block boundary as ``at_border``.

    A block's first point always produces a partial run, as the previous block needs it for ``next_ts``.
    """
    block_window = Window.partitionBy("block", *keys).orderBy("ts")
    previous_ts = lag("ts").over(block_window)
    flagged = blocked.withColumns(
        {
            "opens_block": previous_ts.isNull(),
            "next_ts": lead("ts").over(block_window),
            "continues": _continues_run(
                lag("value").over(block_window), previous_ts, "ts", max_gap
            ),
            "repeats": col("value") == lead("value").over(block_window),
        }
    )
    is_block_start = col("opens_block")
    is_block_end = isnull("next_ts")
    is_candidate = isnotnull("value")
    if min_points > 1:
        is_candidate &= col("continues") | col("repeats") | is_block_end
    return (
        flagged.filter(is_block_start | is_candidate)
        .withColumn(
            "piece", count_if(~col("continues")).over(cumulative_window(block_window))
        )
        .groupBy("block", *keys, "piece", "value")
        .agg(
            bool_or(is_block_start).alias("opens_block"),
            bool_or(is_block_start | is_block_end).alias("at_border"),
            max_by("next_ts", "ts").alias("next_ts"),
            *(agg.merge(agg.term).alias(name) for name, agg in totals.items()),
        )
        .filter(col("at_border") | (col("point_count") >= min_points))
    )


def _merge_partial_runs(
    partial_runs: DataFrame,
    keys: Sequence[str],
    max_gap: int | None,
    totals: Mapping[str, RunAggregate],
) -> DataFrame:
    """Merge partial runs across block boundaries.

    A series' boundary runs share one window partition (a null ``lane``); the rest stay partitioned
    by block.
    """
    merge_window = Window.partitionBy(*keys, "lane").orderBy("start_ts")
    is_adjacent = col("opens_block") & lag("next_ts").over(merge_window).isNull()
    previous_value = lag("value").over(merge_window)
    previous_end = lag("end_ts").over(merge_window)
    adjacency_columns = {
        "continues": is_adjacent
        & _continues_run(previous_value, previous_end, "start_ts", max_gap),
        "following_ts": coalesce("next_ts", lead("start_ts").over(merge_window)),
    }
    return (
        partial_runs.withColumn("lane", when(~col("at_border"), col("block")))
        .withColumns(adjacency_columns)
        .withColumn(
            "run", count_if(~col("continues")).over(cumulative_window(merge_window))
        )
        .groupBy(*keys, "lane", "run", "value")
        .agg(
            *(agg.merge(name).alias(name) for name, agg in totals.items()),
            max_by("following_ts", "start_ts").alias("next_ts"),
        )
        .drop("lane", "run")
    )
