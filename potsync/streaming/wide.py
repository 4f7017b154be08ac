"""Incrementally update wide tables from the readings stream."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, trunc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructField, StructType

from potsync.functions import clock
from potsync.functions.values import landing_time
from potsync.operators.catalog import TagCatalog
from potsync.operators.extract import filter_matching_seconds
from potsync.operators.matching import null_safe_anti_join
from potsync.operators.reshape import pivot_first, reading_order, select_wide_columns
from potsync.operators.sizing import checkpoint_with_metrics
from potsync.schemas import (
    DATE,
    KINDS,
    POT_KEYS,
    POT_SECOND_KEYS,
    READINGS,
    WIDE,
    build_schema,
)
from potsync.session import checkpoint
from potsync.sinks.mark import HighWaterMark
from potsync.sinks.partitioned import PartitionedTable
from potsync.sinks.wide_table import WideTable
from potsync.streaming.runner import StreamRunner

_ORDER_COLUMNS = [f"{kind}_place" for kind in KINDS]
_HISTORY_SCHEMA = StructType(
    [*WIDE, *build_schema(**dict.fromkeys(_ORDER_COLUMNS, DecimalType(38)), day=DATE)]
)
_LATE_READINGS_SCHEMA = StructType([*READINGS, StructField("week", DATE)])
_EPOCH = datetime(1970, 1, 1)


class WideHistory:
    """Version history of the wide rows, with the sort key of the reading behind each value.

    A reading can update any second at any time, so a state store would grow without bound. Rows are
    kept in a day-partitioned table next to the checkpoint instead. Each batch reads only the
    partitions it affects and appends only the rows it changes, so replays are idempotent.

    When two tags map to the same cell, the sort key reflects their catalog order at processing time.
    """

    def __init__(self, spark: SparkSession, runner: StreamRunner):
        location = f"{runner.checkpoint_location}/seconds-so-far"
        self.table = PartitionedTable(spark, location, _HISTORY_SCHEMA, ["day"])

    def absorb(self, labelled_df: DataFrame) -> tuple[DataFrame, int | None]:
        """Merge a batch. Return the current version of its rows and its latest epoch second."""
        keys = [clock.epoch_seconds("ts").alias("second"), *POT_KEYS]
        pivoted_df = pivot_first(labelled_df, keys, reading_order(), with_places=True)
        wide_df = select_wide_columns(
            pivoted_df, clock.from_epoch_seconds("second"), _ORDER_COLUMNS
        )
        incoming = checkpoint_with_metrics(
            wide_df.withColumn("day", clock.day_of("ts")),
            days=collect_set(self.table.partition_id),
            newest=F.max(clock.epoch_seconds("ts")),
        )
        current_df = changed_df = incoming.frame
        if existing_partitions := self.table.folders(incoming.figures["days"]):
            existing_df = checkpoint(
                filter_matching_seconds(
                    self.table.read(existing_partitions), current_df
                )
            )
            current_df = _merge_versions(current_df.unionByName(existing_df))
            changed_df = null_safe_anti_join(
                current_df, existing_df, [*POT_SECOND_KEYS, *_ORDER_COLUMNS]
            )
        self.table.append(changed_df, incoming.figures["days"])
        return current_df, incoming.figures["newest"]

    def between(self, start: int, end: int) -> DataFrame:
        """Return all stored row versions from epoch second ``start`` to ``end``, inclusive."""
        start_day, end_day = (
            str((_EPOCH + timedelta(seconds=second)).date()) for second in (start, end)
        )
        days = [day for day in self.table.folders() if start_day <= day <= end_day]
        return self.table.read(days).filter(
            clock.epoch_seconds("ts").between(start, end)
        )


def _merge_versions(versions_df: DataFrame) -> DataFrame:
    """Merge versions into one row per pot and second, taking each column's first value by sort key."""
    value_aggs = (expr(f"min_by({kind}, {kind}_place) AS {kind}") for kind in KINDS)
    order_aggs = (expr(f"min({column}) AS {column}") for column in _ORDER_COLUMNS)
    return checkpoint(
        versions_df.groupBy(*POT_SECOND_KEYS, "day").agg(*value_aggs, *order_aggs)
    )


def late_readings_table(spark: SparkSession, location: str) -> PartitionedTable:
    """Return the table of deduplicated late readings, partitioned by landing week."""
    return PartitionedTable(
        spark, location, _LATE_READINGS_SCHEMA, ["week"], sort_by="landed_at"
    )


def append_closed_seconds(
    readings_df: DataFrame,
    catalog: TagCatalog,
    table: WideTable,
    late_table: PartitionedTable,
    runner: StreamRunner,
    *,
    max_delay: int = clock.DAY,
    close_after: int = 2 * clock.DAY,
) -> StreamingQuery:
    """Write each second once the latest on-time reading is ``close_after`` seconds past its end.

    Readings that land more than ``max_delay`` seconds late go to ``late_table``. All others are
    applied, even to a second already written, as when clock skew advances the watermark too early.
    The result is therefore independent of arrival order and batch boundaries.
    """
    history = WideHistory(readings_df.sparkSession, runner)
    watermark = HighWaterMark(history.table.path / "_first_open_second")
    is_on_time = (
        clock.micros_between("ts", landing_time())
        <= max_delay * clock.MICROS_PER_SECOND
    )
    epoch_second = clock.epoch_seconds("ts")
    landing_week = trunc(clock.day_of("landed_at"), "week")

    def process_batch(batch_df: DataFrame) -> None:
        labelled_df = catalog.label(batch_df)
        late_df = labelled_df.filter(~is_on_time).select(*READINGS.names).distinct()
        late_table.append_missing(late_df.withColumn("week", landing_week), ["seq"])
        updates_df, latest_second = history.absorb(labelled_df.filter(is_on_time))
        if latest_second is None:
            return
        cutoff = latest_second - close_after
        if (previous_cutoff := watermark.read()) is not None:
            cutoff = max(cutoff, previous_cutoff)
            updates_df = _merge_versions(
                updates_df.unionByName(history.between(previous_cutoff, cutoff - 1))
            )
        table.upsert(updates_df.filter(epoch_second < cutoff).to(WIDE), POT_SECOND_KEYS)
        watermark.advance(cutoff)

    return runner.for_each_batch(readings_df, "closed-seconds", process_batch)


def upsert_seconds(
    readings_df: DataFrame, catalog: TagCatalog, table: WideTable, runner: StreamRunner
) -> StreamingQuery:
    """Upsert a second's wide row whenever one of its readings arrives, regardless of lateness."""
    history = WideHistory(readings_df.sparkSession, runner)

    def process_batch(batch_df: DataFrame) -> None:
        updates_df, _ = history.absorb(catalog.label(batch_df))
        table.upsert(updates_df.to(WIDE), POT_SECOND_KEYS)

    return runner.for_each_batch(readings_df, "revised-seconds", process_batch)
