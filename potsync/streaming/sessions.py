"""Sessionize each pot's readings into periods of continuous reporting.

A reading can arrive arbitrarily late and still merge two sessions. To support that, Spark's session
windows would have to retain every session and emit them all with each batch, using one task per
pot. Sessions are therefore stored in a table, split at midnight, and batches are merged into it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, size, when
from pyspark.sql.streaming import StreamingQuery

from potsync.functions import clock
from potsync.operators.catalog import TagCatalog
from potsync.operators.ordering import preceding_window
from potsync.schemas import (
    DATE,
    INT,
    PLANT_DAY_KEYS,
    POT_KEYS,
    TEXT,
    TEXTS,
    TIME,
    build_schema,
)
from potsync.session import checkpoint
from potsync.sinks.partitioned import PartitionedTable
from potsync.streaming.runner import StreamRunner

SESSION_GAP = clock.MINUTE

_SESSION_SEGMENT_SCHEMA = build_schema(
    pot=INT,
    start_ts=TIME,
    end_ts=TIME,
    tags=TEXTS,
    last_landed_at=TIME,
    day=DATE,
    plant=TEXT,
)


def session_segment_table(
    spark: SparkSession, location: str, name: str | None = None
) -> PartitionedTable:
    """Return the table of daily segments that ``read_sessions`` merges, partitioned by day and plant."""
    return PartitionedTable(
        spark,
        location,
        _SESSION_SEGMENT_SCHEMA,
        PLANT_DAY_KEYS,
        sort_by="start_ts",
        name=name,
    )


def track_sessions(
    readings_df: DataFrame,
    catalog: TagCatalog,
    table: PartitionedTable,
    runner: StreamRunner,
) -> StreamingQuery:
    """Merge each batch into the day partitions it affects. The merge is idempotent."""
    day = clock.day_of("start_ts")

    def process_batch(batch_df: DataFrame) -> None:
        table.recover()
        # Pre-aggregate by bucket: readings within one are never far enough apart to split a session.
        incoming_df = checkpoint(
            catalog.label(batch_df)
            .groupBy(
                *POT_KEYS,
                "tag",
                clock.floor_to_epoch_seconds("ts", SESSION_GAP).alias("bucket")
            )
            .agg(
                F.min("ts").alias("start_ts"),
                F.max("ts").alias("end_ts"),
                F.max("landed_at").alias("last_landed_at"),
            )
            .drop("bucket")
            .withColumn("day", day)
        )
        affected_partitions = table.partitions_of(incoming_df)
        segments_df = _merge_intervals(
            incoming_df.unionByName(_explode_tags(table.read(affected_partitions))),
            lane=day,
        )
        table.rewrite_partitions(
            segments_df.withColumn("day", day), affected_partitions
        )

    return runner.for_each_batch(readings_df, "sessions", process_batch)


def read_sessions(table: PartitionedTable) -> DataFrame:
    """Return one row per session. Only segments near midnight are compared across days."""
    max_gap = clock.seconds(SESSION_GAP)
    padded_start_day = clock.day_of(col("start_ts") - max_gap)
    padded_end_day = clock.day_of(col("end_ts") + max_gap)
    sessions_df = _merge_intervals(
        _explode_tags(table.read()),
        lane=when(padded_start_day == padded_end_day, padded_end_day),
    )
    tag_count = size("tags").cast("long").alias("tag_count")
    return sessions_df.select(
        *POT_KEYS, "start_ts", "end_ts", tag_count, "last_landed_at"
    )


def _explode_tags(segments_df: DataFrame) -> DataFrame:
    return segments_df.withColumn("tag", explode("tags")).drop("tags")


def _merge_intervals(intervals_df: DataFrame, lane: Column) -> DataFrame:
    """Merge intervals at most ``SESSION_GAP`` apart, per pot and ``lane`` (an extra partition key).

    The collected ``tags`` are limited to one pot's catalog tags, so there are a few dozen at most.
    """
    window_spec = Window.partitionBy("lane", *POT_KEYS).orderBy(
        "start_ts", "end_ts", "tag"
    )
    gap_micros = clock.micros_between(
        F.max("end_ts").over(preceding_window(window_spec)), "start_ts"
    )
    session_start = when(
        gap_micros <= SESSION_GAP * clock.MICROS_PER_SECOND, None
    ).otherwise(col("start_ts"))
    return (
        intervals_df.withColumn("lane", lane)
        .withColumn("opening", session_start)
        .withColumn("start_ts", F.max("opening").over(window_spec))
        .groupBy("lane", *POT_KEYS, "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            collect_set("tag").alias("tags"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
        .drop("lane")
    )
