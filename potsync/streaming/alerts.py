"""High pot voltage alerts over one-minute sliding windows.

A reading can arrive arbitrarily late and still raise an alert, so window state can never be evicted.
It is therefore kept in a table next to the checkpoint instead of a state store, and each
micro-batch is merged only into the day partitions it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col
from pyspark.sql.streaming import StreamingQuery

from potsync.defaults import SURGE_VOLTS
from potsync.functions import clock
from potsync.functions.integers import bitmask_bit
from potsync.functions.values import is_finite
from potsync.operators.catalog import TagCatalog
from potsync.operators.matching import null_safe_semi_join
from potsync.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    PLANT_DAY_KEYS,
    POT_KEYS,
    TEXT,
    TIME,
    build_schema,
)
from potsync.session import checkpoint
from potsync.sinks.partitioned import PartitionedTable
from potsync.streaming.runner import StreamRunner

_WINDOW_KEYS = ["window_start", *POT_KEYS, "day"]
_COMMON_FIELDS = {
    "pot": INT,
    "window_start": TIME,
    "first_high_ts": TIME,
    "peak_v": DOUBLE,
}
# A window's distinct high-voltage seconds are stored as a bitmask.
_WINDOW_SCHEMA = build_schema(**_COMMON_FIELDS, seconds=LONG, day=DATE, plant=TEXT)
_ALERT_SCHEMA = build_schema(**_COMMON_FIELDS, high_seconds=LONG, day=DATE, plant=TEXT)


def alert_table(
    spark: SparkSession, location: str, name: str | None = None
) -> PartitionedTable:
    """Return the alert table: one row per pot and alerting window, partitioned by day and plant."""
    return PartitionedTable(
        spark,
        location,
        _ALERT_SCHEMA,
        PLANT_DAY_KEYS,
        sort_by="window_start",
        name=name,
    )


def read_alerts(table: PartitionedTable) -> DataFrame:
    return table.read().select(
        *POT_KEYS, "window_start", "high_seconds", "first_high_ts", "peak_v"
    )


def track_alerts(
    readings_df: DataFrame,
    catalog: TagCatalog,
    table: PartitionedTable,
    runner: StreamRunner,
    *,
    threshold: float = SURGE_VOLTS,
    min_seconds: int = 3,
) -> StreamingQuery:
    """Upsert an alert for each window with at least ``min_seconds`` distinct high-voltage seconds.

    Windows last one minute and slide by 20 seconds. An alert is written as soon as it is raised and
    updated as more readings arrive. Merging a batch is idempotent.
    """
    state_location = f"{runner.checkpoint_location}/windows"
    state_table = PartitionedTable(
        table.spark,
        state_location,
        _WINDOW_SCHEMA,
        PLANT_DAY_KEYS,
        sort_by="window_start",
    )

    def process_batch(batch_df: DataFrame) -> None:
        state_table.recover()
        above_threshold_df = batch_df.filter(
            (col("numval") > threshold) & is_finite("numval")
        )
        updates_df = _merge_window_aggregates(
            _assign_sliding_windows(
                catalog.label(above_threshold_df).filter(col("kind") == "v")
            )
        )
        if existing_partitions := state_table.folders(
            state_table.partitions_of(updates_df)
        ):
            existing_df = null_safe_semi_join(
                state_table.read(existing_partitions), updates_df, _WINDOW_KEYS
            )
            updates_df = _merge_window_aggregates(updates_df.unionByName(existing_df))
        state_table.upsert(updates_df, _WINDOW_KEYS)
        counts_df = updates_df.withColumn("high_seconds", bit_count("seconds")).to(
            _ALERT_SCHEMA
        )
        table.upsert(counts_df.filter(col("high_seconds") >= min_seconds), _WINDOW_KEYS)

    return runner.for_each_batch(readings_df, "high-minutes", process_batch)


def _assign_sliding_windows(high_voltage_df: DataFrame) -> DataFrame:
    window = F.window(clock.to_instant("ts"), "60 seconds", "20 seconds")
    window_start = clock.from_instant("window.start")
    return high_voltage_df.withColumn("window", window).select(
        *POT_KEYS,
        window_start.alias("window_start"),
        clock.day_of(window_start).alias("day"),
        bitmask_bit(clock.epoch_seconds("ts")).alias("seconds"),
        col("ts").alias("first_high_ts"),
        col("numval").alias("peak_v"),
    )


def _merge_window_aggregates(partial_agg_df: DataFrame) -> DataFrame:
    return checkpoint(
        partial_agg_df.groupBy(*_WINDOW_KEYS).agg(
            bit_or("seconds").alias("seconds"),
            F.min("first_high_ts").alias("first_high_ts"),
            F.max("peak_v").alias("peak_v"),
        )
    )
