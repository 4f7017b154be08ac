"""Repairs within the loaded range, which neither incremental loads nor backfills reprocess."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, input_file_name, zeroifnull

from potsync.functions import clock
from potsync.functions.values import landing_time
from potsync.jobs.loading import Loader
from potsync.operators.catalog import TagCatalog
from potsync.operators.counting import count_distinct
from potsync.operators.extract import PotWindows, filter_matching_seconds
from potsync.operators.reshape import keep_most_complete_rows, to_wide_seconds
from potsync.operators.sizing import broadcast_if_small
from potsync.plans.missing_days import plan_missing_day_windows
from potsync.schemas import POT_KEYS, POT_MONTH_KEYS, POT_SECOND_KEYS, WIDE
from potsync.session import checkpoint
from potsync.sinks.partitioned import TARGET_FILE_BYTES
from potsync.sinks.wide_table import WideTable

# Noisy doubles compress poorly, so a wide row takes up to eight bytes per column.
_ROWS_PER_FILE = TARGET_FILE_BYTES // (8 * len(WIDE))


def repair_late_readings(
    readings: DataFrame,
    catalog: TagCatalog,
    table: WideTable,
    max_delay_seconds: int = clock.HOUR,
    landed_since: datetime | None = None,
) -> DataFrame:
    """Recompute the loaded seconds with a reading that landed over ``max_delay_seconds`` late.

    A scheduled repair passes its previous run's start time as ``landed_since`` to check only the
    readings that landed since then. Returns the repaired rows, with the number of existing rows
    that each replaced. Unchanged partitions are not rewritten.
    """
    table.recover()
    labelled = catalog.label(readings)
    late_readings = (
        labelled.filter(
            clock.micros_between("ts", landing_time())
            > max_delay_seconds * clock.MICROS_PER_SECOND
        )
        .join(broadcast_if_small(table.pot_ranges()), POT_KEYS)
        .filter(clock.floor_to("ts", 1).between(col("min_ts"), col("max_ts")))
    )
    if landed_since is not None:
        late_readings = late_readings.filter(
            col("landed_at") >= clock.timestamp_literal(landed_since)
        )
    repaired_rows = checkpoint(
        to_wide_seconds(filter_matching_seconds(labelled, late_readings))
    )
    changes = table.upsert(repaired_rows, POT_SECOND_KEYS)
    return repaired_rows.join(changes.per_key, POT_SECOND_KEYS, "left").select(
        *WIDE.names, zeroifnull("rows_replaced").alias("rows_replaced")
    )


def backfill_missing_days(loader: Loader) -> DataFrame:
    """Backfill the days missing within each pot's loaded range and return the added rows.

    The rows are staged first, because a day partially written by an interrupted run would no
    longer be detected as missing.
    """
    loader.publish()
    new_rows = checkpoint(
        loader.wide_rows(PotWindows(plan_missing_day_windows(loader.table.read())))
    )
    loader.staging.stage(new_rows, "refill")
    loader.publish()
    return new_rows


def compact(table: WideTable, partitions_per_step: int = 2_000) -> list[str]:
    """Deduplicate by pot and second and compact small files. Returns the rewritten partitions.

    A rewrite keeps a temporary copy of its partitions, so they are processed in batches.
    """
    table.recover()
    existing = table.read()
    partition_files = existing.select(
        table.partition_id.alias("partition"), input_file_name()
    ).distinct()
    file_counts = dict(partition_files.groupBy("partition").count().collect())
    counts = count_distinct(existing, POT_MONTH_KEYS, clock.epoch_seconds("ts"))
    counts = counts.select(table.partition_id, "row_count", "distinct_count")
    partitions_to_compact = sorted(
        partition
        for partition, row_count, distinct_seconds in counts.collect()
        if row_count > distinct_seconds
        or file_counts[partition] > math.ceil(row_count / _ROWS_PER_FILE)
    )
    for start in range(0, len(partitions_to_compact), partitions_per_step):
        batch = partitions_to_compact[start : start + partitions_per_step]
        table.rewrite_partitions(
            keep_most_complete_rows(table.only(existing, batch)), batch
        )
    return partitions_to_compact
