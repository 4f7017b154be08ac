"""Incremental loads of the long-format, date-partitioned archive."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from potsync.functions import clock
from potsync.operators.extract import filter_time_range
from potsync.operators.ordering import get_first_per_group
from potsync.operators.progress import get_archive_watermarks
from potsync.operators.sizing import checkpoint_with_metrics
from potsync.schemas import SAMPLES, TEXT, TIME, build_schema
from potsync.sinks.archive_table import ArchiveTable
from potsync.sinks.journal import Journal

_TAG_RANGES_SCHEMA = build_schema(tag=TEXT, last_ts=TIME, end_time=TIME)


def catch_up_archive(
    readings: DataFrame, tag_list: DataFrame, table: ArchiveTable, limit: datetime
) -> None:
    """Append each listed tag's readings between its last archived timestamp and ``limit``.

    An interrupted append may write later days without earlier ones, advancing the watermarks past
    a gap. The time ranges are therefore journaled first, so that the next run can complete them.
    """
    journal = Journal(table.spark, f"{table.path}/_catch_ups", _TAG_RANGES_SCHEMA)
    journal.replay(
        lambda ranges: table.append_missing(
            _select_new_rows(readings, ranges), ["ts", "tag"]
        )
    )

    planned_ranges = get_archive_watermarks(table.read(), tag_list).withColumn(
        "end_time", clock.timestamp_literal(limit)
    )
    journal.run(
        planned_ranges, lambda ranges: table.append(_select_new_rows(readings, ranges))
    )


def _select_new_rows(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    checkpointed = checkpoint_with_metrics(
        ranges, start=F.min("last_ts"), end=F.max("end_time")
    )
    new_readings = (
        filter_time_range(
            readings, checkpointed.figures["start"], checkpointed.figures["end"]
        )
        .join(checkpointed.join_side, "tag")
        .filter((col("ts") > col("last_ts")) & (col("ts") < col("end_time")))
    )
    deduplicated = get_first_per_group(new_readings, ["ts", "tag"], ["seq"])
    return deduplicated.select(*SAMPLES.names).withColumns(clock.date_parts("ts"))
