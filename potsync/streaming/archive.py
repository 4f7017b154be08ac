"""Archive the readings stream to a date-partitioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from potsync.functions import clock
from potsync.operators.sizing import spread
from potsync.schemas import DATE_PARTS, DATED_READINGS, SAMPLES
from potsync.sinks.partitioned import PartitionedTable
from potsync.streaming.runner import StreamRunner


def reading_table(
    spark: SparkSession, location: str, name: str | None = None
) -> PartitionedTable:
    """Return the table of readings and their ``seq``, partitioned by year, month and day of ``ts``.

    Files are clustered by tag, so loading a few pots skips the row groups of the others.
    """
    return PartitionedTable(
        spark, location, DATED_READINGS, DATE_PARTS, cluster_by=["tag"], name=name
    )


def archive_readings(
    readings_df: DataFrame, table: PartitionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Store each reading exactly once, regardless of duplicate or late delivery.

    Duplicates share a ``ts`` and therefore a partition. Deduplicating each batch against the
    partitions it affects needs no state or watermark, and also makes batch replays idempotent.
    """

    def process_batch(batch_df: DataFrame) -> None:
        deduplicated_df = spread(
            batch_df.select("seq", *SAMPLES.names), ["seq"]
        ).distinct()
        table.append_missing(
            deduplicated_df.withColumns(clock.date_parts("ts")), ["seq"]
        )

    return runner.for_each_batch(readings_df, "archive", process_batch)
