"""Plan fixed-length batches of whole days for extracting arbitrary tag lists."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from potsync.functions import ColumnOrName, clock
from potsync.operators.counting import count_distinct
from potsync.operators.extract import filter_time_range
from potsync.operators.sizing import broadcast_if_small


@dataclass(frozen=True)
class Batches:
    """Consecutive batches of ``days`` days from ``start`` (inclusive) to ``end`` (exclusive).

    A final batch truncated by ``end`` is included only if ``include_partial`` is set.
    """

    start: date
    end: date
    days: int
    include_partial: bool = False

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError("a batch lasts at least one day")

    @property
    def count(self) -> int:
        full_batches, remaining_days = divmod(
            max((self.end - self.start).days, 0), self.days
        )
        return full_batches + bool(remaining_days and self.include_partial)

    @property
    def stop(self) -> date:
        """The exclusive end date of the last batch."""
        return min(self.start + timedelta(days=self.count * self.days), self.end)

    def first_day(self, batch_index: Column) -> Column:
        """Return the start date of the batch at the given zero-based index."""
        return date_add(
            _date_literal(self.start), (batch_index * self.days).cast("int")
        )

    def start_of(self, ts: ColumnOrName) -> Column:
        """Return the start date of the batch containing a timestamp or date."""
        day = clock.day_of(ts)
        return date_sub(
            day, pmod(datediff(day, _date_literal(self.start)), lit(self.days))
        )

    def bucket_of(self, ts: ColumnOrName, step: int | Column) -> Column:
        """Floor a timestamp to a bucket of ``step`` seconds, aligned to the start of its batch."""
        return clock.floor_to_grid(ts, clock.start_of_day(self.start_of(ts)), step)

    def windows(self, spark: SparkSession) -> DataFrame:
        """Return one ``(batch_start, batch_end, last_day, is_whole)`` row per batch."""
        full_end = self.first_day(col("id") + 1)
        end = least(full_end, _date_literal(self.end))
        return spark.range(self.count).select(
            self.first_day(col("id")).alias("batch_start"),
            end.alias("batch_end"),
            date_sub(end, 1).alias("last_day"),
            (end == full_end).alias("is_whole"),
        )

    def assign(
        self, readings: DataFrame, tags: DataFrame, *, created_only: bool
    ) -> DataFrame:
        """Join readings to ``tags`` and add their ``batch_start``.

        The batch is derived from ``ts``, avoiding a join to a batch table. With ``created_only``,
        a tag is included only in batches that start after its ``creationdate``.
        """
        assigned = (
            filter_time_range(readings, self.start, self.stop)
            .join(broadcast_if_small(tags), "tag")
            .withColumn("batch_start", self.start_of("ts"))
        )
        return assigned.filter(_tag_exists()) if created_only else assigned


def _date_literal(day: date) -> Column:
    return clock.day_of(clock.timestamp_literal(day))


def _tag_exists() -> Column:
    return col("creationdate") < col("batch_start")


def deduplicate_tags(tag_list: DataFrame) -> DataFrame:
    """Return one row per tag, with its earliest ``creationdate``."""
    return tag_list.groupBy("tag").agg(F.min("creationdate").alias("creationdate"))


def compute_batch_volumes(
    readings: DataFrame, tag_list: DataFrame, batches: Batches
) -> DataFrame:
    """Count the eligible tags and their distinct readings for every batch."""
    tags = deduplicate_tags(tag_list)
    tag_counts = (
        tags.withColumn("number", explode(sequence(lit(0), lit(batches.count))))
        .withColumn("batch_start", batches.first_day(col("number")))
        .groupBy("batch_start")
        .agg(count_if(_tag_exists()).alias("tag_count"))
    )
    assigned = batches.assign(readings, tags, created_only=True)
    reading_counts = count_distinct(assigned, ["batch_start"], "seq").select(
        "batch_start", col("distinct_count").alias("reading_count")
    )
    return (
        batches.windows(readings.sparkSession)
        .join(tag_counts, "batch_start", "left")
        .join(reading_counts, "batch_start", "left")
        .fillna(0, ["tag_count", "reading_count"])
    )
