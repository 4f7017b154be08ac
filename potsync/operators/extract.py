"""Extract readings by time window, for all pots and windows in a single scan."""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    date_add,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    least,
    lit,
    make_date,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from potsync.functions import clock, sql_string
from potsync.functions.integers import order_key
from potsync.operators.catalog import TagCatalog
from potsync.operators.ordering import cumulative_window
from potsync.operators.sizing import checkpoint_with_metrics
from potsync.schemas import DATE_PARTS, POT_KEYS

# The join key is the day modulo this value, which caps the exploded rows even for unbounded windows.
_DAY_SLOTS = 64
# Longer windows are filtered by their pot's tags to avoid reading every other pot's data.
_LONG_WINDOW_DAYS = 14
_MAX_FILTER_TAGS = 10_000


def filter_time_range(
    readings: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return the readings with ``start <= ts < end``, or no rows if either bound is missing.

    Applies partition pruning if the source is partitioned by date.
    """
    if start is None or end is None:
        return readings.filter(lit(False))
    lower = clock.timestamp_literal(start)
    upper = clock.timestamp_literal(end)
    if _has_date_partitions(readings):
        partition_date = make_date(*DATE_PARTS)
        readings = readings.filter(
            partition_date.between(clock.day_of(lower), clock.day_of(upper))
        )
    return readings.filter((col("ts") >= lower) & (col("ts") < upper))


def build_day_filter(readings: DataFrame, days: Collection[date]) -> Column:
    """Build a predicate for readings on the given days, pruning date partitions if present."""
    day_expr = (
        "make_date(year, month, day)" if _has_date_partitions(readings) else "date(ts)"
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return expr(f"{day_expr} IN ({date_literals})" if date_literals else "false")


def _has_date_partitions(readings: DataFrame) -> bool:
    return set(DATE_PARTS) <= set(readings.columns)


def filter_valid_windows(windows: DataFrame) -> DataFrame:
    """Keep the windows that have a non-null plant and pot and end after they start."""
    has_pot_keys = isnotnull("plant") & isnotnull("pot")
    return windows.filter(has_pot_keys & (col("start_time") < col("end_time")))


class PotWindows:
    """Time windows ``(plant, pot, start_time, end_time, ...)``, checkpointed for use in joins.

    ``end_time`` is exclusive. Invalid windows are dropped.
    """

    def __init__(self, windows: DataFrame):
        last_offset = least(datediff("end_time", "start_time"), lit(_DAY_SLOTS - 1))
        offsets = sequence(lit(0), last_offset)
        is_long = datediff("end_time", "start_time") > _LONG_WINDOW_DAYS
        day = date_add(clock.day_of("start_time"), col("day_offset"))
        self._days = checkpoint_with_metrics(
            filter_valid_windows(windows).withColumn("day_offset", explode(offsets)),
            start=F.min("start_time"),
            end=F.max("end_time"),
            days=collect_set(
                when(~is_long & (clock.start_of_day(day) < col("end_time")), day)
            ),
            long_start=F.min(when(is_long, col("start_time"))),
            long_end=F.max(when(is_long, col("end_time"))),
            long_pots=collect_set(when(is_long, concat_ws("/", *POT_KEYS))),
        )

    @property
    def is_empty(self) -> bool:
        return self._days.row_count == 0

    @property
    def frame(self) -> DataFrame:
        return self._days.frame.filter(col("day_offset") == 0).drop("day_offset")

    def extract(self, readings: DataFrame, catalog: TagCatalog) -> DataFrame:
        """Join each window to the labelled readings of its pot that fall within it.

        The join key includes the day as well as the pot, so each reading is only compared with
        the few windows close to it in time.
        """
        window_day = col("start_time") + clock.days(col("day_offset"))
        daily_windows = self._days.join_side.withColumn(
            "day_slot", _day_slot(window_day)
        )
        return (
            catalog.label(self._scan(readings, catalog))
            .withColumn("day_slot", _day_slot(col("ts")))
            .join(daily_windows, [*POT_KEYS, "day_slot"])
            .filter((col("ts") >= col("start_time")) & (col("ts") < col("end_time")))
            .drop("day_slot", "day_offset")
        )

    def _scan(self, readings: DataFrame, catalog: TagCatalog) -> DataFrame:
        """Read full days for short windows, and a tag-filtered time range for long windows."""
        metrics = self._days.figures
        readings = filter_time_range(readings, metrics["start"], metrics["end"])
        day_filter = build_day_filter(readings, metrics["days"])
        if not metrics["long_pots"]:
            return readings.filter(day_filter)
        tag_filter = _build_tag_filter(metrics["long_pots"], catalog)
        if not _has_date_partitions(readings):
            return readings.filter(day_filter | tag_filter)
        # A separate scan lets the tag filter push down to Parquet and skip other pots' row groups.
        other_days = filter_time_range(
            readings, metrics["long_start"], metrics["long_end"]
        ).filter(~day_filter)
        return readings.filter(day_filter).unionByName(other_days.filter(tag_filter))


def _build_tag_filter(pots: Collection[str], catalog: TagCatalog) -> Column:
    """Build a predicate for these pots' tags, or match all tags if it would not be selective."""
    if 2 * len(pots) > catalog.pot_count:
        return lit(True)
    pot_literals = ", ".join(map(sql_string, pots))
    pot_tags = catalog.tags().filter(f"concat_ws('/', plant, pot) IN ({pot_literals})")
    tags = [
        row.tag for row in pot_tags.select("tag").limit(_MAX_FILTER_TAGS + 1).collect()
    ]
    if not 0 < len(tags) <= _MAX_FILTER_TAGS:
        return lit(bool(tags))
    return expr(f"tag IN ({', '.join(map(sql_string, tags))})")


def _day_slot(ts: Column) -> Column:
    return pmod(
        clock.floor_to_epoch_seconds(ts, clock.DAY), lit(_DAY_SLOTS * clock.DAY)
    )


def filter_matching_seconds(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Keep the labelled readings or wide rows that match ``other_df`` on pot and second."""
    join_keys = ["_second", *POT_KEYS]
    second = clock.epoch_seconds("ts")
    distinct_keys = checkpoint_with_metrics(
        other_df.withColumn("_second", second).select(*join_keys).distinct(),
        days=collect_set(clock.day_of(clock.from_epoch_seconds("_second"))),
    )
    candidates = df.filter(build_day_filter(df, distinct_keys.figures["days"]))
    candidates = candidates.withColumn("_second", second)
    return candidates.join(distinct_keys.join_side, join_keys, "left_semi").drop(
        "_second"
    )


def get_values_as_of(
    readings: DataFrame, catalog: TagCatalog, as_of_times: DataFrame
) -> DataFrame:
    """As-of join each ``(plant, pot, moment, ...)`` to each tag's latest reading at or before it.

    Adds ``tag``, ``kind``, ``reading_ts`` and ``numval``. A pot's as-of times define disjoint
    intervals, so each reading is joined once rather than once per later as-of time. Empty
    intervals are forward-filled from the previous interval.
    """
    as_of_times = as_of_times.filter(isnotnull("moment"))
    distinct_times = (
        as_of_times.select(*POT_KEYS, "moment").repartition(*POT_KEYS).distinct()
    )
    exclusive_end = least(
        col("moment") + timedelta(microseconds=1), clock.timestamp_literal(datetime.max)
    )
    previous_end = lag("end_time").over(Window.partitionBy(*POT_KEYS).orderBy("moment"))
    intervals = PotWindows(
        distinct_times.withColumn("end_time", exclusive_end).withColumn(
            "start_time", coalesce(previous_end, clock.timestamp_literal(datetime.min))
        )
    )
    newest_first = order_key(-clock.epoch_micros("ts"), "seq")
    latest_reading = struct(
        F.max("ts").alias("reading_ts"), min_by("numval", newest_first).alias("numval")
    )
    latest = (
        intervals.extract(readings, catalog)
        .groupBy("moment", "tag")
        .agg(latest_reading.alias("found"))
    )
    fill_window = cumulative_window(Window.partitionBy("tag").orderBy("moment"))
    as_of_values = (
        distinct_times.join(catalog.tags(), POT_KEYS)
        .join(latest, ["moment", "tag"], "left")
        .withColumn("found", last("found", ignorenulls=True).over(fill_window))
        .select(*POT_KEYS, "moment", "tag", "kind", "found.*")
    )
    return as_of_times.join(as_of_values, [*POT_KEYS, "moment"])


def union_sources(readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Union ingested readings with the archive, keeping one numeric row per tag and timestamp.

    The first ingested reading takes precedence. The archive has no ingestion order, so its
    minimum value is the fallback.
    """
    combined = readings.select("tag", "ts", "numval", "seq").unionByName(
        archive.select("tag", "ts", "numval"), allowMissingColumns=True
    )
    is_ingested = count("seq") > 0
    return combined.groupBy("tag", "ts").agg(
        when(is_ingested, min_by("numval", "seq"))
        .otherwise(F.min("numval"))
        .alias("numval"),
        when(is_ingested, "readings").otherwise("archive").alias("source"),
        count("*").alias("copies"),
    )
