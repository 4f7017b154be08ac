"""Profile the readings feed: volume, ingestion latency, value ranges and collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    max_by,
    min_by,
    percentile_approx,
)

from potsync.functions import ColumnOrName, clock
from potsync.functions.integers import bitmask_bucket
from potsync.functions.values import finite_or_null, is_finite, kind_names
from potsync.operators.catalog import TagCatalog
from potsync.operators.counting import count_distinct
from potsync.operators.ordering import MAX_BLOCK_POINTS, per_second, split_skewed_blocks
from potsync.operators.reshape import reading_order
from potsync.operators.sizing import split_skewed_groups, spread
from potsync.schemas import POT_KEYS


def _landing_delay() -> Column:
    return clock.micros_between("ts", "landed_at") / clock.MICROS_PER_SECOND


def _percentiles(
    value: ColumnOrName, accuracy: int, **probabilities: float
) -> list[Column]:
    """Return named approximate percentiles, which Spark computes from one shared sketch."""
    percentiles = percentile_approx(value, list(probabilities.values()), accuracy)
    return [percentiles[index].alias(name) for index, name in enumerate(probabilities)]


def audit_second_collisions(readings: DataFrame, catalog: TagCatalog) -> DataFrame:
    """Report the data lost per pot and kind by keeping only the first reading of each second.

    A second is *masked* if its first reading has a null value and a later one does not.
    """
    # Shuffle on the kind's slot index, which is smaller than its name.
    keys = [*POT_KEYS, "slot"]
    finite_value = finite_or_null("numval")

    def add_keys(df: DataFrame) -> DataFrame:
        return catalog.label(df).select(*keys, "tag_rank", "ts", "numval", "seq")

    blocks = split_skewed_blocks(readings, keys, add_keys)
    aggregations = {
        "min_seq": F.min("seq"),
        "max_seq": F.max("seq"),
        "first_value": min_by("numval", reading_order()),
        "has_value": bool_or(isnotnull("numval")),
        "low": F.min(finite_value),
        "high": F.max(finite_value),
    }
    collision_stats = (
        per_second(blocks, aggregations)
        .groupBy(*keys)
        .agg(
            count("*").alias("second_count"),
            count_if(col("min_seq") < col("max_seq")).alias("collided_seconds"),
            count_if(isnull("first_value") & col("has_value")).alias("masked_seconds"),
            F.max(col("high") - col("low")).alias("max_spread"),
        )
    )

    # A sensor's sequence numbers are too sparse to share many bitmasks. Repartition them before
    # counting, unless duplicates of a single reading would then skew one partition.
    keyed_readings = add_keys(readings)
    has_duplicate_skew = (
        blocks.crowded is not None
        and split_skewed_groups(readings, ["seq"], MAX_BLOCK_POINTS, add_keys).crowded
        is not None
    )
    if not has_duplicate_skew:
        keyed_readings = keyed_readings.repartition(
            blocks.tasks, *keys, bitmask_bucket("seq")
        )
    kind = kind_names()[col("slot")].alias("kind")
    dropped_count = (col("distinct_count") - col("second_count")).alias(
        "dropped_readings"
    )
    return collision_stats.join(
        count_distinct(keyed_readings, keys, "seq"), keys
    ).select(
        *POT_KEYS,
        kind,
        "second_count",
        "collided_seconds",
        dropped_count,
        "masked_seconds",
        "max_spread",
    )


def audit_resent_readings(readings: DataFrame) -> DataFrame:
    """Count the measurements resent with a new sequence number, per tag and month.

    A measurement is *revised* if its first and last deliveries have different values. Loads keep
    the first delivery, so these corrections never reach the target tables.
    """
    measurement_keys = ["ts", "tag"]
    first_value = col("first_value")
    last_value = col("last_value")
    return (
        spread(readings.select(*measurement_keys, "seq", "numval"), measurement_keys)
        .groupBy(*measurement_keys)
        .agg(
            (F.min("seq") < F.max("seq")).alias("was_resent"),
            min_by("numval", "seq").alias("first_value"),
            max_by("numval", "seq").alias("last_value"),
        )
        .filter("was_resent")
        .groupBy("tag", clock.month_key("ts").alias("ym"))
        .agg(
            count("*").alias("resent_count"),
            count_if(~first_value.eqNullSafe(last_value)).alias("revised_count"),
            F.max(finite_or_null(F.abs(last_value - first_value))).alias(
                "max_revision"
            ),
        )
    )


def detect_clock_skew(readings: DataFrame, tolerance: int = 0) -> DataFrame:
    """Find tags with event times more than ``tolerance`` seconds ahead of their ingestion times.

    A fast clock overstates a pot's load progress and closes one-second streaming windows early.
    """
    return (
        readings.select("seq", "tag", "landed_at", (-_landing_delay()).alias("lead"))
        .filter(col("lead") > tolerance)
        .distinct()
        .groupBy("tag")
        .agg(
            count("*").alias("reading_count"),
            F.max("lead").alias("max_lead_seconds"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def compute_value_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute p01, p50 and p99 per tag and month, with relative rank error ``1 / accuracy``."""
    return (
        readings.filter(is_finite("numval"))
        .groupBy("tag", clock.month_key("ts").alias("ym"))
        .agg(
            count("*").alias("value_count"),
            *_percentiles("numval", accuracy, p01=0.01, p50=0.5, p99=0.99),
        )
    )


def compute_landing_delays(
    readings: DataFrame, catalog: TagCatalog, accuracy: int = 10_000
) -> DataFrame:
    """Summarize each plant's delay from event time to ingestion time, in seconds.

    Counts are exact, and percentiles have a relative rank error of at most ``1 / accuracy``.
    """
    delay = col("delay")
    return (
        catalog.label(readings)
        .withColumn("delay", _landing_delay())
        .groupBy("plant")
        .agg(
            count("*").alias("reading_count"),
            count_if(delay > clock.HOUR).alias("over_hour"),
            count_if(delay > clock.DAY).alias("over_day"),
            *_percentiles(delay, accuracy, p50=0.5, p95=0.95, p999=0.999),
        )
    )


def find_heavy_hitter_tags(readings: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find tags that account for at least ``min_percent`` percent of a month's rows.

    Tag counts are partially aggregated before the shuffle, so exact counts cost no more than a
    sketch.
    """
    month = clock.month_key("ts").alias("ym")
    tag_counts = readings.groupBy(month, "tag").agg(count("*").alias("tag_rows"))
    monthly_totals = tag_counts.groupBy("ym").agg(F.sum("tag_rows").alias("month_rows"))
    is_heavy_hitter = col("tag_rows") * 100 >= col("month_rows") * min_percent
    return tag_counts.join(monthly_totals, "ym").filter(is_heavy_hitter)
