"""Convert between long-format readings and wide rows with one column per kind."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    struct,
)

from potsync.functions import ColumnOrName, clock
from potsync.functions.integers import order_key
from potsync.functions.values import (
    count_non_null,
    kind_names,
    largest_finite,
    require_not_null,
)
from potsync.operators.ordering import forward_fill, get_first_per_group
from potsync.schemas import KINDS, POT_KEYS, POT_SECOND_KEYS


def reading_order() -> Column:
    """Build a sort key for labelled readings within a second: tag, timestamp, then ingestion order.

    A null sort key fails the job, because the reading's value would otherwise silently become null.
    """
    microsecond = pmod(clock.epoch_micros("ts"), lit(clock.MICROS_PER_SECOND))
    sort_key = order_key(
        col("tag_rank").cast("long") * clock.MICROS_PER_SECOND + microsecond, "seq"
    )
    return require_not_null(sort_key, "a reading has no seq or no ts")


def pivot_first(
    labelled: DataFrame,
    keys: Sequence[ColumnOrName],
    sort_key: Column,
    *,
    with_places: bool = False,
) -> DataFrame:
    """Pivot each group to one column per kind, taking the first value by ``sort_key``, even if null.

    This is a single aggregation, so groups of any size are reduced to about one row before the
    only shuffle. ``pivot`` would shuffle one row per group and kind. With ``with_places``, an
    extra ``<kind>_place`` column holds the ``sort_key`` of each value.
    """
    aggregates = {"": "min_by(numval, place)"} | (
        {"_place": "min(place)"} if with_places else {}
    )
    agg_exprs = (
        expr(f"{aggregate} FILTER (WHERE slot = {slot}) AS {kind}{suffix}")
        for suffix, aggregate in aggregates.items()
        for slot, kind in enumerate(KINDS)
    )
    return labelled.withColumn("place", sort_key).groupBy(*keys).agg(*agg_exprs)


def select_wide_columns(
    pivoted: DataFrame, ts: Column, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Select the wide table's columns from pivoted rows, in schema order."""
    return pivoted.select(
        *extra_keys, ts.alias("ts"), *KINDS, *POT_KEYS, clock.month_key(ts).alias("ym")
    )


def to_wide_seconds(labelled: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Pivot catalog-labelled readings to one wide row per pot and second.

    Each column holds the first value in that second by tag, timestamp and ingestion order.
    ``extra_keys`` are additional grouping keys that separate rows from different requests.
    """
    keys = [clock.epoch_seconds("ts").alias("second"), *POT_KEYS, *extra_keys]
    pivoted = pivot_first(labelled, keys, reading_order())
    return select_wide_columns(pivoted, clock.from_epoch_seconds("second"), extra_keys)


def to_wide_buckets(labelled: DataFrame, bucket_length: int) -> DataFrame:
    """Pivot labelled rows that have no ingestion order to one wide row per pot and time bucket.

    Takes the value of the first row by tag and timestamp, breaking ties by the smallest value.
    """
    if bucket_length < 1:
        raise ValueError("a bucket lasts at least one second")
    keys = [
        clock.floor_to_epoch_seconds("ts", bucket_length).alias("second"),
        *POT_KEYS,
    ]
    pivoted = pivot_first(
        labelled, keys, struct("tag_rank", "ts", isnull("numval"), "numval")
    )
    return select_wide_columns(pivoted, clock.from_epoch_seconds("second"))


def to_long(wide: DataFrame, keys: Sequence[str] = tuple(POT_SECOND_KEYS)) -> DataFrame:
    """Unpivot non-null values to ``(keys, kind, val)``. Unlike ``unpivot``, preserves partitioning."""
    exploded = wide.select(*keys, posexplode(array(*KINDS)).alias("slot", "val"))
    kind = get(kind_names(), "slot")
    return exploded.filter(isnotnull("val")).select(*keys, kind.alias("kind"), "val")


def clean_seconds(wide: DataFrame, kinds: Sequence[str] = tuple(KINDS)) -> DataFrame:
    """Clean the wide table for analysis: one row per non-null pot and second, finite values only.

    If a second was loaded more than once, each column takes its largest finite value.
    """
    return (
        wide.filter(isnotnull("pot"))
        .groupBy(*POT_KEYS, "ts")
        .agg(*map(largest_finite, kinds))
    )


def with_anode_count(seconds: DataFrame, plants: DataFrame) -> DataFrame:
    """Add each plant's number of ``anodes`` per pot, dropping rows from unknown plants."""
    return seconds.join(plants.select("plant", "anodes"), "plant")


def keep_most_complete_rows(wide: DataFrame) -> DataFrame:
    """Keep the row with the fewest nulls per pot and second, breaking ties by the smallest values."""
    order_by = [count_non_null(KINDS).desc(), *(asc_nulls_last(kind) for kind in KINDS)]
    return get_first_per_group(wide, ["ts", *POT_KEYS, "ym"], order_by)


def forward_fill_wide(wide: DataFrame) -> DataFrame:
    """Forward-fill nulls with each sensor's last known value, counting fills in ``filled_count``."""
    non_null_count = count_non_null(KINDS)
    seconds = clean_seconds(wide).withColumn("measured_count", non_null_count)
    return forward_fill(seconds, POT_KEYS, KINDS).select(
        *POT_KEYS,
        "ts",
        *KINDS,
        (non_null_count - col("measured_count")).alias("filled_count"),
    )
