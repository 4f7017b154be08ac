"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone.

``date_trunc`` and numeric casts convert through the session time zone, which shifts timestamps in
the daylight saving gap and allocates calendar objects for every row. These functions use offsets
from the Unix epoch instead. Durations are given in seconds throughout the library.
"""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    day,
    expr,
    extract,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_timestamp_ltz,
    to_timestamp_ntz,
    year,
)

from potsync.functions import ColumnOrName, as_column
from potsync.functions.integers import floor_multiple

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Given any format, ``to_timestamp_ltz`` and ``to_timestamp_ntz`` change a timestamp's type but
# preserve its underlying value, whereas a cast would shift it by the session time zone offset.
_ANY_FORMAT = "yyyy"


def as_datetime(value: date) -> datetime:
    """Convert a date or datetime to a naive UTC datetime. Dates map to midnight."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return (
        value
        if value.tzinfo is None
        else value.replace(tzinfo=None) - value.utcoffset()
    )


def timestamp_literal(value: date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would treat a naive datetime as local time."""
    return expr(f"TIMESTAMP_NTZ '{as_datetime(value).isoformat()}'")


def seconds(count: int | Column) -> Column:
    """Return an interval of ``count`` seconds."""
    return lit(count).cast("interval second")


def days(count: int | Column) -> Column:
    """Return an interval of ``count`` days."""
    return lit(count).cast("interval day")


def to_instant(ts: ColumnOrName) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to ``TIMESTAMP_LTZ``, the type that watermarks require."""
    return to_timestamp_ltz(ts, lit(_ANY_FORMAT))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a ``TIMESTAMP_LTZ`` to a UTC ``TIMESTAMP_NTZ``."""
    return to_timestamp_ntz(instant, lit(_ANY_FORMAT))


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return F.unix_seconds(to_instant(ts))


def from_epoch_seconds(unix_seconds: ColumnOrName) -> Column:
    return from_instant(timestamp_seconds(unix_seconds))


def epoch_micros(ts: ColumnOrName) -> Column:
    """Return the microseconds since the Unix epoch."""
    return F.unix_micros(to_instant(ts))


def from_epoch_micros(unix_micros: ColumnOrName) -> Column:
    return from_instant(timestamp_micros(unix_micros))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return epoch_micros(end) - epoch_micros(start)


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of complete 24-hour periods between two timestamps."""
    return extract(lit("day"), as_column(end) - as_column(start))


def floor_to_epoch_seconds(ts: ColumnOrName, interval: int) -> Column:
    """Return the start of the timestamp's ``interval``-second bucket, in epoch seconds."""
    return (
        epoch_seconds(ts)
        if interval == 1
        else floor_multiple(epoch_seconds(ts), interval)
    )


def floor_to(ts: ColumnOrName, interval: int) -> Column:
    """Round a timestamp down to the start of its ``interval``-second bucket."""
    return from_epoch_seconds(floor_to_epoch_seconds(ts, interval))


def floor_to_grid(
    ts: ColumnOrName, sync_time: ColumnOrName, interval: int | Column
) -> Column:
    """Like ``floor_to``, but align the buckets to ``sync_time``, truncated to the second."""
    unix_ts = epoch_seconds(ts)
    return from_epoch_seconds(
        unix_ts - pmod(unix_ts - epoch_seconds(sync_time), lit(interval))
    )


def day_of(ts: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return as_column(ts).cast("date")


def start_of_day(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight."""
    return day_of(ts).cast("timestamp_ntz")


def month_key(ts: ColumnOrName) -> Column:
    """Return the ``ym`` partition value, such as 202408."""
    return year(ts) * 100 + month(ts)


def date_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Return the ``year``, ``month`` and ``day`` partition columns."""
    return {"year": year(ts), "month": month(ts), "day": day(ts)}
