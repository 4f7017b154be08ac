"""Exact integer arithmetic that also handles negative values."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, try_subtract

from potsync.functions import ColumnOrName, as_column

# Number of consecutive integers per bitmask. One mask covers exactly the seconds of one minute.
MASK_WIDTH = 60


def floor_multiple(value: ColumnOrName, step: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def bitmask_bucket(value: ColumnOrName) -> Column:
    """Return the first integer of the bitmask bucket containing ``value``, or null on overflow."""
    return try_subtract(value, pmod(value, lit(MASK_WIDTH)))


def bitmask_bit(value: ColumnOrName) -> Column:
    """Return the single-bit mask that represents ``value`` within its bucket."""
    position = pmod(value, lit(MASK_WIDTH)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)


def order_key(major: ColumnOrName, minor: ColumnOrName) -> Column:
    """Encode a pair as one decimal sort key. ``major`` has up to 18 digits; ``minor`` is any long.

    ``min_by`` over a struct makes Spark sort its entire input. Over a fixed-width decimal it runs
    as a hash aggregate instead, which halves the runtime of the pivot.
    """
    return as_column(major).cast("decimal(18, 0)") * Decimal(2**64) + as_column(minor)
