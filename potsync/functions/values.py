"""Column expressions for sensor values.

Expressions repeated across all 26 value columns are written as SQL strings. A string takes one JVM
call, while Column objects take several per operator, which adds up to a second per wide query plan.
"""

import math
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    expr,
    greatest,
    least,
    lit,
    raise_error,
    translate,
    trim,
    when,
)

from potsync.functions import ColumnOrName, as_column, sql_string
from potsync.schemas import ANODE_KINDS, KINDS


def require_not_null(value: ColumnOrName, error_message: str) -> Column:
    """Return the value, or fail the job with ``error_message`` if it is null."""
    return coalesce(value, raise_error(error_message))


def landing_time() -> Column:
    """Return ``landed_at``, failing on null so that filters do not silently drop the reading."""
    return require_not_null("landed_at", "a reading has no landed_at")


def is_finite(value: ColumnOrName) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def largest_finite(column: str) -> Column:
    """Aggregate a column to its maximum finite value, keeping the column name."""
    return expr(
        f"max(IF(abs({column}) < double('Infinity'), {column}, NULL)) AS {column}"
    )


def clamp(value: ColumnOrName, limit: float) -> Column:
    """Clamp the value between ``-limit`` and ``limit``, treating null as zero."""
    return greatest(lit(-limit), least(lit(limit), coalesce(value, lit(0.0))))


def count_non_null(columns: Iterable[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return expr(" + ".join(f"int({column} IS NOT NULL)" for column in columns))


def kind_names(kinds: Iterable[str] = tuple(KINDS)) -> Column:
    """Return the value column names as an array literal."""
    return expr(f"array({', '.join(map(sql_string, kinds))})")


def anode_currents() -> Column:
    """Return a wide row's anode currents as an array of length ``anodes``."""
    return expr(f"slice(array({', '.join(ANODE_KINDS)}), 1, anodes)")


def anode_total() -> Column:
    """Sum a wide row's first ``anodes`` currents, returning null if any of them is null."""
    return aggregate(anode_currents(), lit(0.0), lambda total, amps: total + amps)


def normalize_status_text(text: ColumnOrName) -> Column:
    """Trim a fault or state string and lowercase its ASCII letters; null becomes an empty string."""
    trimmed = trim(coalesce(text, lit("")))
    return translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
