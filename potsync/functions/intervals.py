"""Parsers for sampling interval strings such as ``5s``, ``13m`` and ``1h``."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, when

from potsync.functions import ColumnOrName, as_column
from potsync.functions.clock import HOUR, MINUTE

_UNIT_SECONDS = {"s": 1, "m": MINUTE, "h": HOUR}
_PATTERN = "([0-9]{1,6})([smh])"


def interval_seconds(text: ColumnOrName) -> Column:
    """Parse a column of interval strings into seconds; zero or malformed intervals become null."""
    text = as_column(text)
    count = regexp_extract(text, rf"\A{_PATTERN}\z", 1).try_cast("long")
    unit = coalesce(
        *(when(text.endswith(u), seconds) for u, seconds in _UNIT_SECONDS.items())
    )
    return when(count > 0, count * unit)


def parse_interval(text: str) -> int:
    """Parse an interval string into seconds, raising ``ValueError`` if it is zero or malformed."""
    match = re.fullmatch(_PATTERN, text)
    if not match or int(match[1]) == 0:
        raise ValueError(f"{text!r} is not an interval such as 5s, 13m or 1h")
    return int(match[1]) * _UNIT_SECONDS[match[2]]
