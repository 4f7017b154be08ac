"""Parsing and validation of historian export files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnull, size, split, when

from potsync.functions.values import finite_or_null

# Export format: a header row, then four unquoted, tab-separated fields per line.
_FIELDS = ["tag", "ts", "numval", "strval"]
_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"
    "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?Z?"
)
_NUMBER_PATTERN = "[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?"


def _cast_if_matches(field: Column, pattern: str, data_type: str) -> Column:
    return when(field.rlike(rf"\A{pattern}\z"), field.try_cast(data_type))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``(file_name, line)`` into one row, skipping empty lines and headers.

    Valid lines populate ``tag``, ``ts``, ``numval`` and ``strval``. Invalid lines report their
    first validation error in ``reject_reason`` and are preserved in ``raw_line``. Values are never
    trimmed or inferred.
    """
    tag, ts, numval, strval = (
        get("fields", position) for position in range(len(_FIELDS))
    )
    typed_cols = {
        "tag": when(tag != "", tag),
        "ts": _cast_if_matches(ts, _TIMESTAMP_PATTERN, "timestamp_ntz"),
        "numval": _cast_if_matches(numval, _NUMBER_PATTERN, "double"),
        "strval": when(strval != "", strval),
    }
    reject_reason = (
        when(size("fields") != len(_FIELDS), "field_count")
        .when(isnull("tag"), "tag")
        .when(isnull("ts"), "ts")
        .when((numval != "") & finite_or_null("numval").isNull(), "numval")
    )
    is_valid = isnull("reject_reason")
    return (
        lines.filter(~col("line").isin("", "\t".join(_FIELDS)))
        .withColumn("fields", split("line", "\t"))
        .withColumns(typed_cols)
        .withColumn("reject_reason", reject_reason)
        .select(
            "file_name",
            *(when(is_valid, col(name)).alias(name) for name in _FIELDS),
            "reject_reason",
            when(~is_valid, col("line")).alias("raw_line"),
        )
    )
