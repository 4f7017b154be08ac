"""Check manually maintained tag lists for completeness and consistency with historian data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    size,
    sort_array,
    when,
    zeroifnull,
)

from potsync.functions import clock
from potsync.functions.intervals import interval_seconds
from potsync.operators.catalog import TagCatalog, expected_kinds
from potsync.operators.counting import count_distinct
from potsync.operators.sizing import checkpoint_with_metrics
from potsync.schemas import POT_KEYS


def _get_tag_time_ranges(readings: DataFrame) -> DataFrame:
    return readings.groupBy("tag").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def audit_catalog(catalog: TagCatalog) -> DataFrame:
    """Report the sensor kinds with no tag or multiple tags for each pot."""
    missing = array_except(expected_kinds(), "present")
    duplicated = sort_array("doubled")
    return (
        catalog.tags()
        .groupBy(*POT_KEYS, "kind")
        .count()
        .groupBy(*POT_KEYS)
        .agg(
            F.sum("count").alias("tag_count"),
            collect_list("kind").alias("present"),
            collect_list(when(col("count") > 1, col("kind"))).alias("doubled"),
        )
        .join(catalog.plants, "plant")
        .select(
            *POT_KEYS,
            "tag_count",
            array_join(missing, ",").alias("missing_kinds"),
            array_join(duplicated, ",").alias("doubled_kinds"),
            (size(missing) + size(duplicated) == 0).alias("is_complete"),
        )
    )


def audit_tag_coverage(
    readings: DataFrame, catalog: TagCatalog, stale_cutoff: datetime
) -> DataFrame:
    """Find ``unmapped`` tags with readings, and valid tags that are ``never_read`` or ``silent``.

    Counting distinct readings shuffles their sequence numbers, so tags are flagged first and
    only the readings of flagged tags are counted.
    """
    finding = (
        when(isnull("kind"), "unmapped")
        .when(isnull("last_ts"), "never_read")
        .when(col("last_ts") < clock.timestamp_literal(stale_cutoff), "silent")
    )
    findings = checkpoint_with_metrics(
        _get_tag_time_ranges(readings)
        .join(catalog.tags(), "tag", "full")
        .select("tag", finding.alias("finding"), "first_ts", "last_ts")
        .filter(isnotnull("finding"))
    )
    counts = count_distinct(
        readings.join(findings.join_side, "tag", "left_semi"), ["tag"], "seq"
    )
    reading_count = zeroifnull("distinct_count").alias("reading_count")
    return findings.frame.join(counts, "tag", "left").select(
        "tag", "finding", reading_count, "first_ts", "last_ts"
    )


def audit_tag_list(tag_list: DataFrame, readings: DataFrame) -> DataFrame:
    """Return ``(tag, finding)`` for issues that make a batch extraction skip or duplicate a tag."""
    checks = {
        "no_creation_date": isnull("creationdate"),
        "unreadable_interval": col("has_unreadable"),
        "conflicting_entries": col("entries") > 1,
        "never_read": isnull("first_ts"),
        "read_before_creation": clock.day_of("first_ts") < col("creationdate"),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        tag_list.distinct()
        .groupBy("tag")
        .agg(
            count("*").alias("entries"),
            F.min("creationdate").alias("creationdate"),
            bool_or(interval_seconds("sample_interval").isNull()).alias(
                "has_unreadable"
            ),
        )
        .join(_get_tag_time_ranges(readings), "tag", "left")
        .select("tag", explode(findings).alias("finding"))
    )
