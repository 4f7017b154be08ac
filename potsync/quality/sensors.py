"""Sensor health checks: fault episodes, frozen values and baseline ranges."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    stddev_samp,
    when,
)

from potsync.functions import clock
from potsync.functions.values import finite_or_null, is_finite, normalize_status_text
from potsync.operators.ordering import deduplicate_readings
from potsync.operators.runs import find_runs
from potsync.operators.sizing import checkpoint_with_metrics
from potsync.session import materialize


def find_status_episodes(readings: DataFrame) -> DataFrame:
    """Find runs of non-numeric readings that share the same fault or status text."""
    statuses = deduplicate_readings(
        readings, when(isnull("numval"), normalize_status_text("strval"))
    )
    return find_runs(statuses, ["tag"]).select(
        "tag",
        "start_ts",
        "end_ts",
        col("value").alias("status"),
        col("point_count").alias("reading_count"),
        col("next_ts").alias("cleared_ts"),
    )


def find_frozen_runs(
    readings: DataFrame,
    min_readings: int = 5,
    min_seconds: int = 4,
    max_gap: int = clock.MINUTE,
) -> DataFrame:
    """Find runs in which a sensor reports an identical value for at least ``min_seconds``."""
    numeric_readings = deduplicate_readings(
        readings, finite_or_null("numval"), blocked=True
    )
    return (
        find_runs(
            numeric_readings,
            ["tag"],
            max_gap=max_gap,
            min_points=min_readings,
            blocked=True,
        )
        .filter(
            clock.micros_between("start_ts", "end_ts")
            >= min_seconds * clock.MICROS_PER_SECOND
        )
        .select(
            "tag",
            "start_ts",
            "end_ts",
            col("value").alias("numval"),
            col("point_count").alias("reading_count"),
        )
    )


def compute_clipped_baselines(
    readings: DataFrame, num_stddevs: float = 3, max_iter: int = 5
) -> DataFrame:
    """Compute each tag's mean and range after removing outliers by iterative sigma clipping.

    The retained values always lie in one interval, so an iteration needs only the per-tag bounds
    and one aggregation. Tags that have converged are excluded from later iterations.
    """
    values = (
        readings.filter(is_finite("numval")).select("seq", "tag", "numval").distinct()
    )
    values = materialize(values.drop("seq"), "finite-values")

    mean = avg("numval")
    min_val = F.min("numval")
    max_val = F.max("numval")
    margin = stddev_samp("numval") * num_stddevs
    low = greatest(min_val, mean - margin)
    high = least(max_val, mean + margin)
    has_outliers = (
        (min_val < max_val) & (low <= high) & ((min_val < low) | (max_val > high))
    )
    agg_exprs = [
        count("*").alias("kept_count"),
        mean.alias("mean_val"),
        min_val.alias("min_val"),
        max_val.alias("max_val"),
        when(has_outliers, low).alias("low"),
        when(has_outliers, high).alias("high"),
    ]

    baselines = []
    summary = values.groupBy("tag").agg(count("*").alias("value_count"), *agg_exprs)
    for iteration in range(max_iter):
        state = checkpoint_with_metrics(summary, unsettled=count("low"))
        baselines.append(
            _select_baselines(state.frame.filter(isnull("low")), iteration)
        )
        if not state.figures["unsettled"]:
            break
        summary = (
            values.join(
                state.join_side.select("tag", "value_count", "low", "high"), "tag"
            )
            .filter(col("numval").between(col("low"), col("high")))
            .groupBy("tag", "value_count")
            .agg(*agg_exprs)
        )
    else:
        baselines.append(_select_baselines(summary, max_iter))
    return reduce(DataFrame.unionByName, baselines)


def _select_baselines(summary: DataFrame, iterations: int) -> DataFrame:
    count_cols = ["value_count", "kept_count", lit(iterations).alias("rounds")]
    return summary.select("tag", *count_cols, "mean_val", "min_val", "max_val")
