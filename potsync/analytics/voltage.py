"""Pot voltage: surges and noise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, negative, struct

from potsync.defaults import SURGE_VOLTS
from potsync.functions import clock
from potsync.functions.values import is_finite
from potsync.operators.ordering import assign_blocks
from potsync.operators.reshape import clean_seconds
from potsync.operators.runs import RunAggregate, find_runs
from potsync.operators.sizing import broadcast_if_small
from potsync.schemas import POT_KEYS
from potsync.session import checkpoint


def find_surges(
    wide_df: DataFrame,
    threshold: float = SURGE_VOLTS,
    max_gap: int = 5,
    lead_in: int = 30,
) -> DataFrame:
    """Find high-voltage episodes, with their peak and the mean over the prior ``lead_in`` seconds.

    Both the high-voltage rows and the lead-in rows are filtered at scan time, so only a small
    fraction of the table is shuffled.
    """
    valid_df = wide_df.filter(is_finite("v"))
    high_voltage_df = clean_seconds(valid_df.filter(col("v") > threshold), ["v"])
    peak = RunAggregate(F.min, struct(negative("v").alias("depth"), "ts"))
    episodes_df = checkpoint(
        find_runs(
            high_voltage_df,
            POT_KEYS,
            max_gap=max_gap,
            totals={"peak": peak},
            max_block_points=None,
        )
    )
    lead_in_means_df = _compute_lead_in_means(valid_df, episodes_df, lead_in)
    return episodes_df.join(lead_in_means_df, [*POT_KEYS, "start_ts"], "left").select(
        *POT_KEYS,
        "start_ts",
        "end_ts",
        col("point_count").alias("high_seconds"),
        negative("peak.depth").alias("peak_v"),
        col("peak.ts").alias("peak_ts"),
        "prior_mean_v",
    )


def _compute_lead_in_means(
    valid_df: DataFrame, episodes_df: DataFrame, lead_in: int
) -> DataFrame:
    """Compute the mean voltage over the ``lead_in`` seconds before each episode.

    The range join is binned into blocks of ``lead_in`` seconds, so matching rows can only fall in
    the block where the episode starts or the previous one.
    """
    start_block = clock.floor_to_epoch_seconds("start_ts", lead_in)
    blocks = explode(array(start_block - lead_in, start_block)).alias("block")
    return (
        valid_df.withColumn("block", clock.floor_to_epoch_seconds("ts", lead_in))
        .join(
            broadcast_if_small(episodes_df.select(*POT_KEYS, "start_ts", blocks)),
            ["block", *POT_KEYS],
        )
        .filter(
            clock.micros_between("ts", "start_ts").between(
                1, lead_in * clock.MICROS_PER_SECOND
            )
        )
        .groupBy(*POT_KEYS, "start_ts", "ts")
        .agg(F.max("v").alias("v"))
        .groupBy(*POT_KEYS, "start_ts")
        .agg(avg("v").alias("prior_mean_v"))
    )


def compute_rolling_noise(
    wide_df: DataFrame, window_seconds: int = clock.MINUTE
) -> DataFrame:
    """Compute the voltage mean and range over the trailing window for each second with a voltage."""
    voltage_df = clean_seconds(wide_df.filter(is_finite("v")), ["v"])
    window = (
        Window.partitionBy("block", *POT_KEYS)
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        assign_blocks(voltage_df, 60 * window_seconds, before=window_seconds - 1)
        .withColumn("second", clock.epoch_seconds("ts"))
        .select(
            *POT_KEYS,
            "ts",
            "is_copy",
            count("v").over(window).alias("second_count"),
            avg("v").over(window).alias("mean_v"),
            (F.max("v").over(window) - F.min("v").over(window)).alias("swing_v"),
        )
        .filter(~col("is_copy"))
        .drop("is_copy")
    )
