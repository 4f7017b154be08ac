"""Current distribution across a pot's anodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    posexplode,
    size,
    sqrt,
    try_divide,
    when,
)

from potsync.functions import clock
from potsync.functions.values import anode_currents, anode_total
from potsync.operators.moments import compute_pairwise_moments
from potsync.operators.reshape import clean_seconds, with_anode_count
from potsync.operators.runs import RunAggregate, find_runs
from potsync.schemas import ANODE_KINDS, POT_KEYS


def check_anode_current_sum(
    wide_df: DataFrame,
    plants_df: DataFrame,
    min_ratio: float = 0.95,
    max_ratio: float = 1.05,
) -> DataFrame:
    """Compare the sum of the anode currents with the line current, per pot and day."""
    line_current, ratio = col("i"), col("ratio")
    return (
        with_anode_count(clean_seconds(wide_df, [*ANODE_KINDS, "i"]), plants_df)
        .withColumn("ratio", when(line_current > 0, anode_total() / line_current))
        .groupBy(*POT_KEYS, clock.day_of("ts").alias("day"))
        .agg(
            count("*").alias("second_count"),
            count(ratio).alias("checked_seconds"),
            count_if(~ratio.between(min_ratio, max_ratio)).alias("off_seconds"),
            avg(ratio).alias("mean_ratio"),
        )
    )


def compute_current_distribution(wide_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Compute each anode's daily mean current, share and rank from rows with all anodes present."""
    mean_current = col("mean_current")
    total_current = anode_total()
    return (
        with_anode_count(clean_seconds(wide_df, ANODE_KINDS), plants_df)
        .filter(total_current.isNotNull())
        .groupBy(*POT_KEYS, clock.day_of("ts").alias("day"), "anodes")
        .agg(
            count("*").alias("second_count"),
            *(avg(kind).alias(kind) for kind in ANODE_KINDS),
        )
        .withColumns({"means": anode_currents(), "total": total_current})
        .select("*", posexplode("means").alias("position", "mean_current"))
        .select(
            *POT_KEYS,
            "day",
            (col("position") + 1).alias("anode"),
            "second_count",
            mean_current,
            when(col("total") > 0, mean_current / col("total")).alias("share"),
            (size(F.filter("means", lambda x: x > mean_current)) + 1).alias(
                "load_rank"
            ),
        )
    )


def find_low_current_episodes(
    wide_df: DataFrame,
    plants_df: DataFrame,
    max_gap: int = clock.MINUTE,
    min_seconds: int = 3,
) -> DataFrame:
    """Find episodes where an anode carries under half its share, e.g. after an anode change."""
    threshold = col("i") / (2 * col("anodes"))
    low_current_df = (
        with_anode_count(clean_seconds(wide_df, [*ANODE_KINDS, "i"]), plants_df)
        .filter((col("i") > 0) & (least(*ANODE_KINDS) < threshold))
        .select("*", posexplode(anode_currents()).alias("position", "amps"))
        .filter(col("amps") < threshold)
        .select(*POT_KEYS, (col("position") + 1).alias("anode"), "ts", "amps")
    )
    aggs = {
        "min_current": RunAggregate(F.min, "amps"),
        "total_current": RunAggregate(F.sum, "amps"),
    }
    episodes_df = find_runs(
        low_current_df,
        [*POT_KEYS, "anode"],
        max_gap=max_gap,
        min_points=min_seconds,
        totals=aggs,
        max_block_points=None,
    )
    return episodes_df.select(
        *POT_KEYS,
        "anode",
        "start_ts",
        "end_ts",
        col("point_count").alias("low_seconds"),
        "min_current",
        (col("total_current") / col("point_count")).alias("mean_current"),
    )


def compute_pair_correlations(wide_df: DataFrame, min_seconds: int = 30) -> DataFrame:
    """Compute the Pearson correlation per pot and anode pair, over rows where both are present."""
    a, b, n = col("a"), col("b"), col("n")
    correlation = try_divide("co_moment", sqrt("moment_a") * sqrt("moment_b"))
    return (
        compute_pairwise_moments(
            clean_seconds(wide_df, ANODE_KINDS), POT_KEYS, ANODE_KINDS
        )
        .filter((a < b) & (n >= min_seconds))
        .select(
            *POT_KEYS,
            (a + 1).alias("anode_a"),
            (b + 1).alias("anode_b"),
            n.alias("second_count"),
            when(col("varies_a") & col("varies_b"), correlation).alias("correlation"),
        )
    )
