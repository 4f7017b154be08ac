"""Fault detection for anodes whose current deviates from their pot's baseline.

A slipped anode draws more current than its neighbours, one set too high draws less, and a deformed
one touches the metal intermittently, which makes its current noisy. Most pots are never inspected,
so the baseline uses robust estimates of level and dispersion from the pot's own history. Each flag
reports the likely fault for manual inspection.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    size,
    sqrt,
    try_divide,
    when,
)

from potsync.defaults import SURGE_VOLTS
from potsync.functions import clock
from potsync.functions.values import anode_currents, clamp
from potsync.operators.reshape import clean_seconds, with_anode_count
from potsync.schemas import ANODE_KINDS, POT_KEYS
from potsync.session import checkpoint

_ANODE_KEYS = [*POT_KEYS, "anode"]
_QUARTILES = [0.25, 0.5, 0.75]

# Standard deviation floors and default baselines for pots with no history, as fractions of current.
_MIN_LEVEL_STDDEV = 0.02
_MIN_NOISE_STDDEV = 0.006
_DEFAULT_BASELINES = {"usual_noise": 0.02, "level_scatter": 0.07, "noise_scatter": 0.01}
# Shrinkage: an anode's baseline level gets half weight with this many hours of history.
_TRUST_HOURS = 3
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_hourly_features(
    wide_df: DataFrame, plants: DataFrame, min_seconds: int = 5
) -> DataFrame:
    """Compute ``level`` and ``noise`` relative to neighbours for each anode-hour with readings.

    Surge seconds are excluded because surges affect the whole pot. Each hour's minimum and maximum
    are also trimmed, since an isolated spike indicates a sensor fault rather than an anode fault.
    With fewer than ``min_seconds`` valid seconds, both are null and ``unscored_reason`` is set.
    """
    excess = col("excess")
    valid_count = count("excess")
    low = F.min(excess)
    high = F.max(excess)
    trimmed_count = valid_count - 2
    level = try_divide(F.sum(excess) - low - high, trimmed_count)
    mean_square = try_divide(
        F.sum(excess * excess) - low * low - high * high, trimmed_count
    )
    noise = sqrt(greatest(mean_square - level * level, lit(0.0)))
    no_surge = isnull("v") | (col("v") <= SURGE_VOLTS)
    min_count = max(min_seconds, 3)
    unscored_reason = (
        when(count("*") < min_count, "too_few_seconds")
        .when(count_if(no_surge) < min_count, "voltage_surge")
        .when(valid_count < min_count, "no_neighbours")
    )
    relative_excess = clamp(try_divide("amps", "nearby") - 1, 1.0)
    return (
        with_anode_count(clean_seconds(wide_df, [*ANODE_KINDS, "v"]), plants)
        .select(*POT_KEYS, "v", clock.floor_to("ts", clock.HOUR), anode_currents())
        .toDF(*POT_KEYS, "v", "hour_start", "currents")
        # Repartition before exploding so the per-anode aggregation needs no further shuffle.
        .repartition(*POT_KEYS, "hour_start")
        .select("*", posexplode("currents").alias("position", "amps"))
        .filter(isnotnull("amps"))
        .withColumn("nearby", _median_of_neighbours())
        .withColumn("excess", when(no_surge & (col("nearby") > 0), relative_excess))
        .groupBy(*POT_KEYS, (col("position") + 1).alias("anode"), "hour_start")
        .agg(
            valid_count.alias("second_count"),
            when(valid_count >= min_count, level).alias("level"),
            when(valid_count >= min_count, noise).alias("noise"),
            unscored_reason.alias("unscored_reason"),
        )
    )


def _median_of_neighbours() -> Column:
    """Return the median current of the four nearest anodes, robust to a single faulty sensor."""
    left, right, far_left, far_right = (
        get("currents", pmod(col("position") + offset, size("currents")))
        for offset in (-1, 1, -2, 2)
    )
    lower = greatest(least(left, right), least(far_left, far_right))
    upper = least(greatest(left, right), greatest(far_left, far_right))
    return lower / 2 + upper / 2


def flag_anodes(
    wide_df: DataFrame,
    plants: DataFrame,
    train_until: datetime,
    threshold: float = 4,
    min_seconds: int = 5,
) -> DataFrame:
    """Score each anode-hour from ``train_until`` onward against baselines from earlier hours.

    ``level_score`` and ``noise_score`` are robust z-scores. Above ``threshold``, ``fault`` is
    ``slipped``, ``badly_set`` or ``deformed``. Every anode-hour with a current reading gets a row;
    those with insufficient data have null scores and an ``unscored_reason``.
    """
    hourly_df = checkpoint(compute_hourly_features(wide_df, plants, min_seconds))
    cutoff = clock.timestamp_literal(train_until)
    is_train = col("hour_start") + clock.seconds(clock.HOUR) <= cutoff
    train_df = hourly_df.filter(is_train & isnull("unscored_reason"))
    shrinkage = count("*") / (count("*") + _TRUST_HOURS)
    anode_baselines = train_df.groupBy(*_ANODE_KEYS).agg(
        (_median("level") * shrinkage).alias("usual_level")
    )
    # Variation between anodes far exceeds variation within one, so use each anode's own baseline.
    deviation = col("level") - col("usual_level")
    joined_df = train_df.join(anode_baselines, _ANODE_KEYS)
    pot_baselines = joined_df.groupBy(*POT_KEYS).agg(
        _median("noise").alias("usual_noise"),
        _robust_stddev(deviation, _MIN_LEVEL_STDDEV).alias("level_scatter"),
        _robust_stddev(col("noise"), _MIN_NOISE_STDDEV).alias("noise_scatter"),
    )

    level_score = deviation / col("level_scatter")
    noise_score = (col("noise") - col("usual_noise")) / col("noise_scatter")
    score = greatest(F.abs(level_score), noise_score)
    likely_fault = (
        when(score == noise_score, "deformed")
        .when(level_score > 0, "slipped")
        .otherwise("badly_set")
    )
    return (
        hourly_df.filter(~is_train)
        .join(anode_baselines, _ANODE_KEYS, "left")
        .join(pot_baselines, POT_KEYS, "left")
        .fillna({"usual_level": 0.0, **_DEFAULT_BASELINES})
        .select(
            *hourly_df.columns,
            level_score.alias("level_score"),
            noise_score.alias("noise_score"),
            score.alias("score"),
            (score > threshold).eqNullSafe(True).alias("is_flagged"),
            when(score > threshold, likely_fault).alias("fault"),
        )
    )


def _median(column: str) -> Column:
    return percentile_approx(column, _QUARTILES)[1]


def _robust_stddev(column: Column, min_stddev: float) -> Column:
    quartiles = percentile_approx(column, _QUARTILES)
    return greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(min_stddev))
