"""Prediction of voltage surges (anode effects) a few seconds before they start.

Before a surge, the voltage rises gradually and the anode currents diverge. A logistic regression
combines these features, all of which use only the present and preceding seconds.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from potsync.defaults import SURGE_VOLTS
from potsync.functions import clock
from potsync.functions.values import clamp, finite_or_null
from potsync.operators.ordering import assign_blocks
from potsync.operators.reshape import clean_seconds
from potsync.operators.sizing import checkpoint_with_metrics
from potsync.schemas import ANODE_KINDS, POT_KEYS

_LOOKBACK_SECONDS = {"short": 5, "long": 20}

# Each feature is clipped to this magnitude so that a spike cannot dominate the fit.
_FEATURE_LIMITS = {
    "v": SURGE_VOLTS,
    "spread": 1.0,
    "v_short_rise": 0.2,
    "v_long_rise": 0.5,
    "spread_short_rise": 0.2,
    "spread_long_rise": 0.5,
}


def build_surge_examples(
    wide_df: DataFrame, horizon: int = 10, threshold: float = SURGE_VOLTS
) -> DataFrame:
    """Build features for normal-voltage seconds, labelling whether a surge is in ``horizon``."""
    spread = finite_or_null(1 - try_divide(least(*ANODE_KINDS), greatest(*ANODE_KINDS)))
    cleaned_df = (
        clean_seconds(wide_df, [*ANODE_KINDS, "v"])
        .filter(isnotnull("v"))
        .select(*POT_KEYS, "ts", "v", spread.alias("spread"))
    )
    is_surge = col("v") > threshold
    window = Window.partitionBy("block", *POT_KEYS).orderBy("second")

    def subtract_rolling_mean(feature: Column, lookback: int) -> Column:
        return feature - avg(when(~is_surge, feature)).over(
            window.rangeBetween(-lookback, -1)
        )

    rise_cols = {
        f"{name}_{period}_rise": subtract_rolling_mean(col(name), lookback)
        for name in ("v", "spread")
        for period, lookback in _LOOKBACK_SECONDS.items()
    }
    surge_follows = count_if(is_surge).over(window.rangeBetween(1, horizon)) > 0
    features = (
        clamp(name, limit).alias(name) for name, limit in _FEATURE_LIMITS.items()
    )
    return (
        assign_blocks(
            cleaned_df,
            clock.HOUR,
            before=max(_LOOKBACK_SECONDS.values()),
            after=horizon,
        )
        .withColumn("second", clock.epoch_seconds("ts"))
        .withColumns({**rise_cols, "surge_follows": surge_follows})
        .filter(~col("is_copy") & ~is_surge)
        .select(*POT_KEYS, "ts", "surge_follows", *features)
    )


def predict_surges(
    wide_df: DataFrame, train_until: datetime, horizon: int = 10
) -> DataFrame:
    """Train on data before ``train_until`` and give each remaining second a ``score`` in 0..1.

    If the training data lacks either class, the score falls back to the voltage rise alone.
    """
    cutoff = clock.timestamp_literal(train_until)
    is_train = col("ts") < cutoff - clock.seconds(horizon)
    examples = checkpoint_with_metrics(
        build_surge_examples(wide_df, horizon),
        outcomes=collect_set(when(is_train, col("surge_follows"))),
    )
    if len(examples.figures["outcomes"]) == 2:
        log_odds = _fit_log_odds(examples.frame.filter(is_train))
    else:
        log_odds = col("v_short_rise") + col("v_long_rise")
    score = (1 / (1 + exp(-log_odds))).alias("score")
    return examples.frame.filter(col("ts") >= cutoff).select(
        *POT_KEYS, "ts", "surge_follows", score
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the surge log-odds as a column expression."""
    model = LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-4).fit(
        train_df.select(
            col("surge_follows").cast("double").alias("label"),
            array_to_vector(array(*_FEATURE_LIMITS)).alias("features"),
        )
    )
    weights = zip(_FEATURE_LIMITS, model.coefficients.tolist())
    return sum((col(name) * weight for name, weight in weights), lit(model.intercept))
