"""Entry points that run each model on a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from potsync.defaults import TRAIN_UNTIL
from potsync.functions import clock
from potsync.models import clusters, faults, imputation, modes, scorecard, surge_warning
from potsync.sources.tables import read_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pot_seconds"), read_table(
        spark, data_dir, "plants"
    )


def anode_gap_imputation(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return each anode's current as imputed from the other sensors, with the measured value."""
    wide_df, plants = _read_inputs(spark, data_dir)
    is_train = col("ts") < clock.timestamp_literal(train_until)
    weights = imputation.fit(wide_df.filter(is_train), plants)
    return imputation.estimate(wide_df.filter(~is_train), plants, weights)


def anode_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each second's current profile to one of its plant's four clusters."""
    return clusters.cluster_profiles(*_read_inputs(spark, data_dir))


def anode_principal_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of each plant's current distribution."""
    return modes.compute_principal_components(*_read_inputs(spark, data_dir))


def high_voltage_early_warning(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return each second's risk of a voltage surge within ten seconds, with the actual outcome."""
    return surge_warning.predict_surges(
        read_table(spark, data_dir, "pot_seconds"), train_until
    )


def anode_fault_detection(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Score each anode-hour against its pot's historical baseline and flag likely faults."""
    return faults.flag_anodes(*_read_inputs(spark, data_dir), train_until)


def anode_fault_scorecard(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Evaluate the fault flags against inspection findings for the trial pots."""
    trial_df, plants = (
        read_table(spark, data_dir, name) for name in ("trial_seconds", "plants")
    )
    scored_hours = faults.flag_anodes(trial_df, plants, train_until)
    return scorecard.evaluate_flags(
        scored_hours, read_table(spark, data_dir, "anode_inspections")
    )
