"""Built-in process reports over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from potsync.analytics import anodes, rollups, voltage
from potsync.sources.tables import read_table


def anode_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the anode currents sum to the line current, per pot and day."""
    wide_df = read_table(spark, data_dir, "pot_seconds")
    return anodes.check_anode_current_sum(
        wide_df, read_table(spark, data_dir, "plants")
    )


def anode_current_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anode's share of the current and its rank by load, per pot and day."""
    wide_df = read_table(spark, data_dir, "pot_seconds")
    return anodes.compute_current_distribution(
        wide_df, read_table(spark, data_dir, "plants")
    )


def low_anode_current_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where an anode carries less than half its expected current."""
    wide_df = read_table(spark, data_dir, "pot_seconds")
    return anodes.find_low_current_episodes(
        wide_df, read_table(spark, data_dir, "plants")
    )


def anode_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise anode correlations per pot, which can also reveal swapped sensors."""
    return anodes.compute_pair_correlations(read_table(spark, data_dir, "pot_seconds"))


def high_voltage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pot's voltage surges, with their duration, peak and preceding mean voltage."""
    return voltage.find_surges(read_table(spark, data_dir, "pot_seconds"))


def rolling_voltage_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and range of each pot's voltage over a trailing one-minute window."""
    return voltage.compute_rolling_noise(read_table(spark, data_dir, "pot_seconds"))


def wide_time_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minute, hour and day statistics per pot and sensor kind."""
    return rollups.compute_time_rollups(read_table(spark, data_dir, "pot_seconds"))


def pot_energy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the measured electrical energy per pot and day, pot and month, and plant and month."""
    return rollups.compute_energy_totals(read_table(spark, data_dir, "pot_seconds"))
