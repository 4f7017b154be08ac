"""Rollups of the per-second table to coarser time grains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
    trunc,
    when,
)

from potsync.functions import clock
from potsync.operators.reshape import clean_seconds, to_long
from potsync.schemas import POT_KEYS

_GRAIN_LENGTHS = {"minute": clock.MINUTE, "hour": clock.HOUR, "day": clock.DAY}


def compute_time_rollups(wide_df: DataFrame) -> DataFrame:
    """Compute the count, min, max and mean of each sensor kind per minute, hour and day.

    Each (pot, day) group has at most 86,400 rows, and no bucket spans two days. After
    repartitioning by that key, the unpivot and aggregations need no further shuffle.
    """
    partition_keys = [*POT_KEYS, "day"]
    partitioned_df = (
        clean_seconds(wide_df)
        .withColumns(
            {"minute": clock.floor_to("ts", clock.MINUTE), "day": clock.day_of("ts")}
        )
        .repartition(*partition_keys)
    )
    buckets = (
        struct(
            lit(grain).alias("grain"),
            clock.floor_to("minute", length).alias("bucket_start"),
        )
        for grain, length in _GRAIN_LENGTHS.items()
    )
    return (
        to_long(partitioned_df, [*partition_keys, "minute"])
        .groupBy(*partition_keys, "minute", "kind")
        .agg(
            count("*").alias("n"),
            F.min("val").alias("low"),
            F.max("val").alias("high"),
            F.sum("val").alias("total"),
        )
        .select("*", inline(array(*buckets)))
        .groupBy("grain", *partition_keys, "kind", "bucket_start")
        .agg(
            F.sum("n").alias("value_count"),
            F.min("low").alias("min_val"),
            F.max("high").alias("max_val"),
            (F.sum("total") / F.sum("n")).alias("mean_val"),
        )
        .drop("day")
    )


def compute_energy_totals(wide_df: DataFrame) -> DataFrame:
    """Sum the measured energy per pot and day, pot and month, and plant and month.

    Only seconds with both voltage and line current are included; gaps are not imputed.
    """
    grouping_sets = [
        [*POT_KEYS, "month", "day"],
        [*POT_KEYS, "month"],
        ["plant", "month"],
    ]
    grain = (
        when(isnull("pot"), "plant_month")
        .when(isnull("day"), "pot_month")
        .otherwise("pot_day")
    )
    kilojoules = col("kilojoules")
    return (
        clean_seconds(wide_df, ["v", "i"])
        .dropna(subset=["v", "i"])
        .groupBy(*POT_KEYS, clock.day_of("ts").alias("day"))
        .agg(count("*").alias("n"), F.sum(col("v") * col("i")).alias("kilojoules"))
        .withColumn("month", trunc("day", "month"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sum("n").alias("second_count"), F.sum(kilojoules).alias("kilojoules"))
        .select(
            grain.alias("grain"),
            *POT_KEYS,
            coalesce("day", "month").alias("period_start"),
            "second_count",
            (kilojoules / clock.HOUR).alias("energy_kwh"),
            (kilojoules / col("second_count")).alias("mean_power_kw"),
        )
    )
