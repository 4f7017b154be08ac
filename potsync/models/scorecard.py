"""Evaluation of anode fault flags against ground truth from crew inspections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, isnull, size

from potsync.functions import clock
from potsync.functions.values import normalize_status_text
from potsync.schemas import POT_KEYS

FINDINGS = ("sound", "deformed", "slipped", "badly_set")

_ANODE_KEYS = [*POT_KEYS, "anode"]


def evaluate_flags(scored_hours: DataFrame, inspections: DataFrame) -> DataFrame:
    """Count the total, scored, flagged and correctly classified anode-hours for each finding.

    An hour is counted once if it falls entirely within one or more inspections and they all agree.
    Findings are trimmed and matched case-insensitively; values outside ``FINDINGS`` are ignored.
    The join compares each hour only with the few inspections of the same anode.
    """
    normalized_df = inspections.withColumn("finding", normalize_status_text("finding"))
    hour_end = col("hour_start") + clock.seconds(clock.HOUR)
    return (
        scored_hours.join(
            normalized_df.filter(col("finding").isin(*FINDINGS)), _ANODE_KEYS
        )
        .filter((col("start_ts") <= col("hour_start")) & (hour_end <= col("end_ts")))
        .groupBy(*_ANODE_KEYS, "hour_start", "unscored_reason", "fault")
        .agg(collect_set("finding").alias("findings"))
        .filter(size("findings") == 1)
        .withColumn("finding", col("findings")[0])
        .groupBy("finding")
        .agg(
            count("*").alias("hour_count"),
            count_if(isnull("unscored_reason")).alias("scored_hours"),
            count("fault").alias("flagged_hours"),
            count_if(col("fault") == col("finding")).alias("rightly_named_hours"),
        )
    )
