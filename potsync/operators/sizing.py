"""Choose broadcast joins and partition counts based only on measured data sizes."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    octet_length,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from potsync.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.potsync.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
TASK_BYTES_SETTING = "spark.potsync.taskBytes"
_DEFAULT_TASK_BYTES = 64 * 1024 * 1024
_FIELD_BYTES = 8

# Per-row sort overhead: a header, a pointer and a key prefix.
_SORT_BYTES_PER_ROW = 32

# Target number of rows sampled to estimate the size of a group at the row limit.
_SAMPLES_PER_GROUP = 200


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    row_count: int
    byte_count: int
    figures: dict[str, Any]

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it fits within the broadcast limit.

        Otherwise it uses a sort-merge join, and AQE splits the other side's skewed partitions.
        """
        conf = self.frame.sparkSession.conf
        limit = int(conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))
        return (
            broadcast(self.frame)
            if self.byte_count <= limit
            else self.frame.hint("merge")
        )


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> MeasuredFrame:
    """Checkpoint a DataFrame, collecting its size and any named aggregates in the same pass."""
    aggregations = {
        "row_count": count("*"),
        "byte_count": F.sum(_estimate_row_bytes(df.schema)),
        **metrics,
    }
    observation = Observation()
    observed = df.observe(
        observation, *(expr.alias(name) for name, expr in aggregations.items())
    )
    checkpointed = checkpoint(observed)
    results = observation.get
    return MeasuredFrame(
        checkpointed, results.pop("row_count"), results.pop("byte_count") or 0, results
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and broadcast it if it fits within the limit."""
    return checkpoint_with_metrics(df).join_side


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by nearly unique keys, with a partition count based on the data size.

    Grouping by such keys gains little from partial aggregation, yet holds a task's entire input
    in a hash table. After repartitioning, the aggregation needs no further shuffle and each task's
    input stays bounded as the data grows. Measuring the size costs one extra scan.
    """
    byte_count = df.agg(F.sum(_estimate_row_bytes(df.schema))).first()[0] or 0
    return df.repartition(_task_count(df.sparkSession, byte_count), *keys)


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into non-skewed and skewed parts, keeping each ``keys`` group intact.

    ``calm`` holds the groups small enough to shuffle as is. ``crowded`` holds the skewed groups,
    or is None if there are none. ``tasks`` is the number of tasks needed to sort all rows.
    """

    keys: Sequence[str]
    calm: DataFrame
    crowded: DataFrame | None
    tasks: int


def split_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    add_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> SkewSplit:
    """Separate skewed groups, those with more than roughly ``max_rows`` rows, from the rest.

    Group sizes are estimated from a sample, which affects work distribution but never results.
    Sampling costs one extra scan of the key and string columns, and each part rescans the input.
    ``add_keys`` adds the keys row by row, e.g. via a lookup; estimation runs it only on the sample.
    """
    keyed_df = add_keys(df)
    weight = max(max_rows // _SAMPLES_PER_GROUP, 1)
    row_bytes = _estimate_row_bytes(keyed_df.schema) + _SORT_BYTES_PER_ROW
    key_hash = xxhash64(*keys)
    is_skewed = col("_rows") > max_rows
    group_sizes = checkpoint_with_metrics(
        add_keys(df.sample(fraction=1 / weight, seed=0))
        .groupBy(key_hash.alias("_group"))
        .agg(
            (count("*") * weight).alias("_rows"),
            (F.sum(row_bytes) * weight).alias("_bytes"),
        ),
        total_bytes=F.sum("_bytes"),
        crowded_count=count_if(is_skewed),
    )
    num_tasks = _task_count(
        keyed_df.sparkSession, group_sizes.figures["total_bytes"] or 0
    )
    if not group_sizes.figures["crowded_count"]:
        return SkewSplit(keys, keyed_df, None, num_tasks)
    skewed_hashes = broadcast_if_small(
        group_sizes.frame.filter(is_skewed).select("_group")
    )
    non_skewed, skewed = (
        keyed_df.join(skewed_hashes, key_hash == col("_group"), how)
        for how in ("anti", "semi")
    )
    return SkewSplit(keys, non_skewed, skewed, num_tasks)


def _task_count(spark: SparkSession, byte_count: int) -> int:
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    return max(
        math.ceil(byte_count / task_bytes), spark.sparkContext.defaultParallelism
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    size = lit(_FIELD_BYTES * len(schema)).cast("long")
    for field in schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            size += zeroifnull(octet_length(to_json(field.name)))
    return size
