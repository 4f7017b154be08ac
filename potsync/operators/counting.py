"""Exact bitmap-based distinct counts of dense integers, such as seconds or landing numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, count, when, zeroifnull

from potsync.functions import ColumnOrName
from potsync.functions.integers import bitmask_bit, bitmask_bucket


def count_distinct(
    df: DataFrame, keys: Sequence[str], value_col: ColumnOrName, **conditions: Column
) -> DataFrame:
    """Return ``row_count``, ``distinct_count`` and a distinct count per condition, by group.

    Each value sets one bit in a bitmask, and the masks are merged before the shuffle. This shuffles
    up to 60x fewer rows than ``count(DISTINCT ...)`` and still distributes large groups.
    """
    bit = bitmask_bit(value_col)
    bits = {
        "distinct_count": bit,
        **{name: when(cond, bit) for name, cond in conditions.items()},
    }
    masks = df.groupBy(*keys, bitmask_bucket(value_col)).agg(
        count("*").alias("row_count"),
        *(bit_or(b).alias(name) for name, b in bits.items()),
    )
    return masks.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        *(zeroifnull(F.sum(bit_count(name))).alias(name) for name in bits),
    )
