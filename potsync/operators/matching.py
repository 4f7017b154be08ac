"""Null-safe joins for nullable join keys such as ``pot``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose keys are in ``right``, treating nulls as equal."""
    return null_safe_join(left, right, keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose keys are not in ``right``, treating nulls as equal."""
    return null_safe_join(left, right, keys, "left_anti")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, aliasing ``left`` as ``mine`` and ``right`` as ``theirs``."""
    conditions = [equal_null(f"mine.{key}", f"theirs.{key}") for key in keys]
    return left.alias("mine").join(right.alias("theirs"), conditions, how)
