"""Features derived from the wide table and shared by several models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, isnotnull

from potsync.functions.values import anode_currents, anode_total
from potsync.operators.reshape import clean_seconds, with_anode_count
from potsync.schemas import ANODE_KINDS, POT_KEYS


def compute_current_profiles(wide_df: DataFrame, plants: DataFrame) -> DataFrame:
    """Normalize anode currents by their row mean, keeping only seconds where all are positive.

    Columns beyond a plant's anode count are null.
    """
    normalized_exprs = (
        f"get(currents, {n}) / level AS {kind}" for n, kind in enumerate(ANODE_KINDS)
    )
    return (
        with_anode_count(clean_seconds(wide_df, ANODE_KINDS), plants)
        .withColumns(
            {"currents": anode_currents(), "level": anode_total() / col("anodes")}
        )
        .filter((array_min("currents") > 0) & isnotnull("level"))
        .selectExpr(*POT_KEYS, "ts", *normalized_exprs)
    )
