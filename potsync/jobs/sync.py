"""Incremental load and historical backfill in a single run."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from potsync.defaults import BACKWARD_DAYS
from potsync.jobs import backward, forward
from potsync.jobs.loading import Loader
from potsync.schemas import POT_MONTH_KEYS
from potsync.session import checkpoint

DIRECTIONS = (forward.JOB, backward.JOB)


def sync(
    loader: Loader,
    cutoff: datetime,
    directions: Collection[str] = DIRECTIONS,
    days: int = BACKWARD_DAYS,
) -> dict[str, DataFrame]:
    """Run the selected directions, forward first, and return the changes by direction.

    A pot first loaded by the forward run is then backfilled from its new earliest day. An
    interrupted sync is safe to rerun: the forward load is idempotent, and if a plant's backfill
    was already staged, it is completed without starting another.
    """
    if unknown := set(directions) - set(DIRECTIONS):
        raise ValueError(f"unknown directions: {sorted(unknown)}")
    interrupted = backward.find_interrupted_plants(loader)
    changes = {backward.JOB: loader.publish()} if interrupted else {}
    if forward.JOB in directions:
        changes[forward.JOB] = forward.catch_up(loader, cutoff).changes
    if backward.JOB in directions:
        backfill_df = backward.fill(loader, days, skip_plants=interrupted)
        changes[backward.JOB] = (
            changes[backward.JOB].unionByName(backfill_df)
            if interrupted
            else backfill_df
        )
    return changes


def sync_with_reconciliation(
    loader: Loader,
    cutoff: datetime,
    directions: Collection[str] = DIRECTIONS,
    days: int = BACKWARD_DAYS,
) -> DataFrame:
    """Run ``sync`` and return a per-partition reconciliation of row counts before and after."""
    change_cols = ["forward_rows", "backward_rows", "rows_replaced"]
    loader.table.recover()
    before_df = (
        loader.table.read()
        .groupBy(*POT_MONTH_KEYS)
        .agg(count("*").alias("rows_before"))
    )
    counts_df = checkpoint(before_df).withColumns(dict.fromkeys(change_cols, lit(0)))

    for direction, changes in sync(loader, cutoff, directions, days).items():
        direction_df = changes.withColumnRenamed("rows_written", f"{direction}_rows")
        counts_df = counts_df.unionByName(direction_df, allowMissingColumns=True)

    ts_bounds = F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    after_df = loader.table.read().select(
        *POT_MONTH_KEYS, "ts", lit(1).alias("rows_after")
    )
    sums = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ["rows_before", *change_cols, "rows_after"]
    )
    return (
        counts_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy(*POT_MONTH_KEYS)
        .agg(*sums, *ts_bounds)
    )
