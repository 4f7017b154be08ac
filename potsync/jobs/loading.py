"""Shared inputs, publishing and progress logging for wide table loads."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from potsync.operators.catalog import TagCatalog
from potsync.operators.extract import PotWindows
from potsync.operators.reshape import to_wide_seconds
from potsync.schemas import (
    INT,
    LONG,
    POT_SECOND_KEYS,
    TEXT,
    TIME,
    empty_frame,
    build_schema,
)
from potsync.session import checkpoint
from potsync.sinks.staging import StagingArea
from potsync.sinks.wide_table import WideTable

log = logging.getLogger("potsync")

CHANGES_SCHEMA = build_schema(
    plant=TEXT,
    pot=INT,
    ym=INT,
    rows_written=LONG,
    keys_replaced=LONG,
    rows_replaced=LONG,
    latest=TIME,
)


def log_dataframe(title: str, df: DataFrame) -> None:
    """Log a DataFrame with one row per plant or pot. It is only evaluated if INFO is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info("%s", title)
        for row in df.orderBy(*df.columns).toLocalIterator():
            log.info(
                "  %s",
                " ".join(f"{name}={value}" for name, value in row.asDict().items()),
            )


def publish(staging: StagingArea, table: WideTable) -> DataFrame:
    """Upsert all pending staged rows into the table, and only then clear the staging area.

    Returns the changes per partition. The upsert is idempotent, so a publish interrupted at any
    point is completed by the next one.
    """
    table.recover()
    entries = staging.pending()
    if not entries:
        return empty_frame(table.spark, CHANGES_SCHEMA)
    log.info("Publishing %d staged entries into %s", len(entries), table.path)
    staged_rows = staging.read(entries)
    if staging.may_repeat_keys(entries):
        # Deduplicating to the latest rows needs a shuffle, which the upsert would repeat per read.
        staged_rows = checkpoint(staged_rows)
    changes = table.upsert(staged_rows, POT_SECOND_KEYS)
    staging.retire(entries)
    return changes.per_partition


@dataclass(frozen=True)
class Loader:
    """The source readings, tag catalog, target table and staging area for a load.

    Loads are planned from the table's contents. A partial publish could leave gaps before a pot's
    latest row, so every load first calls ``publish`` to complete any previously staged load.
    """

    readings: DataFrame
    catalog: TagCatalog
    table: WideTable
    staging: StagingArea

    def wide_rows(self, windows: PotWindows) -> DataFrame:
        """Return one wide row per pot and second in the windows, which must not overlap."""
        return to_wide_seconds(windows.extract(self.readings, self.catalog))

    def stage(self, windows: PotWindows, job_name: str) -> None:
        """Stage the wide rows for all windows in one write; do nothing if there are no windows."""
        if not windows.is_empty:
            self.staging.stage(self.wide_rows(windows), job_name)

    def publish(self) -> DataFrame:
        return publish(self.staging, self.table)
