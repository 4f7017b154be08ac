"""On-demand extraction of pot time windows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from potsync.operators.catalog import TagCatalog
from potsync.operators.reshape import to_wide_seconds
from potsync.plans.look_ahead import extend_empty_windows
from potsync.schemas import REQUESTED_WIDE
from potsync.sinks.staging import StagingArea


def get_request_staging(spark: SparkSession, location: str) -> StagingArea:
    """Return a staging area whose rows are tagged with their originating ``request_id``."""
    return StagingArea(spark, location, REQUESTED_WIDE, keys=["ts", "request_id"])


def stage_requests(
    readings: DataFrame,
    catalog: TagCatalog,
    requests: DataFrame,
    staging: StagingArea,
    cutoff: datetime,
) -> None:
    """Stage per-second wide rows for each request, extending empty windows forward.

    Overlapping requests each get their own rows. Idempotent: reruns do not stage duplicates.
    """
    windows = extend_empty_windows(readings, catalog, requests, cutoff)
    wide_df = to_wide_seconds(windows.extract(readings, catalog), ["request_id"])
    staging.stage_changes(wide_df, "requests")
