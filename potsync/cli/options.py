"""Shared CLI options, and the context that resolves them to tables and DataFrames."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from potsync import defaults, schemas
from potsync.functions import clock
from potsync.functions.intervals import parse_interval
from potsync.jobs.ingest import ExportLandingZone
from potsync.jobs.loading import Loader
from potsync.jobs.sync import DIRECTIONS
from potsync.operators.catalog import TagCatalog
from potsync.plans.batches import Batches
from potsync.reports import REPORTS
from potsync.sinks.archive_table import ArchiveTable
from potsync.sinks.names import resolve_table_location
from potsync.sinks.staging import StagingArea
from potsync.sinks.wide_table import WideTable
from potsync.sources.tables import read_input, read_readings
from potsync.sources.text import read_listing_files
from potsync.streaming.runner import StreamRunner, read_landing


def time(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    return clock.as_datetime(datetime.fromisoformat(text))


def _required(
    text: str, parse: Callable[[str], Any] = str, **kwargs: Any
) -> dict[str, Any]:
    return {"help": text, "type": parse, "required": True, **kwargs}


def _optional(
    text: str, parse: Callable[[str], Any] = str, **kwargs: Any
) -> dict[str, Any]:
    default_suffix = " (default: %(default)s)" if "default" in kwargs else ""
    return {"help": text + default_suffix, "type": parse, **kwargs}


def _flag(text: str) -> dict[str, Any]:
    return {"help": text, "action": "store_true"}


OPTIONS = {
    # Inputs
    "--readings": _required(
        "Parquet file or folder of landed readings, or of ingested exports"
    ),
    "--listing": _required(
        "a table of listing lines, or one CODE=FILE text listing per plant", nargs="+"
    ),
    "--plant-rules": _required(
        "Parquet or CSV table of the plants' layouts and limits"
    ),
    "--plants": _optional(
        "plant codes to work on (default: all with rules)", nargs="+"
    ),
    "--tags": _required("Parquet or CSV list of batch tags"),
    "--tag": _required("a historian tag, without server prefix"),
    "--requests": _required("Parquet or CSV table of requested pot windows"),
    "--exports": _required("folder of text files exported from the historian"),
    "--data": _required("folder that holds the input tables as <name>.parquet"),
    # Outputs
    "--table": _optional("location of the table (default: that of --table-name)"),
    "--archive": _optional("location of the dated archive (default: that of its name)"),
    "--table-name": _optional("name under which the table is found or registered"),
    "--archive-name": _optional("name under which the archive is found"),
    "--staging": _required("location of the staging, which has a folder per plant"),
    "--folder": _required("location of the output folder"),
    "--replace": _flag(
        "replace the rows that the folder holds, instead of adding to them"
    ),
    "--output": _optional(
        "new Parquet folder for the result (default: print its first rows)"
    ),
    # Wide table loads
    "--limit": _optional(
        "take readings before this time (default: last midnight, UTC)", time
    ),
    "--limits": _required("the limit of each run, in order", time, nargs="+"),
    "--default-start": _optional(
        "start of never-loaded pots", time, default=defaults.LOAD_START
    ),
    "--days": _optional("days per backward run", int, default=defaults.BACKWARD_DAYS),
    "--runs": _optional("number of backward runs", int, default=defaults.BACKWARD_RUNS),
    "--only-least-filled": _flag(
        "let pots wait that are a month ahead of others of their plant"
    ),
    "--directions": _optional(
        "which loads", nargs="+", choices=DIRECTIONS, default=DIRECTIONS
    ),
    "--scan-all-months": _flag(
        "find the loaded ranges even if rows lie in the wrong month"
    ),
    "--late-after": _optional(
        "delay from which a reading is late", parse_interval, default="1h"
    ),
    "--landed-since": _optional(
        "only what landed from this time on (default: all)", time
    ),
    # Batch extractions
    "--start": _required("first day", date.fromisoformat),
    "--end": _required("first day that is left out", date.fromisoformat),
    "--batch-days": _optional("days per batch", int, default=7),
    "--include-partial": _flag("also take a last batch that the end cuts short"),
    "--interval": _optional(
        "bucket length, such as 10s, 5m or 1h", parse_interval, default="1m"
    ),
    # Grid sampling. The "grid" prefix distinguishes these from other options with the same name.
    "grid --start": _optional("first time (default: open)", time),
    "grid --end": _optional("first time that is left out (default: open)", time),
    "grid --sync-time": _required("an instant of the grid", time),
    # Streaming
    "--checkpoint": _required("shared folder from which the stream resumes"),
    "--set-aside": _required("folder for the readings that come too late"),
    "--every": _optional(
        "keep running with this pause, such as '1 minute' (default: run once)"
    ),
    "--files-per-batch": _optional("most files that one batch takes", int),
    "--state-partitions": _optional(
        "fixed at the first start (default: as the session)", int
    ),
    # Reports
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "NAME",
        "help": "one of the queries below",
    },
    "--sync-time": _optional(
        "an instant of the sampling grid (default: the query's own)", time
    ),
    "--train-until": _optional(
        "end of the models' training", time, default=defaults.TRAIN_UNTIL
    ),
}


@dataclass(frozen=True)
class CommandContext:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    args: argparse.Namespace

    def limit(self) -> datetime:
        return self.args.limit or clock.as_datetime(datetime.now(timezone.utc).date())

    def readings(self) -> DataFrame:
        if (landing := ExportLandingZone(self.spark, self.args.readings)).exists():
            return landing.landed_readings()
        return read_readings(self.spark, self.args.readings)

    def tag_list(self) -> DataFrame:
        return read_input(self.spark, self.args.tags, schemas.BATCH_TAGS)

    def requests(self) -> DataFrame:
        return read_input(self.spark, self.args.requests, schemas.REQUESTS)

    def catalog(self) -> TagCatalog:
        rules_df = read_input(self.spark, self.args.plant_rules, schemas.PLANTS)
        catalog = TagCatalog(self._listing(), rules_df)
        return catalog.only(self.args.plants) if self.args.plants else catalog

    def table(self) -> tuple[str, str | None]:
        """Return the table's location and name, resolving the location by name if omitted."""
        return (
            self._location(self.args.table, self.args.table_name),
            self.args.table_name,
        )

    def wide_table(self) -> WideTable:
        scan_all = getattr(self.args, "scan_all_months", False)
        return WideTable(self.spark, *self.table(), scan_all_months=scan_all)

    def archive(self, name: str | None) -> ArchiveTable:
        return ArchiveTable(self.spark, self._location(self.args.archive, name), name)

    def staging(self) -> StagingArea:
        return StagingArea(self.spark, self.args.staging)

    def loader(self) -> Loader:
        return Loader(
            self.readings(), self.catalog(), self.wide_table(), self.staging()
        )

    def batches(self) -> Batches:
        args = self.args
        return Batches(args.start, args.end, args.batch_days, args.include_partial)

    def stream(self) -> DataFrame:
        return read_landing(self.spark, self.args.readings, self.args.files_per_batch)

    def runner(self) -> StreamRunner:
        return StreamRunner(
            self.args.checkpoint, self.args.every, self.args.state_partitions
        )

    def _location(self, location: str | None, name: str | None) -> str:
        if not location and not name:
            raise ValueError("give the table's location or its name")
        return location or resolve_table_location(self.spark, name)

    def _listing(self) -> DataFrame:
        listing_args = self.args.listing
        files = dict(
            arg.split("=", 1) for arg in listing_args if "=" in arg.partition("/")[0]
        )
        if len(files) == len(listing_args):
            return read_listing_files(self.spark, files)
        if len(listing_args) > 1:
            raise ValueError(
                "--listing takes a single table, or one CODE=FILE for each plant"
            )
        return read_input(self.spark, listing_args[0], schemas.TAG_LISTING)
