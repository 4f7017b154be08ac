"""Subcommand handlers. Each handler's docstring is used as the command's help text."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potsync.cli.options import CommandContext
from potsync.jobs import (
    archive,
    backward,
    batch,
    build,
    forward,
    maintenance,
    requests,
    sync,
)
from potsync.jobs.grid import extend_grid, get_grid_table
from potsync.jobs.ingest import ExportLandingZone
from potsync.jobs.loading import log, publish, log_dataframe
from potsync.jobs.named import load_named_tables
from potsync.operators.progress import get_archive_watermark
from potsync.reports import REPORTS
from potsync.sinks.folder import write_folder
from potsync.sources.text import read_export_files
from potsync.streaming import alerts, latest, sessions, wide
from potsync.streaming.archive import archive_readings, reading_table
from potsync.streaming.runner import await_queries

Action = Callable[[CommandContext], None]

_CATALOG_OPTIONS = ["--listing", "--plant-rules", "--plants"]
_TABLE_OPTIONS = ["--table", "--table-name"]
_ARCHIVE_OPTIONS = ["--archive", "--archive-name"]
_TABLE_NAME_OPTIONS = ["--table-name", "--archive-name"]
_LOAD_OPTIONS = [
    "--readings",
    *_CATALOG_OPTIONS,
    *_TABLE_OPTIONS,
    "--staging",
    "--scan-all-months",
]
_DATE_RANGE_OPTIONS = ["--start", "--end", "--batch-days", "--include-partial"]
_BATCH_OPTIONS = ["--readings", "--tags", *_DATE_RANGE_OPTIONS, "--interval"]
_GRID_RANGE_OPTIONS = ["grid --start", "grid --end"]
_LATE_DATA_OPTIONS = ["--late-after", "--landed-since"]
_MICRO_BATCH_OPTIONS = ["--every", "--files-per-batch", "--state-partitions"]
_STREAM_OPTIONS = ["--readings", *_TABLE_OPTIONS, "--checkpoint", *_MICRO_BATCH_OPTIONS]
_QUERY_OPTIONS = [
    "--limit",
    "--days",
    "--train-until",
    *_GRID_RANGE_OPTIONS,
    "--sync-time",
]


@dataclass(frozen=True)
class Command:
    options: Sequence[str]
    action: Action


COMMANDS: dict[str, Command] = {}


def command(name: str, *options: str) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        COMMANDS[name] = Command(options, action)
        return action

    return register


def _log_changes(changes_df: DataFrame, title: str = "Published") -> None:
    aggs = (F.sum(name).alias(name) for name in ("rows_written", "rows_replaced"))
    log_dataframe(title, changes_df.groupBy("plant").agg(*aggs))


@command("build", "--readings", *_CATALOG_OPTIONS, *_TABLE_OPTIONS)
def build_table(launch: CommandContext) -> None:
    """Build the wide table from all landed readings, in an empty location."""
    build.build_from_readings(launch.readings(), launch.catalog(), launch.wide_table())


@command("forward", *_LOAD_OPTIONS, "--limit", "--default-start")
def catch_up(launch: CommandContext) -> None:
    """Incrementally load plants that are at least a day behind, up to --limit."""
    result = forward.catch_up(
        launch.loader(), launch.limit(), launch.args.default_start
    )
    _log_changes(result.changes)


@command("stage-next-day", *_LOAD_OPTIONS, "--limit", "--default-start")
def stage_next_day(launch: CommandContext) -> None:
    """Stage one day per lagging pot, without publishing it."""
    table = launch.wide_table()
    table.recover()
    forward.stage_next_day(
        launch.readings(),
        launch.catalog(),
        table.pot_ranges(),
        launch.staging(),
        launch.limit(),
        launch.args.default_start,
    )


@command("replay", *_LOAD_OPTIONS, "--limits")
def replay(launch: CommandContext) -> None:
    """Replay an incremental load for each cutoff in --limits, using the readings landed by then."""
    log_dataframe("Runs", forward.replay_catch_ups(launch.loader(), launch.args.limits))


@command("backward", *_LOAD_OPTIONS, "--days", "--only-least-filled")
def fill_backward(launch: CommandContext) -> None:
    """Backfill the given number of days before each pot's first loaded day."""
    days = launch.args.days
    only_least_filled = launch.args.only_least_filled
    _log_changes(
        backward.fill(launch.loader(), days, only_least_filled=only_least_filled)
    )


@command("backward-runs", *_LOAD_OPTIONS, "--days", "--runs")
def fill_backward_repeatedly(launch: CommandContext) -> None:
    """Backfill as much history as the given number of consecutive backward runs would."""
    log_dataframe(
        "Pots",
        backward.backfill_repeatedly(
            launch.loader(), launch.args.runs, launch.args.days
        ),
    )


@command("sync", *_LOAD_OPTIONS, "--limit", "--directions", "--days")
def sync_table(launch: CommandContext) -> None:
    """Run an incremental load, a backfill, or both."""
    results = sync.sync(
        launch.loader(), launch.limit(), launch.args.directions, launch.args.days
    )
    for direction, changes_df in results.items():
        _log_changes(changes_df, f"Published {direction}")


@command(
    "stage-requests",
    "--readings",
    *_CATALOG_OPTIONS,
    "--requests",
    "--staging",
    "--limit",
)
def stage_requests(launch: CommandContext) -> None:
    """Stage the wide rows for the requested pot windows in a separate staging area."""
    staging = requests.get_request_staging(launch.spark, launch.args.staging)
    readings_df = launch.readings()
    catalog = launch.catalog()
    requests.stage_requests(
        readings_df, catalog, launch.requests(), staging, launch.limit()
    )


@command("publish", "--staging", *_TABLE_OPTIONS)
def publish_staging(launch: CommandContext) -> None:
    """Upsert the staged rows into the wide table."""
    _log_changes(publish(launch.staging(), launch.wide_table()))


@command("leftovers", "--staging")
def list_leftovers(launch: CommandContext) -> None:
    """List obsolete staging files; delete them only while no job is running."""
    for location in launch.staging().leftovers():
        print(location)


@command(
    "repair-late",
    "--readings",
    *_CATALOG_OPTIONS,
    *_TABLE_OPTIONS,
    "--scan-all-months",
    *_LATE_DATA_OPTIONS,
)
def repair_late(launch: CommandContext) -> None:
    """Recompute the loaded rows affected by late-arriving readings."""
    args = launch.args
    repaired_df = maintenance.repair_late_readings(
        launch.readings(),
        launch.catalog(),
        launch.wide_table(),
        args.late_after,
        args.landed_since,
    )
    log_dataframe("Repaired seconds", repaired_df.groupBy("plant").count())


@command("refill", *_LOAD_OPTIONS)
def refill(launch: CommandContext) -> None:
    """Backfill whole days that are missing within the loaded ranges."""
    added_df = maintenance.backfill_missing_days(launch.loader())
    log_dataframe("Added seconds", added_df.groupBy("plant").count())


@command("compact", *_TABLE_OPTIONS)
def compact(launch: CommandContext) -> None:
    """Deduplicate rows by pot and second, and compact small files."""
    log.info("Rewrote %d partitions", len(maintenance.compact(launch.wide_table())))


@command("extract-to-table", *_BATCH_OPTIONS, "--archive", "--table-name")
def extract_to_table(launch: CommandContext) -> None:
    """Sample listed tags in fixed batches into a date-partitioned table."""
    table = launch.archive(launch.args.table_name)
    batches = launch.batches()
    interval = launch.args.interval
    tags_df = launch.tag_list()
    batch.extract_to_table(launch.readings(), tags_df, batches, interval, table)
    log.info(
        "Last finished day: %s",
        batch.get_last_finished_day(table, tags_df, batches, interval),
    )


@command("extract-to-folder", *_BATCH_OPTIONS, "--folder", "--replace")
def extract_to_folder(launch: CommandContext) -> None:
    """Sample listed tags in fixed batches into a plain Parquet folder."""
    batch.extract_to_folder(
        launch.readings(),
        launch.tag_list(),
        launch.batches(),
        launch.args.interval,
        launch.args.folder,
        replace_content=launch.args.replace,
    )


@command(
    "extract-series",
    "--readings",
    "--tags",
    *_DATE_RANGE_OPTIONS,
    "--folder",
    "--replace",
)
def extract_series(launch: CommandContext) -> None:
    """Sample each listed tag at its own interval, in fixed batches, into a plain folder."""
    samples_df = batch.extract_frame(
        launch.readings(), launch.tag_list(), launch.batches()
    )
    write_folder(samples_df, launch.args.folder, replace=launch.args.replace)


@command(
    "sample",
    "--readings",
    "--tags",
    *_GRID_RANGE_OPTIONS,
    "grid --sync-time",
    *_TABLE_OPTIONS,
)
def sample_on_grid(launch: CommandContext) -> None:
    """Incrementally sample each listed tag on a time grid aligned to --sync-time."""
    args = launch.args
    table = get_grid_table(launch.spark, *launch.table())
    extend_grid(
        launch.readings(),
        launch.tag_list(),
        table,
        args.sync_time,
        args.start,
        args.end,
    )


@command("archive", "--readings", "--tags", "--archive", "--table-name", "--limit")
def catch_up_archive(launch: CommandContext) -> None:
    """Incrementally archive each listed tag, starting from its own watermark."""
    table = launch.archive(launch.args.table_name)
    archive.catch_up_archive(
        launch.readings(), launch.tag_list(), table, launch.limit()
    )


@command(
    "load-named", *_TABLE_NAME_OPTIONS, "--staging", "--readings", "--tags", "--limit"
)
def load_named(launch: CommandContext) -> None:
    """Publish to the wide table and incrementally load the archive, resolving both by name."""
    table_names = (
        launch.args.table_name or "pot_seconds",
        launch.args.archive_name or "tag_archive",
    )
    inputs = launch.staging(), launch.readings(), launch.tag_list(), launch.limit()
    partitions_df = load_named_tables(*table_names, *inputs)
    log_dataframe(
        "Rows", partitions_df.groupBy("table_name").sum("rows_before", "rows_after")
    )


@command("last-archived", *_ARCHIVE_OPTIONS, "--tag")
def last_archived(launch: CommandContext) -> None:
    """Print the latest archived timestamp for a tag."""
    print(
        get_archive_watermark(
            launch.archive(launch.args.archive_name).read(), launch.args.tag
        )
    )


@command(
    "reshape-archive",
    *_ARCHIVE_OPTIONS,
    *_CATALOG_OPTIONS,
    *_TABLE_OPTIONS,
    "--interval",
)
def reshape_archive(launch: CommandContext) -> None:
    """Build a wide table with one row per pot and bucket from the archive."""
    archive_df = launch.archive(launch.args.archive_name).read()
    table = launch.wide_table()
    build.build_from_archive(archive_df, launch.catalog(), table, launch.args.interval)


@command("ingest", "--exports", "--folder")
def ingest(launch: CommandContext) -> None:
    """Ingest new export files as typed readings, and quarantine invalid lines."""
    landing = ExportLandingZone(launch.spark, launch.args.folder)
    landing.ingest(read_export_files(launch.spark, launch.args.exports))
    log_dataframe(
        "Lines in quarantine", landing.quarantine().groupBy("reject_reason").count()
    )


@command("merge-exports", "--exports", "--folder", *_CATALOG_OPTIONS, *_TABLE_OPTIONS)
def merge_exports(launch: CommandContext) -> None:
    """Ingest new export files and merge them into the wide table without erasing any value."""
    table = launch.wide_table()
    catalog = launch.catalog()
    ingest(launch)
    ExportLandingZone(launch.spark, launch.args.folder).merge_into(table, catalog)


@command("stream-seconds", *_STREAM_OPTIONS, *_CATALOG_OPTIONS, "--set-aside")
def stream_seconds(launch: CommandContext) -> None:
    """Append each wide row once, after its one-second window closes."""
    stream_df = launch.stream()
    catalog = launch.catalog()
    table = launch.wide_table()
    late_table = wide.late_readings_table(launch.spark, launch.args.set_aside)
    await_queries(
        wide.append_closed_seconds(
            stream_df, catalog, table, late_table, launch.runner()
        )
    )


@command("stream-upsert", *_STREAM_OPTIONS, *_CATALOG_OPTIONS)
def stream_upsert(launch: CommandContext) -> None:
    """Upsert rows into the wide table as new readings arrive for each second."""
    table = launch.wide_table()
    await_queries(
        wide.upsert_seconds(launch.stream(), launch.catalog(), table, launch.runner())
    )


@command("stream-archive", *_STREAM_OPTIONS)
def stream_archive(launch: CommandContext) -> None:
    """Archive each incoming reading once, partitioned by date."""
    table = reading_table(launch.spark, *launch.table())
    await_queries(archive_readings(launch.stream(), table, launch.runner()))


@command("stream-latest", *_STREAM_OPTIONS)
def stream_latest(launch: CommandContext) -> None:
    """Maintain a table of each tag's latest reading and last valid numeric value."""
    table = latest.latest_table(launch.spark, *launch.table())
    await_queries(latest.track_latest(launch.stream(), table, launch.runner()))


@command("stream-sessions", *_STREAM_OPTIONS, *_CATALOG_OPTIONS)
def stream_sessions(launch: CommandContext) -> None:
    """Maintain a table of the sessions during which each pot is reporting."""
    table = sessions.session_segment_table(launch.spark, *launch.table())
    await_queries(
        sessions.track_sessions(
            launch.stream(), launch.catalog(), table, launch.runner()
        )
    )


@command("stream-alerts", *_STREAM_OPTIONS, *_CATALOG_OPTIONS)
def stream_alerts(launch: CommandContext) -> None:
    """Maintain a table of one-minute sliding windows with high pot voltage."""
    table = alerts.alert_table(launch.spark, *launch.table())
    await_queries(
        alerts.track_alerts(launch.stream(), launch.catalog(), table, launch.runner())
    )


@command("report", "name", "--data", "--output", *_QUERY_OPTIONS)
def run_report(launch: CommandContext) -> None:
    """Run a built-in query on a folder of input tables without modifying them."""
    args = launch.args
    query = REPORTS[launch.args.name]
    options = {name: value for name, value in vars(args).items() if value is not None}
    options["limit"] = launch.limit()
    accepted_params = options.keys() & inspect.signature(query).parameters.keys()
    result_df = query(
        launch.spark, args.data, **{name: options[name] for name in accepted_params}
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
