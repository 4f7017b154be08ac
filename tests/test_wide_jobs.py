import logging
from dataclasses import replace

import pytest

from potsync.jobs import backward, build, forward, maintenance, sync
from potsync.jobs.loading import Loader
from potsync.jobs.requests import get_request_staging, stage_requests
from potsync.sinks.staging import StagingArea
from potsync.sinks.wide_table import WideTable
from tests.compare import list_data_files
from tests.rows import (
    at,
    make_reading,
    readings,
    requests,
    second,
    make_pot_seconds_df,
    tag,
    values,
)
from tests.stops import parametrize_failure_points, before_write, halfway, stopping

CUTOFF_TS = at("2024-08-15")
LANDED_DAYS = [
    "03-10",
    "03-19",
    "03-26",
    "03-30",
    "04-02",
    "05-01",
    "06-01",
    "07-01",
    "08-01",
    "08-15",
]
LOADED_VOLTAGES = {"04-05": 0.0, "05-01": 0.0}
CAUGHT_UP_VOLTAGES = {
    "04-05": 0.0,
    "05-01": 4.0,
    "06-01": 4.0,
    "07-01": 4.0,
    "08-01": 4.0,
}
BACKFILLED_VOLTAGES = {"03-30": 4.0, "04-02": 4.0}


@pytest.fixture
def loader(spark, catalog, tmp_path):
    """Return a loader with readings and existing rows for one pot, all timestamped at noon."""
    table = WideTable(spark, tmp_path / "table")
    table.append(
        make_pot_seconds_df(
            spark,
            *(second(f"2024-{day} 12:00", v=v) for day, v in LOADED_VOLTAGES.items()),
        )
    )
    readings_df = readings(
        spark,
        *(make_reading(tag("v"), f"2024-{day} 12:00:00.5") for day in LANDED_DAYS),
    )
    return Loader(readings_df, catalog, table, StagingArea(spark, tmp_path / "staging"))


def restart_loader(loader):
    spark = loader.table.spark
    table = WideTable(spark, loader.table.path)
    staging = StagingArea(spark, loader.staging.path)
    return replace(loader, table=table, staging=staging)


def assert_daily_voltages(df, expected_by_day):
    assert [(f"{ts:%m-%d}", v) for ts, v in values(df, "ts", "v")] == sorted(
        expected_by_day.items()
    )


def test_catch_up_logs_lagging_plants_first_and_is_idempotent(loader, caplog):
    with caplog.at_level(logging.INFO, "potsync"):
        forward.catch_up(loader, CUTOFF_TS)
    assert caplog.messages[0] == "Plants a day or more behind"
    log_prefixes = [message.split()[0] for message in caplog.messages[1:]]
    assert log_prefixes == ["plant=AAA", "plant=BBB", "Publishing"]
    assert_daily_voltages(loader.table.read(), CAUGHT_UP_VOLTAGES)
    assert list_data_files(loader.staging.path) == set()

    forward.catch_up(restart_loader(loader), CUTOFF_TS)
    assert_daily_voltages(loader.table.read(), CAUGHT_UP_VOLTAGES)


def test_catch_up_writes_nothing_when_no_plant_is_due(loader):
    files_before = list_data_files(loader.table.path)
    forward.catch_up(
        replace(loader, catalog=loader.catalog.only(["AAA"])), at("2024-05-02")
    )
    assert (
        list_data_files(loader.table.path) == files_before
        and not loader.staging.path.exists()
    )


def test_incremental_catch_ups_match_single_run(loader):
    summary_df = forward.replay_catch_ups(loader, [at("2024-06-10"), CUTOFF_TS])
    assert_daily_voltages(loader.table.read(), CAUGHT_UP_VOLTAGES)
    assert values(summary_df, "start_time", "seconds_added", "seconds_replaced") == [
        (at("2024-05-01"), 1, 1),
        (at("2024-06-01"), 2, 1),
    ]


def test_catch_up_retry_fills_gap_when_last_month_was_already_written(loader):
    with stopping(halfway, skip=1):
        forward.catch_up(loader, CUTOFF_TS)
    assert values(loader.table.read(), "ym") == [202404, 202405, 202406, 202408]
    forward.catch_up(restart_loader(loader), CUTOFF_TS)
    assert_daily_voltages(loader.table.read(), CAUGHT_UP_VOLTAGES)


def test_stage_next_day_is_idempotent(spark, loader):
    inputs = loader.readings, loader.catalog, loader.table.pot_ranges()
    for _ in range(2):
        forward.stage_next_day(*inputs, restart_loader(loader).staging, CUTOFF_TS)
    assert_daily_voltages(spark.read.parquet(str(loader.staging.path)), {"05-01": 4.0})
    assert_daily_voltages(loader.table.read(), LOADED_VOLTAGES)


def test_repeated_requests_stage_only_changed_rows(spark, catalog, tmp_path):
    requests_df = requests(
        spark, ("2024-03-01", "2024-03-02"), ("2024-03-01", "2024-03-09")
    )
    records = [
        make_reading(tag("v"), "2024-03-04 00:00:00.5"),
        make_reading(tag("v"), "2024-03-08"),
    ]
    for extra_records in ([], [], [make_reading(tag("v"), "2024-03-04", 5.0)]):
        staging = get_request_staging(spark, tmp_path)
        stage_requests(
            readings(spark, *records, *extra_records),
            catalog,
            requests_df,
            staging,
            CUTOFF_TS,
        )
    assert values(staging.read(), "request_id", "v") == [(0, 5.0), (1, 4.0), (1, 5.0)]
    assert spark.read.parquet(str(tmp_path)).count() == 5


@parametrize_failure_points
def test_backfill_retry_completes_interrupted_run_without_starting_another(
    loader, stop
):
    with stopping(stop):
        backward.fill(loader)
    backward.fill(restart_loader(loader))
    assert_daily_voltages(loader.table.read(), LOADED_VOLTAGES | BACKFILLED_VOLTAGES)


def test_sequential_backfills_stall_at_week_without_readings(loader):
    for _ in range(4):
        backward.fill(loader)
    assert_daily_voltages(
        loader.table.read(),
        LOADED_VOLTAGES | BACKFILLED_VOLTAGES | {"03-26": 4.0, "03-19": 4.0},
    )


@pytest.mark.parametrize(("runs", "added"), [(2, ["03-26"]), (20, ["03-26", "03-19"])])
def test_backfill_repeatedly_matches_sequential_backfills(loader, runs, added):
    summary_df = backward.backfill_repeatedly(loader, runs)
    assert_daily_voltages(
        loader.table.read(),
        LOADED_VOLTAGES | BACKFILLED_VOLTAGES | dict.fromkeys(added, 4.0),
    )
    assert values(summary_df, "runs_with_rows") == [0, 0, 1 + len(added)]


@pytest.mark.parametrize("skip", [1, 2], ids=["forward", "backward"])
def test_sync_interrupted_in_either_direction_completes_on_retry(loader, skip):
    with stopping(before_write, skip=skip):
        sync.sync(loader, CUTOFF_TS)
    sync.sync(restart_loader(loader), CUTOFF_TS)
    assert_daily_voltages(loader.table.read(), CAUGHT_UP_VOLTAGES | BACKFILLED_VOLTAGES)


def test_late_reading_repair_recomputes_whole_second_only_within_loaded_range(
    spark, loader
):
    readings_df = readings(
        spark,
        make_reading(tag("i"), "2024-05-01 12:00:00.9", landed_at=CUTOFF_TS),
        make_reading(tag("v"), "2024-05-01 12:00:00.1"),
        make_reading(tag("v"), "2024-05-01 12:00:01", landed_at=CUTOFF_TS),
        make_reading(tag("v"), "2024-04-05 12:00", landed_at=at("2024-04-05 13:00")),
    )
    for _ in range(2):
        repaired_df = maintenance.repair_late_readings(
            readings_df, loader.catalog, loader.table
        )
        assert values(repaired_df, "i", "v", "rows_replaced") == [(4.0, 4.0, 1)]
        assert_daily_voltages(loader.table.read(), LOADED_VOLTAGES | {"05-01": 4.0})


def test_backfill_missing_days_skips_partial_days_and_is_idempotent(spark, loader):
    timestamps = ["2024-04-05 18:00", "2024-04-20 12:00", "2024-05-02 12:00"]
    loader = replace(
        loader,
        readings=readings(spark, *(make_reading(tag("v"), ts) for ts in timestamps)),
    )
    assert_daily_voltages(maintenance.backfill_missing_days(loader), {"04-20": 4.0})
    assert maintenance.backfill_missing_days(loader).isEmpty()
    assert_daily_voltages(loader.table.read(), LOADED_VOLTAGES | {"04-20": 4.0})


@parametrize_failure_points
def test_compaction_merges_files_and_recovers_from_interruption(spark, loader, stop):
    extra_rows = [
        second("2024-04-05 12:00"),
        second("2024-05-09", v=1.0),
        second("2024-06-01", v=2.0),
    ]
    loader.table.append(make_pot_seconds_df(spark, *extra_rows))
    untouched_files = {
        file for file in list_data_files(loader.table.path) if "ym=202406" in file
    }
    with stopping(stop):
        maintenance.compact(loader.table, partitions_per_step=1)

    assert maintenance.compact(loader.table) == ["AAA/1101/202405"]
    assert_daily_voltages(
        loader.table.read(), LOADED_VOLTAGES | {"05-09": 1.0, "06-01": 2.0}
    )
    assert len(
        list_data_files(loader.table.path)
    ) == 3 and untouched_files <= list_data_files(loader.table.path)
    assert maintenance.compact(loader.table) == []


def test_batched_compaction_covers_all_partitions(loader):
    loader.table.append(loader.table.read())
    assert len(maintenance.compact(loader.table, partitions_per_step=1)) == 2
    assert_daily_voltages(loader.table.read(), LOADED_VOLTAGES)


@pytest.mark.parametrize(
    "run",
    [backward.fill, lambda job_loader: sync.sync(job_loader, CUTOFF_TS, ["backward"])],
)
def test_backfill_loads_other_plants_while_resuming_interrupted_plant(
    spark, loader, run
):
    other_plant_df = readings(spark, make_reading(tag("v", plant="BBB"), "2024-08-10"))
    loader = replace(loader, readings=loader.readings.unionByName(other_plant_df))
    with stopping(before_write):
        backward.fill(replace(loader, catalog=loader.catalog.only(["AAA"])))
    run(restart_loader(loader))
    assert_daily_voltages(
        loader.table.read(), LOADED_VOLTAGES | BACKFILLED_VOLTAGES | {"08-10": 4.0}
    )


def test_load_fails_on_null_seq_before_writing(spark, loader):
    null_seq_df = readings(spark, make_reading(tag("v"), "2024-05-01 12:00", seq=None))
    with pytest.raises(Exception, match="a reading has no seq"):
        forward.catch_up(replace(loader, readings=null_seq_df), CUTOFF_TS)
    assert_daily_voltages(loader.table.read(), LOADED_VOLTAGES)
    assert restart_loader(loader).staging.pending() == []


def test_build_rejects_non_empty_table(loader):
    with pytest.raises(ValueError, match="rebuild into a new location"):
        build.build_from_readings(loader.readings, loader.catalog, loader.table)
    assert_daily_voltages(loader.table.read(), LOADED_VOLTAGES)


def test_repair_is_idempotent_and_skips_readings_landed_before_watermark(spark, loader):
    readings_df = readings(
        spark, make_reading(tag("v"), "2024-05-01 12:00", landed_at=at("2024-06-01"))
    )
    inputs = readings_df, loader.catalog, loader.table
    maintenance.repair_late_readings(*inputs)
    files_before = list_data_files(loader.table.path)
    assert (
        maintenance.repair_late_readings(*inputs, landed_since=at("2024-06-01")).count()
        == 1
    )
    assert list_data_files(loader.table.path) == files_before
    assert maintenance.repair_late_readings(
        *inputs, landed_since=at("2024-06-02")
    ).isEmpty()
