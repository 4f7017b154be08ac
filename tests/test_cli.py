"""Smoke tests that run each CLI command on a small dataset, in typical workflow order."""

import os
import shlex
import shutil
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from potsync import cli
from potsync.cli.commands import COMMANDS
from potsync.jobs.ingest import ExportLandingZone
from tests import rows
from tests.compare import assert_same_rows, list_data_files
from tests.rows import SERVER, at, make_reading, tag, values

DAYS = ["02-20", "02-26", "03-02", "03-04", "03-06", "03-08", "03-10"]


@pytest.fixture
def potsync(spark, tmp_path):
    """Return a CLI runner that supplies default options and expands ``~`` to ``tmp_path``."""
    readings = [
        make_reading(tag("v"), f"2024-{day} 12:00:0{n}", 9.0)
        for day in DAYS
        for n in range(3)
    ]
    readings.append(
        make_reading(tag("i"), "2024-03-04 12:00", 300.0, landed_at=at("2024-03-09"))
    )
    window = {"start_time": at("2024-03-03"), "end_time": at("2024-03-04")}
    requests = [{"request_id": 7, "plant": "AAA", "pot": 1101, **window}]
    rows.write_tables(tmp_path, {"readings": readings, "extract_requests": requests})
    (tmp_path / "AAA.txt").write_text(f"{SERVER}{tag('v')}\n{SERVER}{tag('i')}\n")
    (tmp_path / "rules.csv").write_text(
        "plant,tag_layout,anodes,min_ym,default_from_ts,default_to_ts\n"
        "AAA,numbered,20,202401,2024-01-01T00:00:00,2024-08-15T00:00:00\n"
    )
    (tmp_path / "tags.csv").write_text(
        f"tag,server,creationdate,sample_interval\n{tag('v')},{SERVER},2020-01-01,1m\n"
    )
    default_options = {
        "--readings": "~/readings.parquet",
        "--listing": "AAA=~/AAA.txt",
        "--plant-rules": "~/rules.csv",
        "--tags": "~/tags.csv",
        "--table": "~/table",
        "--staging": "~/staging",
        "--archive": "~/archive",
        "--checkpoint": "~/checkpoint",
        "--set-aside": "~/aside",
    }

    def run_command(command_line):
        name, *args = shlex.split(command_line)
        default_args = [
            f"{key}={value}"
            for key, value in default_options.items()
            if key in COMMANDS[name].options
        ]
        cli.run(
            spark,
            cli.parse_args(
                [
                    arg.replace("~", str(tmp_path))
                    for arg in (name, *default_args, *args)
                ]
            ),
        )

    return run_command


@pytest.fixture
def days_in(spark, tmp_path):
    def read_distinct_days(table_dir="table"):
        timestamps = values(spark.read.parquet(str(tmp_path / table_dir)), "ts")
        return sorted({f"{ts:%m-%d}" for ts in timestamps})

    return read_distinct_days


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_args([name, "--help"])
    assert exc_info.value.code == 0 and "usage: potsync" in capsys.readouterr().out


def test_package_runs_as_module(tmp_path):
    command_line = (
        "-m potsync --database default last-archived --archive absent --tag T"
    )
    search_path = [str(Path(cli.__file__).parents[2]), *sys.path]
    environment = os.environ | {"PYTHONPATH": os.pathsep.join(search_path)}
    stdout = subprocess.check_output(
        [sys.executable, *command_line.split()],
        cwd=tmp_path,
        env=environment,
        text=True,
        timeout=300,
    )
    assert "2020-09-21 00:00:00" in stdout.splitlines()


def test_loads_wide_table_incrementally(spark, potsync, days_in, tmp_path, capsys):
    potsync("stage-next-day --limit 2024-03-05 --default-start 2024-03-03")
    potsync("publish")
    assert days_in() == ["03-04"]
    potsync("leftovers")
    assert "staging/plant=AAA/write=" in capsys.readouterr().out

    potsync("replay --limits 2024-03-07")
    assert spark.read.parquet(str(tmp_path / "table")).filter("i = 300").isEmpty()
    potsync("repair-late --late-after 24h")
    assert spark.read.parquet(str(tmp_path / "table")).filter("i = 300").count() == 1

    potsync("forward --plants AAA --limit 2024-03-09")
    potsync("backward --days 2")
    assert days_in() == DAYS[2:-1]
    potsync("sync --directions forward")
    potsync("backward-runs --runs 2")
    assert days_in() == DAYS


def test_builds_refills_and_compacts_wide_table(spark, potsync, days_in, tmp_path):
    potsync("build --table ~/full --table-name built_by_command")
    incomplete_df = spark.table("built_by_command").filter("day(ts) != 6")
    incomplete_df.union(incomplete_df).write.partitionBy("plant", "pot", "ym").parquet(
        str(tmp_path / "table")
    )
    potsync("refill")
    potsync("compact")
    assert days_in() == DAYS
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3 * len(DAYS)


def test_rejects_unknown_plant_before_writing(potsync, tmp_path):
    with pytest.raises(ValueError, match="no tag rules for plant ZZZ"):
        potsync("forward --plants AAA ZZZ")
    assert not (tmp_path / "table").exists()


def test_extract_and_archive_commands(potsync, days_in, capsys):
    potsync("stage-requests --requests ~/extract_requests.parquet")
    assert days_in("staging") == ["03-04"]
    range_args = "--start 2024-03-01 --end 2024-03-05 --batch-days 3"
    potsync(
        f"extract-to-folder {range_args} --include-partial --interval 10s --folder ~/extract"
    )
    assert days_in("extract") == ["03-02", "03-04"]
    potsync(f"extract-series {range_args} --folder ~/series")
    assert days_in("series") == ["03-02"]
    potsync(f"extract-to-table {range_args}")
    potsync(f"last-archived --tag {tag('v')}")
    assert capsys.readouterr().out == "2024-03-02 12:00:00\n"
    potsync("archive --limit 2024-03-09")
    potsync("reshape-archive --interval 1h")
    assert days_in() == DAYS[2:-1]


def test_ingest_quarantines_malformed_export_lines(spark, potsync, tmp_path):
    (tmp_path / "exports").mkdir()
    shutil.copy(tmp_path / "AAA.txt", tmp_path / "exports")
    potsync("ingest --exports ~/exports --folder ~/landed")
    quarantine_df = ExportLandingZone(spark, tmp_path / "landed").quarantine()
    assert values(quarantine_df, "reject_reason") == ["field_count"] * 2


@pytest.mark.parametrize(
    ("name", "row_count"),
    {
        "seconds": 17,
        "upsert": 21,
        "archive": 22,
        "latest": 2,
        "sessions": 7,
        "alerts": 21,
    }.items(),
)
def test_streams_process_available_readings(spark, potsync, tmp_path, name, row_count):
    potsync(f"stream-{name}")
    assert spark.read.parquet(str(tmp_path / "table")).count() == row_count


def test_report_prints_or_writes_output(potsync, days_in, capsys):
    potsync("report unmapped_and_silent_tags --data ~ --limit 2024-08-15")
    assert tag("i") in capsys.readouterr().out
    potsync("report first_value_per_second --data ~ --output ~/thinned")
    assert days_in("thinned") == DAYS


def test_ingested_exports_can_be_loaded_or_merged(spark, potsync, tmp_path):
    def read_voltage_at(ts):
        return values(
            spark.read.parquet(str(tmp_path / "table")).filter(f"ts = '{ts}'"), "v"
        )

    potsync("build")
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports/a.txt").write_text(f"{tag('v')}\t2024-03-10 12:00:01\t4.5\t\n")
    potsync("ingest --exports ~/exports --folder ~/landed")
    potsync("forward --readings ~/landed --limit 2024-03-15")
    assert read_voltage_at("2024-03-10 12:00:01") == [4.5]
    (tmp_path / "exports/b.txt").write_text(f"{tag('v')}\t2024-02-20 12:00:01\t4.6\t\n")
    potsync("merge-exports --exports ~/exports --folder ~/landed")
    assert read_voltage_at("2024-02-20 12:00:01") == [4.6]


def test_rejects_readings_without_seq_column(potsync, tmp_path):
    table_without_seq = pq.read_table(tmp_path / "readings.parquet").drop_columns("seq")
    pq.write_table(table_without_seq, tmp_path / "unordered.parquet")
    with pytest.raises(ValueError, match="lack the columns .'seq'"):
        potsync("forward --readings ~/unordered.parquet")
    assert not (tmp_path / "table").exists() and not (tmp_path / "staging").exists()


def test_adjacent_sampling_runs_match_single_run(spark, potsync, tmp_path):
    base_command = "sample --sync-time 2024-04-10T06:30:07"
    split_ts = "2024-03-04T12:00:01"
    for command_line in (
        f"{base_command} --end {split_ts}",
        f"{base_command} --start {split_ts}",
        f"{base_command} --table ~/whole",
    ):
        potsync(command_line)
    split_run_df, single_run_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("table", "whole")
    )
    assert_same_rows(split_run_df, single_run_df)
    assert single_run_df.count() == len(DAYS)


def test_loads_resolve_tables_by_name(spark, potsync, days_in, tmp_path):
    potsync("forward --table-name wide_named --limit 2024-03-01")
    potsync("archive --table-name archive_named --limit 2024-03-01")
    potsync("forward --table '' --table-name wide_named --limit 2024-03-05")
    potsync("archive --limit 2024-03-05")
    potsync("stage-next-day --limit 2024-03-09")
    assert days_in() == DAYS[:4]

    files_before = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="lies at"):
        potsync("publish --table ~/other --table-name wide_named")
    with pytest.raises(ValueError, match="no table unknown"):
        potsync("load-named --table-name wide_named --archive-name unknown")
    assert list_data_files(tmp_path) == files_before

    potsync("load-named --table-name wide_named --archive-name archive_named")
    assert spark.table("archive_named").count() == 3 * len(DAYS)
