from datetime import date

import pytest

from potsync import schemas
from potsync.jobs import batch
from potsync.jobs.archive import catch_up_archive
from potsync.jobs.grid import extend_grid, get_grid_table
from potsync.jobs.ingest import ExportLandingZone
from potsync.paths import StoragePath
from potsync.plans.batches import Batches
from potsync.sinks.archive_table import ArchiveTable
from potsync.sinks.wide_table import WideTable
from potsync.sources.text import read_export_files
from tests.compare import list_data_files
from tests.rows import (
    SERVER,
    make_archive_row,
    at,
    frame,
    make_reading,
    readings,
    second,
    make_pot_seconds_df,
    tag,
    values,
)
from tests.stops import parametrize_failure_points, stopping

DAYS = range(10, 22)
BATCHES = Batches(date(2024, 1, 10), date(2024, 1, 21), days=3)


@pytest.fixture
def landed(spark):
    timestamps = (
        f"2024-01-{day} 00:00:{seconds}" for day in DAYS for seconds in (10, 20)
    )
    return readings(spark, *(make_reading("T", ts) for ts in timestamps))


def tag_list(spark, created=date(2020, 1, 1), name="T"):
    tag_row = {
        "tag": name,
        "server": SERVER,
        "creationdate": created,
        "sample_interval": "15s",
    }
    return frame(spark, schemas.BATCH_TAGS, [tag_row, tag_row])


def test_extracts_only_full_batches_starting_after_tag_creation(spark, landed):
    samples_df = batch.extract_frame(
        landed, tag_list(spark, created=date(2024, 1, 13)), BATCHES
    )
    assert (
        values(samples_df, "batch_start", "path")
        == [(at("2024-01-16"), SERVER + "T")] * 6
    )


@parametrize_failure_points
def test_batch_extraction_resumes_from_last_finished_day(spark, landed, tmp_path, stop):
    table = ArchiveTable(spark, tmp_path, name=f"samples_{stop.__name__}")
    with stopping(stop, skip=1):
        batch.extract_to_table(
            landed, tag_list(spark), BATCHES, 60, table, batches_per_write=1
        )
    assert batch.get_last_finished_day(table, tag_list(spark), BATCHES, 60) == date(
        2024, 1, 12
    )

    batch.extract_to_table(landed, tag_list(spark), BATCHES, 60, table)
    assert values(spark.table(table.name), "day") == list(range(10, 19))
    files_before_rerun = list_data_files(tmp_path)
    batch.extract_to_table(landed, tag_list(spark), BATCHES, 60, table)
    assert list_data_files(tmp_path) == files_before_rerun


def test_empty_batches_write_no_files(spark, tmp_path):
    table = ArchiveTable(spark, tmp_path)
    batch.extract_to_table(readings(spark), tag_list(spark), BATCHES, 60, table)
    assert list_data_files(tmp_path) == set()
    assert batch.get_last_finished_day(table, tag_list(spark), BATCHES, 60) == date(
        2024, 1, 18
    )


@parametrize_failure_points
def test_archive_catch_up_resumes_without_gaps_or_duplicates(
    spark, landed, tmp_path, stop
):
    table = ArchiveTable(spark, tmp_path)
    table.append(
        frame(spark, schemas.ARCHIVE, [make_archive_row("T", "2024-01-15 00:00:10")])
    )
    with stopping(stop):
        catch_up_archive(landed, tag_list(spark), table, at("2024-01-19"))
    catch_up_archive(landed, tag_list(spark), table, at("2024-01-20"))
    assert values(table.read(), "day") == sorted([*range(15, 20)] * 2)


def test_each_export_file_is_ingested_once(spark, tmp_path, monkeypatch):
    export_dir = tmp_path / "exports"
    landing_zone = ExportLandingZone(spark, tmp_path / "landing")
    export_dir.mkdir()
    # Synthetic data; the last line is intentionally malformed.
    content = (
        "tag\tts\tnumval\tstrval\nT\t2024-03-05 07:08:09\t1.5\t\nT\tyesterday\t1\t\n"
    )
    (export_dir / "week 1+2.txt").write_text(content)
    landing_zone.ingest(read_export_files(spark, export_dir))

    (export_dir / "copy.txt").write_text(content)
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "touch", lambda marker: None)
        landing_zone.ingest(read_export_files(spark, export_dir))
    assert values(landing_zone.readings(), "file_name") == ["week 1+2.txt"]

    for _ in range(2):
        landing_zone.ingest(read_export_files(spark, export_dir))
    file_names = ["copy.txt", "week 1+2.txt"]
    assert values(landing_zone.readings(), "file_name", "numval") == [
        (name, 1.5) for name in file_names
    ]
    assert values(landing_zone.quarantine(), "reject_reason") == ["ts", "ts"]


def test_multiple_tag_lists_load_into_same_table_without_duplicates(spark, tmp_path):
    table = ArchiveTable(spark, tmp_path)
    records = [make_reading(name, "2024-01-11") for name in "AB"]
    tags_a_df = tag_list(spark, name="A")
    tags_b_df = tag_list(spark, name="B")
    for tags_df in (tags_a_df, tags_b_df, tags_a_df.union(tags_b_df)):
        batch.extract_to_table(readings(spark, *records), tags_df, BATCHES, 60, table)
    assert values(table.read(), "tag") == ["A", "B"]


@pytest.mark.parametrize("order", [1, -1], ids=["forward", "backward"])
def test_grid_runs_split_mid_bucket_match_single_run(spark, tmp_path, order):
    times = ["09 23:59:51", "09 23:59:53", "10 00:00:01", "10 00:00:07"]
    records = (
        make_reading("T", f"2024-01-{time}", n or None) for n, time in enumerate(times)
    )
    readings_df = readings(spark, *records)
    table = get_grid_table(spark, tmp_path)
    sync_time = at("2024-04-10 06:30:07")
    split_ts = at("2024-01-10")
    for time_range in [(None, split_ts), (split_ts, None), (split_ts, None)][::order]:
        extend_grid(readings_df, tag_list(spark), table, sync_time, *time_range)
    bucket_starts = map(
        at, ["2024-01-09 23:59:37", "2024-01-09 23:59:52", "2024-01-10 00:00:07"]
    )
    assert values(table.read(), "bucket_start", "numval") == list(
        zip(bucket_starts, [None, 1, 3])
    )
    with pytest.raises(ValueError, match="sampled with the sync time 20240410T063007"):
        extend_grid(readings_df, tag_list(spark), table, split_ts)


@parametrize_failure_points
def test_exports_are_merged_exactly_once_after_failure(spark, catalog, tmp_path, stop):
    def ingest_export(file_name, day, **sensor_values):
        lines = [
            (file_name, f"{tag(kind)}\t{day} 00:00:00\t{value}\t")
            for kind, value in sensor_values.items()
        ]
        landing_zone.ingest(spark.createDataFrame(lines, schemas.EXPORT_LINES))

    table = WideTable(spark, tmp_path / "table")
    landing_zone = ExportLandingZone(spark, tmp_path / "lines")
    table.append(make_pot_seconds_df(spark, second("2024-03-05", v=4.1, i=300.0)))
    ingest_export("a", "2024-03-05", v=4.5, i="")
    with stopping(stop):
        landing_zone.merge_into(table, catalog)
    landing_zone.merge_into(table, catalog)
    assert values(table.read(), "i", "v") == [(300.0, 4.5)]

    table.upsert(
        make_pot_seconds_df(spark, second("2024-03-05", v=4.2)), schemas.POT_SECOND_KEYS
    )
    ingest_export("b", "2024-03-06", v=4.6)
    landing_zone.merge_into(table, catalog)
    assert values(table.read(), "v") == [4.2, 4.6]
