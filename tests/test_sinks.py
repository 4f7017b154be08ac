from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from potsync import schemas
from potsync.jobs.loading import publish
from potsync.operators.progress import get_archive_watermark
from potsync.paths import StoragePath
from potsync.sinks.archive_table import ArchiveTable
from potsync.sinks.folder import write_folder
from potsync.sinks.mark import HighWaterMark
from potsync.sinks.names import resolve_table_location
from potsync.sinks.staging import StagingArea, StagingSchemaError
from potsync.sinks.wide_table import WideTable
from tests import rows
from tests.compare import assert_same_rows, list_data_files
from tests.rows import make_archive_row, at, frame, second, make_pot_seconds_df, values
from tests.stops import parametrize_failure_points, halfway, stopping

LOADED_ROWS = [
    second("2024-01-01", v=1.0),
    second("2024-02-01", v=2.0),
    second("2024-02-01", v=3.0, i=300.0),
    second("2024-02-02", v=4.0),
    second("2024-02-02", v=4.0),
    second("2024-03-01", v=5.0),
    second("2024-03-01", None, v=6.0),
]
STAGED_ROWS = [
    second("2024-02-01", v=7.0),
    second("2024-03-02", v=8.0),
    second("2024-03-01", None),
]
EXPECTED_PUBLISHED_ROWS = [LOADED_ROWS[0], *LOADED_ROWS[3:6], *STAGED_ROWS]


@pytest.fixture
def table(spark, tmp_path):
    wide_table = WideTable(spark, tmp_path / "table")
    wide_table.append(make_pot_seconds_df(spark, *LOADED_ROWS))
    return wide_table


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, tmp_path / "staging")


def get_compression_codecs(folder):
    footers = (pq.read_metadata(f"{folder}/{file}") for file in list_data_files(folder))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def write_external_staging_file(
    tmp_path, name, records, transform=lambda arrow_table: arrow_table
):
    file_path = tmp_path / "staging" / "plant=AAA" / name
    file_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        transform(rows.to_arrow_table(schemas.STAGED_WIDE, records)), file_path
    )


def test_upsert_rewrites_only_partitions_with_replaced_rows(spark, table):
    files_before = list_data_files(table.path)
    changes = table.upsert(
        make_pot_seconds_df(spark, *STAGED_ROWS), schemas.POT_SECOND_KEYS
    )
    assert_same_rows(table.read(), make_pot_seconds_df(spark, *EXPECTED_PUBLISHED_ROWS))
    preserved_partitions = {
        file.rpartition("/")[0] for file in files_before & list_data_files(table.path)
    }
    assert preserved_partitions == {
        "plant=AAA/pot=1101/ym=202401",
        "plant=AAA/pot=1101/ym=202403",
    }
    counts = values(
        changes.per_partition, "pot", "ym", "keys_replaced", "rows_replaced"
    )
    assert counts == [(None, 202403, 1, 1), (1101, 202402, 1, 2), (1101, 202403, 0, 0)]
    assert get_compression_codecs(table.path) == {"SNAPPY"}


@parametrize_failure_points
@pytest.mark.parametrize("skip", [0, 1], ids=["in the rewrite", "in the append"])
def test_interrupted_publish_completes_on_retry(spark, table, staging, stop, skip):
    staging.stage(make_pot_seconds_df(spark, *STAGED_ROWS), "test")
    with stopping(stop, skip=skip):
        publish(staging, table)

    restarted_staging = StagingArea(spark, staging.path)
    assert restarted_staging.pending()
    publish(restarted_staging, WideTable(spark, table.path))
    assert_same_rows(table.read(), make_pot_seconds_df(spark, *EXPECTED_PUBLISHED_ROWS))
    assert restarted_staging.pending() == [] and len(restarted_staging.leftovers()) == 1


def test_recovering_interrupted_rewrite_preserves_later_appends(spark, table):
    with stopping(halfway):
        table.upsert(
            make_pot_seconds_df(spark, STAGED_ROWS[0]), schemas.POT_SECOND_KEYS
        )
    table.append(make_pot_seconds_df(spark, second("2024-02-03", v=9.0)))
    table.recover()
    assert values(table.read().filter("ym = 202402"), "v") == [4.0, 4.0, 7.0, 9.0]


def test_append_does_not_commit_orphaned_task_output(spark, table, tmp_path):
    orphan_dir = (
        tmp_path
        / "table/_temporary/0/task_1_0001_m_000000/plant=AAA/pot=1101/ym=202401"
    )
    orphan_dir.mkdir(parents=True)
    pq.write_table(
        rows.to_arrow_table(schemas.WIDE, LOADED_ROWS[:1]),
        orphan_dir / "part-0.parquet",
    )
    table.append(make_pot_seconds_df(spark, second("2024-05-01")))
    assert table.read().count() == len(LOADED_ROWS) + 1


def test_publish_removes_files_staged_by_current_run(spark, table, staging):
    staging.stage(
        make_pot_seconds_df(spark, *STAGED_ROWS, second("2024-02-01", plant="BBB")),
        "test",
    )
    assert staging.path.names() == ["plant=AAA", "plant=BBB"]
    publish(staging, table)
    assert list_data_files(staging.path) == set()


def test_publish_resolves_external_file_columns_by_name(
    spark, table, staging, tmp_path
):
    def reverse_columns_and_drop_plant(arrow_table):
        return arrow_table.select(arrow_table.column_names[::-1]).drop_columns("plant")

    old_row, new_row = (second("2024-05-01", append_id=n, v=float(n)) for n in (1, 2))
    write_external_staging_file(
        tmp_path, "a.parquet", [new_row, new_row], reverse_columns_and_drop_plant
    )
    write_external_staging_file(tmp_path, "b/part-0.parquet", [old_row | {"i": 300.0}])
    staging.stage(make_pot_seconds_df(spark, second("2024-05-02", v=3.0)), "test")
    publish(staging, table)
    assert values(table.read().filter("ym = 202405"), "v", "i") == [
        (2.0, None),
        (3.0, None),
    ]
    assert staging.pending() == []
    assert list_data_files(staging.path) == {
        "plant=AAA/a.parquet",
        "plant=AAA/b/part-0.parquet",
    }


@pytest.mark.parametrize(
    "damage",
    [
        pytest.param(lambda t: t.drop_columns("v"), id="missing column"),
        pytest.param(
            lambda t: t.append_column("note", pa.array(["x"])), id="extra column"
        ),
        pytest.param(
            lambda t: t.drop_columns("v").append_column("v", [[True]]), id="wrong type"
        ),
    ],
)
def test_publish_rejects_staging_schema_mismatch(table, staging, tmp_path, damage):
    records = [second("2024-05-01", append_id=1)]
    write_external_staging_file(tmp_path, "good.parquet", records)
    write_external_staging_file(tmp_path, "odd.parquet", records, damage)
    files_before = list_data_files(table.path)
    with pytest.raises(StagingSchemaError, match="odd.parquet"):
        publish(staging, table)
    assert list_data_files(table.path) == files_before and len(staging.pending()) == 2


def test_incomplete_staging_write_is_not_published(spark, staging, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(type(staging.path), "remove", lambda path: None)
        staging.stage(make_pot_seconds_df(spark, *STAGED_ROWS), "test")
    assert staging.pending() == [] and len(staging.leftovers()) == 1


def test_upsert_refreshes_cached_table_with_new_rows_and_partitions(spark, tmp_path):
    table = WideTable(spark, tmp_path / "it's here", name="wide_by_name")
    table.append(make_pot_seconds_df(spark, *LOADED_ROWS))
    assert spark.table(table.name).cache().count() == len(LOADED_ROWS)
    new_row = second("2024-09-01", plant="BBB")
    table.upsert(
        make_pot_seconds_df(spark, *STAGED_ROWS, new_row), schemas.POT_SECOND_KEYS
    )
    assert_same_rows(
        spark.table(table.name),
        make_pot_seconds_df(spark, *EXPECTED_PUBLISHED_ROWS, new_row),
    )
    spark.catalog.uncacheTable(table.name)


def test_pot_ranges_scans_only_boundary_months_by_default(spark, table):
    table.append(make_pot_seconds_df(spark, second("2024-09-01", ym=202402)))
    assert values(table.edge_months().filter("pot = 1101"), "ym") == [202401, 202403]
    assert max(values(table.pot_ranges(), "max_ts")) == at("2024-03-01")
    full_scan_table = WideTable(spark, table.path, scan_all_months=True)
    assert max(values(full_scan_table.pot_ranges(), "max_ts")) == at("2024-09-01")


def test_archive_watermark_reflects_appends_from_other_writers(spark, tmp_path):
    reader = ArchiveTable(spark, tmp_path)
    writer = ArchiveTable(spark, tmp_path)
    for day in ("2024-03-01", "2024-03-02"):
        writer.append(frame(spark, schemas.ARCHIVE, [make_archive_row("T", day)]))
        assert get_archive_watermark(reader.read(), "T") == at(day)
    assert get_compression_codecs(tmp_path) == {"UNCOMPRESSED"}


def test_write_folder_appends_unless_replace_is_set(spark, tmp_path):
    samples_df = frame(spark, schemas.SAMPLES, [make_archive_row("T", "2024-03-01")])
    for replace, expected_count in ((False, 1), (False, 2), (True, 1)):
        write_folder(samples_df, tmp_path, replace=replace)
        assert spark.read.parquet(str(tmp_path)).count() == expected_count
    assert pq.read_table(list(tmp_path.glob("_replaced/*/*.parquet"))).num_rows == 2
    assert get_compression_codecs(tmp_path) == {"UNCOMPRESSED"}


def test_write_folder_refuses_to_overwrite_unrelated_data(spark, tmp_path):
    write_folder(make_pot_seconds_df(spark, *LOADED_ROWS), tmp_path / "wide")
    for location in (tmp_path, tmp_path / "wide"):
        with pytest.raises(ValueError, match="plain folder|other columns"):
            write_folder(frame(spark, schemas.SAMPLES, []), location, replace=True)
    assert spark.read.parquet(str(tmp_path / "wide")).count() == len(LOADED_ROWS)


def test_repeated_upsert_skips_write_but_counts_replaced_rows(spark, table):
    table.upsert(make_pot_seconds_df(spark, *STAGED_ROWS), schemas.POT_SECOND_KEYS)
    files_before = list_data_files(table.path)
    changes = table.upsert(
        make_pot_seconds_df(spark, *STAGED_ROWS), schemas.POT_SECOND_KEYS
    )
    assert list_data_files(table.path) == files_before
    assert values(changes.per_key, "rows_replaced") == [1, 1, 1]


def test_upsert_of_identical_row_removes_its_duplicates(spark, table):
    table.upsert(make_pot_seconds_df(spark, LOADED_ROWS[3]), schemas.POT_SECOND_KEYS)
    assert values(table.read().filter("ym = 202402"), "v") == [2.0, 3.0, 4.0]


def test_upsert_by_cell_keeps_duplicates_and_never_overwrites_with_null(spark, table):
    updates_df = make_pot_seconds_df(spark, *STAGED_ROWS, second("2024-02-09"))
    table.upsert(updates_df, schemas.POT_SECOND_KEYS, by_cell=True)
    merged_rows = [
        *(row | {"v": 7.0} for row in LOADED_ROWS[1:3]),
        STAGED_ROWS[1],
        second("2024-02-09"),
    ]
    assert_same_rows(
        table.read(),
        make_pot_seconds_df(spark, LOADED_ROWS[0], *LOADED_ROWS[3:], *merged_rows),
    )
    files_before = list_data_files(table.path)
    table.upsert(updates_df, schemas.POT_SECOND_KEYS, by_cell=True)
    assert list_data_files(table.path) == files_before


def test_load_skips_file_listing_and_partition_discovery_for_unneeded_months(
    spark, tmp_path
):
    table = WideTable(spark, tmp_path, name="listed_sparingly")
    table.append(make_pot_seconds_df(spark, *LOADED_ROWS))
    # Add a deliberately misplaced file so that Spark fails if it lists this partition.
    invalid_dir = tmp_path / "plant=AAA/pot=1101/ym=202402/stray=1"
    invalid_dir.mkdir()
    (invalid_dir / "part-0.parquet").write_text("corrupt")
    with mock.patch.object(
        type(spark.catalog), "recoverPartitions", side_effect=AssertionError
    ):
        assert max(values(table.pot_ranges(), "max_ts")) == at("2024-03-01")
        table.upsert(
            make_pot_seconds_df(spark, *STAGED_ROWS[1:], second("2024-09-01", None)),
            schemas.POT_SECOND_KEYS,
        )
    assert values(spark.table(table.name).filter("ym = 202409"), "pot") == [None]


def test_edge_months_ignores_empty_partitions(table, tmp_path):
    (tmp_path / "table/plant=AAA/pot=1101/ym=202412").mkdir()
    assert values(table.edge_months().filter("pot = 1101"), "ym") == [202401, 202403]


@pytest.mark.parametrize("name", ["rows.parquet", "drop/part-0.parquet"])
def test_publish_picks_up_new_rows_when_file_name_is_reused(
    spark, table, tmp_path, name
):
    for day in (1, 2):
        write_external_staging_file(
            tmp_path, name, [second(f"2024-05-0{day}", append_id=day)]
        )
        staging = StagingArea(spark, tmp_path / "staging")
        assert staging.leftovers() == []
        publish(staging, table)
        assert staging.pending() == [] and len(staging.leftovers()) == 1
    assert table.read().filter("ym = 202405").count() == 2


def test_table_name_resolves_only_to_registered_location(spark, tmp_path):
    table = WideTable(spark, tmp_path / "50% it's", name="found_by_name")
    table.append(make_pot_seconds_df(spark, *LOADED_ROWS))
    resolved_table = WideTable(
        spark, resolve_table_location(spark, "default.found_by_name"), "found_by_name"
    )
    assert_same_rows(resolved_table.read(), table.read())
    WideTable(spark, table.path, "found_by_name")
    with pytest.raises(ValueError, match="lies at"):
        WideTable(spark, tmp_path / "elsewhere", "found_by_name")
    with pytest.raises(ValueError, match="no table"):
        resolve_table_location(spark, "never_made")


def test_high_water_mark_is_monotonic_and_keeps_one_file_per_run(spark, tmp_path):
    folder = StoragePath(spark, tmp_path)
    assert HighWaterMark(folder).read() is None
    for run_values in ([-5, 0, 9], [3, 10, 11]):
        watermark = HighWaterMark(folder)
        for value in run_values:
            watermark.advance(value)
    assert watermark.read() == 11 and folder.names() == ["11", "9"]
