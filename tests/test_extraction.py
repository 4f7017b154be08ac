import math
from datetime import date

import pytest

from potsync import schemas
from potsync.operators import sampling
from potsync.operators.exports import parse_export_lines
from potsync.operators.extract import PotWindows, get_values_as_of
from potsync.quality.table import find_gaps
from tests.compare import assert_same_rows
from tests.rows import (
    SERVER,
    at,
    frame,
    make_reading,
    readings,
    requests,
    second,
    make_pot_seconds_df,
    tag,
    values,
)

VOLTAGE_TAG = tag("v")


def test_window_includes_start_and_excludes_end(spark, catalog):
    timestamps = [
        "2024-02-29 23:59:59.9999",
        "2024-03-01",
        "2024-03-02 05:59:59.9",
        "2024-03-02 06:00",
    ]
    readings_df = readings(
        spark,
        *(make_reading(VOLTAGE_TAG, ts, float(n)) for n, ts in enumerate(timestamps)),
        make_reading(tag("v", plant="BBB"), "2024-03-01"),
    )
    windows = PotWindows(requests(spark, ("2024-03-01", "2024-03-02 06:00")))
    assert values(windows.extract(readings_df, catalog), "numval") == [1.0, 2.0]


def test_windows_of_any_length_extract_each_reading_once(spark, catalog):
    days = [
        date(2024, month, day).isoformat()
        for month in range(1, 13)
        for day in (1, 5, 28)
    ]
    time_ranges = [
        ("0001-01-01", "9999-12-31"),
        ("2024-01-01 12:00", "2024-03-05 12:00"),
    ]
    extracted_df = PotWindows(
        requests(spark, *time_ranges, time_ranges[0][::-1])
    ).extract(
        readings(spark, *(make_reading(VOLTAGE_TAG, day) for day in days)), catalog
    )
    assert values(
        extracted_df.groupBy("request_id").count(), "request_id", "count"
    ) == [(0, 36), (1, 7)]


def test_as_of_lookup_returns_latest_value_regardless_of_age(spark, catalog):
    readings_df = readings(
        spark,
        make_reading(VOLTAGE_TAG, "2020-01-01", 1.0),
        make_reading(VOLTAGE_TAG, "2024-05-01", None),
        make_reading(VOLTAGE_TAG, "2024-05-01", 2.0),
    )
    start_times = ["2019-01-01", "2024-03-01", "2024-04-01", "2024-05-01"]
    requests_df = requests(spark, *((start, start) for start in start_times))
    as_of_df = get_values_as_of(
        readings_df, catalog, requests_df.withColumnRenamed("start_time", "moment")
    )
    assert values(
        as_of_df.filter("kind = 'v'"), "request_id", "reading_ts", "numval"
    ) == [
        (0, None, None),
        (1, at("2020-01-01"), 1.0),
        (2, at("2020-01-01"), 1.0),
        (3, at("2024-05-01"), None),
    ]


def test_adjacent_sampled_extracts_match_single_extract(spark):
    readings_df = readings(
        spark, *(make_reading("T", f"2024-01-01 00:00:{n:02}.5") for n in range(60))
    )
    batch_tag = {"tag": "T", "server": SERVER, "sample_interval": "11s"}
    batch_tags_df = frame(spark, schemas.BATCH_TAGS, [batch_tag])
    start, split, end = (at(f"2024-01-01 00:00:{n}") for n in ("00", "25", "55"))

    def extract(*time_range):
        return sampling.sample_on_aligned_grid(
            readings_df, batch_tags_df, *time_range, sync_time=start
        )

    assert [ts.second for ts in values(extract(start, end), "ts")] == [
        0,
        11,
        22,
        33,
        44,
    ]
    assert_same_rows(
        extract(start, split).union(extract(split, end)), extract(start, end)
    )


def test_interpolation_does_not_span_outages_or_invalid_values(spark):
    points = [
        ("09:58", 0.0),
        ("10:06", 8.0),
        ("11:15", 1.0),
        ("11:22", math.nan),
        ("11:26", 1.0),
    ]
    readings_df = readings(
        spark,
        *(make_reading("T", f"2024-01-01 00:{ts}", value) for ts, value in points),
    )
    interpolated_rows = values(sampling.interpolate(readings_df), "grid_ts", "val")
    actual = [(f"{ts:%M:%S}", val) for ts, val in interpolated_rows]
    assert actual == [("10:00", 2.0), ("10:05", 7.0), ("11:15", 1.0)]


def test_time_weighted_intervals_split_at_hour_boundary_and_end_at_null(spark):
    points = [
        ("00:58:00", 2.0),
        ("01:01:00", 8.0),
        ("01:01:30", None),
        ("01:57:00", 1.0),
    ]
    readings_df = readings(
        spark, *(make_reading("T", f"2024-01-01 {ts}", value) for ts, value in points)
    )
    hourly_df = sampling.compute_time_weighted_means(readings_df)
    means = values(hourly_df, "hour_start", "covered_seconds", "mean_val")
    assert [row[1:] for row in means] == [(120, 2.0), (270, 2.0), (120, 1.0)]


def test_recoverable_seconds_count_only_readings_within_gap(spark, catalog):
    wide_df = make_pot_seconds_df(
        spark, *(second(f"2024-01-01 00:{ts}") for ts in ("00:10", "01:10", "02:11"))
    )
    timestamps = ["00:30", "01:10.9", "01:11", "01:11.5", "02:10.9", "02:11", "05:00"]
    readings_df = readings(
        spark, *(make_reading(VOLTAGE_TAG, f"2024-01-01 00:{ts}") for ts in timestamps)
    )
    gaps_df = find_gaps(wide_df, readings_df, catalog)
    actual = values(gaps_df, "gap_start", "missing_seconds", "recoverable_seconds")
    assert actual == [(at("2024-01-01 00:01:11"), 60, 2)]


# Synthetic export lines; all but the first are deliberately malformed.
@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("T\t2024-03-10T02:30:00.25Z\t\t", None),
        ("T\t2024-03-10 02:30:00\t1", "field_count"),
        ("\tnever\tx\t", "tag"),
        ("T\t2023-02-29 00:00:00\tx\t", "ts"),
        ("T\t2024-03-10 02:30:00\t1e999\t", "numval"),
    ],
)
def test_export_line_reject_reason_is_first_failed_check(spark, line, reason):
    parsed_df = parse_export_lines(frame(spark, schemas.EXPORT_LINES, [{"line": line}]))
    expected = (
        (reason, line, None) if reason else (None, None, at("2024-03-10 02:30:00.25"))
    )
    assert values(parsed_df, "reject_reason", "raw_line", "ts") == [expected]
