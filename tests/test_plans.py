from datetime import date

import pytest

from potsync import schemas
from potsync.operators import progress
from potsync.plans import backward, forward
from potsync.plans.batches import Batches
from potsync.plans.look_ahead import extend_empty_windows
from potsync.plans.missing_days import plan_missing_day_windows
from tests import rows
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

CUTOFF_TS = at("2024-08-15")


def compute_pot_ranges(spark, *records):
    return progress.pot_ranges(make_pot_seconds_df(spark, *records))


def test_computes_catch_up_start_time_per_pot(spark, catalog):
    pot_ranges_df = compute_pot_ranges(
        spark, second("2024-08-01 23:59:59"), second("2024-08-01 12:00", 1102)
    )
    assert values(
        forward.get_pot_start_times(pot_ranges_df, catalog, CUTOFF_TS),
        "plant",
        "pot",
        "start_time",
    ) == [
        ("AAA", 1101, at("2024-08-02")),
        ("AAA", 1102, at("2024-08-01")),
        ("BBB", 1101, at("2024-01-01")),
    ]


def test_plant_needs_catch_up_when_lag_reaches_one_day(spark, catalog):
    pot_ranges_df = compute_pot_ranges(
        spark, second("2024-08-14 00:00:01", None), second("2024-08-14", plant="BBB")
    )
    assert values(
        forward.get_pot_start_times(pot_ranges_df, catalog, CUTOFF_TS), "plant"
    ) == ["BBB"]
    lagging_df = progress.find_lagging_plants(
        progress.get_plant_ranges(pot_ranges_df), catalog.plants, CUTOFF_TS
    )
    assert values(lagging_df, "plant", "lag_seconds") == [("BBB", 86_400)]


def test_plans_only_complete_periods(spark):
    start_times_df = requests(
        spark, ("2024-08-08", "2024-08-08"), ("2024-08-20", "2024-08-20")
    )
    periods_df = forward.plan_periods(start_times_df, CUTOFF_TS, days_per_period=3)
    assert values(periods_df, "period", "start_time", "end_time") == [
        (1, at("2024-08-08"), at("2024-08-11")),
        (2, at("2024-08-11"), at("2024-08-14")),
    ]


def test_backfill_windows_stop_at_lower_bound(spark, catalog):
    pot_ranges_df = compute_pot_ranges(
        spark, second("2024-01-03 15:00"), second("2023-12-25", 1102)
    )
    windows_df = backward.plan_daily_windows(
        backward.get_backfill_bounds(pot_ranges_df, catalog)
    )
    assert values(
        windows_df.filter("plant = 'AAA'"), "pot", "period", "start_time"
    ) == [
        (1101, 1, at("2024-01-02")),
        (1101, 2, at("2024-01-01")),
    ]
    assert values(windows_df.filter("period = 7"), "plant", "start_time") == [
        ("BBB", at("2024-08-08"))
    ]


def test_only_least_filled_skips_pots_with_longer_history(spark, catalog):
    earliest_records = (
        second("2024-03-31"),
        second("2024-04-01", 1102),
        second("2024-06-01", None),
    )
    bounds_df = backward.get_backfill_bounds(
        compute_pot_ranges(spark, *earliest_records), catalog, only_least_filled=True
    )
    assert values(bounds_df, "plant", "pot") == [("AAA", 1102), ("BBB", 1101)]


def test_extends_empty_windows_by_minimum_whole_days(spark, catalog):
    readings_df = readings(
        spark,
        make_reading(tag("i"), "2024-08-10 06:00", None),
        make_reading(tag("v"), "2024-08-14 12:00"),
    )
    requests_df = requests(
        spark,
        ("2024-08-10", "2024-08-11"),
        ("2024-08-09", "2024-08-10 06:00"),
        ("2024-08-01", "2024-08-02 06:00:01"),
        ("2024-08-11", "2024-08-12"),
        ("2024-08-11", "2024-08-12 06:00"),
        ("2024-08-10", "2024-08-16"),
    )
    extended_df = extend_empty_windows(
        readings_df, catalog, requests_df, CUTOFF_TS
    ).frame
    assert values(extended_df, "request_id", "days_added") == [
        (0, 0),
        (1, 1),
        (2, 8),
        (3, 3),
    ]


def test_missing_day_windows_cover_gaps_between_loaded_days(spark):
    days = ["2024-02-27 23:59:59", "2024-03-02 08:00", "2024-03-03"]
    wide_df = make_pot_seconds_df(
        spark, *(second(day, pot) for day in days for pot in (1101, None))
    )
    windows = values(plan_missing_day_windows(wide_df), "pot", "start_time", "end_time")
    assert windows == [(1101, at("2024-02-28"), at("2024-03-02"))]


@pytest.mark.parametrize(
    ("end", "include_partial", "count", "stop"),
    [
        (24, False, 2, 24),
        (23, False, 1, 17),
        (23, True, 2, 23),
        (16, False, 0, 10),
        (3, True, 0, 3),
    ],
)
def test_includes_partial_batch_only_when_requested(
    spark, end, include_partial, count, stop
):
    batches = Batches(date(2024, 1, 10), date(2024, 1, end), 7, include_partial)
    assert (batches.windows(spark).count(), batches.stop) == (
        count,
        date(2024, 1, stop),
    )


def test_unarchived_tag_gets_default_watermark(spark):
    archive_df = rows.frame(
        spark, schemas.ARCHIVE, [rows.make_archive_row("T", "2024-03-10 02:30", None)]
    )
    assert progress.get_archive_watermark(archive_df, "T") == at("2024-03-10 02:30")
    assert progress.get_archive_watermark(archive_df, "t") == at("2020-09-21")
