"""Boundary tests for the thresholds of the audits and process reports."""

from datetime import timedelta

import pytest

from potsync import schemas
from potsync.analytics import anodes, rollups, voltage
from potsync.quality import feed, sensors
from tests.rows import (
    at,
    frame,
    plant,
    make_reading,
    readings,
    second,
    make_pot_seconds_df,
    tag,
    values,
)

MONTH_END = at("2024-03-01")


def offset_from_month_end(offset_seconds):
    return MONTH_END + timedelta(seconds=offset_seconds)


def make_voltage_df(spark, voltage_by_offset):
    return make_pot_seconds_df(
        spark,
        *(second(offset_from_month_end(n), v=v) for n, v in voltage_by_offset.items())
    )


def make_series_df(spark, numvals, strvals=None):
    strvals = strvals or [None] * len(numvals)
    pairs = enumerate(zip(numvals, strvals), start=-2)
    return readings(
        spark,
        *(
            make_reading("T", offset_from_month_end(n), x, strval=s)
            for n, (x, s) in pairs
        )
    )


def test_surge_spans_gaps_of_up_to_five_seconds(spark):
    wide_df = make_voltage_df(
        spark, {-33: 1.0, -32: 4.0, -3: 5.0, -2: 30.0, 0: 8.0, 3: 30.0, 9: 9.0}
    )
    actual = values(
        voltage.find_surges(wide_df),
        "start_ts",
        "high_seconds",
        "peak_ts",
        "prior_mean_v",
    )
    assert actual == [
        (offset_from_month_end(-2), 2, offset_from_month_end(-2), 4.5),
        (offset_from_month_end(9), 1, offset_from_month_end(9), 18.25),
    ]


def test_rolling_window_is_time_based_and_crosses_month_boundary(spark):
    noise_df = voltage.compute_rolling_noise(
        make_voltage_df(spark, {-59: 3.0, 0: 4.0, 1: 6.0})
    )
    actual = values(noise_df, "ts", "second_count", "mean_v", "swing_v")
    assert [row[1:] for row in actual] == [(1, 3.0, 0.0), (2, 3.5, 1.0), (2, 5.0, 2.0)]


def test_energy_totals_exclude_incomplete_and_duplicate_seconds(spark):
    complete_rows = [
        second(day, v=4.0, i=900.0)
        for day in ("2024-03-01", "2024-03-01", "2024-03-02")
    ]
    wide_df = make_pot_seconds_df(
        spark,
        *complete_rows,
        second("2024-03-03", v=4.0),
        complete_rows[0] | {"pot": 1102}
    )
    assert values(
        rollups.compute_energy_totals(wide_df), "grain", "pot", "energy_kwh"
    ) == [
        ("plant_month", None, 3.0),
        ("pot_day", 1101, 1.0),
        ("pot_day", 1101, 1.0),
        ("pot_day", 1102, 1.0),
        ("pot_month", 1101, 2.0),
        ("pot_month", 1102, 1.0),
    ]


def test_flags_only_configured_anodes_below_half_of_expected_current(spark):
    currents = {"i": 320.0, "iano01": 8.0, "iano02": -1.0, "iano21": 0.0}
    wide_df = make_pot_seconds_df(
        spark,
        *(second(offset_from_month_end(n), **currents) for n in (-60, 0, 60, 121))
    )
    episodes_df = anodes.find_low_current_episodes(
        wide_df, frame(spark, schemas.PLANTS, [plant()])
    )
    assert values(episodes_df, "anode", "low_seconds", "end_ts") == [
        (2, 3, offset_from_month_end(60))
    ]


def test_status_episode_ends_on_status_change_or_numeric_value(spark):
    readings_df = make_series_df(
        spark, [None, None, None, 1.0, None], ["Bad ", "bad", "BAD", "bad", None]
    )
    actual = values(
        sensors.find_status_episodes(readings_df),
        "status",
        "reading_count",
        "cleared_ts",
    )
    assert actual == [("", 1, None), ("bad", 3, offset_from_month_end(1))]


def test_frozen_run_requires_five_consecutive_equal_readings(spark):
    frozen_df = sensors.find_frozen_runs(
        make_series_df(spark, [0.0] * 5 + [None] + [0.0] * 4 + [1.0] * 4)
    )
    assert values(frozen_df, "numval", "reading_count") == [(0.0, 5)]


@pytest.mark.parametrize(("outliers", "kept"), [(0, 20), (2, 20), (7, 22)])
def test_outlier_clipping_runs_at_most_five_iterations(spark, outliers, kept):
    numvals = [1.0, 2.0] * 10 + [100.0**n for n in range(1, outliers + 1)]
    baseline = sensors.compute_clipped_baselines(make_series_df(spark, numvals)).first()
    assert (baseline.value_count, baseline.kept_count) == (20 + outliers, kept)


def test_null_first_reading_masks_later_values_in_same_second(spark, catalog):
    records = [
        make_reading(tag("v"), offset_from_month_end(n / 10), x)
        for n, x in enumerate([None, 4.0, 6.5])
    ]
    audit_df = feed.audit_second_collisions(
        readings(spark, *records, *records), catalog
    )
    assert values(audit_df, "dropped_readings", "masked_seconds", "max_spread") == [
        (2, 1, 2.5)
    ]
