"""Tests for the audits and rollups on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from potsync import schemas
from potsync.reports import REPORTS
from tests import rows
from tests.rows import SERVER, at, make_reading, second, tag, values

MARCH_DATES = [date(2024, 3, day) for day in range(1, 5)]


@pytest.fixture
def answer(spark, tmp_path):
    """Run a report on the given tables with a one-pot listing, omitting the plant and pot columns."""

    def run_report(report_name, **tables):
        default_tables = {
            "plants": [rows.plant()],
            "tag_listing": rows.listing([("AAA", 1101)]),
        }
        result_df = REPORTS[report_name](
            spark, rows.write_tables(tmp_path, default_tables | tables)
        )
        return values(
            result_df,
            *(column for column in result_df.columns if column not in schemas.POT_KEYS),
        )

    return run_report


def test_batch_tag_audit_reports_issues_per_tag(answer):
    entries = [
        ("GOOD", MARCH_DATES[0], "5s"),
        ("GOOD", MARCH_DATES[0], "5s"),
        ("TWICE", MARCH_DATES[2], "5s"),
        ("TWICE", MARCH_DATES[3], "0s"),
        ("SILENT", None, "1h"),
    ]
    batch_tags = [
        {
            "tag": name,
            "server": SERVER,
            "creationdate": creation_date,
            "sample_interval": interval,
        }
        for name, creation_date, interval in entries
    ]
    readings = [make_reading("GOOD", "2024-03-01"), make_reading("TWICE", "2024-03-02")]
    assert answer("batch_tag_audit", batch_tags=batch_tags, readings=readings) == [
        ("SILENT", "never_read"),
        ("SILENT", "no_creation_date"),
        ("TWICE", "conflicting_entries"),
        ("TWICE", "read_before_creation"),
        ("TWICE", "unreadable_interval"),
    ]


def test_counts_unusable_rows(answer):
    wide_rows = [
        second("2024-03-01", v=4.0, ym=202402),
        *[second("2024-03-01", None)] * 2,
    ]
    wide_rows += [second("2024-03-02"), second("2024-03-01", plant="OLD", i=1.0)]
    actual = answer("unusable_rows_audit", pot_seconds=wide_rows)
    assert actual == [(1, 0, 0, 0, False), (4, 1, 2, 3, True)]


def test_counts_resent_readings(answer):
    duplicate = make_reading("T", "2024-03-01")
    numvals_by_day = {"02": [1.0, 1.0], "03": [1.0, 9.0, 3.5], "04": [None, 2.0]}
    readings = [
        make_reading("T", f"2024-03-{day}", v)
        for day, numvals in numvals_by_day.items()
        for v in numvals
    ]
    actual = answer("resent_readings_audit", readings=[duplicate, duplicate, *readings])
    assert actual == [("T", 202403, 3, 2, 2.5)]


def test_detects_event_time_ahead_of_arrival_time(answer):
    first_arrival = at("2024-03-01")
    last_arrival = at("2024-03-02")
    future_reading = make_reading(
        "FAST", "2024-03-01 00:01:30.5", landed_at=first_arrival
    )
    readings = [
        future_reading,
        future_reading,
        make_reading("FAST", "2024-03-02 00:00:01", landed_at=last_arrival),
    ]
    readings += [
        make_reading("FAST", "2024-03-03"),
        make_reading("LATE", "2024-03-01", landed_at=last_arrival),
    ]
    assert answer("clock_ahead_audit", readings=readings) == [
        ("FAST", 2, 90.5, first_arrival, last_arrival)
    ]


def test_reconciles_wide_table_with_source(answer):
    readings = [make_reading(tag("v"), f"2024-03-01 00:00:0{n}.5") for n in range(6)]
    stored_voltages = [
        (0, 4.0),
        (0, 4.0),
        (1, 4.0),
        (1, 5.0),
        (2, None),
        *((n, 4.0) for n in range(6, 10)),
    ]
    wide_rows = [second(f"2024-03-01 00:00:0{n}", v=v) for n, v in stored_voltages]
    actual = answer("wide_source_reconcile", readings=readings, pot_seconds=wide_rows)
    assert actual == [(MARCH_DATES[0], 1, 2, 3, 4)]


def test_computes_daily_coverage(answer):
    wide_rows = [
        second("2024-03-01", v=4.0),
        second("2024-03-01", i=1.0),
        second("2024-03-04", None),
    ]
    wide_rows += [
        second("2024-03-01 23:59:59", v=4.0, iano07=1.0),
        second("2024-03-03"),
    ]
    assert answer("pot_day_coverage", pot_seconds=wide_rows) == [
        (MARCH_DATES[0], 2, 2 / 86_400, 2, 1, 1),
        (MARCH_DATES[1], 0, 0, 0, 0, 0),
        (MARCH_DATES[2], 1, 1 / 86_400, 0, 0, 0),
    ]


def test_compares_anode_current_sum_with_line_current(answer):
    anode_currents = dict.fromkeys(schemas.ANODE_KINDS[:20], 10.0)
    row_overrides = [
        {"i": 200.0},
        {"i": 160.0},
        {"i": 0.0},
        {"i": 200.0, "iano20": None},
    ]
    wide_rows = [
        second(f"2024-03-01 00:00:0{n}", **anode_currents | overrides)
        for n, overrides in enumerate(row_overrides)
    ]
    assert answer("anode_sum_check", pot_seconds=wide_rows) == [
        (MARCH_DATES[0], 4, 2, 1, 1.125)
    ]


def test_rollups_weight_each_second_equally(answer):
    voltages = [
        ("00:00:00", 1.0),
        ("00:00:00", 2.0),
        ("00:00:59", 4.0),
        ("00:01:00", 9.0),
    ]
    wide_rows = [
        second(f"2024-03-01 {time}", v=v) for time, v in [*voltages, ("01:00:00", 1.0)]
    ]
    assert answer("wide_time_rollups", pot_seconds=wide_rows) == [
        ("day", "v", at("2024-03-01"), 4, 1, 9, 4),
        ("hour", "v", at("2024-03-01"), 3, 2, 9, 5),
        ("hour", "v", at("2024-03-01 01:00"), 1, 1, 1, 1),
        ("minute", "v", at("2024-03-01"), 2, 2, 4, 3),
        ("minute", "v", at("2024-03-01 00:01"), 1, 9, 9, 9),
        ("minute", "v", at("2024-03-01 01:00"), 1, 1, 1, 1),
    ]
