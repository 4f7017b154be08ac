import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from potsync.functions import clock, sql_string
from potsync.functions.integers import floor_multiple, order_key
from potsync.functions.intervals import interval_seconds, parse_interval
from potsync.functions.values import clamp, finite_or_null, normalize_status_text
from potsync.schemas import DOUBLE, LONG, TEXT, TIME, build_schema
from tests.rows import at, frame


def evaluate(spark, expression, data_type, inputs):
    df = frame(spark, build_schema(x=data_type), [{"x": value} for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize("length", [1, clock.MINUTE, clock.HOUR, clock.DAY])
def test_floor_to_truncates_timestamps_in_utc(spark, length):
    dst_gap_ts = at("2024-03-10 02:30:07.5")
    dst_overlap_ts = at("2024-11-03 01:59:59.999999")
    timestamps = [
        dst_gap_ts,
        dst_overlap_ts,
        at("1969-12-31 23:59:59.5"),
        datetime.min,
        datetime.max,
    ]
    expected = [
        ts - (ts - datetime.min) % timedelta(seconds=length) for ts in timestamps
    ]
    assert evaluate(spark, clock.floor_to("x", length), TIME, timestamps) == expected


def test_floor_to_grid_aligns_before_and_after_sync_time(spark):
    bucket = clock.floor_to_grid(
        "x", clock.timestamp_literal(at("2024-01-01 00:00:03")), 11
    )
    timestamps = [
        at("2024-01-01 00:00:13.9"),
        at("2024-01-01 00:00:14"),
        at("2024-01-01 00:00:02"),
    ]
    expected = [
        at("2024-01-01 00:00:03"),
        at("2024-01-01 00:00:14"),
        at("2023-12-31 23:59:52"),
    ]
    assert evaluate(spark, bucket, TIME, timestamps) == expected


def test_as_datetime_returns_naive_utc():
    montreal_tz = timezone(timedelta(hours=-4))
    assert clock.as_datetime(datetime(2024, 8, 14, 20, tzinfo=montreal_tz)) == at(
        "2024-08-15"
    )
    assert clock.as_datetime(date(2024, 8, 15)) == at("2024-08-15")


def test_floor_multiple_rounds_toward_negative_infinity(spark):
    assert evaluate(spark, floor_multiple("x", 5), LONG, [7, 5, 0, -1, -5]) == [
        5,
        5,
        0,
        -5,
        -5,
    ]


def test_order_key_preserves_pair_order_at_boundary_values(spark):
    majors = [1 - 10**18, -1, 0, 1, 10**18 - 1]
    minors = [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1]
    pairs = [{"major": major, "minor": minor} for major in majors for minor in minors]
    pair_type = build_schema(major=LONG, minor=LONG)
    keys = evaluate(spark, order_key("x.major", "x.minor"), pair_type, pairs)
    assert keys == sorted(set(keys))


def test_spark_and_python_interval_parsers_agree(spark):
    valid_intervals = {
        "5s": 5,
        "13m": 780,
        "1h": 3_600,
        "007s": 7,
        "999999h": 3_599_996_400,
    }
    invalid_intervals = [
        "0s",
        "",
        "s",
        "5",
        "5 s",
        "5S",
        "5s\n",
        "-5s",
        "1234567s",
        "٥s",
        "1d",
    ]
    actual = evaluate(
        spark, interval_seconds("x"), TEXT, [*valid_intervals, *invalid_intervals, None]
    )
    assert actual == [
        *valid_intervals.values(),
        *(None for _ in invalid_intervals),
        None,
    ]
    assert {text: parse_interval(text) for text in valid_intervals} == valid_intervals
    for text in invalid_intervals:
        with pytest.raises(ValueError, match="not an interval"):
            parse_interval(text)


def test_finite_or_null_and_clamp_sanitize_values(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_or_null("x"), DOUBLE, values) == [
        0.0,
        -1e308,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, clamp(col("x"), 1.0), DOUBLE, [0.5, -7.0, None]) == [
        0.5,
        -1.0,
        0.0,
    ]


def test_normalize_status_text_only_trims_spaces_and_lowercases_ascii(spark):
    texts = ["  I/O Timeout ", "\tÉCHEC", None]
    assert evaluate(spark, normalize_status_text("x"), TEXT, texts) == [
        "i/o timeout",
        "\tÉchec",
        "",
    ]


@pytest.mark.parametrize(
    "text", ["", "AAA/1101", "') OR ('\\", "${env:HOME}\n", "É\U0001f525"]
)
def test_sql_string_round_trips_arbitrary_text(spark, text):
    assert spark.sql(f"SELECT {sql_string(text)}").first()[0] == text
