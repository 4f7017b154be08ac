import math

import pytest
from pyspark.sql.functions import col, lit

from potsync import schemas
from potsync.operators import reshape
from tests import rows
from tests.compare import assert_same_rows
from tests.rows import (
    make_archive_row,
    at,
    make_reading,
    readings,
    second,
    make_pot_seconds_df,
    tag,
    values,
)

VOLTAGE_TAG = tag("v")


@pytest.mark.parametrize(
    ("delivered", "kept"),
    [
        pytest.param([(".9", 1, 2.0), (".2", 2, 1.0)], 1.0, id="earliest time"),
        pytest.param([(".1", 2, None), (".7", 1, 5.0)], None, id="null stays null"),
        pytest.param(
            [(".5", 2**62 + 1, 2.0), (".5", 2**62, 1.0)], 1.0, id="first landed"
        ),
        pytest.param(
            [(".000001", -(2**63), 2.0), (".0", 2**63 - 1, 1.0)], 1.0, id="time first"
        ),
        pytest.param([(".5", 7, 3.0)] * 3, 3.0, id="exact repeats"),
    ],
)
def test_keeps_first_reading_per_second(spark, catalog, delivered, kept):
    records = (
        make_reading(VOLTAGE_TAG, f"2024-03-31 23:59:59{fraction}", value, seq=seq)
        for fraction, seq, value in delivered
    )
    wide_df = reshape.to_wide_seconds(catalog.label(readings(spark, *records)))
    assert_same_rows(
        wide_df, make_pot_seconds_df(spark, second("2024-03-31 23:59:59", v=kept))
    )


def test_prefers_lowest_tag_name_with_a_reading_when_tags_share_kind(spark):
    secondary_tag = VOLTAGE_TAG.replace("_VCUVE", "_ZVCUVE")
    readings_df = readings(
        spark,
        make_reading(secondary_tag, "2024-03-01 00:00:00.1", 1.0),
        make_reading(VOLTAGE_TAG, "2024-03-01 00:00:00.9", 2.0),
        make_reading(secondary_tag, "2024-03-01 00:00:01", 3.0),
    )
    wide_df = reshape.to_wide_seconds(
        rows.catalog(spark, [("AAA", 1101)], secondary_tag).label(readings_df)
    )
    assert values(wide_df, "v") == [2.0, 3.0]


def test_empty_input_produces_full_wide_schema(spark, catalog):
    wide_df = reshape.to_wide_seconds(catalog.label(readings(spark)))
    assert wide_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.WIDE
    ]


def test_wide_to_long_round_trip_preserves_rows(spark, catalog):
    sensor_values = {kind: float(n) for n, kind in enumerate(rows.get_tag_kinds())}
    wide_df = make_pot_seconds_df(
        spark, second("2024-03-01", **sensor_values), second("2024-04-01", 1102, i=0.0)
    )
    long_df = reshape.to_long(wide_df).join(catalog.tags(), ["plant", "pot", "kind"])
    readings_df = long_df.select(
        "tag", "ts", col("val").alias("numval"), lit(1).alias("seq")
    )
    assert_same_rows(reshape.to_wide_seconds(catalog.label(readings_df)), wide_df)


def test_archive_timestamp_ties_resolve_to_minimum_value(spark, catalog):
    tied_records = [
        make_archive_row(VOLTAGE_TAG, "2024-03-01 00:04:10", value)
        for value in (None, math.nan, 5.0, 7.0)
    ]
    archive_df = rows.frame(
        spark,
        schemas.ARCHIVE,
        [*tied_records, make_archive_row(VOLTAGE_TAG, "2024-03-01 00:04:11", 1.0)],
    )
    wide_df = reshape.to_wide_buckets(catalog.label(archive_df), bucket_length=300)
    assert values(wide_df, "ts", "v") == [(at("2024-03-01"), 5.0)]


def test_deduplication_keeps_most_complete_row_intact(spark):
    versions = [{"v": 1.0}, {"i": math.nan, "v": 2.0}, {"i": 300.0, "v": 3.0}, {}]
    wide_df = make_pot_seconds_df(
        spark, *(second("2024-03-01", None, **version) for version in versions)
    )
    assert values(reshape.keep_most_complete_rows(wide_df), "pot", "i", "v") == [
        (None, 300.0, 3.0)
    ]


def test_forward_fills_across_months_but_not_across_pots(spark):
    wide_df = make_pot_seconds_df(
        spark,
        second("2024-01-05", v=4.0),
        second("2024-02-05", v=math.inf, i=300.0),
        second("2024-06-05"),
        second("2024-07-05", 1102),
    )
    filled = [
        row[1:]
        for row in values(
            reshape.forward_fill_wide(wide_df), "ts", "v", "i", "filled_count"
        )
    ]
    assert filled == [(4.0, None, 0), (4.0, 300.0, 1), (4.0, 300.0, 2), (None, None, 0)]
