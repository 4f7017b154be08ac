"""Test operators that process skewed blocks separately, using synthetic edge-case rows."""

import math
from datetime import timedelta

import pytest

from potsync.operators import ordering, sampling
from potsync.operators.sizing import BROADCAST_LIMIT_SETTING, split_skewed_groups
from potsync.quality import feed, sensors
from potsync.schemas import INT, build_schema
from potsync.session import scoped_settings
from tests import rows
from tests.compare import get_physical_plan
from tests.rows import at, frame, make_reading, readings, tag, values


@pytest.fixture(params=[1_000, 4, 0], ids=["calm", "mixed", "crowded"])
def any_crowding(request, monkeypatch):
    """Run a test with none, some and all of its blocks treated as skewed."""
    monkeypatch.setattr(ordering, "MAX_BLOCK_POINTS", request.param)


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_split_skewed_groups_preserves_rows_and_respects_broadcast_limit(
    spark, limit, join
):
    df = frame(
        spark,
        build_schema(key=INT),
        [{"key": key} for key in [None, 1] * 3 + [2, 2, 3]],
    )
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
        split = split_skewed_groups(df, ["key"], max_rows=2)
    assert values(split.calm, "key") == [2, 2, 3]
    assert values(split.crowded, "key") == [None, None, None, 1, 1, 1]
    assert join in get_physical_plan(split.calm)


def test_get_first_per_second_handles_edge_cases(spark, any_crowding):
    start_ts, mid_ts, end_ts = (
        at(f"2024-03-01 00:00:{seconds}") for seconds in ("00", "00.5", "01")
    )
    pre_epoch_ts = at("1969-12-31 23:59:59.5")
    records = [
        make_reading("LATE", mid_ts, 1.0, seq=1),
        make_reading("LATE", start_ts, 3.0, seq=3),
        make_reading("LATE", start_ts, None, seq=2),
        make_reading("LATE", end_ts, -0.0, seq=4),
        make_reading("NAN", pre_epoch_ts, math.nan, seq=5),
        make_reading("NO_SEQ", start_ts, 1.0, seq=None),
        make_reading("NO_SEQ", mid_ts, 2.0, seq=6),
        make_reading("NO_TIME", None, 1.0, seq=7),
        make_reading("NO_TIME", None, 1.0, seq=8),
        make_reading("SAME_SEQ", start_ts, 1.0, seq=9),
        make_reading("SAME_SEQ", mid_ts, 2.0, seq=9),
        make_reading("SAME_SEQ", mid_ts, 3.0, seq=9),
        make_reading(None, mid_ts, 1.0, seq=10),
    ]
    expected = [
        (None, start_ts, 202403, mid_ts, 1.0, 1),
        ("LATE", start_ts, 202403, start_ts, None, 3),
        ("LATE", end_ts, 202403, end_ts, 0.0, 1),
        ("NAN", pre_epoch_ts.replace(microsecond=0), 196912, pre_epoch_ts, math.nan, 1),
        ("NO_SEQ", start_ts, 202403, start_ts, 2.0, 2),
        ("NO_TIME", None, None, None, None, 2),
        ("SAME_SEQ", start_ts, 202403, start_ts, 1.0, 3),
    ]
    downsampled_df = sampling.get_first_per_second(readings(spark, *records, *records))
    # Compare reprs so that NaN equals NaN and 0.0 differs from -0.0.
    assert repr(values(downsampled_df, *downsampled_df.columns)) == repr(expected)


def test_get_first_per_second_handles_empty_input(spark):
    assert sampling.get_first_per_second(readings(spark)).collect() == []


def test_collision_audit_handles_edge_cases(spark, any_crowding):
    main_tag = tag("iano01")
    spare_tag = tag("iano01") + ".SPARE"
    records = [
        make_reading(spare_tag, "2024-03-01 00:00:00", 1.0),
        make_reading(main_tag, "2024-03-01 00:00:00.5", None),
        make_reading(main_tag, "2024-03-01 00:00:00.7", 3.5),
        make_reading(main_tag, "2024-03-01 00:00:01", None),
        make_reading(spare_tag, "2024-03-02", 9.0),
        make_reading(tag("i"), "1969-12-31 23:59:59.2", math.nan),
        make_reading(tag("i"), "1969-12-31 23:59:59.2", math.inf),
        *(make_reading(tag("v"), f"2024-03-0{day}", 4.0, seq=-1) for day in (1, 2)),
        *(make_reading(tag("v"), "2024-03-02", volts) for volts in (4.25, 4.5)),
        make_reading("UNLISTED", None),
        make_reading(None, "2024-03-01"),
    ]
    catalog = rows.catalog(spark, [("AAA", 1101)], spare_tag)
    audit_df = feed.audit_second_collisions(
        readings(spark, *records, *records), catalog
    )
    assert values(audit_df, *audit_df.columns[2:]) == [
        ("i", 1, 1, 1, 0, None),
        ("iano01", 3, 1, 2, 1, 2.5),
        ("v", 2, 1, 1, 0, 0.5),
    ]


@pytest.mark.parametrize("missing", ["seq", "ts"])
def test_collision_audit_fails_on_null_seq_or_ts(spark, catalog, any_crowding, missing):
    readings_df = readings(
        spark, make_reading(tag("v"), "2024-03-01") | {missing: None}
    )
    with pytest.raises(Exception, match="no seq or no ts"):
        feed.audit_second_collisions(readings_df, catalog).collect()


def test_collision_audit_handles_empty_input(spark, catalog):
    assert feed.audit_second_collisions(readings(spark), catalog).collect() == []


def test_find_frozen_runs_handles_edge_cases(spark, any_crowding):
    # Two timestamps fall before a block boundary and three fall in the next block.
    timestamps = [at("1969-12-31 23:59:58") + timedelta(seconds=n) for n in range(5)]
    values_by_tag = {
        None: [1.0] * 5,
        "BROKEN": [1.0, 1.0, None, 1.0, 1.0],
        "INFINITE": [math.inf] * 5,
        "NAN": [math.nan] * 5,
        "NO_SEQ": [1.0] * 4,
        "RESENT": [2.0] * 5,
        "ZERO": [0.0, -0.0, 0.0, -0.0, 0.0],
    }
    records = [
        make_reading(name, *point)
        for name in values_by_tag
        for point in zip(timestamps, values_by_tag[name])
    ]
    records += [
        make_reading("BROKEN", timestamps[2], 1.0),
        make_reading("NO_SEQ", timestamps[4], 1.0, seq=None),
        make_reading("RESENT", timestamps[2], 9.0),
        make_reading("RESENT", timestamps[3], 9.0, seq=None),
        make_reading("RESENT", None, 2.0),
        *(make_reading("SAME_SEQ", ts, 3.0, seq=-1) for ts in timestamps),
    ]
    runs_df = sensors.find_frozen_runs(readings(spark, *reversed(records), *records))
    frozen_values = {None: 1.0, "RESENT": 2.0, "SAME_SEQ": 3.0, "ZERO": 0.0}
    expected = [
        (name, timestamps[0], timestamps[4], value, 5)
        for name, value in frozen_values.items()
    ]
    assert values(runs_df, *runs_df.columns) == expected


def test_find_frozen_runs_handles_empty_input(spark):
    assert sensors.find_frozen_runs(readings(spark)).collect() == []
