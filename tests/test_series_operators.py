"""Test block-partitioned time series operators against sequential reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from potsync.functions import clock
from potsync.operators.counting import count_distinct
from potsync.operators.moments import compute_pairwise_moments
from potsync.operators.ordering import (
    forward_fill,
    assign_blocks,
    assign_bounded_blocks,
)
from potsync.operators.runs import RunAggregate, find_runs
from potsync.schemas import DOUBLE, INT, LONG, TIME, build_schema
from potsync.session import scoped_settings
from tests.rows import at, frame, values

POINTS_SCHEMA = build_schema(key=INT, ts=TIME, value=INT)


def generate_random_points(seed):
    rng, points = random.Random(seed), []
    for key, length in enumerate([1, 2, 150, 150, 150]):
        ts, value = at("1969-12-31 23:58"), None
        for _ in range(length):
            ts += timedelta(seconds=rng.choice([0.5, 1, 1, 1, 3, 3.000001, 25]))
            value = rng.choice([value] * 4 + [None, 1, 2])
            points.append({"key": key, "ts": ts, "value": value})
    return points


def compute_expected_runs(points, max_gap, min_points):
    runs, start = [], 0
    for end, (point, next_point) in enumerate(
        zip(points, [*points[1:], {"key": None}]), start=1
    ):
        next_ts = next_point["ts"] if next_point["key"] == point["key"] else None
        if next_ts and next_point["value"] == point["value"]:
            if max_gap is None or next_ts - point["ts"] <= timedelta(seconds=max_gap):
                continue
        count = end - start
        if point["value"] is not None and count >= min_points:
            span = points[start]["ts"], point["ts"], next_ts
            runs.append((point["key"], *span, count, count * point["value"]))
        start = end
    return runs


@pytest.mark.parametrize(
    "blocks", [(1, None), (7, None), (3_600, None), (60, 3)], ids=str
)
@pytest.mark.parametrize(
    ("max_gap", "min_points"), [(None, 1), (None, 2), (3, 1), (3, 4)]
)
def test_find_runs_is_independent_of_block_boundaries(
    spark, blocks, max_gap, min_points
):
    block_length, max_block_points = blocks
    points = generate_random_points(block_length)
    runs_df = find_runs(
        frame(spark, POINTS_SCHEMA, points),
        ["key"],
        max_gap=max_gap,
        min_points=min_points,
        totals={"total": RunAggregate(F.sum, "value")},
        block_length=block_length,
        max_block_points=max_block_points,
    )
    expected = compute_expected_runs(points, max_gap, min_points)
    assert expected
    assert (
        values(runs_df, "key", "start_ts", "end_ts", "next_ts", "point_count", "total")
        == expected
    )


@pytest.mark.parametrize("block_length", [1, 7, 3_600])
def test_forward_fill_propagates_values_across_blocks(spark, block_length):
    points = generate_random_points(block_length)
    last_value_by_key = {}
    expected = []
    for point in points:
        last_value_by_key[point["key"]] = point["value"] or last_value_by_key.get(
            point["key"]
        )
        expected.append((point["key"], point["ts"], last_value_by_key[point["key"]]))
    filled_df = forward_fill(
        frame(spark, POINTS_SCHEMA, points), ["key"], ["value"], block_length
    )
    assert values(filled_df, *POINTS_SCHEMA.names) == expected


def test_assign_blocks_copies_overlap_rows_from_adjacent_blocks(spark):
    points = [{"key": n, "ts": at(f"1970-01-01 00:00:{n:02}")} for n in range(30)]
    middle_df = assign_blocks(
        frame(spark, POINTS_SCHEMA, points), 10, before=2, after=1
    ).where("block = 10")
    assert values(middle_df.where("is_copy"), "key") == [8, 9, 20]
    assert values(middle_df.where("NOT is_copy"), "key") == list(range(10, 20))
    with pytest.raises(ValueError, match="overlaps"):
        assign_blocks(points, 10, before=6, after=5)


def test_assign_bounded_blocks_splits_burst_and_preserves_time_order(spark):
    burst_df = spark.range(10**8, 10**8 + 10**6, 10)
    sparse_df = spark.range(1, 10**9, 10**6)
    points_df = burst_df.union(sparse_df).select(
        clock.from_epoch_micros("id").alias("ts")
    )
    blocked_df = assign_bounded_blocks(
        points_df.withColumn("key", lit(1)), ["key"], max_points=2_000
    )
    block_stats = sorted(
        blocked_df.groupBy("block")
        .agg(F.min("ts"), F.max("ts"), F.count("*"))
        .collect()
    )
    _, starts, ends, sizes = zip(*block_stats)
    assert sum(sizes) == 101_000 and max(sizes) < 2_500
    assert all(end < next_start for end, next_start in zip(ends, starts[1:]))


def test_count_distinct_is_exact_across_long_range(spark):
    numbers = [
        *range(-130, 130),
        *range(-5, 70),
        *range(-(2**63), -(2**63) + 70),
        2**63 - 1,
    ]
    df = frame(
        spark, build_schema(key=INT, n=LONG), [{"key": None, "n": n} for n in numbers]
    )
    counts_df = count_distinct(df, ["key"], "n", positive=col("n") > 0, none=lit(False))
    assert tuple(counts_df.first()) == (None, len(numbers), len(set(numbers)), 130, 0)


def test_moments_are_numerically_stable_and_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        1e8 + rng.normal(size=(400, 3)).cumsum(axis=1), columns=list("xyz")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf.loc[pdf.y.notna(), "z"] = 0.1
    records = (
        pdf.astype(object).where(pdf.notna(), None).assign(key=1).to_dict("records")
    )
    df = frame(spark, build_schema(key=INT, x=DOUBLE, y=DOUBLE, z=DOUBLE), records)
    by_pair = {
        (m.a, m.b): m
        for m in compute_pairwise_moments(df, ["key"], list("xyz")).collect()
    }

    complete_pdf = pdf[["x", "y"]].dropna()
    moments = by_pair[0, 1]
    matrix = [
        [moments.moment_a, moments.co_moment],
        [moments.co_moment, moments.moment_b],
    ]
    assert moments.n == len(complete_pdf)
    np.testing.assert_allclose(
        matrix, (complete_pdf - 1e8).cov() * (len(complete_pdf) - 1), rtol=1e-7
    )
    assert (by_pair[1, 2].varies_a, by_pair[1, 2].varies_b, by_pair[0, 2].varies_b) == (
        True,
        False,
        True,
    )


@pytest.mark.parametrize("tasks", [1, 3])
def test_moments_detect_column_that_changes_only_in_last_batch(spark, tasks):
    step_col = when(col("id") < 20, 0.1).otherwise(0.2).alias("step")
    df = spark.range(30, numPartitions=tasks).select(
        lit(1).alias("key"), "id", step_col
    )
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        moments = (
            compute_pairwise_moments(df, ["key"], ["id", "step"]).where("a < b").first()
        )
    assert moments.varies_b and moments.co_moment == pytest.approx(10.0)
