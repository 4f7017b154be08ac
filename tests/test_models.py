"""Tests for model accuracy on held-out data and for target leakage."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from potsync import schemas
from potsync.defaults import TRAIN_UNTIL
from potsync.models import (
    clusters,
    faults,
    imputation,
    modes,
    queries,
    scorecard,
    surge_warning,
)
from tests import bounds, rows
from tests.compare import assert_same_rows, connect_duckdb
from tests.rows import at, frame, second, make_pot_seconds_df, values

ANODE_COLUMNS = schemas.ANODE_KINDS[:20]


@pytest.fixture(scope="module")
def plants(spark):
    return frame(spark, schemas.PLANTS, [rows.plant()])


def generate_healthy_pot_seconds(start, count):
    """Generate per-second pot records with a slow sine wave across the anodes and slight noise."""
    rng, records = random.Random(start), []
    for n in range(count):
        wave = (
            0.5 * math.sin(math.tau * position / 20 + n / 30) for position in range(20)
        )
        currents = {
            kind: 16 + offset + rng.gauss(0, 0.1)
            for kind, offset in zip(ANODE_COLUMNS, wave)
        }
        sensor_values = {
            "i": sum(currents.values()),
            "v": rng.gauss(4.1, 0.01),
            **currents,
        }
        records.append(second(at(start) + timedelta(seconds=n), **sensor_values))
    return records


def inject_voltage_surges(records):
    """Add a ten-second voltage ramp followed by a spike every 50 seconds."""
    voltage_offsets = [0.0] * 39 + [0.05 * n for n in range(1, 11)] + [20.0]
    return [
        row | {"v": row["v"] + voltage_offsets[n % 50]} for n, row in enumerate(records)
    ]


def evaluate_model_quality(spark, samples_dir, query):
    data_dir = str(samples_dir / "sf0.01")
    with connect_duckdb(data_dir) as conn:
        return bounds.CHECKS[query.__name__](
            query(spark, data_dir).toArrow().to_pandas(), conn
        )


def test_imputation_beats_equal_share_baseline_on_holdout(spark, samples):
    assert evaluate_model_quality(spark, samples, queries.anode_gap_imputation) <= 0.85


def test_surge_warning_ranks_surges_above_normal_seconds_on_holdout(spark, samples):
    assert (
        evaluate_model_quality(spark, samples, queries.high_voltage_early_warning)
        >= 0.75
    )


def test_fault_detection_meets_recall_and_false_positive_targets_on_holdout(
    spark, samples
):
    flag_rates = evaluate_model_quality(spark, samples, queries.anode_fault_scorecard)
    assert (
        flag_rates.pop("sound") <= 0.1
        and len(flag_rates) == 3
        and min(flag_rates.values()) >= 0.5
    )


def test_imputation_ignores_target_anode_value(spark, plants):
    wide_df = make_pot_seconds_df(
        spark, *generate_healthy_pot_seconds("2024-03-01", 60)
    )
    weights = imputation.fit(wide_df, plants)

    def estimate_target_anode(target_value):
        estimates_df = imputation.estimate(
            wide_df.withColumn("iano07", target_value), plants, weights
        )
        return estimates_df.where("anode = 7").drop("measured")

    assert estimate_target_anode(col("iano07")).count() == 60
    for target_value in (1e300, None):
        assert_same_rows(
            estimate_target_anode(lit(target_value).cast("double")),
            estimate_target_anode(col("iano07")),
        )


def test_surge_warning_ignores_future_data(spark):
    all_records = inject_voltage_surges(
        generate_healthy_pot_seconds("2024-05-31 23:55:15", 500)
    )
    cutoff_ts = all_records[395]["ts"]

    def score_until_cutoff(records):
        warnings_df = surge_warning.predict_surges(
            make_pot_seconds_df(spark, *records), TRAIN_UNTIL
        )
        return [
            score for ts, score in values(warnings_df, "ts", "score") if ts <= cutoff_ts
        ]

    past_only_scores = score_until_cutoff(all_records[:396])
    assert past_only_scores == pytest.approx(score_until_cutoff(all_records), abs=1e-6)
    assert past_only_scores[-1] > 0.5 > past_only_scores[-15]


def test_classifies_injected_anode_faults_without_false_positives(spark, plants):
    training_records = [
        row
        for day in range(1, 9)
        for row in generate_healthy_pot_seconds(f"2024-05-0{day}", 30)
    ]
    faulty_records = [
        row
        | {
            "iano03": row["iano03"] * 1.3,
            "iano09": 11.0,
            "iano15": 16.0 + (-1) ** n * 4,
        }
        for n, row in enumerate(generate_healthy_pot_seconds("2024-07-01", 30))
    ]
    spike_records = generate_healthy_pot_seconds("2024-07-02", 30)
    spike_records[10]["iano05"] = 900.0
    scored_df = faults.flag_anodes(
        make_pot_seconds_df(spark, *training_records, *faulty_records, *spike_records),
        plants,
        TRAIN_UNTIL,
    )
    assert scored_df.count() == 2 * len(ANODE_COLUMNS)
    flagged = values(scored_df.where("is_flagged"), "anode", "fault")
    assert flagged == [(3, "slipped"), (9, "badly_set"), (15, "deformed")]


@pytest.mark.parametrize("rare_patterns", [0, 1, 3])
def test_single_outlier_gets_its_own_cluster(spark, plants, rare_patterns):
    uniform_currents = dict.fromkeys(ANODE_COLUMNS, 16.0)
    records = [
        second(at("2024-03-01") + timedelta(seconds=n), **uniform_currents)
        for n in range(6_000)
    ]
    for row, kind in zip(records, ANODE_COLUMNS[:rare_patterns]):
        row[kind] = 16.5
    assignments_pdf = (
        clusters.cluster_profiles(make_pot_seconds_df(spark, *records), plants)
        .toArrow()
        .to_pandas()
    )
    assert sorted(assignments_pdf.cluster_id.value_counts()) == [1] * rare_patterns + [
        6_000 - rare_patterns
    ]
    assert assignments_pdf.distance.max() < 1e-9


def test_pca_is_empty_for_identical_or_too_few_profiles(spark, plants):
    scaled_records = [
        second(
            row["ts"],
            **{kind: (n + 1) * row["v"] for n, kind in enumerate(ANODE_COLUMNS)},
        )
        for row in generate_healthy_pot_seconds("2024-03-01", 40)
    ]
    for records in (scaled_records, generate_healthy_pot_seconds("2024-03-01", 29)):
        assert modes.compute_principal_components(
            make_pot_seconds_df(spark, *records), plants
        ).isEmpty()


def test_unscored_hours_are_returned_with_reason(spark, plants):
    surge_records = [
        row | {"v": 20.0} for row in generate_healthy_pot_seconds("2024-07-02", 9)
    ]
    single_anode_records = [
        second(row["ts"], iano01=16.0)
        for row in generate_healthy_pot_seconds("2024-07-03", 9)
    ]
    wide_df = make_pot_seconds_df(
        spark,
        *generate_healthy_pot_seconds("2024-07-01", 4),
        *surge_records,
        *single_anode_records,
    )
    scored_df = faults.flag_anodes(wide_df, plants, TRAIN_UNTIL)
    reason_counts_df = scored_df.groupBy(
        "unscored_reason", "score", "is_flagged"
    ).count()
    assert sorted(reason_counts_df.collect()) == [
        ("no_neighbours", None, False, 1),
        ("too_few_seconds", None, False, 20),
        ("voltage_surge", None, False, 20),
    ]
    lenient_df = faults.flag_anodes(wide_df, plants, TRAIN_UNTIL, min_seconds=4)
    assert lenient_df.where("score IS NOT NULL").count() == 20


def test_clustering_raises_when_not_converged(spark, plants):
    wide_df = make_pot_seconds_df(
        spark, *generate_healthy_pot_seconds("2024-03-01", 500)
    )
    with pytest.raises(RuntimeError, match="clusters of AAA did not settle"):
        clusters.cluster_profiles(wide_df, plants, tolerance=0, max_passes=1)


def test_scorecard_counts_each_hour_once_and_only_within_consistent_inspections(spark):
    def get_hour_start(offset):
        return at("2024-07-01") + timedelta(hours=offset)

    anode_key = {"plant": "AAA", "pot": 1101, "anode": 1}
    outcomes = [
        (None, "slipped"),
        (None, "deformed"),
        ("no_neighbours", None),
        *[(None, None)] * 2,
    ]
    hours_df = spark.createDataFrame(
        [
            (*anode_key.values(), get_hour_start(n), *outcome)
            for n, outcome in enumerate(outcomes)
        ],
        "plant string, pot int, anode int, hour_start timestamp_ntz,"
        " unscored_reason string, fault string",
    )
    inspection_windows = [
        (0, 4.5, " Slipped"),
        (0, 1, "slipped"),
        (3, 4, "sound"),
        (0, 5, "unsure"),
    ]
    inspections = (
        anode_key
        | {
            "start_ts": get_hour_start(start),
            "end_ts": get_hour_start(end),
            "finding": finding,
        }
        for start, end, finding in inspection_windows
    )
    scorecard_df = scorecard.evaluate_flags(
        hours_df, frame(spark, schemas.INSPECTIONS, inspections)
    )
    assert scorecard_df.collect() == [("slipped", 3, 2, 2, 1)]
