"""Tests for the query plan properties required to run at scale."""

import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    lit,
    rand,
    repeat,
    sha2,
    when,
)

from potsync import schemas
from potsync.functions import clock
from potsync.operators import reshape, sampling
from potsync.operators.extract import PotWindows
from potsync.operators.sizing import (
    BROADCAST_LIMIT_SETTING,
    TASK_BYTES_SETTING,
    checkpoint_with_metrics,
)
from potsync.quality.feed import audit_resent_readings, audit_second_collisions
from potsync.quality.sensors import find_frozen_runs
from potsync.reports import REPORTS
from potsync.session import (
    checkpoint,
    scoped_settings,
    create_scratch_dir,
    get_shared_dir,
)
from potsync.sinks import partitioned
from potsync.sinks.archive_table import ArchiveTable
from potsync.sinks.wide_table import WideTable
from potsync.sources.tables import (
    read_catalog,
    read_readings,
    read_table,
    table_location,
)
from potsync.streaming.archive import reading_table
from tests import rows
from tests.compare import assert_matches_sql, list_data_files, get_physical_plan
from tests.rows import at, requests, second, make_pot_seconds_df, tag


def collect_plan_metric(df, node_name, metric_name):
    """Execute the DataFrame and return the given metric for each plan node named `node_name`."""
    with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().strip() == node_name:
            metric_values.append(node.metrics().apply(metric_name).value())
        stack += [node.children().apply(n) for n in range(node.children().size())]
    return metric_values


def make_skewed_readings_df(spark, epoch_micros):
    """Build a burst of 200,000 readings for one tag at `epoch_micros`, in four partitions."""
    return spark.range(200_000, numPartitions=4).select(
        col("id").alias("seq"),
        when(col("id") >= 0, tag("v")).alias("tag"),
        clock.from_epoch_micros(epoch_micros).alias("ts"),
        col("id").cast("double").alias("numval"),
    )


def make_regular_readings_df(spark, row_count):
    """Build one reading per second for one tag, starting on 1970-01-02, in two partitions.

    Each value repeats for 100 consecutive readings.
    """
    return spark.range(row_count, numPartitions=2).select(
        (col("id") + 10**6).alias("seq"),
        when(col("id") >= 0, tag("v")).alias("tag"),
        clock.from_epoch_seconds(col("id") + clock.DAY).alias("ts"),
        floor(col("id") / 100).cast("double").alias("numval"),
    )


def test_pivot_shuffles_one_row_per_task_for_skewed_second(spark, catalog):
    wide_df = reshape.to_wide_seconds(
        catalog.label(make_skewed_readings_df(spark, col("id")))
    )
    assert collect_plan_metric(wide_df, "Exchange", "shuffleRecordsWritten") == [4]


def test_interpolation_shuffles_one_row_per_step_and_task(spark):
    grid_df = sampling.interpolate(make_skewed_readings_df(spark, col("id")))
    assert max(collect_plan_metric(grid_df, "Exchange", "shuffleRecordsWritten")) == 4


def test_time_weighted_mean_deduplicates_before_window_functions(spark):
    means_df = sampling.compute_time_weighted_means(
        make_skewed_readings_df(spark, col("id") % 2)
    )
    assert max(collect_plan_metric(means_df, "Exchange", "shuffleRecordsWritten")) == 8


def test_time_weighted_mean_is_exact_when_burst_spans_partitions(spark):
    (hourly_row,) = sampling.compute_time_weighted_means(
        make_skewed_readings_df(spark, col("id") * 5)
    ).collect()
    durations_micros = [5] * 199_999 + [300 * clock.MICROS_PER_SECOND]
    assert hourly_row.covered_seconds == sum(durations_micros) / clock.MICROS_PER_SECOND
    assert hourly_row.mean_val == sum(
        value * micros for value, micros in enumerate(durations_micros)
    ) / sum(durations_micros)


def test_wide_row_deduplication_shuffles_one_row_per_task(spark):
    duplicates_df = make_skewed_readings_df(spark, col("id") % 1).withColumnsRenamed(
        {"numval": "v", "tag": "plant"}
    )
    deduplicated_df = reshape.keep_most_complete_rows(duplicates_df.to(schemas.WIDE))
    assert collect_plan_metric(
        deduplicated_df, "Exchange", "shuffleRecordsWritten"
    ) == [4]


def test_downsampling_shuffles_each_reading_once(spark):
    downsampled_df = sampling.get_first_per_second(
        make_regular_readings_df(spark, 20_000)
    )
    assert collect_plan_metric(downsampled_df, "Exchange", "shuffleRecordsWritten") == [
        20_000
    ]


def test_downsampling_partition_count_scales_with_input_size(spark):
    def count_shuffle_partitions(row_count):
        with scoped_settings(spark, {TASK_BYTES_SETTING: "400000"}):
            downsampled_df = sampling.get_first_per_second(
                make_regular_readings_df(spark, row_count)
            )
        return max(
            collect_plan_metric(
                downsampled_df.where("reading_count > 1"), "Exchange", "numPartitions"
            )
        )

    rows_to_saturate_cores = 10_000 * spark.sparkContext.defaultParallelism
    assert count_shuffle_partitions(
        4 * rows_to_saturate_cores
    ) > 3 * count_shuffle_partitions(rows_to_saturate_cores)


def test_downsampling_does_not_sort_skewed_second(spark):
    burst_df = make_skewed_readings_df(spark, 199_999 - col("id"))
    downsampled_df = sampling.get_first_per_second(
        make_regular_readings_df(spark, 1_000).union(burst_df).union(burst_df)
    )
    # The burst is partitioned by reading, so the per-second shuffle gets only one row per task.
    assert sorted(
        collect_plan_metric(downsampled_df, "Exchange", "shuffleRecordsWritten")
    ) == [4, 1_000, 400_000]
    actual = rows.values(downsampled_df, "ts", "numval", "reading_count")
    assert len(actual) == 1_001 and actual[0] == (at("1970-01-01"), 199_999, 200_000)


def test_collision_audit_does_not_aggregate_or_sort_in_scan_stages(spark, catalog):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(
            audit_second_collisions(make_regular_readings_df(spark, 1_000), catalog)
        )
    # The plan is printed from the top down, so a scan's stage begins at the last shuffle before it.
    *fragments_above_scans, _ = plan.split("Range (")
    scan_stages = [
        fragment.rpartition("Exchange hashpartitioning")[2]
        for fragment in fragments_above_scans
    ]
    assert scan_stages and not any(
        re.search("Aggregate|Sort", stage) for stage in scan_stages
    )


def test_collision_audit_does_not_sort_skewed_second(spark, catalog):
    audit_df = audit_second_collisions(
        make_regular_readings_df(spark, 1_000).union(
            make_skewed_readings_df(spark, col("id"))
        ),
        catalog,
    )
    assert {4, 1_000} <= set(
        collect_plan_metric(audit_df, "Exchange", "shuffleRecordsWritten")
    )
    assert audit_df.collect() == [("AAA", 1101, "v", 1_001, 1, 199_999, 0, 199_999)]


def test_collision_audit_deduplicates_skewed_readings_before_shuffle(spark, catalog):
    duplicates_df = make_skewed_readings_df(spark, col("id") % 1).withColumns(
        {"seq": lit(0), "numval": lit(4.0)}
    )
    audit_df = audit_second_collisions(
        make_regular_readings_df(spark, 1_000).union(duplicates_df), catalog
    )
    assert (
        max(collect_plan_metric(audit_df, "Exchange", "shuffleRecordsWritten")) < 1_100
    )
    assert audit_df.collect() == [("AAA", 1101, "v", 1_001, 0, 0, 0, 0)]


def test_find_frozen_runs_shuffles_each_reading_once(spark):
    runs_df = find_frozen_runs(make_regular_readings_df(spark, 18_000))
    assert sorted(
        collect_plan_metric(runs_df, "Exchange", "shuffleRecordsWritten")
    ) == [180, 18_000]
    assert rows.values(runs_df, "reading_count") == [100] * 180


def test_find_frozen_runs_deduplicates_skewed_readings_before_sort(spark):
    runs_df = find_frozen_runs(
        make_regular_readings_df(spark, 1_000).union(
            make_skewed_readings_df(spark, col("id") % 1)
        )
    )
    assert (
        max(collect_plan_metric(runs_df, "Exchange", "shuffleRecordsWritten")) == 1_001
    )


def test_find_frozen_runs_merges_partitioned_burst_into_one_run(spark):
    runs_df = find_frozen_runs(
        make_skewed_readings_df(spark, col("id") * 25).withColumn("numval", lit(4.0))
    )
    assert (
        4 <= min(collect_plan_metric(runs_df, "Exchange", "shuffleRecordsWritten")) < 10
    )
    assert rows.values(runs_df, "start_ts", "reading_count") == [
        (at("1970-01-01"), 200_000)
    ]


def test_resent_readings_audit_memory_per_task_does_not_grow_with_input_size(spark):
    rows_per_task = 20_000
    bytes_per_row = 4 * 8 + len(tag("v"))

    def measure_memory_per_task(row_count):
        resent_df = spark.range(row_count, numPartitions=2).select(
            col("id").alias("seq"),
            when(col("id") >= 0, tag("v")).alias("tag"),
            clock.from_epoch_micros(col("id") % (row_count // 2)).alias("ts"),
            col("id").cast("double").alias("numval"),
        )
        with scoped_settings(
            spark, {TASK_BYTES_SETTING: str(rows_per_task * bytes_per_row)}
        ):
            partition_counts = collect_plan_metric(
                audit_resent_readings(resent_df), "Exchange", "numPartitions"
            )
            audit_df = audit_resent_readings(resent_df)
        peak_memory = collect_plan_metric(audit_df, "HashAggregate", "peakMemory")
        assert audit_df.collect() == [
            (tag("v"), 197001, row_count // 2, row_count // 2, row_count // 2)
        ]
        return max(peak_memory) / max(partition_counts)

    rows_to_saturate_cores = rows_per_task * spark.sparkContext.defaultParallelism
    assert measure_memory_per_task(
        5 * rows_to_saturate_cores
    ) < 1.1 * measure_memory_per_task(rows_to_saturate_cores)


def test_partition_above_target_size_is_written_by_multiple_tasks(spark, tmp_path):
    samples_df = make_skewed_readings_df(spark, 200_000 - col("id")).withColumns(
        clock.date_parts("ts")
    )
    ArchiveTable(spark, tmp_path / "whole").append(samples_df)
    small_partition_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB"
    }
    with mock.patch.dict(partitioned._WRITE_SETTINGS, small_partition_settings):
        ArchiveTable(spark, tmp_path / "split").append(samples_df)
    assert [len(list_data_files(tmp_path / name)) for name in ("whole", "split")] == [
        1,
        4,
    ]
    for file in list_data_files(tmp_path):
        assert (
            pq.ParquetFile(tmp_path / file)
            .read()["ts"]
            .to_pandas()
            .is_monotonic_increasing
        )


def test_large_daily_readings_partition_is_sorted_by_multiple_tasks(spark, tmp_path):
    # Synthetic incompressible strings, 100 MB in total.
    payload = concat(*(sha2(concat("seq", lit(f"/{n}")), 512) for n in range(4)))
    readings_df = make_skewed_readings_df(spark, col("id")).withColumns(
        {"strval": payload, **clock.date_parts("ts")}
    )
    table = reading_table(spark, tmp_path)
    table.append(readings_df)
    assert len(list_data_files(tmp_path)) == 2 and table.read().count() == 200_000


def test_large_monthly_wide_partition_is_written_as_one_file(spark, tmp_path):
    sensor_columns = {kind: rand(seed=100 * n) for n, kind in enumerate(schemas.KINDS)}
    partition_columns = {
        "plant": lit("AAA"),
        "pot": lit(1101),
        "ym": clock.month_key("ts"),
    }
    timestamps_df = spark.range(400_000, numPartitions=4).select(
        clock.from_epoch_seconds("id").alias("ts")
    )
    WideTable(spark, tmp_path).append(
        timestamps_df.withColumns(sensor_columns | partition_columns)
    )
    assert len(list_data_files(tmp_path)) == 1


def test_extract_prunes_archive_partitions_outside_windows(spark, catalog, tmp_path):
    readings_df = rows.readings(
        spark, *(rows.make_reading(tag("v"), f"2024-03-1{n}") for n in range(10))
    )
    reading_table(spark, tmp_path).append(
        readings_df.withColumns(clock.date_parts("ts"))
    )
    windows = PotWindows(requests(spark, ("2024-03-12", "2024-03-13 12:00")))
    extracted_df = windows.extract(read_readings(spark, tmp_path), catalog)
    wide_df = reshape.to_wide_seconds(extracted_df)
    assert (
        collect_plan_metric(wide_df, "Scan parquet", "numFiles") == [2]
        and wide_df.count() == 2
    )


@pytest.fixture
def archived_readings(spark, tmp_path):
    """Archive 50 readings for pot 1101 on the first of each of six months, and one for pot 1102."""
    timestamps = (
        f"2024-0{month}-01 00:00:{n:02}" for month in range(1, 7) for n in range(50)
    )
    records = [rows.make_reading(tag("v"), ts) for ts in timestamps]
    records.append(rows.make_reading(tag("v", 1102), "2024-02-02"))
    table = reading_table(spark, tmp_path)
    table.append(rows.readings(spark, *records).withColumns(clock.date_parts("ts")))
    return read_readings(spark, tmp_path)


def test_extract_prunes_partitions_between_distant_windows(
    spark, catalog, archived_readings
):
    time_ranges = ("2024-01-01", "2024-01-02"), ("2024-05-30", "2024-06-02")
    extracted_df = PotWindows(requests(spark, *time_ranges)).extract(
        archived_readings, catalog
    )
    assert (
        collect_plan_metric(extracted_df, "Scan parquet", "numFiles") == [2]
        and extracted_df.count() == 100
    )


def test_lagging_pot_does_not_widen_scan_for_other_pots(
    spark, catalog, archived_readings
):
    lagging_requests_df = requests(spark, ("2024-01-01", "2024-06-02")).withColumn(
        "pot", lit(1102)
    )
    windows = PotWindows(
        requests(spark, ("2024-06-01", "2024-06-02")).unionByName(lagging_requests_df)
    )
    extracted_df = windows.extract(archived_readings, catalog)
    assert (
        sorted(collect_plan_metric(extracted_df, "Scan parquet", "numOutputRows"))
        == [1, 50]
        and extracted_df.count() == 51
    )


def test_join_side_is_broadcast_only_below_size_limit(spark):
    texts_df = spark.range(10).select("id", repeat(lit("x"), 1_000).alias("text"))
    checkpointed = checkpoint_with_metrics(texts_df.withColumn("nested", array("text")))
    assert checkpointed.row_count == 10 and 20_000 < checkpointed.byte_count < 21_000
    for limit, expected_join in (
        (21_000, "BroadcastHashJoin"),
        (20_000, "SortMergeJoin"),
    ):
        with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            assert expected_join in get_physical_plan(
                spark.range(100).join(checkpointed.join_side, "id")
            )


@pytest.mark.parametrize(
    "name", ["window_readings", "late_readings_repair", "stream_voltage_alerts"]
)
def test_results_are_unchanged_with_broadcast_disabled(spark, odd_dir, name):
    session = spark.newSession()
    for setting in (BROADCAST_LIMIT_SETTING, "spark.sql.autoBroadcastJoinThreshold"):
        session.conf.set(setting, "-1")
    result_df = REPORTS[name](session, odd_dir)
    assert_matches_sql(result_df.toArrow(), name, odd_dir)
    assert "Broadcast" not in get_physical_plan(result_df)


def test_extract_pushes_down_filters_and_prunes_unused_columns(spark, odd_dir):
    windows = PotWindows(requests(spark, ("2024-03-01", "2024-03-02")))
    extracted_df = windows.extract(
        read_table(spark, odd_dir, "readings"), read_catalog(spark, odd_dir)
    )
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scan = re.search(
            "FileScan parquet.*",
            get_physical_plan(reshape.to_wide_seconds(extracted_df)),
        )[0]
    assert (
        "GreaterThanOrEqual(ts,2024-03-01T00:00), LessThan(ts,2024-03-02T00:00)" in scan
    )
    assert "strval" not in scan and "landed_at" not in scan


def test_plant_extent_scans_only_first_and_last_month_partitions(spark, tmp_path):
    table = WideTable(spark, table_location(str(tmp_path), "pot_seconds"))
    table.append(
        make_pot_seconds_df(
            spark, *(second(f"2024-0{month}-01") for month in range(1, 9))
        )
    )
    extent_df = REPORTS["plant_extent"](spark, str(tmp_path))
    assert collect_plan_metric(extent_df, "Scan parquet", "numFiles") == [2]
    assert rows.values(extent_df, "min_ts", "max_ts") == [
        (at("2024-01-01"), at("2024-08-01"))
    ]


def test_checkpoints_and_scratch_dirs_use_shared_dir(spark):
    checkpointed_rdd = checkpoint(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    assert checkpointed_rdd.getCheckpointFile().get().startswith(get_shared_dir(spark))
    assert create_scratch_dir(spark, "test").startswith(get_shared_dir(spark))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = mock.Mock(
        **{"sparkContext.master": "yarn", "conf.get.return_value": None}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
