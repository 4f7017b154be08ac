"""Dry runs of the streaming jobs against a directory of input tables.

Each query streams the directory's readings into scratch tables under ``spark.checkpoint.dir``
and returns their final contents.
"""

from pyspark.sql import DataFrame, SparkSession

from potsync.jobs.rehearsal import copy_wide_table
from potsync.session import create_scratch_dir
from potsync.sinks.wide_table import WideTable
from potsync.sources.tables import read_catalog, table_location
from potsync.streaming import alerts, archive, latest, sessions, wide
from potsync.streaming.runner import StreamRunner, read_landing, await_queries


def _read_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, table_location(data_dir, "readings"))


def _create_runner(spark: SparkSession) -> StreamRunner:
    return StreamRunner(create_scratch_dir(spark, "stream"))


def stream_wide_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide rows for closed seconds, built from readings that landed within a day."""
    table = WideTable(spark, create_scratch_dir(spark, "wide"))
    late_table = wide.late_readings_table(spark, create_scratch_dir(spark, "set-aside"))
    readings_df = _read_landing_stream(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    await_queries(
        wide.append_closed_seconds(
            readings_df, catalog, table, late_table, _create_runner(spark)
        )
    )
    return table.read()


def stream_wide_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table after upserting every second that has readings in the stream."""
    table = copy_wide_table(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    await_queries(
        wide.upsert_seconds(
            _read_landing_stream(spark, data_dir), catalog, table, _create_runner(spark)
        )
    )
    return table.read()


def stream_archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated readings from an archive table partitioned by event date."""
    table = archive.reading_table(spark, create_scratch_dir(spark, "readings"))
    await_queries(
        archive.archive_readings(
            _read_landing_stream(spark, data_dir), table, _create_runner(spark)
        )
    )
    return table.read()


def stream_tag_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's latest reading and latest finite value."""
    table = latest.latest_table(spark, create_scratch_dir(spark, "latest"))
    await_queries(
        latest.track_latest(
            _read_landing_stream(spark, data_dir), table, _create_runner(spark)
        )
    )
    return table.read().drop("shard")


def stream_pot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pot's activity sessions, split at gaps longer than one minute."""
    table = sessions.session_segment_table(spark, create_scratch_dir(spark, "spells"))
    catalog = read_catalog(spark, data_dir)
    await_queries(
        sessions.track_sessions(
            _read_landing_stream(spark, data_dir), catalog, table, _create_runner(spark)
        )
    )
    return sessions.read_sessions(table)


def stream_voltage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pot's one-minute sliding windows with at least three high-voltage seconds."""
    table = alerts.alert_table(spark, create_scratch_dir(spark, "alerts"))
    catalog = read_catalog(spark, data_dir)
    await_queries(
        alerts.track_alerts(
            _read_landing_stream(spark, data_dir), catalog, table, _create_runner(spark)
        )
    )
    return alerts.read_alerts(table)
