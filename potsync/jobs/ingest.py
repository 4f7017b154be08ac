"""Ingest exported text files as typed readings and quarantine invalid lines."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from potsync.functions import clock
from potsync.operators.catalog import TagCatalog
from potsync.operators.exports import parse_export_lines
from potsync.operators.extract import filter_matching_seconds
from potsync.operators.reshape import to_wide_buckets
from potsync.operators.sizing import broadcast_if_small
from potsync.paths import StoragePath, unique_name
from potsync.schemas import (
    DOUBLE,
    POT_SECOND_KEYS,
    READINGS,
    SAMPLES,
    TEXT,
    TIME,
    empty_frame,
    build_schema,
)
from potsync.session import checkpoint
from potsync.sinks.folder import parquet_writer
from potsync.sinks.mark import HighWaterMark
from potsync.sinks.wide_table import WideTable

_ACCEPTED_SCHEMA = build_schema(
    file_name=TEXT, tag=TEXT, ts=TIME, numval=DOUBLE, strval=TEXT, ingest=TEXT
)
_REJECTED_SCHEMA = build_schema(
    file_name=TEXT, reject_reason=TEXT, raw_line=TEXT, ingest=TEXT
)
_FILES_SCHEMA = build_schema(file_name=TEXT, ingest=TEXT)


class ExportLandingZone:
    """A landing directory with three tables, each partitioned by ingest ID.

    ``lines/outcome=accepted`` holds typed readings, ``lines/outcome=rejected`` is the quarantine,
    and ``files`` lists the processed file names. A marker in ``_finished`` commits an ingest to all
    three atomically. Uncommitted ingests are ignored and their files are processed again.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = StoragePath(spark, location)
        self._finished = self._path / "_finished"

    def ingest(self, lines: DataFrame) -> None:
        """Ingest ``(file_name, line)`` rows, skipping file names that were already processed.

        The lines are parsed once and written without a shuffle, regardless of file size.
        """
        if self._finished.names():
            lines = lines.join(
                broadcast_if_small(self.files()), "file_name", "left_anti"
            )
        ingest_id = unique_name()
        outcome = when(isnull("reject_reason"), "accepted").otherwise("rejected")
        parsed = parse_export_lines(lines).withColumn("outcome", outcome)
        self._append(parsed, "lines", ingest_id, "outcome")
        self._append(lines.select("file_name").distinct(), "files", ingest_id)
        (self._finished / ingest_id).touch()

    def exists(self) -> bool:
        return self._finished.exists() and (self._path / "files").exists()

    def readings(self) -> DataFrame:
        return self._accepted().drop("ingest")

    def landed_readings(self) -> DataFrame:
        """Return the accepted lines in the ``READINGS`` schema, for use as input to any load.

        ``landed_at`` is the ingest time. ``seq`` orders rows by ingest time, then by content hash.
        """
        ingest_seconds = (_ingest_time() / 10**9).cast("long")
        content_hash = pmod(xxhash64(*SAMPLES.names), lit(2**30))
        metadata_columns = {
            "seq": ingest_seconds * 2**30 + content_hash,
            "landed_at": clock.from_epoch_seconds(ingest_seconds),
        }
        return self._accepted().withColumns(metadata_columns).select(*READINGS.names)

    def quarantine(self) -> DataFrame:
        return self._read("lines/outcome=rejected", _REJECTED_SCHEMA).drop("ingest")

    def files(self) -> DataFrame:
        return self._read("files", _FILES_SCHEMA).drop("ingest")

    def merge_into(self, table: WideTable, catalog: TagCatalog) -> None:
        """Upsert the seconds affected by new ingests, never overwriting a value with null.

        Each cell takes the first exported value ordered by tag, time and value, unless it is null.
        The merge is idempotent, so the next run completes an interrupted one.
        """
        target_hash = hashlib.sha256(table.path.qualified().encode()).hexdigest()
        watermark = HighWaterMark(self._path / f"_merged/{target_hash}")
        latest_ingest_time = max(
            (int(name.partition("-")[0]) for name in self._finished.names()), default=0
        )
        labelled = catalog.label(self._accepted())
        if last_merged_time := watermark.read():
            labelled = filter_matching_seconds(
                labelled, labelled.filter(_ingest_time() > last_merged_time)
            )
        table.upsert(
            checkpoint(to_wide_buckets(labelled, 1)), POT_SECOND_KEYS, by_cell=True
        )
        watermark.advance(latest_ingest_time)

    def _accepted(self) -> DataFrame:
        return self._read("lines/outcome=accepted", _ACCEPTED_SCHEMA)

    def _read(self, subdir: str, schema: StructType) -> DataFrame:
        table_path = self._path / subdir
        written_ids = {name.removeprefix("ingest=") for name in table_path.names()}
        if not written_ids:
            return empty_frame(self._spark, schema)
        uncommitted_ids = sorted(written_ids - set(self._finished.names()))
        df = self._spark.read.schema(schema).parquet(str(table_path))
        return df.filter(~col("ingest").isin(uncommitted_ids))

    def _append(
        self, df: DataFrame, subdir: str, ingest_id: str, *partition_by: str
    ) -> None:
        writer = parquet_writer(df.withColumn("ingest", lit(ingest_id)), "append")
        writer.partitionBy(*partition_by, "ingest").save(f"{self._path}/{subdir}")


def _ingest_time() -> Column:
    """Parse the ingest time, in epoch nanoseconds, from the ingest ID prefix."""
    return substring_index("ingest", "-", 1).cast("long")
