"""Staging area for wide rows pending publication, partitioned by plant."""

import time
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructField, StructType

from potsync.operators.matching import null_safe_anti_join
from potsync.operators.ordering import get_first_per_group
from potsync.paths import StoragePath, unique_name
from potsync.schemas import LONG, POT_MONTH_KEYS, TEXT, WIDE, empty_frame
from potsync.sinks.folder import parquet_writer
from potsync.sinks.wide_table import fill_null_plant

_PLANT_FIELD = StructField("plant", TEXT)


class StagingSchemaError(ValueError):
    """Raised when the columns or types of staged rows do not match the target table."""


class StagingArea:
    """A staging directory with one ``plant=<code>`` partition per plant.

    Each file or directory in a partition is an *entry*: rows with an ``append_id`` that increases
    with each write. External writers may add entries, and may reuse a name once it is published.

    Publishing clears the pending entries. Entries written by this instance are deleted. Entries
    from other runs are recorded, with their file sizes and modification times, in a manifest under
    ``_published``, and are not read again unless they change. The directory's owner is responsible
    for deleting them and can list them with ``leftovers``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType = WIDE,
        keys: Sequence[str] = ("ts", *POT_MONTH_KEYS),
    ):
        self._spark = spark
        self.path = StoragePath(spark, location)
        self._schema = schema
        self._stored_schema = StructType([StructField("append_id", LONG), *schema])
        self._keys = keys
        self._own_writes: set[str] = set()
        self._unique_writes: set[str] = set()
        self._receipt_lines: dict[str, str] = {}

    def stage(self, df: DataFrame, job_name: str) -> None:
        """Atomically stage rows for the given job.

        Rows without an ``append_id`` must have unique keys and are treated as the latest version.
        """
        write_id = f"{unique_name()}-{job_name}"
        if "append_id" not in df.columns:
            df = df.withColumn("append_id", lit(time.time_ns()))
            self._unique_writes.add(write_id)
        self._require_fit(df.schema.fields, "the rows to stage")
        in_progress_marker = self.path / f"_unfinished/{write_id}"
        in_progress_marker.touch()
        self._own_writes.add(write_id)
        writer = parquet_writer(df.withColumn("write", lit(write_id)), "append")
        writer.partitionBy("plant", "write").save(str(self.path))
        in_progress_marker.remove()

    def stage_changes(self, df: DataFrame, job_name: str) -> None:
        """Like ``stage``, but skip rows that are already pending with identical values."""
        if entries := self.pending():
            df = null_safe_anti_join(df, self.read(entries), self._schema.names)
        self.stage(df, job_name)

    def pending(self) -> list[str]:
        """Return the entries that are fully written but not yet published."""
        return [entry for entry, is_pending in self._entries().items() if is_pending]

    def leftovers(self) -> list[str]:
        """Return the paths of published or partially written entries, which are never read."""
        entries = self._entries()
        return [
            f"{self.path}/{entry}"
            for entry, is_pending in entries.items()
            if not is_pending
        ]

    def read(self, entries: Sequence[str] | None = None) -> DataFrame:
        """Return the latest row per key from ``entries`` (default: all pending entries).

        Columns are matched by name. Raises ``StagingSchemaError`` on a schema mismatch.
        """
        entries = self.pending() if entries is None else entries
        if not entries:
            return empty_frame(self._spark, self._schema)
        for entry in entries:
            if _parse_write_id(entry) not in self._own_writes:
                self._require_fit([*self._columns_of(entry), _PLANT_FIELD], entry)
        reader = self._spark.read.schema(self._stored_schema).option(
            "basePath", str(self.path)
        )
        staged_df = empty_frame(self._spark, self._stored_schema)
        # Spark cannot read partition directories of different depths in a single scan.
        for is_nested in (True, False):
            if same_depth_entries := [
                entry for entry in entries if ("/write=" in entry) == is_nested
            ]:
                entries_df = reader.parquet(
                    *(f"{self.path}/{entry}" for entry in same_depth_entries)
                )
                staged_df = staged_df.unionByName(
                    fill_null_plant(entries_df).drop("write")
                )
        if self.may_repeat_keys(entries):
            staged_df = get_first_per_group(staged_df, self._keys, [desc("append_id")])
        return staged_df.drop("append_id")

    def may_repeat_keys(self, entries: Sequence[str]) -> bool:
        """Return False if the entries come from a single write known to have unique keys."""
        write_ids = {_parse_write_id(entry) for entry in entries}
        return len(write_ids) > 1 or not write_ids <= self._unique_writes

    def retire(self, entries: Sequence[str]) -> None:
        """Atomically mark entries as published, at the versions last seen by ``pending``."""
        manifest = self.path / f"_published/{unique_name()}"
        manifest.write_text(
            "\n".join(self._receipt_lines.get(entry, entry) for entry in entries)
        )
        own_entries = [
            entry for entry in entries if _parse_write_id(entry) in self._own_writes
        ]
        for entry in own_entries:
            (self.path / entry).remove()
        if len(own_entries) == len(entries):
            manifest.remove()

    def _entries(self) -> dict[str, bool]:
        """Map each entry to whether it is pending publication."""
        entries = []
        for plant_dir in self.path.names():
            if not plant_dir.startswith("plant="):
                raise StagingSchemaError(
                    f"{self.path}/{plant_dir} is not a plant=<code> folder"
                )
            entries += [
                f"{plant_dir}/{name}" for name in (self.path / plant_dir).names()
            ]
        incomplete_writes = set((self.path / "_unfinished").names())
        pending = {
            entry
            for entry in entries
            if _parse_write_id(entry) not in incomplete_writes
        }
        pending -= self._published(
            [e for e in pending if _parse_write_id(e) not in self._own_writes]
        )
        return {entry: entry in pending for entry in entries}

    def _published(self, entries: Sequence[str]) -> set[str]:
        """Return the entries from other runs whose current version is listed in a manifest.

        A run records its own writes without a version because they are immutable.
        """
        self._receipt_lines = {e: f"{e}\t{(self.path / e).version()}" for e in entries}
        manifest_dir, unmatched = self.path / "_published", set(entries)
        manifest_names = manifest_dir.names() if unmatched else []
        while unmatched and manifest_names:
            lines = set((manifest_dir / manifest_names.pop()).read_text().split("\n"))
            unmatched = {
                e for e in unmatched if lines.isdisjoint((e, self._receipt_lines[e]))
            }
        return set(entries) - unmatched

    def _columns_of(self, entry: str) -> StructType:
        try:
            return self._spark.read.parquet(
                f"{self.path}/{entry}", mergeSchema=True
            ).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise StagingSchemaError(
                f"the files of {entry} disagree in their types"
            ) from error

    def _require_fit(self, fields: Sequence[StructField], source: str) -> None:
        expected = {field.simpleString() for field in self._stored_schema}
        actual = {field.simpleString() for field in fields}
        if actual != expected:
            raise StagingSchemaError(
                f"columns of {source} do not fit:"
                f" missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
            )


def _parse_write_id(entry: str) -> str:
    return entry.rpartition("/")[2].removeprefix("write=")


def parse_job_name(entry: str) -> str:
    """Return the name of the job that staged an entry."""
    return entry.rpartition("-")[2]


def parse_plant_code(entry: str) -> str:
    """Return the plant code from an entry's partition path."""
    return unquote(entry.partition("/")[0].removeprefix("plant="))
