"""A partitioned Parquet table with support for idempotent appends and upserts."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, when, zeroifnull
from pyspark.sql.types import StructType

from potsync.functions import sql_string
from potsync.operators.matching import (
    null_safe_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from potsync.operators.sizing import checkpoint_with_metrics
from potsync.paths import StoragePath
from potsync.schemas import empty_frame
from potsync.session import scoped_settings
from potsync.sinks.folder import parquet_writer
from potsync.sinks.journal import Journal
from potsync.sinks.names import resolve_table_location

TARGET_FILE_BYTES = 256_000_000

# Spark applies this size, in compressed bytes, to every shuffle upstream of a write.
# Narrow rows need five to ten times as much memory in a task that aggregates or sorts them.
_TARGET_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_TARGET_TASK_BYTES = 64_000_000

# Rebalancing splits partitions that exceed the target size. Small writes still use all cores,
# because their cost depends on the number of directories rather than on data volume.
_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    _TARGET_SIZE_SETTING: str(_TARGET_TASK_BYTES),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4KB",
}
# Partitions that share a hash bucket are split together, producing unnecessarily small files.
_MIN_BUCKETS = 256
_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 32_768

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class UpsertResult:
    """Metrics from an upsert. Later writes to the table do not affect these DataFrames.

    ``per_partition`` has ``rows_written``, ``keys_replaced``, ``rows_replaced`` and the ``latest``
    value of the sort column. ``per_key`` has ``rows_replaced`` for each key that already existed.
    """

    per_partition: DataFrame
    per_key: DataFrame


class PartitionedTable:
    """A table at ``location``, whose files are sorted by ``cluster_by`` and then by ``sort_by``.

    If ``name`` is set, the table and its new partitions are registered in the catalog after each
    write; a name registered at another location is rejected. A partition ID is the partition's
    values joined by slashes. Writes list and read only the affected partition directories.

    Each task writes at most about 64 MB of shuffle data. Override this with ``file_bytes`` for
    data that compresses poorly and can therefore fill larger files without much more memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str],
        *,
        sort_by: str = "ts",
        cluster_by: Sequence[str] = (),
        compression: str = "snappy",
        file_bytes: int | None = None,
        name: str | None = None,
    ):
        if name is not None and spark.catalog.tableExists(name):
            resolve_table_location(spark, name, expected=location)
        self.spark = spark
        self.path = StoragePath(spark, location)
        self.schema = schema
        self.partition_by = list(partition_by)
        self.name = name
        self._sort_by = sort_by
        self._file_order = [*partition_by, *cluster_by, sort_by]
        self._compression = compression
        self._file_settings = (
            {_TARGET_SIZE_SETTING: str(file_bytes)} if file_bytes else {}
        )
        self._rewrites = Journal(spark, f"{self.path}/_rewrites", schema)
        values_sql = ", ".join(
            f"coalesce(string({column}), '')" for column in partition_by
        )
        self._partition_id = f"concat_ws('/', {values_sql})"

    @property
    def partition_id(self) -> Column:
        return F.expr(self._partition_id)

    def is_empty(self) -> bool:
        return not self.path.names()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current table or the given partitions; the result is empty if none exist yet."""
        if partitions is None:
            paths = [] if self.is_empty() else [str(self.path)]
        else:
            paths = [
                f"{self.path}/{subdir}" for subdir in self.folders(partitions).values()
            ]
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", str(self.path))
        parallelism = self.spark.sparkContext.defaultParallelism
        with scoped_settings(self.spark, {_LISTING_TASKS_SETTING: str(parallelism)}):
            return reader.parquet(*paths)

    def folders(self, partitions: Collection[str] | None = None) -> dict[str, str]:
        """Map existing partitions (all, or those given) to directories without listing files."""
        if partitions is not None and not partitions:
            return {}
        depth = len(self.partition_by)
        requested = [partition.rsplit("/", depth - 1) for partition in partitions or ()]
        patterns = [
            f"{column}={_build_partition_glob({values[level] for values in requested})}"
            for level, column in enumerate(self.partition_by)
        ]
        subdirs = {
            _parse_partition_path(subdir): subdir
            for subdir in self.path.descendants(patterns)
        }
        return (
            subdirs
            if partitions is None
            else {p: subdirs[p] for p in partitions if p in subdirs}
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition IDs in ``df``."""
        partition_values = df.select(*self.partition_by).distinct()
        return {row[0] for row in partition_values.select(self.partition_id).collect()}

    def with_files(self, df: DataFrame) -> set[str]:
        """Return the IDs of partitions that contain files, given a ``read`` of a few partitions."""
        depth = len(self.partition_by)
        subdirs = (
            "/".join(file.split("/")[-1 - depth : -1]) for file in df.inputFiles()
        )
        return {_parse_partition_path(unquote(subdir)) for subdir in subdirs}

    def only(self, df: DataFrame, partitions: Collection[str]) -> DataFrame:
        """Filter ``df`` to the given partitions."""
        # ``isin`` would call the JVM several times for each of possibly thousands of partitions.
        ids_sql = ", ".join(map(sql_string, sorted(partitions)))
        return df.filter(f"{self._partition_id} IN ({ids_sql})" if ids_sql else "false")

    def append(self, df: DataFrame, partitions: Collection[str] | None = None) -> None:
        """Append ``df``. Pass its ``partitions`` to avoid full-table partition discovery."""
        self.recover()
        self._write(df, "append", partitions)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not yet in the table. ``keys`` must determine ``sort_by``."""
        self.recover()
        partitions = None
        if not self.is_empty():
            source = checkpoint_with_metrics(
                df, **self._footprint(self._sort_by, self._sort_by)
            )
            matched = null_safe_semi_join(
                self._within(source.figures), source.join_side, keys
            )
            df = null_safe_anti_join(
                source.frame, matched.select(*keys).distinct(), keys
            )
            partitions = source.figures["partitions"]
        self._write(df, "append", partitions)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``. Use for data that a rerun can recompute."""
        self.recover()
        self._overwrite(df)

    def rewrite_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite the given partitions with rows derived from the table itself.

        Spark deletes a partition just before moving its replacement into place. The rows are
        therefore written to a journal first, so ``recover`` can complete an interrupted rewrite.
        """
        if partitions:
            self._rewrites.run(df, partial(self._overwrite, partitions=partitions))

    def recover(self) -> None:
        """Replay interrupted rewrites. Writers call this before reading the table to plan work."""
        self._rewrites.replay(self._overwrite)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], *, by_cell: bool = False
    ) -> UpsertResult:
        """Upsert ``df``, replacing all existing rows that match on ``keys`` and inserting the rest.

        With ``by_cell``, all matched rows are retained and updated only with non-null new values.

        ``df`` is evaluated several times and must be unique on ``keys``, which must include
        ``sort_by`` and the partition columns. Only partitions in which an existing row changes are
        rewritten. The others are appended to, so repeating an upsert writes nothing.
        """
        self.recover()
        source_stats = checkpoint_with_metrics(
            df.groupBy(*self.partition_by).agg(
                count("*").alias("rows_written"),
                F.min(self._sort_by).alias("earliest"),
                F.max(self._sort_by).alias("latest"),
            ),
            total=zeroifnull(F.sum("rows_written")),
            **self._footprint("earliest", "latest"),
        )
        template = "coalesce(theirs.{0}, mine.{0})" if by_cell else "theirs.{0}"
        update_exprs = {
            name: template.format(name)
            for name in self.schema.names
            if name not in keys
        }
        is_unchanged = " AND ".join(
            f"mine.{name} <=> {expr}" for name, expr in update_exprs.items()
        )
        needs_rewrite = f"NOT bool_and({is_unchanged})" + (
            "" if by_cell else " OR count(*) > 1"
        )
        target_keys = [f"mine.{key}" for key in keys]
        matched = checkpoint_with_metrics(
            null_safe_join(self._within(source_stats.figures), df, keys, "inner")
            .groupBy(*target_keys)
            .agg(
                count("*").alias("rows_replaced"),
                F.expr(needs_rewrite).alias("changes"),
            ),
            partitions=collect_set(when(col("changes"), self.partition_id)),
        )

        inserts = (
            null_safe_anti_join(df, matched.join_side, keys)
            if matched.row_count
            else df
        )
        if changed_partitions := set(matched.figures["partitions"]):
            target = self.read(changed_partitions)
            if by_cell:
                merged_cols = (
                    f"{expr} AS {name}" for name, expr in update_exprs.items()
                )
                retained = null_safe_join(target, df, keys, "left").selectExpr(
                    *target_keys, *merged_cols
                )
            else:
                retained = null_safe_anti_join(target, matched.join_side, keys)
            incoming = self.only(inserts if by_cell else df, changed_partitions)
            self.rewrite_partitions(retained.unionByName(incoming), changed_partitions)
        append_partitions = set(source_stats.figures["partitions"]) - changed_partitions
        if append_partitions and source_stats.figures["total"] > matched.row_count:
            self._write(
                self.only(inserts, append_partitions), "append", append_partitions
            )
        return self._changes(source_stats.frame, matched.frame.drop("changes"))

    def register(self, partitions: Collection[str] | None = None) -> None:
        """Refresh cached data for the table's path and, if it has a name, update the catalog.

        Runs full-table partition discovery unless the changed ``partitions`` are given.
        """
        catalog = self.spark.catalog
        catalog.refreshByPath(str(self.path))
        if self.name is None:
            return
        if not catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet"
                f" PARTITIONED BY ({', '.join(self.partition_by)})"
                f" LOCATION {sql_string(self.path.qualified())}",
                args={"name": self.name},
            )
            partitions = None
        if partitions is None:
            if not self.is_empty():
                catalog.recoverPartitions(self.name)
        elif clauses := " ".join(map(self._partition_clause, self.folders(partitions))):
            statement = f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {clauses}"
            self.spark.sql(statement, args={"name": self.name})

    def _partition_clause(self, partition: str) -> str:
        values = partition.rsplit("/", len(self.partition_by) - 1)
        literals = (sql_string(value) if value else "NULL" for value in values)
        return f"PARTITION ({', '.join(map(' = '.join, zip(self.partition_by, literals)))})"

    def _footprint(self, min_col: str, max_col: str) -> dict[str, Column]:
        """Build aggregates for the partition IDs and sort column range of the incoming rows."""
        return {
            "partitions": collect_set(self.partition_id),
            "earliest": F.min(min_col).cast("string"),
            "latest": F.max(max_col).cast("string"),
        }

    def _within(self, bounds: Mapping[str, Any]) -> DataFrame:
        in_range = col(self._sort_by).between(bounds["earliest"], bounds["latest"])
        return self.read(bounds["partitions"]).filter(in_range)

    def _changes(self, source_stats: DataFrame, matched: DataFrame) -> UpsertResult:
        per_partition = (
            source_stats.unionByName(matched, allowMissingColumns=True)
            .groupBy(*self.partition_by)
            .agg(
                F.sum("rows_written").alias("rows_written"),
                count("rows_replaced").alias("keys_replaced"),
                zeroifnull(F.sum("rows_replaced")).alias("rows_replaced"),
                F.max("latest").alias("latest"),
            )
        )
        return UpsertResult(per_partition, matched)

    def _overwrite(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        self._write(df, "overwrite", partitions)

    def _write(
        self, df: DataFrame, mode: str, partitions: Collection[str] | None = None
    ) -> None:
        spark = df.sparkSession
        target_buckets = min(
            _BUCKETS_PER_PARTITION * len(partitions or ()), _MAX_BUCKETS
        )
        num_buckets = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            target_buckets,
            _MIN_BUCKETS,
        )
        with scoped_settings(spark, _WRITE_SETTINGS | self._file_settings):
            clustered = (
                df.to(self.schema)
                .hint("rebalance", num_buckets, *self.partition_by)
                .sortWithinPartitions(*self._file_order)
            )
            writer = parquet_writer(clustered, mode, self._compression)
            writer.option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*self.partition_by).save(str(self.path))
        self.register(partitions)


def _parse_partition_path(path: str) -> str:
    values = (unquote(segment.partition("=")[2]) for segment in path.split("/"))
    return "/".join("" if value == _NULL_PARTITION else value for value in values)


def _build_partition_glob(values: Collection[str]) -> str:
    """Build a glob for the directory names of these partition values; it may also match others."""
    if values and all(re.fullmatch("[A-Za-z0-9_-]*", value) for value in values):
        return "{" + ",".join(value or _NULL_PARTITION for value in values) + "}"
    return "*"
