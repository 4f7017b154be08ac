"""Load the wide table and the archive by their catalog table names."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from potsync.jobs.archive import catch_up_archive
from potsync.jobs.loading import publish
from potsync.schemas import DATE_PARTS, POT_MONTH_KEYS
from potsync.session import checkpoint
from potsync.sinks.archive_table import ArchiveTable
from potsync.sinks.names import resolve_table_location
from potsync.sinks.partitioned import PartitionedTable
from potsync.sinks.staging import StagingArea
from potsync.sinks.wide_table import WideTable, fill_null_plant

_union = partial(DataFrame.unionByName, allowMissingColumns=True)


def load_named_tables(
    wide_name: str,
    archive_name: str,
    staging: StagingArea,
    readings: DataFrame,
    tag_list: DataFrame,
    limit: datetime,
) -> DataFrame:
    """Publish staged rows to the named wide table and incrementally load the named archive.

    Both names are resolved before anything is written. Returns each partition's row counts before
    and after, and its time range, as queried through the catalog.
    """
    spark = readings.sparkSession
    wide = WideTable(spark, resolve_table_location(spark, wide_name), wide_name)
    archive = ArchiveTable(
        spark, resolve_table_location(spark, archive_name), archive_name
    )
    for table in (wide, archive):
        table.recover()
        table.register()
    stats_before = _summarize_partitions(wide, archive).drop("min_ts", "max_ts")
    publish(staging, wide)
    catch_up_archive(readings, tag_list, archive, limit)
    stats_after = _summarize_partitions(wide, archive).withColumnRenamed(
        "rows", "rows_after"
    )
    count_exprs = (
        zeroifnull(F.sum(name)).alias(name) for name in ("rows_before", "rows_after")
    )
    return (
        _union(stats_before.withColumnRenamed("rows", "rows_before"), stats_after)
        .groupBy("table_name", *POT_MONTH_KEYS, *DATE_PARTS)
        .agg(
            *count_exprs,
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts")
        )
    )


def _summarize_partitions(wide: WideTable, archive: ArchiveTable) -> DataFrame:
    def summarize_table(table: PartitionedTable, df: DataFrame) -> DataFrame:
        table_name = lit(table.name.rpartition(".")[2]).alias("table_name")
        ts_bounds = F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
        return df.groupBy(table_name, *table.partition_by).agg(
            count("*").alias("rows"), *ts_bounds
        )

    wide_df = fill_null_plant(wide.spark.table(wide.name))
    archive_df = archive.spark.table(archive.name)
    return checkpoint(
        _union(summarize_table(wide, wide_df), summarize_table(archive, archive_df))
    )
