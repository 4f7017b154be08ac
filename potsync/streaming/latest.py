"""Track the latest value of each tag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, pmod, struct, when
from pyspark.sql.streaming import StreamingQuery

from potsync.functions.values import is_finite
from potsync.schemas import DOUBLE, INT, TEXT, TIME, build_schema
from potsync.sinks.partitioned import PartitionedTable
from potsync.streaming.runner import StreamRunner

_NUM_SHARDS = 8
_LATEST_SCHEMA = build_schema(
    tag=TEXT,
    last_ts=TIME,
    numval=DOUBLE,
    strval=TEXT,
    good_ts=TIME,
    good_val=DOUBLE,
    shard=INT,
)


def latest_table(
    spark: SparkSession, location: str, name: str | None = None
) -> PartitionedTable:
    """Return the latest-value table: one row per tag, partitioned by ``shard``, a hash of the tag."""
    return PartitionedTable(
        spark, location, _LATEST_SCHEMA, ["shard"], sort_by="tag", name=name
    )


def get_latest_values(readings_df: DataFrame) -> DataFrame:
    """Return each tag's latest reading and latest finite value, breaking ties by lowest ``seq``."""
    sort_keys = ["ts", bitwise_not("seq").alias("priority")]
    reading = struct(*sort_keys, "numval", "strval")
    finite_reading = when(is_finite("numval"), struct(*sort_keys, "numval"))
    return (
        readings_df.groupBy("tag")
        .agg(F.max(reading).alias("latest"), F.max(finite_reading).alias("good"))
        .select(
            "tag",
            col("latest.ts").alias("last_ts"),
            "latest.numval",
            "latest.strval",
            col("good.ts").alias("good_ts"),
            col("good.numval").alias("good_val"),
        )
    )


def track_latest(
    readings_df: DataFrame, table: PartitionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Keep ``table`` up to date. The state has one row per tag and is written after each batch."""
    latest_df = get_latest_values(readings_df).withColumn(
        "shard", pmod(F.hash("tag"), lit(_NUM_SHARDS))
    )
    return runner.for_each_batch(
        latest_df, "latest", table.overwrite_partitions, mode="complete"
    )
