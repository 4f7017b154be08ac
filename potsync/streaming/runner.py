"""Read the landing directory as a stream and run restartable queries on it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from potsync.paths import StoragePath
from potsync.schemas import READINGS
from potsync.session import scoped_settings
from potsync.sources.tables import require_seq

# RocksDB keeps state off-heap; changelog checkpointing uploads only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet readings at ``location`` as a stream, oldest file first."""
    reader = spark.readStream.schema(READINGS)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = str(location)
    if StoragePath(spark, location).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    return require_seq(reader.parquet(location))


@dataclass(frozen=True)
class StreamRunner:
    """Runs a job's streaming queries. Reusing ``checkpoint_location`` resumes them on restart.

    Without a trigger ``interval`` such as ``"1 minute"``, a query processes the available data and
    stops. ``state_partitions`` overrides the session's shuffle partition count. Spark fixes this
    count when a query first starts.
    """

    checkpoint_location: str
    interval: str | None = None
    state_partitions: int | None = None

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        batch_fn: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Apply ``batch_fn`` to each micro-batch. A batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            batch_fn(batch_df)

        spark = stream_df.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        settings = {
            key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with scoped_settings(spark, settings):
            return writer.start(checkpointLocation=f"{self.checkpoint_location}/{name}")


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
