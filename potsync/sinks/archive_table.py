"""Archive table of long-format rows for arbitrary tags, partitioned by year, month and day."""

from pyspark.sql import SparkSession

from potsync.schemas import ARCHIVE, DATE_PARTS
from potsync.sinks.partitioned import PartitionedTable


class ArchiveTable(PartitionedTable):
    """An uncompressed Parquet table with one row per tag and timestamp."""

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        super().__init__(
            spark, location, ARCHIVE, DATE_PARTS, compression="none", name=name
        )
