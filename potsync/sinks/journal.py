"""Write-ahead logging of step inputs, so that the next run can replay an interrupted step."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from potsync.paths import StoragePath, unique_name

Step = Callable[[DataFrame], None]


class Journal:
    """A write-ahead log of DataFrames. Entries marked ``ready`` but not ``done`` are pending."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self._spark = spark
        self._folder = StoragePath(spark, location)
        self._schema = schema

    def run(self, df: DataFrame, step: Step) -> None:
        """Write ``df`` to a journal entry, apply ``step`` to that copy, then delete the entry."""
        entry = self._folder / unique_name()
        df.to(self._schema).write.parquet(f"{entry}/rows")
        ready_marker = entry / "ready"
        ready_marker.touch()
        step(self._read(entry))
        ready_marker.remove()
        entry.remove()

    def replay(self, step: Step) -> None:
        """Apply ``step`` to pending entries and mark them ``done`` without deleting their files."""
        for name in self._folder.names():
            entry = self._folder / name
            markers = entry.names()
            if "ready" in markers and "done" not in markers:
                step(self._read(entry))
                (entry / "done").touch()

    def _read(self, entry: StoragePath) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(f"{entry}/rows")
