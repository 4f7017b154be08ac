"""Wide table sink: one row per pot and second, partitioned by plant, pot and month."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from potsync.operators import progress
from potsync.schemas import POT_MONTH_KEYS, WIDE
from potsync.session import checkpoint
from potsync.sinks.partitioned import TARGET_FILE_BYTES, PartitionedTable


def fill_null_plant(df: DataFrame) -> DataFrame:
    """Restore empty plant partition values, which Spark reads as null. A plant is never null."""
    return df.withColumn("plant", coalesce("plant", lit("")))


class WideTable(PartitionedTable):
    """A Snappy-compressed Parquet table with the same 26 value columns for every plant.

    A pot's loaded range is computed from its first and last month partitions. If an external writer
    has put rows in the wrong month, ``scan_all_months`` finds the true range with a full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        *,
        scan_all_months: bool = False,
    ):
        super().__init__(
            spark,
            location,
            WIDE,
            POT_MONTH_KEYS,
            file_bytes=TARGET_FILE_BYTES,
            name=name,
        )
        self._scan_all_months = scan_all_months

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return fill_null_plant(super().read(partitions))

    def edge_months(self) -> DataFrame:
        """Read each pot's first and last non-empty month, listing files only in those partitions."""
        candidates = set(self.folders())
        while True:
            boundary_partitions = _get_boundary_partitions(candidates)
            df = self.read(boundary_partitions)
            empty_partitions = boundary_partitions - self.with_files(df)
            if not empty_partitions:
                return df
            candidates -= empty_partitions

    def pot_ranges(self) -> DataFrame:
        """Return a snapshot of ``(plant, pot, min_ts, max_ts)``, unaffected by later writes."""
        df = self.read() if self._scan_all_months else self.edge_months()
        return checkpoint(progress.pot_ranges(df))


def _get_boundary_partitions(partitions: Collection[str]) -> set[str]:
    months_by_pot = defaultdict(list)
    for partition in partitions:
        pot, _, month = partition.rpartition("/")
        months_by_pot[pot].append(month)
    return {
        f"{pot}/{agg(months, key=int)}"
        for pot, months in months_by_pot.items()
        for agg in (min, max)
    }
