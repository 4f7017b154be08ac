"""Readers for the input tables, which are always loaded with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from potsync import schemas
from potsync.functions.values import require_not_null
from potsync.operators.catalog import TagCatalog
from potsync.operators.progress import pot_ranges
from potsync.paths import StoragePath
from potsync.sinks.wide_table import WideTable

INPUT_SCHEMAS = {
    "readings": schemas.READINGS,
    "pot_seconds": schemas.WIDE,
    "staged_seconds": schemas.STAGED_WIDE,
    "tag_archive": schemas.ARCHIVE,
    "export_lines": schemas.EXPORT_LINES,
    "plants": schemas.PLANTS,
    "tag_listing": schemas.TAG_LISTING,
    "batch_tags": schemas.BATCH_TAGS,
    "extract_requests": schemas.REQUESTS,
    "trial_seconds": schemas.WIDE,
    "anode_inspections": schemas.INSPECTIONS,
}


def read_input(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, or a manually maintained ``.csv`` file with a header.

    Files are listed on every call to pick up recent appends. A CSV schema mismatch fails the job.
    """
    reader = spark.read.schema(schema)
    if str(location).endswith(".csv"):
        return reader.csv(
            str(location), header=True, enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(str(location))


def read_readings(spark: SparkSession, location: str) -> DataFrame:
    """Read the readings for a load, failing fast if a required column is missing."""
    if not str(location).endswith(".csv") and StoragePath(spark, location).names():
        missing = set(schemas.READINGS.names) - set(
            spark.read.parquet(str(location)).columns
        )
        # Only replays and repairs need the landing time, and they fail if it is missing.
        if missing := missing - {"landed_at", "strval"}:
            raise ValueError(
                f"the readings at {location} lack the columns {sorted(missing)}"
            )
    return require_seq(read_input(spark, location, schemas.READINGS))


def require_seq(readings_df: DataFrame) -> DataFrame:
    """Fail the job when a null ``seq`` is evaluated, rather than ordering readings by it."""
    return readings_df.withColumn(
        "seq", require_not_null("seq", "a reading has no seq")
    )


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    df = read_input(spark, table_location(data_dir, name), INPUT_SCHEMAS[name])
    return require_seq(df) if name == "readings" else df


def read_catalog(spark: SparkSession, data_dir: str) -> TagCatalog:
    """Load the tag catalog for all plants in ``data_dir``."""
    listing_df = read_table(spark, data_dir, "tag_listing")
    return TagCatalog(listing_df, read_table(spark, data_dir, "plants"))


def read_boundary_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each pot's first and last month of the wide table, or all rows if it is unpartitioned."""
    table = WideTable(spark, table_location(data_dir, "pot_seconds"))
    if any(name.startswith("plant=") for name in table.path.names()):
        return table.edge_months()
    return read_table(spark, data_dir, "pot_seconds")


def read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pot's loaded time range from the wide table in ``data_dir``."""
    return pot_ranges(read_boundary_partitions(spark, data_dir))
