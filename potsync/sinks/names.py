"""Resolve table names to storage locations using the Spark catalog."""

import json

from pyspark.sql import SparkSession

from potsync.paths import StoragePath


def resolve_table_location(
    spark: SparkSession, name: str, expected: str | None = None
) -> str:
    """Return a table's location. Raise ValueError if it is unknown or differs from ``expected``."""
    if not spark.catalog.tableExists(name):
        raise ValueError(f"the catalog has no table {name}")
    metadata = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": name}
    )
    location = json.loads(metadata.first()[0]).get("location")
    if location is None:
        raise ValueError(f"{name} is no stored table")
    if (
        expected
        and len({StoragePath(spark, path).qualified() for path in (location, expected)})
        > 1
    ):
        raise ValueError(f"the table {name} lies at {location}, not at {expected}")
    return location
