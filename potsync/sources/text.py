"""Readers for text inputs: manually maintained tag listings and historian exports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from potsync import schemas


def read_listing_files(
    spark: SparkSession, files_by_plant: Mapping[str, str]
) -> DataFrame:
    """Read ``(list_plant, path)`` rows from one text file per plant, with one path per line."""
    listing_dfs = (
        spark.read.text(str(location)).select(
            lit(plant).alias("list_plant"), col("value").alias("path")
        )
        for plant, location in files_by_plant.items()
    )
    return reduce(
        DataFrame.unionByName,
        listing_dfs,
        schemas.empty_frame(spark, schemas.TAG_LISTING),
    )


def read_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read every line of every file in ``export_dir`` as a ``(file_name, line)`` row."""
    # Spark returns a URI-encoded name. Escape literal plus signs so they are not decoded as spaces.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    lines_df = spark.read.text(str(export_dir))
    return lines_df.select(file_name.alias("file_name"), col("value").alias("line"))
