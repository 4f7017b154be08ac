"""SparkSession configuration and shared checkpoint storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from potsync.paths import StoragePath

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Recording a call site for every column expression slows down building the wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load overflows the default codegen cache, so streams would recompile every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def open_session(
    app_name: str = "potsync",
    database: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured SparkSession; resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    if database:
        spark.catalog.setCurrentDatabase(database)
    return spark


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit.

    Settings are session-scoped, so threads that run jobs concurrently each need their own session.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="potsync-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    scratch_dir = StoragePath(
        spark, f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary()
    return str(scratch_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that later changes to its inputs do not affect it."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize to Parquet. Prefer this to ``checkpoint`` for large, frequently scanned data."""
    spark = df.sparkSession
    location = f"{create_scratch_dir(spark, prefix)}/rows"
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)
