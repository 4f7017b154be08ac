"""Write helpers for unpartitioned Parquet directories."""

import secrets

from pyspark.sql import DataFrame, DataFrameWriter

from potsync.paths import StoragePath, unique_name


def parquet_writer(
    df: DataFrame, mode: str, compression: str = "snappy"
) -> DataFrameWriter:
    """Return a Parquet writer that commits only its own files.

    Hadoop commits every completed task under the same application attempt ID, including those of
    an earlier application that was killed. A random attempt ID excludes that stale output.
    """
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    return (
        df.write.format("parquet")
        .mode(mode)
        .options(compression=compression, **attempt_options)
    )


def write_folder(
    df: DataFrame, location: str, *, replace: bool = False, compression: str = "none"
) -> None:
    """Append to an unpartitioned directory, or overwrite its data if ``replace`` is set.

    Replaced files are moved to ``_replaced``, which readers ignore, only after the new files are
    complete. A directory containing anything but Parquet files with the same schema is rejected,
    so a mistyped location does not corrupt another dataset.
    """
    output_dir = StoragePath(df.sparkSession, location)
    if existing_files := output_dir.names():
        if (
            not all(name.endswith(".parquet") for name in existing_files)
            or output_dir.is_file()
        ):
            raise ValueError(f"{output_dir} is not a plain folder of Parquet files")
        if sorted(df.sparkSession.read.parquet(str(output_dir)).dtypes) != sorted(
            df.dtypes
        ):
            raise ValueError(f"{output_dir} holds rows with other columns")
    parquet_writer(df, "append", compression).save(str(output_dir))
    if replace:
        backup_dir = output_dir / f"_replaced/{unique_name()}"
        for name in existing_files:
            (output_dir / name).move_into(backup_dir)
