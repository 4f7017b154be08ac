"""Fault injection helpers that simulate an application crash before, during or after a write."""

import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import input_file_name

from potsync.sinks.partitioned import PartitionedTable

_write = PartitionedTable._write


class InjectedFailure(Exception):
    def __str__(self) -> str:
        return "stopped by the test"


def before_write(table, rows, mode, *_):
    raise InjectedFailure


def halfway(table, rows, mode, *_):
    """Fail after writing at most the first and last partitions; an overwrite deletes the rest."""
    partitions = sorted(table.partitions_of(rows))
    if mode == "overwrite":
        files_to_delete_df = (
            table.only(table.read(), partitions).select(input_file_name()).distinct()
        )
        for partition_dir in {
            Path(file.removeprefix("file://")).parent
            for (file,) in files_to_delete_df.collect()
        }:
            shutil.rmtree(partition_dir)
    if len(partitions) > 2:
        _write(table, table.only(rows, [partitions[0], partitions[-1]]), mode)
    raise InjectedFailure


def after_write(table, rows, mode, *_):
    _write(table, rows, mode)
    raise InjectedFailure


parametrize_failure_points = pytest.mark.parametrize(
    "stop", [before_write, halfway, after_write]
)


@contextmanager
def stopping(stop, *, skip: int = 0) -> Iterator[None]:
    """Inject a table write failure after ``skip`` successful writes and expect the block to raise."""
    write_fns = iter([_write] * skip + [stop])
    with mock.patch.object(
        PartitionedTable, "_write", lambda *args: next(write_fns)(*args)
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
