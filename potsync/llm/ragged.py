"""Ragged array helpers: variable-length rows stored as a flat NumPy array plus row offsets."""

from collections.abc import Sequence, Sized

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_lengths(rows: Sequence[Sized]) -> np.ndarray:
    return np.fromiter(map(len, rows), np.int64, len(rows))


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each position where any column changes value."""
    start_mask = np.zeros(len(columns[0]), bool)
    start_mask[:1] = True
    for column in columns:
        start_mask[1:] |= column[1:] != column[:-1]
    return start_mask


def is_run_end(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask marking the last element of each run."""
    return np.roll(start_mask, -1)


def index_in_run(start_mask: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    indices = np.arange(len(start_mask))
    return indices - np.maximum.accumulate(np.where(start_mask, indices, 0))


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binaries(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate_parts(
    parts: pa.BinaryArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the parts at ``indices`` and return the byte array and each part's offset."""
    _, offsets, data = parts.take(indices).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(indices) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def group_into_arrays(
    key_column: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Group values by key into array columns, which are far cheaper to shuffle than single rows."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(is_run_start(keys[order]))
    offsets = np.append(starts, len(keys))
    array_columns = {
        name: to_lists(column[order], offsets) for name, column in columns.items()
    }
    return pa.record_batch({key_column: keys[order[starts]], **array_columns})


def flatten_arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named array column into a single NumPy array."""
    return [
        table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in names
    ]
