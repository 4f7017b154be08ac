"""Finds candidate regions for duplicate windows and assigns the keys that co-locate them for sorting.

A window's *anchor* is its minimizer: the smallest hash among its half-length substrings, as in
winnowing. Equal windows have equal anchors, and about fourteen consecutive windows share one, so
anchors are cheap to shuffle. Windows whose anchor occurs in only one document cannot be duplicated
in another and are filtered out.

Each remaining anchor gets a *route*, a partition key derived from its first occurrence. All copies
of a window therefore share a route, and a duplicated passage stays in long contiguous regions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, octet_length

from potsync.llm.ragged import (
    is_run_start,
    group_into_arrays,
    is_run_end,
    row_lengths,
    lengths_to_offsets,
    flatten_arrays,
)

_ROUTE_BYTES = 512
_SLICE_WINDOWS = 1 << 14
_TEXT_BYTES_PER_BUCKET = 6 << 20
_RUNS_PER_BLOCK = 400_000
_SAMPLE_RATE = 1 / 256
_HOT_SAMPLE_COUNT = 8
_MAX_HOT_ANCHORS = 1_000_000
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUNS_SCHEMA = "bucket long, tag array<int>, row array<long>, start array<int>, windows array<short>"
_REGIONS_SCHEMA = "row long, start array<int>, length array<int>, route array<int>"


def find_shared_regions(texts: DataFrame, window: int) -> DataFrame:
    """Return region ``start``, ``length`` and ``route`` arrays for each text (``row``, ``content``).

    Every window that occurs under two row keys is fully contained in a region of each, and those
    regions have the same route. Rows without a region are omitted.
    """
    sc = texts.sparkSession.sparkContext
    total_bytes = texts.agg(F.sum(octet_length("content"))).first()[0] or 0
    num_buckets = max(total_bytes // _TEXT_BYTES_PER_BUCKET, 4 * sc.defaultParallelism)
    hot_anchors_bc = sc.broadcast(_find_hot_anchors(texts, window))

    def bucket_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_anchors, hot_routes = hot_anchors_bc.value
        for anchor, row, start, windows in _iter_run_blocks(batches, window):
            bucket = (anchor >> 32) % num_buckets
            tag = anchor.astype(np.int32)
            # Hot anchors have precomputed routes, so they use negative buckets that skip routing.
            hot_idx = np.searchsorted(hot_anchors, anchor)
            is_hot = hot_idx < np.searchsorted(hot_anchors, anchor, "right")
            bucket[is_hot], tag[is_hot] = (
                ~(row[is_hot] % num_buckets),
                hot_routes[hot_idx[is_hot]],
            )
            yield group_into_arrays(
                "bucket", bucket, tag=tag, row=row, start=start, windows=windows
            )

    def route_and_bucket_by_row(table: pa.Table) -> pa.Table:
        tag, row, start, windows = flatten_arrays(
            table, "tag", "row", "start", "windows"
        )
        if table["bucket"][0].as_py() >= 0:
            is_shared, tag = _route_shared_runs(tag, row, start)
            row = row[is_shared]
            start = start[is_shared]
            windows = windows[is_shared]
        runs = group_into_arrays(
            "bucket", row % num_buckets, tag=tag, row=row, start=start, windows=windows
        )
        return pa.table(runs)

    def merge_bucket_runs(table: pa.Table) -> pa.Table:
        return _merge_runs(
            *flatten_arrays(table, "tag", "row", "start", "windows"), window
        )

    runs = (
        texts.mapInArrow(bucket_by_anchor, _RUNS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(route_and_bucket_by_row, _RUNS_SCHEMA)
    )
    return runs.groupBy("bucket").applyInArrow(merge_bucket_runs, _REGIONS_SCHEMA)


def _find_hot_anchors(texts: DataFrame, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted anchors that are frequent in a sample, and their routes (at most 12 MB).

    Sampling only mitigates skew. Any anchor it misses is routed normally.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, row, start, _ in _iter_run_blocks(batches, window):
            yield pa.record_batch(
                {"anchor": anchor, "row": row, "route": _compute_route(row, start)}
            )

    hot_anchors = (
        texts.sample(_SAMPLE_RATE, seed=0)
        .mapInArrow(extract_runs, "anchor long, row long, route int")
        .groupBy("anchor")
        .agg(count("*").alias("seen"), min_by("route", "row").alias("route"))
        .filter(col("seen") >= _HOT_SAMPLE_COUNT)
        .orderBy(desc("seen"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()
        .sort_by("anchor")
    )
    return hot_anchors["anchor"].to_numpy(), hot_anchors["route"].to_numpy()


def _iter_run_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[list[np.ndarray]]:
    """Yield runs buffered across batches, so that each bucket receives large arrays."""
    buffer = []
    for batch in batches:
        buffer.extend(
            _iter_anchor_runs(
                batch["row"].to_numpy(), batch["content"].to_pylist(), window
            )
        )
        if sum(len(chunk[0]) for chunk in buffer) >= _RUNS_PER_BLOCK:
            yield [np.concatenate(column) for column in zip(*buffer)]
            buffer = []
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _iter_anchor_runs(
    row_keys: np.ndarray, texts: list[bytes], window: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (anchor, row, start, window count) arrays for runs of windows that share an anchor."""
    data = b"".join(texts)
    offsets = lengths_to_offsets(row_lengths(texts))
    boundaries = np.union1d(offsets, offsets - window + 1)
    for base in range(0, len(data) - window + 1, _SLICE_WINDOWS):
        anchors = _compute_anchors(
            data[base : base + _SLICE_WINDOWS + window - 1], window
        )
        is_start = is_run_start(anchors)
        is_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True
        run_starts = np.flatnonzero(is_start)
        counts = np.diff(run_starts, append=len(anchors)).astype(np.int16)
        text_idx = np.searchsorted(offsets, base + run_starts, "right") - 1
        in_bounds = base + run_starts + window <= offsets[text_idx + 1]
        run_starts = run_starts[in_bounds]
        text_idx = text_idx[in_bounds]
        starts = (base + run_starts - offsets[text_idx]).astype(np.int32)
        yield _mix_hash(anchors[run_starts]).view(np.int64), row_keys[
            text_idx
        ], starts, counts[in_bounds]


def _compute_anchors(data: bytes, window: int) -> np.ndarray:
    """Return the anchor of each sliding window over ``data``."""
    ngram_bytes = window // 16 * 8
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes = _mix_hash(hashes + words[offset : offset + len(hashes)])
    covered = 1
    ngrams_per_window = window - ngram_bytes + 1
    while step := min(covered, ngrams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 29) * _ODD_MULTIPLIER


def _compute_route(row: np.ndarray, start: np.ndarray) -> np.ndarray:
    return (_mix_hash((row + start // _ROUTE_BYTES).view(np.uint64)) >> 32).astype(
        np.int32
    )


def _route_shared_runs(
    tag: np.ndarray, row: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of a bucket's runs whose anchor occurs in multiple rows, and their routes."""
    order = np.argsort(tag)
    is_start = is_run_start(tag[order])
    group_starts = np.flatnonzero(is_start)
    group_ids = np.empty(len(tag), np.int64)
    group_ids[order] = np.cumsum(is_start) - 1
    min_row = np.minimum.reduceat(row[order], group_starts)
    is_shared = (min_row != np.maximum.reduceat(row[order], group_starts))[group_ids]
    min_row_starts = np.where(row == min_row[group_ids], start, np.iinfo(np.int32).max)
    return (
        is_shared,
        _compute_route(
            min_row, np.minimum.reduceat(min_row_starts[order], group_starts)
        )[group_ids[is_shared]],
    )


def _merge_runs(
    route: np.ndarray,
    row: np.ndarray,
    start: np.ndarray,
    windows: np.ndarray,
    window: int,
) -> pa.Table:
    """Merge adjacent runs with the same route into regions of bounded length."""
    order = np.lexsort((start, row))
    route, row, start, stop = (
        route[order],
        row[order],
        start[order],
        (start + windows)[order],
    )
    is_start = is_run_start(row, route, start // _SLICE_WINDOWS)
    is_start[1:] |= start[1:] != stop[:-1]
    start, length = start[is_start], stop[is_run_end(is_start)] - start[is_start] + (
        window - 1
    )
    return pa.table(
        group_into_arrays(
            "row", row[is_start], start=start, length=length, route=route[is_start]
        )
    )
