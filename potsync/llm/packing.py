"""Packs examples into training sequences subject to token, segment and loss-token limits.

This is vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for
vector bin packing" (2011): the current sequence takes the example whose demand best aligns with
its remaining capacity. Examples are hash-partitioned into pools, which are packed independently.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from potsync.llm import ragged
from potsync.llm.frames import limit_arrow_batches

# Each placement scans all pending examples, so every example counts as at least this pool fraction.
_MIN_POOL_SHARE = 1 / 2048
_PIECE_NUMERIC_COLUMNS = (
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    loss_mask: str | None = None,
    max_padding: int | None = None,
    pool_tokens: int = 1 << 21,
    expected_tokens: int | None = None,
) -> DataFrame:
    """Assign every token of (``doc_id``, ``token_ids``) to exactly one piece of one sequence.

    Token ids are an integer array or a buffer of little-endian 32-bit integers. ``loss_mask`` names
    a column with a boolean per token, where missing and null values count as false; without it all
    tokens contribute to the loss. An example is split only if it exceeds a limit by itself, or to
    fill a gap of over ``max_padding`` tokens where nothing fits whole. Leave ``max_padding`` unset
    for instruction-tuning data.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``loss_tokens``,
    ``doc_tokens``, ``sequence_id``, ``offset``, ``token_ids`` as a buffer, and ``loss_mask`` if one
    was given. Other columns are dropped. Examples with null or empty ``token_ids`` are skipped, and
    null array elements become id 0. Duplicate rows and rows with a null ``doc_id`` are packed
    normally. Ties are broken by content, so the result does not depend on input row order.

    Pass an approximate total as ``expected_tokens`` to skip the counting pass that sizes the pools.
    """
    limit_arrow_batches(examples.sparkSession)
    is_buffer = isinstance(examples.select("token_ids").schema[0].dataType, BinaryType)
    size = (
        (octet_length("token_ids") / 4).cast("int")
        if is_buffer
        else array_size("token_ids")
    )
    columns = ["doc_id", "token_ids", size.alias("size")]
    if loss_mask:
        mask = coalesce(loss_mask, array().cast("array<boolean>"))
        padded_mask = concat(mask, array_repeat(lit(False), size))
        columns.append(F.slice(padded_mask, 1, size).alias("loss_mask"))
    df = examples.select(*columns).filter(col("size") > 0)
    if expected_tokens is None:
        expected_tokens = df.agg(F.sum("size")).first()[0] or 0
    num_pools = expected_tokens // pool_tokens + 1

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_counts: dict[int, int] = {}
        for pool, table in _iter_bounded_pools(batches, 2 * pool_tokens):
            pieces = _pack_table(table, limits, max_padding)
            local_ids = sequence_counts.get(pool, 0) + pieces["sequence_id"]
            sequence_counts = {pool: local_ids[-1] + 1}
            yield pa.record_batch(
                {**pieces, "sequence_id": local_ids * num_pools + pool}
            )

    schema = [f"doc_id {df.schema[0].dataType.simpleString()}"]
    schema += [*(f"{name} long" for name in _PIECE_NUMERIC_COLUMNS), "token_ids binary"]
    schema += ["loss_mask array<boolean>"] if loss_mask else []
    return (
        df.withColumn("key", xxhash64(*df.columns))
        .withColumn("pool", pmod("key", lit(num_pools)))
        .repartition("pool")
        .sortWithinPartitions("pool", "key", "doc_id")
        .mapInArrow(pack_pools, ", ".join(schema))
    )


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence with ``segment_lengths`` and ``token_ids`` padded to ``length``.

    If the pieces have a ``loss_mask``, it is also concatenated and is padded with false.
    """
    has_mask = "loss_mask" in pieces.columns
    piece = struct("offset", "length", "token_ids", *["loss_mask"] * has_mask)
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        (length - F.sum("length")).cast("int").alias("padding"),
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = call_function(
        "rpad", ids, lit(4 * length), lit(pad_id.to_bytes(4, "little"))
    )
    columns = [
        col("pieces.length").alias("segment_lengths"),
        padded_ids.alias("token_ids"),
    ]
    if has_mask:
        mask_padding = array_repeat(lit(False), col("padding"))
        columns.append(
            concat(flatten("pieces.loss_mask"), mask_padding).alias("loss_mask")
        )
    return grouped.select("sequence_id", *columns)


def assign_to_sequences(
    offsets: np.ndarray,
    loss_prefix_sum: np.ndarray,
    limits: SequenceLimits,
    max_padding: int | None,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, end, sequence id, offset) per piece of the examples delimited by ``offsets``.

    ``loss_prefix_sum[t]`` is the number of loss tokens before token ``t``.
    """

    def find_piece_end(start: int, end: int, remaining: np.ndarray) -> int:
        loss_limit_end = (
            loss_prefix_sum.searchsorted(loss_prefix_sum[start] + remaining[2], "right")
            - 1
        )
        return min(end, start + remaining[0], loss_limit_end)

    def compute_demand(start: int, end: int) -> tuple[int, int, int]:
        return end - start, 1, loss_prefix_sum[end] - loss_prefix_sum[start]

    capacity = np.array(astuple(limits))
    starts, ends = [], []
    for start, end in zip(offsets[:-1], offsets[1:]):
        while start < end:
            starts.append(start)
            ends.append(start := find_piece_end(start, end, capacity))
    demands = np.array(list(map(compute_demand, starts, ends)), np.float64).T.copy()
    pending, sequence_id, remaining = np.ones(len(starts), bool), 0, capacity
    while pending.any():
        fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
        alignment = (remaining / capacity**2) @ demands
        best = (alignment * (fits if fits.any() else pending)).argmax()
        start, end = starts[best], find_piece_end(starts[best], ends[best], remaining)
        can_split = (
            max_padding is not None and remaining[0] > max_padding and start < end
        )
        if not remaining[1] or not (fits[best] or can_split):
            sequence_id, remaining = sequence_id + 1, capacity
            continue
        yield start, end, sequence_id, capacity[0] - remaining[0]
        remaining = remaining - compute_demand(start, end)
        pending[best] = end < ends[best]
        starts[best], demands[:, best] = end, compute_demand(end, ends[best])


def _iter_bounded_pools(
    batches: Iterator[pa.RecordBatch], max_tokens: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield (pool, table) for each pool, splitting oversized pools into multiple tables."""
    buffered = []
    current_pool = None
    buffered_tokens = 0
    for batch in batches:
        start = 0
        effective_sizes = np.maximum(
            batch["size"].to_numpy(), max_tokens * _MIN_POOL_SHARE / 2
        )
        for i, (pool, tokens) in enumerate(
            zip(batch["pool"].to_pylist(), effective_sizes.tolist())
        ):
            if buffered_tokens and (
                pool != current_pool or buffered_tokens >= max_tokens
            ):
                yield current_pool, pa.Table.from_batches([*buffered, batch[start:i]])
                buffered, start, buffered_tokens = [], i, 0
            current_pool = pool
            buffered_tokens = buffered_tokens + tokens
        buffered.append(batch[start:])
    if buffered_tokens:
        yield current_pool, pa.Table.from_batches(buffered)


def _pack_table(
    table: pa.Table, limits: SequenceLimits, max_padding: int | None
) -> dict:
    """Pack one pool and return its pieces as a dict of columns, with sequence ids starting at 0."""
    offsets = ragged.lengths_to_offsets(table["size"].to_numpy())
    ids, mask = _flatten_token_ids(table), None
    if "loss_mask" in table.column_names:
        mask = pc.list_flatten(table["loss_mask"]).fill_null(False).to_numpy()
    loss_prefix_sum = (
        np.arange(len(ids) + 1) if mask is None else ragged.lengths_to_offsets(mask)
    )
    start, end, sequence_id, offset = np.array(
        [*assign_to_sequences(offsets, loss_prefix_sum, limits, max_padding)]
    ).T
    example_idx = np.searchsorted(offsets, start, "right") - 1
    start_in_doc = start - offsets[example_idx]
    loss_tokens = loss_prefix_sum[end] - loss_prefix_sum[start]
    numeric_columns = (
        start_in_doc,
        end - start,
        loss_tokens,
        np.diff(offsets)[example_idx],
        sequence_id,
        offset,
    )

    def gather_pieces(values: np.ndarray) -> np.ndarray:
        return np.concatenate([values[low:high] for low, high in zip(start, end)])

    piece_offsets = ragged.lengths_to_offsets(end - start)
    pieces = {"doc_id": table["doc_id"].combine_chunks().take(example_idx)}
    pieces |= zip(_PIECE_NUMERIC_COLUMNS, numeric_columns)
    pieces["token_ids"] = ragged.to_binaries(gather_pieces(ids), 4 * piece_offsets)
    if mask is not None:
        pieces["loss_mask"] = ragged.to_lists(gather_pieces(mask), piece_offsets)
    return pieces


def _flatten_token_ids(table: pa.Table) -> np.ndarray:
    if pa.types.is_list(table["token_ids"].type):
        return pc.list_flatten(table["token_ids"]).fill_null(0).to_numpy().astype("<u4")
    buffers = zip(table["token_ids"], table["size"].to_pylist())
    return np.concatenate(
        [np.frombuffer(ids.as_buffer(), "<u4", size) for ids, size in buffers]
    )
