"""Exact substring deduplication: uses suffix arrays to remove passages seen in earlier documents.

A single corpus-wide suffix array would shuffle many times the corpus size. Instead, texts are split
into fragments and partitioned into small shards so that all copies of a window are co-located
(see ``shared_regions``). Each shard's suffix array is then built bucket by bucket (see
``suffix_array``), and duplicate windows appear as adjacent entries.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_set,
    inline,
    lit,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from potsync.llm.frames import (
    evaluate_once,
    limit_arrow_batches,
    store,
    text_bytes,
    with_arrow_columns,
)
from potsync.llm.ragged import (
    is_run_start,
    is_run_end,
    row_lengths,
    lengths_to_offsets,
    to_binaries,
)
from potsync.llm.shared_regions import find_shared_regions
from potsync.llm.suffix_array import SuffixSorter
from potsync.operators.sizing import broadcast_if_small

MIN_WINDOW = 16
_ROUTES_PER_SHARD = 4
_SPANS_SCHEMA = "row long, start int, stop int, content binary"
_RESULT_SCHEMA = (
    "removed array<struct<start: int, stop: int>>, kept_bytes binary, kept_text string"
)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs under a smaller ``doc_id``.

    Windows are matched against the original input and never cross document boundaries. Adds:

    - ``removed``: the maximal removed spans as (``start``, ``stop``) byte offsets, stop exclusive;
    - ``kept_bytes``: the remaining bytes, which may contain partial UTF-8 characters;
    - ``kept_text``: the remaining text, with partial characters dropped.

    A passage repeated only within one ``doc_id`` is kept, so duplicate rows do not affect each
    other. Rows with a null ``doc_id`` are neither modified nor matched against. Null, empty and
    short texts have no windows. ``shard_bytes`` sets the shard size and does not affect the result.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"the window must be at least {MIN_WINDOW} bytes")
    limit_arrow_batches(docs.sparkSession)
    row_key = xxhash64("doc_id", text_bytes())
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", row_key.alias("row"), text_bytes().alias("content")
    )
    regions = store(find_shared_regions(texts.drop("doc_id"), window), "regions")
    fragments = store(_extract_fragments(texts.join(regions, "row")), "fragments")
    spans = _find_duplicate_spans(fragments, window, shard_bytes)
    spans_by_row = spans.groupBy("doc_id", "row").agg(
        collect_set(struct("start", "stop"))
    )
    # Reuse the output column names for the lookup: any other name could collide with an input column.
    lookup = store(spans_by_row.toDF("kept_text", "kept_bytes", "removed"), "spans")
    join_condition = (col("doc_id") == col("kept_text")) & (
        row_key == col("kept_bytes")
    )
    docs_with_spans = docs.drop(*lookup.columns).join(lookup, join_condition, "left")
    input_struct = struct(text_bytes().alias("content"), "removed")
    return with_arrow_columns(
        docs_with_spans, input_struct, _RESULT_SCHEMA, _remove_spans_in_batches
    )


def _extract_fragments(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per region, with ``start``, ``stop``, ``route`` and ``content``."""

    def slice_regions(content: Column) -> Column:
        return transform(
            arrays_zip("start", "length", "route"),
            lambda region: struct(
                region["start"].alias("start"),
                (region["start"] + region["length"]).alias("stop"),
                region["route"].alias("route"),
                substring(content, region["start"] + 1, region["length"]).alias(
                    "content"
                ),
            ),
        )

    return texts.select(
        "doc_id", "row", inline(evaluate_once(col("content"), slice_regions))
    )


def _find_duplicate_spans(
    fragments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the possibly overlapping byte ranges to remove, as (doc_id, row, start, stop).

    Intermediate ranges retain their ``content`` until they are confirmed as duplicates.
    """
    is_unresolved = col("content").isNotNull()
    flagged = _flag_exact_duplicates(fragments)
    content = when(~col("is_copy"), col("content"))
    fragments = store(flagged.withColumn("content", content), "originals")

    def process_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_spans(shard, window)

    schema = (
        f"doc_id {fragments.schema['doc_id'].dataType.simpleString()}, {_SPANS_SCHEMA}"
    )
    shards = _assign_shards(fragments.filter(~col("is_copy")), shard_bytes).groupBy(
        "shard"
    )
    shard_spans = store(shards.applyInArrow(process_shard, schema), "shard-spans")
    cross_shard_duplicates = _flag_exact_duplicates(
        shard_spans.filter(is_unresolved)
    ).filter("is_copy")
    duplicate_dfs = (
        fragments.filter("is_copy"),
        shard_spans.filter(~is_unresolved),
        cross_shard_duplicates,
    )
    return reduce(
        DataFrame.union,
        (df.select("doc_id", "row", "start", "stop") for df in duplicate_dfs),
    )


def _flag_exact_duplicates(fragments: DataFrame) -> DataFrame:
    """Add ``is_copy``, true if a byte-identical fragment exists under a smaller ``doc_id``.

    This lets a passage with a million copies be sent to its shard only once. The join key includes
    ``doc_id``, so the join has no hot key either.
    """
    digest = xxhash64("content").alias("digest")
    originals = fragments.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    originals = originals.select("doc_id", digest, lit(False).alias("is_copy"))
    flagged = fragments.select("*", digest).join(
        originals, ["doc_id", "digest"], "left"
    )
    return flagged.drop("digest").fillna(True, ["is_copy"])


def _assign_shards(fragments: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``shard``, and an ``is_split`` flag for routes too large for a single shard.

    Such skew comes from passages with very many variants or contexts. Their fragments are salted.
    """
    route_sizes = fragments.groupBy("route").agg(
        F.sum(col("stop") - col("start")).alias("load")
    )
    num_shards = (route_sizes.agg(F.sum("load")).first()[0] or 0) // shard_bytes + 1
    num_salts = ceil(col("load") * _ROUTES_PER_SHARD / shard_bytes).alias("parts")
    skewed_routes = broadcast_if_small(
        route_sizes.select("route", num_salts).filter(col("parts") > 1)
    )
    salt = pmod(xxhash64("row", "start"), "parts")
    shard = pmod(xxhash64("route", salt), lit(num_shards))
    joined = fragments.join(skewed_routes, "route", "left")
    return joined.withColumns({"shard": shard, "is_split": col("parts").isNotNull()})


def _find_shard_spans(shard: pa.Table, window: int) -> pa.Table:
    """Sort a shard's suffixes and return the runs of windows that also occur under a smaller id.

    In a split route, a window's first occurrence in this shard may still duplicate one in another
    shard. Those few windows are returned with their content for a cross-shard check.
    """
    shard = shard.sort_by("doc_id")
    contents = shard["content"].to_pylist()
    data = b"".join(contents)
    lengths = row_lengths(contents)
    offsets = lengths_to_offsets(lengths)
    window_counts = lengths - (window - 1)
    run_lengths = np.column_stack([window_counts, lengths - window_counts]).ravel()
    is_window_start = np.repeat(np.tile([True, False], len(contents)), run_lengths)
    classes = SuffixSorter(data).prefix_classes(is_window_start, window)

    id_ranks = np.cumsum(is_run_start(shard["doc_id"].to_numpy()), dtype=np.int32)
    window_id_ranks = np.repeat(id_ranks, window_counts)
    min_id_ranks = np.full(len(classes), id_ranks[-1])
    np.minimum.at(min_id_ranks, classes, window_id_ranks)
    positions = np.flatnonzero(is_window_start)
    is_duplicate = window_id_ranks > min_id_ranks[classes]

    def build_spans(first: np.ndarray, last: np.ndarray, content: pa.Array) -> pa.Table:
        fragment_idx = np.searchsorted(offsets, first, "right") - 1
        shift = shard["start"].to_numpy()[fragment_idx] - offsets[fragment_idx]
        ranges = {
            "start": np.int32(first + shift),
            "stop": np.int32(last + shift + window),
        }
        key_columns = {
            name: shard[name].take(fragment_idx) for name in ("doc_id", "row")
        }
        return pa.table({**key_columns, **ranges, "content": content})

    duplicates = positions[is_duplicate]
    is_start = is_run_start(duplicates - np.arange(len(duplicates)))
    spans = build_spans(
        duplicates[is_start],
        duplicates[is_run_end(is_start)],
        pa.nulls(is_start.sum(), pa.binary()),
    )
    unresolved = positions[
        ~is_duplicate & np.repeat(shard["is_split"].to_numpy(), window_counts)
    ]
    unresolved_bytes = sliding_window_view(np.frombuffer(data, np.uint8), window)[
        unresolved
    ].ravel()
    content = to_binaries(unresolved_bytes, np.arange(len(unresolved) + 1) * window)
    return pa.concat_tables([spans, build_spans(unresolved, unresolved, content)])


def _remove_spans_in_batches(batches: Iterator[pa.StructArray]) -> Iterator[tuple]:
    for batch in batches:
        if len(batch):
            yield tuple(zip(*(_remove_spans(**row) for row in batch.to_pylist())))


def _remove_spans(
    content: bytes, removed: list[dict] | None
) -> tuple[list[dict], bytes, str]:
    merged = []
    for span in sorted(removed or (), key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    gaps = zip(
        [0, *(run["stop"] for run in merged)], [*(run["start"] for run in merged), None]
    )
    segments = [content[start:stop] for start, stop in gaps]
    return (
        merged,
        b"".join(segments),
        "".join(segment.decode(errors="ignore") for segment in segments),
    )
