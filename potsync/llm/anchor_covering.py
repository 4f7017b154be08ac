"""Hamming-distance similarity join on 64-bit fingerprints using anchor points.

Based on Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce"
(2014). Anchors are the codewords of a covering code, so each value has a *home* anchor within the
covering radius. Each value is replicated to every anchor within that radius plus the threshold,
which co-locates it with each of its neighbours at that neighbour's home anchor.

A code over all 64 bits would need either thousands of replicas per value or anchors that hold a
tenth of the data. Instead, the fingerprint is split into slices, each with its own code, and the
thresholds guarantee that any near-duplicate pair matches in at least one slice. Fewer, wider slices
find the same pairs with more replication and far fewer comparisons, which pays off from roughly
hundreds of millions of fingerprints.
"""

from dataclasses import dataclass, replace
from itertools import accumulate, combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from potsync.llm.ragged import is_run_start, lengths_to_offsets
from potsync.operators.sizing import checkpoint_with_metrics

MAX_DISTANCE = 15
# The remaining high bits identify the slice an anchor belongs to.
_MAX_WIDTH = 56
_SLICE_THRESHOLDS = (1, 2)
# Shuffling one replica takes roughly as long as this many comparisons.
_COMPARISONS_PER_COPY = 50
_COPIES_PER_SHARD = 200_000
_COPIES_PER_TASK = 1_600_000
_PAIRS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class SliceCode:
    """A covering code over ``width`` bits of a fingerprint, starting at bit ``shift``.

    Radius 1 uses the longest Hamming code that fits, lengthened by repeating its columns.
    Radius 0 uses the trivial code where every value is an anchor, which is best for exact matches.
    """

    shift: int
    width: int
    radius: int
    threshold: int

    @property
    def parity_checks(self) -> list[int]:
        """Parity-check bit masks. A value is an anchor if it has even parity under every mask."""
        num_checks = ((self.width + 1).bit_length() - 1) * self.radius
        return [
            sum(
                1 << bit
                for bit in range(self.width)
                if (bit % (2**num_checks - 1) + 1) >> check & 1
            )
            for check in range(num_checks)
        ]

    @property
    def copies(self) -> float:
        """The replication factor: the average number of anchors a value is sent to."""
        ball_size = sum(
            comb(self.width, weight)
            for weight in range(self.radius + self.threshold + 1)
        )
        return ball_size / 2 ** len(self.parity_checks)

    @property
    def share_compared(self) -> float:
        """The fraction of unrelated values that a value is compared with at its home anchor."""
        return self.copies / 2 ** (self.width - len(self.parity_checks))

    def flips_by_syndrome(self) -> list[list[int]]:
        """Return each syndrome's XOR masks for the anchors in range, home anchor first."""
        checks = self.parity_checks
        flips = [[] for _ in range(1 << len(checks))]
        for weight in range(self.radius + self.threshold + 1):
            for bits in combinations(range(self.width), weight):
                flip = sum(1 << bit for bit in bits)
                syndrome_bits = (
                    (flip & mask).bit_count() % 2 << k for k, mask in enumerate(checks)
                )
                flips[sum(syndrome_bits)].append(flip)
        return flips

    def anchors(self, fingerprint: Column) -> Column:
        """Return the slice's ``value`` and the XOR masks (``flips``) that map it to its anchors."""
        value = shiftrightunsigned(fingerprint, self.shift).bitwiseAND(
            (1 << self.width) - 1
        )
        syndrome = lit(0)
        for k, mask in enumerate(self.parity_checks):
            syndrome += bit_count(value.bitwiseAND(mask)) % 2 * (1 << k)
        rows = (", ".join(map(str, flips)) for flips in self.flips_by_syndrome())
        flip_lookup = array(
            *(expr(f"array({row})").cast("array<long>") for row in rows)
        )
        tagged_value = value.bitwiseOR(self.shift << _MAX_WIDTH)
        return struct(tagged_value.alias("value"), flip_lookup[syndrome].alias("flips"))


def build_slice_codes(max_distance: int, slice_threshold: int = 1) -> list[SliceCode]:
    """Build slice codes such that any pair within ``max_distance`` matches in at least one slice.

    No slice's threshold exceeds ``slice_threshold``. Bits are assigned greedily to the least
    selective slice.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE} bits")
    full_slices, remainder = divmod(max_distance + 1, slice_threshold + 1)
    thresholds = [slice_threshold] * full_slices + (
        [remainder - 1] if remainder else []
    )
    codes = [SliceCode(0, 1, min(threshold, 1), threshold) for threshold in thresholds]
    for _ in range(64 - len(codes)):
        index = max(range(len(codes)), key=lambda i: codes[i].share_compared)
        codes[index] = replace(
            codes[index], width=min(codes[index].width + 1, _MAX_WIDTH)
        )
    shifts = accumulate((code.width for code in codes), initial=0)
    return [replace(code, shift=shift) for code, shift in zip(codes, shifts)]


def select_cheapest_codes(max_distance: int, fingerprint_count: int) -> list[SliceCode]:
    """Select the slice codes with the lowest combined shuffle and comparison cost.

    The choice does not affect which pairs are found.
    """

    def estimate_cost(codes: list[SliceCode]) -> float:
        comparisons = fingerprint_count * sum(code.share_compared for code in codes)
        return comparisons + _COMPARISONS_PER_COPY * sum(code.copies for code in codes)

    return min(
        (build_slice_codes(max_distance, threshold) for threshold in _SLICE_THRESHOLDS),
        key=estimate_cost,
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 4096
) -> DataFrame:
    """Return near-duplicate edges (``node``, ``parent``) for distinct ``fingerprint`` values.

    Each shard emits only a spanning forest, which preserves the connected components of the graph
    of all pairs within ``max_distance``. Skewed anchors with more than ``tile_size`` rows are split
    into tiles that are distributed across shards; no comparison is skipped.
    """
    fingerprint_count = fingerprints.count()
    codes = select_cheapest_codes(max_distance, fingerprint_count)
    replica_count = ceil(fingerprint_count * sum(code.copies for code in codes))
    fingerprint = col("fingerprint")
    slices = array(*(code.anchors(fingerprint) for code in codes))
    # Repartition first: rows are so small that one task would otherwise emit many millions of replicas.
    replicas_df = (
        fingerprints.repartition(replica_count // _COPIES_PER_TASK + 1, fingerprint)
        .select(fingerprint, inline(slices))
        .select(fingerprint, "value", posexplode("flips").alias("place", "flip"))
        .select(
            fingerprint,
            col("value").bitwiseXOR(col("flip")).alias("anchor"),
            (col("place") == 0).alias("at_home"),
        )
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        return _build_spanning_forest(shard, max_distance)

    shards = _partition_into_tiles(replicas_df, replica_count, tile_size).groupBy(
        "shard"
    )
    return shards.applyInArrow(find_shard_edges, "node long, parent long")


def _partition_into_tiles(
    replicas_df: DataFrame, replica_count: int, tile_size: int
) -> DataFrame:
    """Return (``tile``, ``fingerprint``, ``resident``, ``shard``) rows with bounded shard sizes.

    A skewed anchor is split into a square grid of tiles. Residents (values at their home anchor)
    are replicated across one grid row and candidates (all values at the anchor) across one grid
    column, so each resident-candidate pair shares exactly one tile.
    """
    grid_sizes_df = replicas_df.groupBy("anchor").agg(
        F.ceil(count("*") / tile_size).alias("side")
    )
    tile_count = zeroifnull(F.sum(col("side") * col("side")))
    skewed_anchors = checkpoint_with_metrics(
        grid_sizes_df.filter(col("side") > 1), tiles=tile_count
    )
    shard_count = (
        replica_count + skewed_anchors.figures["tiles"] * tile_size
    ) // _COPIES_PER_SHARD + 1
    joined_df = replicas_df.join(skewed_anchors.join_side, "anchor", "left")
    grid_size = coalesce("side", lit(1))
    fanout = when(col("at_home"), 2 * grid_size).otherwise(grid_size)
    exploded_df = joined_df.withColumn("seat", explode(sequence(lit(0), fanout - 1)))
    salt = pmod(xxhash64("fingerprint"), grid_size)
    replica_index = col("seat") % grid_size
    is_resident = col("seat") >= grid_size
    cell = when(is_resident, salt * grid_size + replica_index).otherwise(
        replica_index * grid_size + salt
    )
    tile = xxhash64("anchor", cell).alias("tile")
    tiled_df = exploded_df.select(tile, "fingerprint", is_resident.alias("resident"))
    return tiled_df.withColumn("shard", pmod("tile", lit(shard_count)))


def _build_spanning_forest(shard: pa.Table, max_distance: int) -> pa.Table:
    """Build a spanning forest by comparing each tile's residents and candidates in bounded batches."""
    tiles = shard["tile"].to_numpy()
    is_resident = shard["resident"].to_numpy()
    values, nodes = np.unique(shard["fingerprint"].to_numpy(), return_inverse=True)
    order = np.argsort(tiles)
    residents = order[is_resident[order]]
    candidates = order[~is_resident[order]]
    tile_starts = np.searchsorted(tiles[candidates], tiles[residents])
    counts = np.searchsorted(tiles[candidates], tiles[residents], "right") - tile_starts
    residents = nodes[residents]
    candidates = nodes[candidates]
    bits = values.view(np.uint64)

    roots = np.arange(len(values))
    offsets = lengths_to_offsets(counts)
    batch_starts = np.flatnonzero(is_run_start(offsets[:-1] // _PAIRS_PER_STEP))
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(counts)]):
        shifts = np.repeat(
            tile_starts[start:stop] - offsets[start:stop], counts[start:stop]
        )
        left = np.repeat(residents[start:stop], counts[start:stop])
        right = candidates[np.arange(offsets[start], offsets[stop]) + shifts]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_components(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(values))
    return pa.table({"node": values[has_parent], "parent": values[roots[has_parent]]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair's components and point every node at the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
