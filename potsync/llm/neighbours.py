"""Approximate maximum inner product search using one-bit quantization and exact reranking.

Based on Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound"
(2024). Each vector's residual from the centroid is randomly rotated and quantized to its signs.
Three scalars turn a dot product with the signs into an unbiased estimate with a known error bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from potsync.llm.frames import store, with_arrow_columns
from potsync.llm.ragged import is_run_start, index_in_run, to_binaries

_ESTIMATES_PER_CHUNK = 1 << 21
_ELEMENTS_PER_CHUNK = 1 << 15
_ELEMENTS_PER_BLOCK = 1 << 22
_INITIAL_CANDIDATES_PER_RESULT = 4
_HITS_SCHEMA = "query_id long, query_key long, vec_id long, score double"


@dataclass(frozen=True)
class OneBitIndex:
    """Materialized rows (``vec_id``, ``embedding``, ``code``, scalars) and quantizer parameters."""

    rows: DataFrame
    bits: int
    centre_and_rotation: Broadcast


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> OneBitIndex:
    """Quantize every valid (``vec_id``, ``embedding``) row; other columns are ignored.

    A row is invalid if its id is null, or its vector is null, zero, or has a null or non-finite
    component. Vectors are zero-padded to the longest length. Low-dimensional vectors are rotated
    into ``min_bits`` dimensions, because the error falls with the square root of the code length.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    components = valid_vectors.select(posexplode("embedding").alias("axis", "value"))
    means = sorted(components.groupBy("axis").agg(avg("value")).collect())
    # Round away floating-point differences from summation order so the codes are deterministic.
    mantissas, exponents = np.frexp(np.array([mean for _, mean in means]))
    centroid = np.ldexp(mantissas.round(3), exponents)
    bits = -(-max(min_bits, len(centroid)) // 64) * 64
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, len(centroid)))
    )
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(
        (centroid, rotation.T)
    )

    def encode_batches(batches: Iterator[pa.ListArray]):
        return (_encode(batch, *broadcast_params.value) for batch in batches)

    schema = "code binary, scale double, spread double, centre_product double"
    encoded = with_arrow_columns(
        valid_vectors, col("embedding"), schema, encode_batches
    )
    return OneBitIndex(store(encoded, "one-bit-index"), bits, broadcast_params)


def search(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 3.0,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries have the same schema and validity rules as indexed vectors. Rows with the query's own
    id are excluded. Scores are exact, and ties go to the smaller id. A row is reranked if its
    estimate plus ``confidence`` standard errors reaches the current top ``k``; at 3, about one in
    a thousand borderline candidates is missed.

    Queries are deduplicated, and distinct vectors that share an id are ranked separately.
    Duplicate indexed rows are separate candidates. Each query block is cogrouped with each index
    block, both of about ``block_rows`` rows, so the broadcast size is independent of the row count.
    """
    block_rows = block_rows or max(_ELEMENTS_PER_BLOCK // index.bits, 1)
    queries = store(
        _filter_valid_vectors(queries).distinct().withColumn("key", _row_key()),
        "queries",
    )
    num_query_blocks = queries.count() // block_rows + 1
    num_index_blocks = index.rows.count() // block_rows + 1
    broadcast_params = index.centre_and_rotation

    def group_by_tile(df: DataFrame, query_block: Column, index_block: Column):
        block_columns = [
            query_block.alias("query_block"),
            index_block.alias("index_block"),
        ]
        return df.select("*", *block_columns).groupBy("query_block", "index_block")

    def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
        return _search_tile(
            query_table, index_table, *broadcast_params.value, k, confidence
        )

    hits = (
        group_by_tile(
            queries, _assign_block(num_query_blocks), _explode_blocks(num_index_blocks)
        )
        .cogroup(
            group_by_tile(
                index.rows,
                _explode_blocks(num_query_blocks),
                _assign_block(num_index_blocks),
            )
        )
        .applyInArrow(search_tile, _HITS_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _row_key() -> Column:
    return xxhash64("vec_id", "embedding")


def _assign_block(num_blocks: int) -> Column:
    return pmod(_row_key(), lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _normalize_and_rotate(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norms of the residuals and their rotated unit vectors."""
    norms = np.linalg.norm(residuals, axis=1)
    return norms, residuals / np.where(norms > 0, norms, 1)[:, None] @ rotation


def _encode(vectors: pa.ListArray, centroid: np.ndarray, rotation: np.ndarray) -> list:
    """Return packed sign bits, scale factors, standard errors and residual-centroid products."""
    residuals = _to_matrix(vectors, len(centroid)) - centroid
    bits = rotation.shape[1]
    norms, directions = _normalize_and_rotate(residuals, rotation)
    alignment = np.where(norms > 0, np.abs(directions).sum(axis=1) / np.sqrt(bits), 1)
    scale = norms / (alignment * np.sqrt(bits))
    std_error = (
        norms * np.sqrt(np.maximum(1 - alignment**2, 0) / (bits - 1)) / alignment
    )
    codes = to_binaries(
        np.packbits(directions > 0), np.arange(len(vectors) + 1) * (bits // 8)
    )
    return [codes, scale, std_error, residuals @ centroid]


def _search_tile(
    query_table: pa.Table,
    index_table: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
) -> pa.Table:
    """Return each query's top ``k`` hits within one index block."""
    index_table = index_table.sort_by("vec_id")
    vectors = _to_matrix(index_table["embedding"].combine_chunks(), len(centroid))
    candidate_idx = _prune_duplicate_vectors(
        index_table["vec_id"].to_numpy(), vectors, k
    )
    index_table, vectors = index_table.take(candidate_idx), vectors[candidate_idx]
    ids, scale, std_error, centroid_product = (
        index_table[name].to_numpy()
        for name in ("vec_id", "scale", "spread", "centre_product")
    )
    codes = np.frombuffer(b"".join(index_table["code"].to_pylist()), np.uint8)
    signs = np.float32([-1, 1])[np.unpackbits(codes)].reshape(-1, rotation.shape[1])
    queries = _to_matrix(query_table["embedding"].combine_chunks(), len(centroid))
    query_ids = query_table["vec_id"].to_numpy()
    # An upper bound is the scaled sign product plus a dot product of three query and row terms.
    row_terms = np.array([confidence * std_error, centroid_product, np.ones(len(ids))])

    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    chunk_size = _ESTIMATES_PER_CHUNK // max(len(ids), 1) + 1
    for start in range(0, len(queries) if len(ids) else 0, chunk_size):
        chunk = queries[start : start + chunk_size]
        norms, directions = _normalize_and_rotate(chunk - centroid, rotation)
        upper_bounds = np.outer(norms, scale)
        upper_bounds *= directions.astype(np.float32) @ signs.T
        upper_bounds += (
            np.column_stack([norms, np.ones(len(chunk)), chunk @ centroid]) @ row_terms
        )
        upper_bounds[query_ids[start : start + chunk_size, None] == ids] = -np.inf
        rows, columns, scores = _rerank(chunk, vectors, upper_bounds, k)
        results.append((start + rows, ids[columns], scores))
    rows, hit_ids, scores = map(np.concatenate, zip(*results))
    names = ["query_id", "query_key", "vec_id", "score"]
    return pa.table(
        [query_ids[rows], query_table["key"].take(rows), hit_ids, scores], names=names
    )


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of rows that can reach a query's top ``k``. Rows must be sorted by id.

    Identical vectors tie, ties go to the smaller id, and each query excludes one id. Only the first
    ``k + 1`` ids of a vector can therefore be results, however many duplicates it has.
    """
    vector_bytes = to_binaries(
        vectors.tobytes(), np.arange(len(ids) + 1) * vectors[:1].nbytes
    )
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    id_ranks = np.cumsum(is_run_start(group_ids[order], ids[order]))
    first_ranks = np.maximum.accumulate(id_ranks * is_run_start(group_ids[order]))
    return np.sort(order[id_ranks - first_ranks <= k])


def _rerank(
    queries: np.ndarray, vectors: np.ndarray, upper_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, vector index, exact score) for each query's top ``k`` candidates.

    Pairs with the highest upper bounds are scored first; the k-th best is the pruning threshold.
    """
    num_candidates = min(_INITIAL_CANDIDATES_PER_RESULT * k, upper_bounds.shape[1])
    columns = np.argpartition(upper_bounds, -num_candidates, axis=1)[
        :, -num_candidates:
    ].ravel()
    rows = np.repeat(np.arange(len(queries)), num_candidates)
    scores = np.minimum(
        _compute_exact_scores(queries, vectors, rows, columns),
        upper_bounds[rows, columns],
    )
    threshold = np.sort(scores.reshape(-1, num_candidates), axis=1)[
        :, [max(num_candidates - k, 0)]
    ]
    rows, columns = np.divmod(
        np.flatnonzero(upper_bounds >= np.nan_to_num(threshold)), upper_bounds.shape[1]
    )
    scores = _compute_exact_scores(queries, vectors, rows, columns)
    order = np.lexsort((-scores, rows))
    top_k = order[index_in_run(is_run_start(rows)) < k]
    return rows[top_k], columns[top_k], scores[top_k]


def _compute_exact_scores(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products pair by pair so identical vectors get exactly equal scores."""
    scores = np.empty(len(rows))
    chunk_size = _ELEMENTS_PER_CHUNK // queries.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        pairs = slice(start, start + chunk_size)
        scores[pairs] = (queries[rows[pairs]] * vectors[columns[pairs]]).sum(axis=1)
    return scores
