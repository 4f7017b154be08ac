import numpy as np
import pytest

from potsync.llm import queries
from potsync.llm.neighbours import build_index, search
from tests.llm.corpora import read_parquet_rows


def vectors(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def check_and_compute_recall(results, matrix, k=20):
    """Validate ranks and scores, and return recall@k against an exact search."""
    products = matrix @ matrix.T
    np.fill_diagonal(products, -np.inf)
    hits = 0
    for query_id in range(0, len(matrix), 20):
        matches = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in matches] == list(range(1, k + 1))
        assert matches == sorted(matches, key=lambda row: (-row.score, row.vec_id))
        ids = [row.vec_id for row in matches]
        assert [row.score for row in matches] == pytest.approx(
            products[query_id, ids], rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-products[query_id], kind="stable")[:k]))
    return hits / len(results)


def test_nearest_neighbours_query_has_high_recall(spark, samples):
    rows = sorted(
        read_parquet_rows(samples / "sf0.1", "embeddings"),
        key=lambda row: row["vec_id"],
    )
    results = queries.nearest_neighbours(spark, str(samples / "sf0.1")).collect()
    assert (
        check_and_compute_recall(results, np.array([row["embedding"] for row in rows]))
        >= 0.99
    )


def test_high_recall_across_blocks_for_uncentred_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(0)
    matrix = rng.standard_normal((2000, 48)) * rng.lognormal(0, 0.7, (2000, 1)) + 2
    df = vectors(spark, enumerate(matrix.tolist()))
    index = build_index(df, min_bits=64)
    query_df = df.filter("vec_id % 20 = 0")
    for block_rows in (60, 700):
        assert (
            check_and_compute_recall(
                search(index, query_df, block_rows=block_rows).collect(), matrix
            )
            >= 0.99
        )


def test_estimates_are_unbiased_and_within_error_bounds(spark):
    matrix = np.random.default_rng(1).standard_normal((400, 64))
    index = build_index(vectors(spark, enumerate(matrix.tolist())))
    centre, rotation = index.centre_and_rotation.value
    errors = []
    for row in index.rows.collect():
        signs = 2.0 * np.unpackbits(np.frombuffer(row.code, np.uint8)) - 1
        estimate = (matrix - centre) @ rotation @ signs * row.scale + matrix @ centre
        error = estimate + row.centre_product - matrix @ row.embedding
        errors.append(error / (row.spread * np.linalg.norm(matrix - centre, axis=1)))
    assert abs(np.mean(errors)) < 0.02 and np.mean(np.abs(errors) > 3) < 0.005


def test_breaks_ties_between_identical_vectors_by_lowest_id(spark):
    df = vectors(spark, [(n, [0.1, 0.7, -0.3]) for n in range(600)])
    results = search(
        build_index(df), df.filter("vec_id = 2"), k=4, block_rows=200
    ).collect()
    assert [row.vec_id for row in sorted(results)] == [0, 1, 3, 4]


def test_duplicate_query_rows_do_not_displace_identical_vectors_with_other_ids(spark):
    ids = [*[0] * 50, *range(1, 50)]
    df = vectors(spark, [*((n, [0.1, 0.7]) for n in ids), (99, [0.2, 0.7])])
    results = search(build_index(df), df.filter("vec_id = 0"), k=4).collect()
    assert [row.vec_id for row in sorted(results)] == [99, 1, 2, 3]


def test_empty_blocks_do_not_drop_neighbours(spark):
    df = vectors(spark, [(n, [1.0, float(n)]) for n in range(8)])
    results = search(build_index(df), df, k=1, block_rows=1).collect()
    assert [row.vec_id for row in sorted(results)] == [1, 7, 7, 7, 7, 7, 7, 6]


def test_search_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows = vectors(spark, [*rows, *enumerate(invalid, 10)]).selectExpr(
        "*", "1 score", "2 code"
    )
    assert sorted(search(build_index(rows), rows.filter("vec_id != 3")).collect()) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 3.0),
        (2, 2, 1, 3.0),
        (2, 3, 3, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    result = search(build_index(vectors(spark, rows)), vectors(spark, rows))
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and not result.collect()
    )
