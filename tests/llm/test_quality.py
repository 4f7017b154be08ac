import re
from collections import Counter

import numpy as np
import pytest

from potsync.llm import queries
from potsync.llm.boosting import fit_forest
from potsync.llm.labelled import sample_training_data
from potsync.llm.quality_classifier import fit_knn_model, score_quality, term_counts
from potsync.llm.quality_rules import (
    fit_quality_trees,
    classify_quality,
    text_statistics,
)
from potsync.llm.tables import read_labelled
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    frame,
    make_docs,
    generate_text,
)


def reference_statistics(text):
    word_re = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text)
    lines = list(filter(word_re.search, text.split("\n")))
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    starts = [
        i for i in range(len(words)) if trigram_counts[tuple(words[i : i + 3])] > 1
    ]
    repeated = {i + offset for i in starts for offset in range(3)}
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_hand_computed_values():
    text = "a b c #é\n \na b c #é\n\n \nx a b c\r\nx a b c"
    assert text_statistics(text.encode())[:5] == (16, 18, 2, 1, 16)
    assert text_statistics(b"a a a a b").n_repeat_words == 4


def test_statistics_match_reference_on_edge_case_texts():
    for text in [*filter(None, EDGE_CASE_TEXTS), "", generate_text(1, 50_000)]:
        assert text_statistics(text.encode())[:5] == reference_statistics(text)


@pytest.fixture(scope="module")
def wavy_forest():
    """A forest fitted to labels that are non-monotonic in both constrained features."""
    features = np.random.default_rng(0).random((1500, 3))
    signal = np.sin(12 * features).sum(axis=1) + 3 * (features[:, 0] - features[:, 1])
    return fit_forest(
        features, (signal > 0).astype(int), np.array([1, -1, 0]), trees=30, depth=4
    )


def test_scores_are_monotonic_only_in_constrained_features(wavy_forest):
    axis = np.linspace(0, 1, 25)
    grid = np.stack(np.meshgrid(axis, axis, axis, indexing="ij"), axis=-1)
    scores = wavy_forest.probability(grid.reshape(-1, 3)).reshape(grid.shape[:-1])
    increasing, decreasing, unconstrained = (
        np.diff(scores, axis=feature) for feature in range(3)
    )
    assert increasing.min() >= -1e-12 and increasing.max() > 0.1
    assert decreasing.max() <= 1e-12 and decreasing.min() < -0.1
    assert unconstrained.min() < -0.05 and unconstrained.max() > 0.05


def test_vectorized_scoring_matches_tree_traversal(wavy_forest):
    forest = wavy_forest
    rows = np.random.default_rng(1).random((50, 3))
    for row, score in zip(rows, forest.probability(rows)):
        margin = forest.bias
        for node in forest.roots:
            while forest.left[node] != node:
                goes_left = row[forest.feature[node]] <= forest.threshold[node]
                node = forest.left[node] if goes_left else forest.right[node]
            margin += forest.value[node]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_training_sample_respects_limit_and_excludes_held_out_and_invalid_labels(spark):
    docs = frame(
        spark, [*((n, f"text {n}") for n in range(40)), (1, "text 1"), (None, "no id")]
    )
    labels = [
        *((n, n % 2) for n in range(3, 40)),
        (0, None),
        (1, 7),
        (2, 0),
        (2, 1),
        (None, 1),
    ]
    labels = spark.createDataFrame(labels * 2, "doc_id long, quality int")
    expected = {
        (f"text {n}", n % 2) for n in range(3, 40) if not corpora.is_held_out(n)
    }
    assert sorted(
        sample_training_data(docs, labels, "quality", 100).collect()
    ) == sorted(expected)
    assert sample_training_data(docs, labels, "quality", 5).count() == 5


def test_falls_back_to_base_rules_and_neutral_scores_without_labels(spark):
    unique = " ".join(f"w{n}" for n in range(50))
    texts = [unique, unique[3:], unique + " a" * 50, unique + " a" * 51, None]
    docs = make_docs(spark, texts)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    classified = classify_quality(docs, fit_quality_trees(docs, labels))
    assert collect_column_by_id(classified, "kept") == [True, False, True, False, False]
    scored = score_quality(docs, fit_knn_model(docs, labels))
    assert collect_column_by_id(scored, "quality_score") == [0.5, 0.5, 0.5, 0.5, 0]


def test_quality_rules_classify_held_out_documents_accurately(spark, samples):
    data_dir = samples / "sf0.1"
    result = queries.quality_rules(spark, str(data_dir)).collect()
    texts = {
        row["doc_id"]: row["text"]
        for row in corpora.read_parquet_rows(data_dir, "documents")
    }
    assert len(result) == len(texts)
    assert all(
        tuple(row)[1:6] == reference_statistics(texts[row.doc_id])
        for row in result[::10]
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in corpora.read_parquet_rows(data_dir, "labels")
    }
    eval_rows = (
        r for r in result if corpora.is_held_out(r.doc_id) and not r.base_failed
    )
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in eval_rows)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_knn_has_high_recall_on_held_out_documents(spark, samples, size):
    predictions = queries.quality_scores(spark, str(samples / size)).collect()
    assert (
        min(corpora.compute_held_out_recalls(predictions, samples / size, "quality"))
        >= 0.95
    )


def test_blockwise_knn_scores_match_brute_force(spark, sample_dir, sample_texts):
    model = fit_knn_model(*read_labelled(spark, sample_dir))
    texts = [
        *list(sample_texts.values())[:300],
        *EDGE_CASE_TEXTS[4:],
        generate_text(1, 50_000),
    ]
    expected = []
    for text in texts:
        cosines = model.vectors @ model.space.embed(term_counts([text.encode()]))[0]
        nearest = cosines >= sorted(cosines)[-5] - 1e-9
        expected.append(
            np.average(model.labels[nearest], weights=cosines[nearest] ** 2)
        )
    scored = score_quality(make_docs(spark, texts, 1), model, neighbours=5, sharpness=2)
    assert collect_column_by_id(scored, "quality_score") == pytest.approx(expected)


def test_knn_includes_all_tied_neighbours(spark):
    ids = [n for n in range(9) if not corpora.is_held_out(n)][:2]
    docs = frame(spark, [(doc_id, generate_text(1, 80)) for doc_id in ids])
    model = fit_knn_model(
        docs, spark.createDataFrame(zip(ids, [0, 1]), "doc_id long, quality int")
    )
    scored = score_quality(docs, model, neighbours=1)
    assert collect_column_by_id(scored, "quality_score") == pytest.approx([0.5, 0.5])
