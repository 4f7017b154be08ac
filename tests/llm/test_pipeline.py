"""Tests for the pipeline and the contract shared by all document operators. Texts are synthetic."""

import inspect
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from potsync.llm import byte_bpe, queries
from potsync.llm.quality_classifier import fit_knn_model, score_quality
from potsync.llm.quality_rules import fit_quality_trees, classify_quality
from potsync.llm.simhash import find_near_duplicate_groups, with_fingerprints
from potsync.llm.suffix_dedup import remove_duplicate_substrings
from potsync.llm.tables import read_labelled, resolve_vocabulary_path
from potsync.llm.token_counts import count_tokens
from potsync.llm.toxicity import score_toxicity
from tests.llm.corpora import frame, generate_text, read_parquet_rows

CONFLICTING_COLUMNS = (
    "whole identity place row content start removed kept_text kept_bytes fingerprint group "
    "component_id toxicity kept n_words n_bytes n_tokens quality_score token_ids size label"
).split()
EDGE_CASE_ROWS = [
    (1, generate_text(1, 90)),
    (1, generate_text(1, 90)),
    (None, generate_text(2, 90)),
    (2, None),
    (3, ""),
]
EDGE_CASE_ROWS += [(4, generate_text(3, 40_000))]

OPERATORS = {
    "repeats": lambda docs, _: remove_duplicate_substrings(docs),
    "fingerprints": lambda docs, _: with_fingerprints(docs),
    "rules": lambda docs, labelled: classify_quality(
        docs, fit_quality_trees(*labelled)
    ),
    "votes": lambda docs, labelled: score_quality(docs, fit_knn_model(*labelled)),
    "counts": lambda docs, _: count_tokens(
        docs, resolve_vocabulary_path("byte_bpe_50k.json")
    ),
    "toxicity": lambda docs, _: score_toxicity(docs),
    "encoding": lambda docs, _: byte_bpe.encode(
        docs,
        byte_bpe.Vocabulary.from_ranks({bytes([byte]): byte for byte in range(256)}),
    ),
}


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS} | {"lang": lit(None)}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_overwrites_only_output_columns(
    spark, samples, name
):
    labelled = read_labelled(spark, str(samples / "sf0.001"))
    empty_df = OPERATORS[name](frame(spark, []), labelled)
    assert not empty_df.collect()
    result = OPERATORS[name](
        with_conflicting_columns(frame(spark, EDGE_CASE_ROWS)), labelled
    )
    assert sorted(result.columns) == sorted(
        {*empty_df.columns, *CONFLICTING_COLUMNS, "lang"}
    )
    rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    for row in rows:
        assert all(row[col] not in (None, "own") for col in empty_df.columns[2:])
        assert all(
            row[col] == "own"
            for col in CONFLICTING_COLUMNS
            if col not in empty_df.columns
        )


def test_empty_corpus_has_no_near_duplicate_groups(spark):
    assert not find_near_duplicate_groups(
        with_conflicting_columns(frame(spark, []))
    ).collect()


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("toxicity", [1, 1, None, 2, 3, 4]),
        ("quality_rules", [1, 1, None, 4]),
        ("simhash_dedup", [1, None, 2, 4]),
        ("suffix_dedup", [1, 1, None, 2, 3, 4]),
        ("packing", [1, 1, None, 2, 3, 4]),
    ],
)
def test_stage_handles_edge_cases_column_conflicts_and_empty_input(
    spark, sample_dir, name, kept_ids
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(frame(spark, EDGE_CASE_ROWS))
    result = stage(spark, docs, sample_dir)
    if name == "packing":
        rows = result.filter("start = 0").collect()
    else:
        rows = result.collect()
        assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert Counter(row.doc_id for row in rows) == Counter(kept_ids)
    assert not stage(spark, docs.limit(0), sample_dir).collect()


def test_each_stage_removes_only_its_target_content(spark, sample_dir):
    original = generate_text(1, 3000)
    passage = generate_text(2, 60)
    unique_text = generate_text(3, 80)
    texts = {
        1: f"{original}\n{passage}",
        2: f"{generate_text(4, 80)} you 1d10t, you mоron",
        3: "### ".join(generate_text(5, 120).split()),
        4: f"{original} again\n{passage}",
        5: f"{unique_text}:{passage}",
    }
    docs = frame(spark, texts.items()).withColumn(
        "n_chars", length("text").cast("long")
    )
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = sorted(stage(spark, docs, sample_dir).collect())
        ids_per_stage.append([row.doc_id for row in rows])
        docs = spark.createDataFrame(rows, docs.schema)
    assert ids_per_stage == [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    assert rows == [
        (1, texts[1], len(texts[1])),
        (5, f"{unique_text}:", len(unique_text) + 1),
    ]


def test_pipeline_packs_most_clean_documents_and_filters_most_others(spark, sample_dir):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, sample_dir).collect()
    }
    labels = read_parquet_rows(sample_dir, "labels")
    confusion_matrix = Counter(
        (row["quality"] > row["toxic"], row["doc_id"] in packed_ids) for row in labels
    )
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]
    assert confusion_matrix[True, True] >= 3 * confusion_matrix[True, False]


def test_all_queries_handle_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}").empty_table(), tmp_path / table
        )
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            assert not query(spark, str(tmp_path)).collect(), name
