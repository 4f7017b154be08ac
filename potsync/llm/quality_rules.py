"""Filters documents on text statistics using two heuristic rules and boosted trees."""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from potsync.llm.boosting import Forest, fit_forest
from potsync.llm.frames import TextBlocks, with_text_columns
from potsync.llm.labelled import collect_sample, sample_training_data

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Each feature is a ratio of two statistics: (numerator, denominator, monotonic constraint). The
# score is non-increasing (-1), non-decreasing (1) or unconstrained (0) in that feature.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_punctuation", "word_chars", -1),
    ("n_distinct_words", "n_words", 1),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class TextStatistics(NamedTuple):
    """Per-document counts. Words are split on ASCII whitespace, and lines on line feeds."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: int  # words covered by a word trigram that occurs more than once
    n_lines: int  # non-blank lines
    n_distinct_words: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


def text_statistics(text: bytes) -> TextStatistics:
    def count_bytes(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text)
        - count_bytes(string.whitespace.encode() + _CONTINUATION_BYTES),
        n_symbols=count_bytes(SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_distinct_words=len(set(words)),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_digits=count_bytes(string.digits.encode()),
        n_punctuation=count_bytes(string.punctuation.encode()),
    )


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    num_trees: int = 60,
    depth: int = 4,
) -> Forest:
    """Fit trees to ``labels.quality`` on up to ``max_rows`` documents, excluding the holdout set.

    Without labels the trees accept every document, so only the base rules apply.
    """

    def compute_features(blocks: TextBlocks):
        return ([list(_build_features(_compute_statistics(texts)))] for texts in blocks)

    sample = sample_training_data(docs, labels, "quality", max_rows)
    sample = with_text_columns(sample, "features array<double>", compute_features)
    train_labels, _, features = collect_sample(sample, "features")
    monotonic_constraints = np.array([constraint for *_, constraint in FEATURES])
    return fit_forest(
        features.reshape(-1, len(FEATURES)),
        train_labels,
        monotonic_constraints,
        num_trees,
        depth,
    )


def classify_quality(
    docs: DataFrame, forest: Forest, min_score: float = 0.5
) -> DataFrame:
    """Add the ``TextStatistics`` columns, ``tree_score``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has under 50 words (including null and empty texts) or over
    half its words are in repeated trigrams. Others are kept if they score at least ``min_score``.
    """

    def compute_scores(blocks: TextBlocks):
        for statistics in map(_compute_statistics, blocks):
            yield [
                *statistics.values(),
                forest.probability(_build_features(statistics)),
            ]

    schema = (
        "".join(f"{name} long, " for name in TextStatistics._fields)
        + "tree_score double"
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return (
        with_text_columns(docs, schema, compute_scores)
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("tree_score") >= min_score))
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _compute_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    return dict(
        zip(TextStatistics._fields, np.array(list(map(text_statistics, texts))).T)
    )


def _build_features(statistics: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        statistics[numer] / np.maximum(statistics[denom], 1)
        for numer, denom, _ in FEATURES
    ]
    return np.column_stack(ratios)
