"""Extends and reweights a toxicity lexicon using labelled documents in any language."""

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, zeroifnull

from potsync.llm.boosting import sigmoid
from potsync.llm.folding import normalize_words
from potsync.llm.frames import (
    TextBlocks,
    limit_arrow_batches,
    store,
    text_bytes,
    with_text_columns,
)
from potsync.llm.labelled import collect_sample, sample_training_data
from potsync.llm.toxicity import (
    CLEAN_LOG_ODDS,
    DEFAULT_LEXICON,
    Lexicon,
    LexiconMatcher,
    normalize_term,
)

_STEM_LENGTHS = range(3, 8)
_MAX_MENTIONS_PER_TEXT = 3
_MIN_TOXIC_SHARE = 0.5
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
# Scale toxic examples' features during training so they still score as toxic with half the signal.
_TOXIC_DILUTION = 0.5
_L1_PENALTY = 0.01
_PRIOR_PENALTY = 0.1
_TRAINING_STEPS = 600


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = DEFAULT_LEXICON,
    max_rows: int = 10_000,
    max_terms: int = 2000,
) -> Lexicon:
    """Fit a lexicon to ``labels.toxic`` on up to ``max_rows`` documents, excluding the holdout set.

    The ``max_terms`` words and prefixes most strongly associated with toxic documents are added to
    the terms of ``base_lexicon``. A sparse logistic regression then weights all terms, dropping
    those that only co-occur with toxic ones. Terms absent from the sample keep their weight, so
    without labels the result behaves like ``base_lexicon``. Returned terms are normalized.
    """
    sample = store(
        sample_training_data(docs, labels, "toxic", max_rows), "toxicity-sample"
    )
    initial_weights = dict.fromkeys(_select_candidate_terms(sample, max_terms), 0.0)
    initial_weights |= {
        normalize_term(term): weight for term, weight in base_lexicon.weights.items()
    }
    terms = list(initial_weights)
    exceptions = base_lexicon.exceptions

    def compute_exposures(blocks: TextBlocks):
        matcher = LexiconMatcher(terms, exceptions)
        for texts in blocks:
            exposures = list(map(matcher.exposure, texts))
            yield [[list(e) for e in exposures], [list(e.values()) for e in exposures]]

    matched = with_text_columns(
        sample, "term array<int>, exposure array<double>", compute_exposures
    )
    training_data = collect_sample(matched, "term", "exposure")
    weights = _fit_weights(*training_data, np.array(list(initial_weights.values())))
    return Lexicon(
        {term: w for term, w in zip(terms, weights.tolist()) if w > 0}, exceptions
    )


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most overrepresented in toxic documents, ranked by log-likelihood ratio."""
    toxic_rate = sample.agg(avg("label")).first()[0]
    if toxic_rate in (None, 0, 1):
        return []
    mentions = col("mentions")
    toxic = col("toxic")

    def llr_component(count: Column, expected_share: float) -> Column:
        return zeroifnull(count * log(count / mentions / expected_share))

    limit_arrow_batches(sample.sparkSession)
    llr = llr_component(toxic, toxic_rate) + llr_component(
        mentions - toxic, 1 - toxic_rate
    )
    ranked = (
        sample.select(text_bytes().alias("text"), "label")
        .mapInArrow(_count_terms, "term string, mentions long, toxic long")
        .groupBy("term")
        .agg(F.sum(mentions).alias("mentions"), F.sum(toxic).alias("toxic"))
        .filter(toxic >= max(_MIN_TOXIC_SHARE, toxic_rate) * mentions)
        .filter(llr >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(llr.desc(), "term")
    )
    toxic_counts = {row.term: row.toxic for row in ranked.limit(max_terms).collect()}
    # A prefix with the same toxic count as one of its longer forms can only add false positives.
    redundant_stems = {
        stem
        for term, count in toxic_counts.items()
        for stem in _stems(term.rstrip("*"))
        if stem != term and toxic_counts.get(stem) == count
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _stems(word: str) -> list[str]:
    return [word[:length] + "*" for length in _STEM_LENGTHS if length <= len(word)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count total and toxic mentions of each word and prefix per batch."""
    schema = pa.schema(
        {"term": pa.string(), "mentions": pa.int64(), "toxic": pa.int64()}
    )
    for batch in batches:
        doc_batches = []
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = normalize_words(text.decode(errors="replace"))
            counts = Counter(chain(words, chain.from_iterable(map(_stems, words))))
            mentions = np.minimum(
                np.fromiter(counts.values(), np.int64), _MAX_MENTIONS_PER_TEXT
            )
            doc_batches.append(
                pa.record_batch(
                    [list(counts), mentions, mentions * label], schema=schema
                )
            )
        grouped = pa.Table.from_batches(doc_batches, schema).group_by(
            "term", use_threads=False
        )
        sums = grouped.aggregate([("mentions", "sum"), ("toxic", "sum")])
        yield from sums.rename_columns(schema.names).to_batches()


def _fit_weights(
    labels: np.ndarray,
    terms_per_row: np.ndarray,
    term_idx: np.ndarray,
    exposure: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Fit a non-negative logistic regression with Rprop, which needs no learning rate."""
    row_idx = np.repeat(np.arange(len(labels)), terms_per_row)
    exposure = exposure * np.where(labels[row_idx] == 1, _TOXIC_DILUTION, 1)
    weights = initial_weights
    step = np.full(len(initial_weights), 0.01)
    prev_direction = np.zeros(len(initial_weights))
    for _ in range(_TRAINING_STEPS):
        logits = CLEAN_LOG_ODDS + np.bincount(
            row_idx, exposure * weights[term_idx], len(labels)
        )
        loss_grad = np.bincount(
            term_idx,
            exposure * (sigmoid(logits) - labels)[row_idx],
            len(initial_weights),
        )
        grad = (
            loss_grad
            + _L1_PENALTY * (weights > initial_weights)
            + _PRIOR_PENALTY * (weights - initial_weights)
        )
        direction = np.sign(grad) * ((weights > 0) | (grad < -_L1_PENALTY))
        sign_product = direction * prev_direction
        step = np.clip(
            step * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1e-6,
            0.1,
        )
        prev_direction = np.where(sign_product < 0, 0, direction)
        weights = np.maximum(weights - prev_direction * step, 0)
    return weights.round(2)
