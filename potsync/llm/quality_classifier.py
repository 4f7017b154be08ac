"""Scores document quality with weighted k-nearest neighbours in a latent semantic space."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from potsync.llm.frames import TextBlocks, with_text_columns
from potsync.llm.labelled import collect_sample, sample_training_data
from potsync.llm.ragged import (
    is_run_start,
    row_lengths,
    lengths_to_offsets,
    to_binaries,
)

# A word's shape combines the classes of its first, second and last bytes with its repetition type.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(k * (chr(b) in members) for k, members in enumerate(_BYTE_CLASSES, 1))
        for b in range(256)
    ]
)
_SHAPE_AXES = (len(_BYTE_CLASSES) + 1,) * 3 + (3,)
_SHAPE_TERMS = int(np.prod(_SHAPE_AXES))
_TRIGRAM_BITS = 10
_TERMS = _SHAPE_TERMS + (1 << _TRIGRAM_BITS)
_BLOCK_ROWS = 256
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LatentSpace:
    """Maps term counts to unit vectors using TF-IDF weighting and truncated SVD."""

    rarity: np.ndarray
    basis: np.ndarray

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return _normalize_rows(_apply_tf_idf(counts, self.rarity) @ self.basis)


@dataclass(frozen=True)
class KnnModel:
    """A k-NN model holding the unit-length embeddings and labels of its training documents."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def vote(
        self, vectors: np.ndarray, neighbours: int, sharpness: float
    ) -> np.ndarray:
        """Return the weighted mean label of each vector's neighbours, or 0.5 if none is similar."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        cutoff = np.partition(similarities, kth, axis=1)[:, [kth]]
        rows, neighbour_idx = np.nonzero(similarities >= cutoff - _TIE_TOLERANCE)
        weights = np.maximum(similarities[rows, neighbour_idx], 0) ** sharpness
        total_weight = np.bincount(rows, weights, len(vectors))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbour_idx], len(vectors)
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.full(len(vectors), 0.5),
            where=total_weight > 0,
        )


def fit_knn_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4096, dimensions: int = 48
) -> KnnModel:
    """Fit on up to ``max_rows`` documents with a ``quality`` label, excluding the holdout set.

    The model is broadcast for scoring. It holds at most ``max_rows`` by ``dimensions`` embedding
    values and a fixed-size basis.
    """

    def compute_term_counts(blocks: TextBlocks):
        return ([list(term_counts(texts))] for texts in blocks)

    sample = sample_training_data(docs, labels, "quality", max_rows)
    sample = with_text_columns(
        sample, "counts array<float>", compute_term_counts, block_rows=_BLOCK_ROWS
    )
    train_labels, _, counts = collect_sample(sample, "counts")
    counts = counts.reshape(-1, _TERMS)
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    blocks = np.array_split(counts, len(counts) // _BLOCK_ROWS + 1)
    tf_idf = np.concatenate(
        [_apply_tf_idf(block, idf).astype(np.float32) for block in blocks]
    )
    space = LatentSpace(idf, _compute_svd_basis(tf_idf, dimensions))
    return KnnModel(
        space, np.concatenate([space.embed(block) for block in blocks]), train_labels
    )


def score_quality(
    docs: DataFrame, model: KnnModel, neighbours: int = 15, sharpness: float = 16
) -> DataFrame:
    """Add ``quality_score``, from 0 to 1: the weighted mean label of the nearest neighbours.

    Every document is compared with every training example. Neighbours are weighted by cosine
    similarity to the power of ``sharpness``, and all ties at the cutoff are included. Null texts
    and texts without words score 0; with an empty model, all others score 0.5.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.space.rarity, model.space.basis, model.vectors, model.labels)
    )

    def compute_scores(blocks: TextBlocks):
        idf, basis, vectors, labels = broadcast_params.value
        local_model = KnnModel(LatentSpace(idf, basis), vectors, labels)
        for counts in map(term_counts, blocks):
            scores = local_model.vote(
                local_model.space.embed(counts), neighbours, sharpness
            )
            yield [np.where(counts.any(axis=1), scores, 0.0)]

    return with_text_columns(
        docs, "quality_score double", compute_scores, block_rows=_BLOCK_ROWS
    )


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Return one row per text: word shape counts followed by hashed byte trigram counts."""
    normalized = [b" ".join([*text.split(), b""]) for text in texts]
    data = np.frombuffer(b"".join(normalized), np.uint8)
    lengths = row_lengths(normalized)
    counts = np.zeros((len(texts), _TERMS), np.float32)

    word_offsets = np.append(0, np.flatnonzero(data == ord(" ")) + 1)
    word_starts = word_offsets[:-1]
    text_offsets = lengths_to_offsets(lengths)
    text_idx = np.searchsorted(text_offsets, word_starts, "right") - 1
    word_ids = (
        to_binaries(data, word_offsets)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    byte_positions = (word_starts, word_starts + 1, word_offsets[1:] - 2)
    axes = (
        *(_BYTE_TO_CLASS[data[pos]] for pos in byte_positions),
        _classify_repetition(word_ids, text_idx),
    )
    np.add.at(
        counts, (text_idx, np.ravel_multi_index(axes, _SHAPE_AXES)), np.float32(1)
    )

    data_u32 = data.astype(np.uint32)
    trigrams = (
        data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    ) * 0x9E3779B1 >> 32 - _TRIGRAM_BITS
    for row in np.flatnonzero(lengths > 2):
        row_trigrams = trigrams[text_offsets[row] : text_offsets[row + 1] - 2]
        counts[row, _SHAPE_TERMS:] = np.bincount(
            row_trigrams, minlength=1 << _TRIGRAM_BITS
        )
    return counts


def _classify_repetition(word_ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return 2 if a word equals the previous one, 1 if it ends a bigram seen in its text, else 0."""
    prev_word_ids = np.where(is_run_start(text_idx), -1, np.roll(word_ids, 1))
    bigrams = (prev_word_ids << 32) + word_ids
    order = np.argsort(bigrams, kind="stable")
    seen = np.empty(len(word_ids), np.int64)
    seen[order] = ~is_run_start(bigrams[order], text_idx[order])
    return np.where(prev_word_ids == word_ids, 2, seen)


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply sublinear TF-IDF, normalizing shapes and trigrams separately to weight them equally."""
    feature_groups = np.split(np.sqrt(counts) * idf, [_SHAPE_TERMS], axis=1)
    return np.hstack([_normalize_rows(group) for group in feature_groups])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _compute_svd_basis(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute top right singular vectors by randomized subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (_TERMS, 2 * dimensions), np.float32
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, rotation = np.linalg.svd(matrix @ basis, full_matrices=False)
    return (basis @ rotation[:dimensions].T).astype(np.float64)
