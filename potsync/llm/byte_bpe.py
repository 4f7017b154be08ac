"""Vectorized byte-level BPE encoding and decoding.

Encoding one word at a time repeatedly scans each word for its lowest-ranked pair. Instead, the
distinct words in a batch share one linked list, an inverted index maps each token pair to its
positions, and each merge is applied once, in rank order, to all its occurrences.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from potsync.llm import ragged
from potsync.llm.frames import TextBlocks, with_arrow_columns, with_text_columns
from potsync.llm.splitting import piece_pattern
from potsync.llm.word_cache import WordCache

_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Tokens indexed by id (equal to rank), and the pair of tokens each was merged from."""

    tokens: list[bytes | None]
    byte_ids: np.ndarray
    parts: np.ndarray

    @classmethod
    def load(cls, rank_file: str) -> "Vocabulary":
        """Read a file in tiktoken's format: a base64 token and its rank on each line."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        return cls.from_ranks(
            {base64.b64decode(t): int(rank) for t, rank in filter(None, lines)}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Reconstruct merges from ranks. Raise ValueError if no merge sequence produces them."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        merges = np.full((len(tokens), 2), _NO_TOKEN, np.int32)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(token) > 1:
                merges[rank] = _find_last_merge(token, ranks)
        return cls(
            tokens, np.int32([ranks[bytes([byte])] for byte in range(256)]), merges
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column that matches tiktoken's output with ``splitting.SPLIT_PATTERN``.

    Special tokens are encoded as ordinary text. Null or empty text produces an empty array.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.byte_ids, vocabulary.parts)
    )
    pattern = piece_pattern()

    def encode_blocks(blocks: TextBlocks):
        cache = WordCache(BpeMerger(*broadcast_vocab.value, pattern).encode_words)
        for texts in blocks:
            data, offsets = cache(texts).joined()
            yield [ragged.to_lists(data.view(np.int32), offsets // 4)]

    return with_text_columns(
        docs, "token_ids array<int>", encode_blocks, 4 << 20, block_rows=1 << 16
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    broadcast_tokens = df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode_batches(batches: Iterator[pa.ListArray]):
        tokens = pa.array([*broadcast_tokens.value, None], pa.binary())
        is_unknown = tokens.is_null().to_numpy(zero_copy_only=False)
        unknown_id = len(tokens) - 1
        for batch in batches:
            ids = batch.flatten().fill_null(unknown_id).to_numpy()
            ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            row_offsets = ragged.lengths_to_offsets(
                batch.value_lengths().fill_null(0).to_numpy()
            )
            data, offsets = ragged.concatenate_parts(tokens, ids)
            is_invalid = batch.is_null().to_numpy(zero_copy_only=False)
            is_invalid[
                np.searchsorted(row_offsets, np.flatnonzero(is_unknown[ids]), "right")
                - 1
            ] = True
            decoded = ragged.to_binaries(data, offsets[row_offsets])
            yield [decoded.take(pa.array(np.arange(len(batch)), mask=is_invalid))]

    return with_arrow_columns(df, col("token_ids"), "decoded binary", decode_batches)


class BpeMerger:
    """Applies a vocabulary's merges to a batch of pre-tokenized pieces."""

    def __init__(self, byte_ids: np.ndarray, merges: np.ndarray, pattern: re.Pattern):
        self._byte_ids, self._parts = byte_ids, merges
        merged_ids = np.flatnonzero(merges[:, 0] != _NO_TOKEN)
        pairs = _pair_keys(*merges[merged_ids].T)
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._pair_ranks = merged_ids[order].astype(np.int32)
        self._find_pieces = pattern.findall

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids as packed 32-bit integers."""
        pieces = list(map(self._find_pieces, words))
        ids, offsets = self.replay(
            [piece.encode() for word in pieces for piece in word]
        )
        word_offsets = offsets[ragged.lengths_to_offsets(ragged.row_lengths(pieces))]
        return (
            ragged.to_binaries(ids, 4 * word_offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def replay(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges in rank order and return a flat token id array and each piece's offset."""
        offsets = ragged.lengths_to_offsets(ragged.row_lengths(pieces))
        tokens = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        tokens = np.insert(tokens, offsets, _NO_TOKEN)
        indices = np.arange(len(tokens), dtype=np.int32)
        prev_pos, next_pos = indices - 1, indices + 1
        occurrences: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(pos: np.ndarray) -> None:
            for rank, positions in self._by_rank(
                pos, tokens[pos], tokens[next_pos[pos]]
            ):
                if rank not in occurrences:
                    occurrences[rank] = []
                    heappush(rank_heap, rank)
                occurrences[rank].append(positions)

        index_pairs(indices[:-1])
        while rank_heap:
            rank = heappop(rank_heap)
            left, right = self._parts[rank]
            pos = np.concatenate(occurrences.pop(rank))
            pos = pos[(tokens[pos] == left) & (tokens[next_pos[pos]] == right)]
            if not len(pos):
                continue
            if left == right:
                # Pairs overlap in a run of identical tokens, so merge only every other pair.
                pos.sort()
                pos = pos[
                    ragged.index_in_run(prev_pos[pos] != np.roll(pos, 1)) % 2 == 0
                ]
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = rank, _NO_TOKEN
            successors = next_pos[right_pos]
            next_pos[pos], prev_pos[successors] = successors, pos
            predecessors = prev_pos[pos]
            index_pairs(
                np.concatenate([predecessors[tokens[predecessors] != rank], pos])
            )
        is_token = tokens != _NO_TOKEN
        return tokens[is_token], np.cumsum(is_token)[offsets + np.arange(len(offsets))]

    def _by_rank(
        self, positions: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the positions of mergeable pairs, grouped by merge rank."""
        keys = _pair_keys(left, right)
        pair_indices = self._pairs.searchsorted(keys)
        mergeable = self._pairs[pair_indices] == keys
        ranks = self._pair_ranks[pair_indices[mergeable]]
        order = ranks.argsort()
        positions = positions[mergeable][order]
        ranks = ranks[order]
        starts = np.flatnonzero(ragged.is_run_start(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            yield rank, positions[start:stop]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the two token ids left after applying all lower-ranked merges to a token's bytes."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in zip(parts, parts[1:])
        ]
        if min(pair_ranks) >= token_rank:
            raise ValueError(f"no merges of lower rank lead to the token {token!r}")
        i = pair_ranks.index(min(pair_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]
