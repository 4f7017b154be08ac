"""Splits texts at safe token boundaries so that each distinct word is tokenized only once."""

import re
import string
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from potsync.llm.ragged import (
    concatenate_parts,
    row_lengths,
    lengths_to_offsets,
    to_binaries,
)

_CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 128


def _build_byte_mask(byte_values: Iterable[int]) -> bytes:
    byte_values = set(byte_values)
    return bytes(byte in byte_values for byte in range(256))


_IS_SPACE = _build_byte_mask(b" ")
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
_IS_DELIMITER = _build_byte_mask(b"\n" + string.punctuation.encode())
# UTF-8 lead bytes that never start whitespace. Non-ASCII whitespace starts with C2 or E1-E3.
_IS_VISIBLE = _build_byte_mask(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


@dataclass(frozen=True)
class TokenizedBatch:
    """A dictionary-encoded batch: one result per distinct word, plus each text's word indices."""

    results: list
    occurrences: np.ndarray
    text_offsets: np.ndarray

    def totals(self) -> np.ndarray:
        """Sum the per-word results for each text. The results must be counts."""
        prefix_sums = lengths_to_offsets(
            np.array(self.results, np.int64)[self.occurrences]
        )
        return np.diff(prefix_sums[self.text_offsets])

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate ``bytes`` results in text order and return the data and per-text offsets."""
        data, offsets = concatenate_parts(
            pa.array(self.results, pa.binary()), self.occurrences
        )
        return data, offsets[self.text_offsets]


class WordCache:
    """A size-bounded, per-task cache that calls ``tokenize`` only on uncached words.

    A word starts at a space before a visible character, or at punctuation after a letter. Both are
    token boundaries for byte-level BPE and for tokenizers that split similarly but drop whitespace.
    ``special_tokens`` are never split or separated from a preceding space.
    """

    def __init__(
        self,
        tokenize: Callable[[list[str]], Iterable],
        special_tokens: Iterable[str] = (),
    ):
        self._tokenize = tokenize
        self._special = [
            re.compile(re.escape(token.encode())) for token in special_tokens
        ]
        self._known: dict[bytes, object] = {}
        self._size = 0

    def __call__(self, texts: list[bytes]) -> TokenizedBatch:
        data = b"".join(texts)
        offsets = lengths_to_offsets(row_lengths(texts))
        boundaries = self._borders(data, offsets)
        encoded = to_binaries(data, boundaries).dictionary_encode()
        results = self._look_up(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return TokenizedBatch(
            results, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    def _borders(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        def byte_mask(lookup_table: bytes) -> np.ndarray:
            return np.frombuffer(data.translate(lookup_table), bool)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = byte_mask(_IS_SPACE)[:-1] & byte_mask(_IS_VISIBLE)[1:]
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= byte_mask(_IS_LETTER)[:-1] & byte_mask(_IS_DELIMITER)[1:]
        for pattern in self._special:
            for match in pattern.finditer(data):
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: list[bytes]) -> list:
        if self._size > _CACHE_BYTES:
            self._known, self._size = {}, 0
        results = list(map(self._known.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached_words = [
            words[index].decode(errors="replace") for index in miss_indices
        ]
        for index, result in zip(
            miss_indices, self._tokenize(uncached_words), strict=True
        ):
            results[index] = self._known[words[index]] = result
        self._size += _ENTRY_BYTES * len(uncached_words) + 3 * sum(
            map(len, uncached_words)
        )
        return results
