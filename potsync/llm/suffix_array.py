"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only the suffixes
at cover positions, a fifth of the total, are ranked up front. Any two suffixes reach cover positions
at a common offset within ``PERIOD`` bytes, so comparing two of those ranks breaks a tie of any
length. The suffix array can thus be built one small bucket at a time and is never fully in memory.
"""

from collections.abc import Iterator

import numpy as np

from potsync.llm.ragged import is_run_start, is_run_end

PERIOD = 31
# A perfect difference set: every remainder modulo PERIOD is a difference of two of these.
COVER = (0, 1, 3, 8, 12, 18)

_IS_COVERED = np.isin(np.arange(PERIOD), COVER)
_INDEX_IN_COVER = np.cumsum(_IS_COVERED) - 1
_COVERED_AFTER = _IS_COVERED[
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD
]
# For each pair of remainders, the smallest offset that moves both to cover positions.
_COMMON_STEP = np.argmax(
    _COVERED_AFTER[:, None, :] & _COVERED_AFTER[None, :, :], axis=2
)
_SAMPLES_PER_BUCKET = 16


class SuffixSorter:
    """Sorts any subset of the suffixes of a byte string."""

    def __init__(self, data: bytes, bucket_size: int = 1 << 15):
        self._size = len(data)
        self._bucket_size = bucket_size
        padded = data + bytes(PERIOD + 8)
        self._words = np.ndarray(self._size + PERIOD, ">u8", padded, strides=(1,))
        self._random = np.random.default_rng(0)
        self._ranks = np.zeros((self._size // PERIOD + 1) * len(COVER), np.int32)
        self._rank_cover_sample()

    def buckets(self, mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix array of the positions selected by ``mask``, in consecutive buckets."""
        splitters = self._choose_splitters(mask)
        bucket_ids = np.full(
            self._size, len(splitters) + 1, np.min_scalar_type(len(splitters) + 1)
        )
        for start in range(0, self._size, self._bucket_size):
            positions = start + np.flatnonzero(mask[start : start + self._bucket_size])
            bucket_ids[positions] = self._count_smaller(splitters, positions)
        for bucket in range(len(splitters) + 1):
            if len(positions := np.flatnonzero(bucket_ids == bucket)):
                yield self._sort(positions)

    def prefix_classes(self, mask: np.ndarray, length: int) -> np.ndarray:
        """Return a class id per selected position, shared by equal ``length``-byte prefixes.

        Suffixes with equal prefixes are adjacent in the suffix array. ``length`` must be at least
        8, and every suffix selected by ``mask`` must be at least ``length`` bytes long.
        """
        classes = np.zeros(self._size, np.int32)
        previous = None
        for positions in self.buckets(mask):
            previous = positions[0] if previous is None else previous
            with_previous = np.append(previous, positions)
            offsets = (*range(0, length - 8, 8), length - 8)
            is_new_class = is_run_start(
                *(self._word(with_previous + offset) for offset in offsets)
            )[1:]
            classes[positions] = classes[previous] + np.cumsum(is_new_class)
            previous = positions[-1]
        return classes[mask]

    def _word(self, positions: np.ndarray) -> np.ndarray:
        """Read eight bytes at each position as a big-endian integer, preserving sort order."""
        return self._words[positions].astype(np.uint64)

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return cover position ranks. They decrease past the end, so shorter suffixes sort first."""
        ranks = self._ranks.take(_cover_slots(positions), mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _rank_cover_sample(self) -> None:
        """Rank the cover positions by prefix doubling; each pass re-sorts only the remaining ties."""
        sample = np.add.outer(np.arange(0, self._size, PERIOD), COVER).ravel()
        positions, keys = self._sort_by_prefix(sample[sample < self._size])
        indices = np.arange(len(positions))
        prefix_length = PERIOD
        while len(positions):
            is_start = is_run_start(keys)
            ranks = np.maximum.accumulate(np.where(is_start, indices, 0))
            self._ranks[_cover_slots(positions)] = ranks
            is_tied = ~(is_start & is_run_end(is_start))
            positions = positions[is_tied]
            indices = indices[is_tied]
            keys = (ranks[is_tied] << 32) + self._rank(positions + prefix_length)
            order = np.argsort(keys, kind="stable")
            positions = positions[order]
            keys = keys[order]
            prefix_length = 2 * prefix_length

    def _sort_by_prefix(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return positions sorted by at least ``PERIOD`` bytes, and keys that are equal for ties."""
        step = (63 - len(positions).bit_length()) // 8
        keys = np.zeros(len(positions), np.uint64)
        for offset in range(0, PERIOD, step):
            group_ids = np.cumsum(is_run_start(keys), dtype=np.uint64)
            keys = (
                group_ids << 8 * step | self._word(positions + offset) >> 64 - 8 * step
            )
            # After the first pass the keys are nearly sorted, which the stable sort exploits.
            order = np.argsort(keys, kind="stable" if offset else None)
            positions, keys = positions[order], keys[order]
        return positions, keys

    def _sort(self, positions: np.ndarray) -> np.ndarray:
        """Sort by prefix, then quicksort all tied groups at once by their cover ranks."""
        positions, keys = self._sort_by_prefix(positions)
        indices = np.arange(len(positions))
        while len(indices):
            is_start = is_run_start(keys)
            is_tied = ~(is_start & is_run_end(is_start))
            indices = indices[is_tied]
            is_start = is_start[is_tied]
            tied_positions = positions[indices]
            group_ids = np.cumsum(is_start) - 1
            first = np.flatnonzero(is_start)
            last = np.flatnonzero(is_run_end(is_start))
            pivots = tied_positions[self._random.integers(first, last + 1)]
            keys = 3 * group_ids + self._compare_tied(tied_positions, pivots[group_ids])
            order = np.argsort(keys, kind="stable")
            positions[indices], keys = tied_positions[order], keys[order]
        return positions

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs whose first ``PERIOD`` bytes are equal, returning -1, 0 or 1."""
        step = _COMMON_STEP[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + step) - self._rank(right + step))

    def _is_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_greater = self._compare_tied(left, right) > 0
        for offset in reversed(range(0, PERIOD, 8)):
            left_words = self._word(left + offset)
            right_words = self._word(right + offset)
            is_greater = np.where(
                left_words == right_words, is_greater, left_words > right_words
            )
        return is_greater

    def _choose_splitters(self, mask: np.ndarray) -> np.ndarray:
        """Sample sorted splitters that divide selected suffixes into buckets near the target size."""
        num_samples = self._size // self._bucket_size * _SAMPLES_PER_BUCKET
        sample = np.unique(self._random.integers(0, max(self._size, 1), num_samples))
        return self._sort(sample[mask[sample]])[
            _SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET
        ]

    def _count_smaller(
        self, splitters: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Count the splitters that sort before each suffix, using binary search.

        The first eight bytes resolve most comparisons; the rest use longer prefixes and cover ranks.
        """
        bounds = self._word(splitters)
        words = self._word(positions)
        low = np.searchsorted(bounds, words)
        high = np.searchsorted(bounds, words, "right")
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_greater = self._is_after(positions[active], splitters[mid])
            low[active[is_greater]], high[active[~is_greater]] = (
                mid[is_greater] + 1,
                mid[~is_greater],
            )
        return low


def _cover_slots(positions: np.ndarray) -> np.ndarray:
    periods = positions // PERIOD
    return periods * len(COVER) + _INDEX_IN_COVER[positions - periods * PERIOD]
