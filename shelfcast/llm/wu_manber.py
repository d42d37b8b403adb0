"""Wu-Manber (1994) multi-pattern search over sequences of word ids."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.strings import batch_ranges, lengths_to_offsets, ranges, mix64

_LANE_LENGTH = 256
_COMPARE_BATCH_SIZE = 1 << 18


class WuManber:
    """A matcher for equal-length patterns, given as the rows of a matrix.

    The shift table maps the block of symbols at the end of the search window to the distance the cursor can advance
    without skipping a match. When the shift is 0, the block's hash selects the bucket of patterns with that suffix,
    the prefix hash filters the bucket, and the remaining candidates are compared directly.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        table_size = 1 << min(max((8 * patterns.size).bit_length(), 12), 24)
        self._shifts = np.full(
            table_size, min(self.length - self._block + 1, 255), np.uint8
        )
        symbols = patterns.ravel()
        starts = np.arange(0, patterns.size, self.length)
        for offset in range(self.length - self._block + 1):
            self._shifts[self._hash(symbols, starts + offset)] = min(
                self.length - self._block - offset, 255
            )
        keys = self._bucket_keys(symbols, starts)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def _hash(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = mix64(hashes + symbols[starts + offset].astype(np.uint64))
        return hashes.view(np.int64) & len(self._shifts) - 1

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(
            symbols, starts + self.length - self._block
        ) << 32 | self._hash(symbols, starts)

    def _possible_starts(self, text: np.ndarray) -> np.ndarray:
        """Return candidate match positions. The text is split into lanes whose cursors advance in one vectorized step."""
        n_starts = len(text) - self.length + 1
        cursors = np.arange(0, n_starts, _LANE_LENGTH)
        lane_ends = np.minimum(cursors + _LANE_LENGTH, n_starts)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(text, cursors + self.length - self._block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        candidates = self._possible_starts(text)
        keys = self._bucket_keys(text, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        matches = [(candidates[:0], candidates[:0])]
        for begin, end in batch_ranges(
            lengths_to_offsets(bucket_sizes), _COMPARE_BATCH_SIZE
        ):
            starts = np.repeat(candidates[begin:end], bucket_sizes[begin:end])
            pattern_ids = self._by_bucket[
                ranges(bucket_starts[begin:end], bucket_sizes[begin:end])
            ]
            is_match = (
                text[starts[:, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(axis=1)
            matches.append((starts[is_match], pattern_ids[is_match]))
        starts, pattern_ids = map(np.concatenate, zip(*matches))
        return starts, pattern_ids
