"""Byte strings packed into a single NumPy buffer for vectorized processing within a task."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def build_alphabet(word_byte_pattern: bytes, fold_case: bool = True) -> bytes:
    """Build a translation table for ``StringBuffer.words``. Bytes that do not match the pattern are delimiters."""
    table = bytes(
        code if re.fullmatch(word_byte_pattern, bytes([code])) else SPACE
        for code in range(256)
    )
    return table.lower() if fold_case else table


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Groups must cover disjoint, ascending intervals."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    group_ids = group_ids[order]
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (group_ids[1:] != group_ids[:-1])
    return (
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
        group_ids[is_span_start],
    )


def batch_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of consecutive items totaling at most ``max_size``. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mix so that both high and low bits are well distributed."""
    mixed = values.astype(np.uint64, copy=False) * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def group_into_lists(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect values into one list per group id in ``range(n_groups)``. ``group_ids`` must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


@dataclass(frozen=True, eq=False)
class StringBuffer:
    """Contiguous byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray | list) -> StringBuffer:
        """Build a buffer from strings or byte strings. Nulls become empty strings."""
        array = (
            pa.array(values, pa.large_binary())
            if isinstance(values, list)
            else values.cast(pa.large_binary())
        )
        array = (
            array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        ).fill_null(b"")
        if len(array) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        full_buffer = cls(
            np.frombuffer(data or b"", np.uint8), np.frombuffer(offsets, np.int64)
        )
        return full_buffer.slice(array.offset, array.offset + len(array))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow view of the buffer."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slice(self, start: int, end: int) -> StringBuffer:
        """Return the strings from index ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return StringBuffer(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> StringBuffer:
        """Return the strings at ``indices``, in the given order."""
        return StringBuffer.of(self.to_arrow().take(indices))

    def joined(self, bounds: np.ndarray) -> StringBuffer:
        """Concatenate the strings between consecutive ``bounds``, which must run from 0 to ``len(self)``."""
        return StringBuffer(self.data, self.offsets[bounds])

    def chunks(self, max_bytes: int) -> Iterator[StringBuffer]:
        """Yield the strings in order, in chunks of at most ``max_bytes``. An oversized string gets its own chunk."""
        return (
            self.slice(start, end)
            for start, end in batch_ranges(self.offsets, max_bytes)
        )

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string containing each of the given byte positions in ``data``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self, byte_values: np.ndarray) -> np.ndarray:
        """Sum per-byte integer values within each string."""
        return np.diff(lengths_to_offsets(byte_values)[self.offsets])

    def distinct(self) -> tuple[StringBuffer, np.ndarray]:
        """Return the distinct strings in order of first appearance, and each string's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return StringBuffer.of(encoded.dictionary), encoded.indices.to_numpy()

    def words(self, table: bytes) -> TokenizedTexts:
        """Normalize and tokenize all strings using a translation table from ``build_alphabet``."""
        data = np.frombuffer(self.data.tobytes().translate(table), np.uint8)
        is_word_byte = data != SPACE
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        string_starts = self.offsets[:-1][self.lengths > 0]
        is_word_start[string_starts] = is_word_byte[string_starts]
        word_starts = np.flatnonzero(is_word_start)
        word_bytes = data[is_word_byte]
        tokens = StringBuffer(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        return TokenizedTexts(
            tokens, word_starts, np.searchsorted(word_starts, self.offsets)
        )


@dataclass(frozen=True, eq=False)
class TokenizedTexts:
    """A batch of texts split into words.

    Attributes:
        spellings: All normalized words, in order.
        starts: The byte offset of each word in the source buffer.
        offsets: Text ``i`` contains the words from ``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
    """

    spellings: StringBuffer
    starts: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)
