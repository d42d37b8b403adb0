"""DC3 suffix array construction, using the difference cover {1, 2} mod 3 (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from shelfcast.llm.strings import StringBuffer, ranges

_MAX_KEY = 2**63 - 1


def _tuple_keys(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Pack each tuple of non-negative integers into a single sort key that preserves lexicographic order."""
    keys = first_column
    for column in other_columns:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base > _MAX_KEY:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + column
    return keys


def _sort_sample_suffixes(text: np.ndarray, n: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 mod 3 by leading triple, recursing on the triple ranks to break ties."""
    # Where needed, an empty suffix acts as a sentinel so comparisons cannot run from the mod-1 into the mod-2 ranks.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n, 3)])
    triples = _tuple_keys(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    triple_ranks = np.empty(len(sample), np.int64)
    triple_ranks[order] = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if triple_ranks[order[-1]] < len(sample):
        order = suffix_array(triple_ranks)
    sorted_sample = sample[order]
    return sorted_sample[sorted_sample < n]


def _merge_suffixes(text: np.ndarray, n: int, sample: np.ndarray) -> np.ndarray:
    """Merge the suffixes at positions 0 mod 3 into the sorted sample suffixes.

    After advancing one or two symbols, both suffixes being compared are at sample positions, whose ranks break ties.
    """
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    non_sample = np.arange(0, n, 3)
    non_sample = non_sample[
        np.argsort(_tuple_keys(text[non_sample], rank[non_sample + 1]))
    ]
    insert_positions = np.arange(len(non_sample))
    residues = sample % 3
    for shift in (1, 2):
        suffixes = np.concatenate([non_sample, sample[residues == shift]])
        keys = _tuple_keys(
            *(text[suffixes + offset] for offset in range(shift)),
            rank[suffixes + shift],
        )
        insert_positions += np.searchsorted(
            keys[len(non_sample) :], keys[: len(non_sample)]
        )
    merged = np.full(n, -1)
    merged[insert_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of positive integers, in lexicographic order."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    return _merge_suffixes(text, n, _sort_sample_suffixes(text, n))


def _shares_prefix_with_previous(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes whose first ``length`` bytes match those of the previous suffix."""
    width = 8 if length >= 8 else 1
    windows = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).copy()
    candidates = np.arange(1, len(suffixes))
    for offset in (length - width, *range(0, length - width, width)):
        candidates = candidates[
            windows[suffixes[candidates] + offset]
            == windows[suffixes[candidates - 1] + offset]
        ]
    is_match = np.zeros(len(suffixes), bool)
    is_match[candidates] = True
    return is_match


def find_repeat_positions(texts: StringBuffer, length: int) -> np.ndarray:
    """Return the start positions in ``texts.data`` of all ``length``-byte substrings that also occur earlier.

    Substrings that cross a text boundary are ignored. Equal substrings are adjacent in the suffix array.
    """
    is_candidate = np.zeros(len(texts.data), bool)
    is_candidate[
        ranges(texts.offsets[:-1], np.maximum(texts.lengths - length + 1, 0))
    ] = True
    if is_candidate.any():
        suffixes = suffix_array(texts.data.astype(np.int64) + 1)
        suffixes = suffixes[is_candidate[suffixes]]
        run_starts = np.flatnonzero(
            ~_shares_prefix_with_previous(texts.data, suffixes, length)
        )
        is_candidate[np.minimum.reduceat(suffixes, run_starts)] = False
    return np.flatnonzero(is_candidate)
